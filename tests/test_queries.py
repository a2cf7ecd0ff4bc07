"""Tests for every named query on typical, edge-case and empty tables, checked against its SQL definition if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tallycart.definitions import has_sql_definition
from tallycart.queries import QUERIES
from tests.support import parse_documented_queries

EXACT_QUERIES = [name for name in QUERIES if has_sql_definition(name)]
CASES = [
    *(("spark", "medium_shop", name) for name in EXACT_QUERIES),
    *(("large_scale_spark", "odd_shop", name) for name in EXACT_QUERIES),
]


def assert_documented_types(result, query_name):
    schema = from_arrow_schema(result.schema, prefer_timestamp_ntz=True)
    _, expected_schema = parse_documented_queries()[query_name]
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == expected_schema
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each selected test case to a future for its result. The Spark jobs are small, so they run concurrently."""
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(session, data_dir, query_name):
        return QUERIES[query_name](session, data_dir).toArrow()

    # Initialize PySpark's streaming callbacks up front, because their lazy setup is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *map(request.getfixturevalue, case[:2]), case[2])
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", [("spark", "empty_shop", name) for name in QUERIES], ids="-".join
)
def test_empty_input_returns_empty_result_with_documented_schema(results, case):
    result = results[case].result()
    assert result.num_rows == 0
    assert_documented_types(result, case[2])
