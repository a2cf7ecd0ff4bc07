"""Helpers for comparing results."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycart.definitions import load_sql_definition
from tests.shops import SCHEMAS


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values so that floating-point error cannot affect the order."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            (value is None, value) for value in row if type(value) is not float
        ],
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.where(
            F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()()
        ),
        rows_read,
    )


def execute_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Execute a statement in DuckDB against the tables in data_dir and return the cursor."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.execute(statement)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def with_float_tolerance(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value, rel=1e-9) if type(value) is float else value
            for value in row
        )

    assert sort_rows(actual) == [
        with_float_tolerance(row) for row in sort_rows(expected)
    ]


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    expected = execute_sql(load_sql_definition(query_name), data_dir)
    assert result.schema.names == [column[0] for column in expected.description]
    assert_same_rows(collect_sorted_rows(result), expected.fetchall())


def parse_documented_queries() -> dict[str, tuple[str, str]]:
    """Return the summary and output schema of each query listed in docs/queries.md."""
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    rows = re.findall(r"^\| `(\w+)` \| (.*?) \| (.*?) \|", text, re.MULTILINE)
    return {name: (summary, columns) for name, summary, columns in rows}


def read_part_files(directory: str | Path) -> str:
    """Concatenate a directory's part files in filename order, preserving line endings."""
    return "".join(
        part_file.read_bytes().decode()
        for part_file in sorted(Path(directory).glob("part-*"))
    )


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
