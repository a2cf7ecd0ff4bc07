"""Tests for parsing and serializing text file values. The malformed values are synthetic."""

import csv
import io
import json
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycart.functions import text
from tests.support import make_df

AMOUNT_CASES = {
    "5": Decimal("5.00"),
    " -7.5 ": Decimal("-7.50"),
    "+.125": Decimal("0.13"),
    "-0.005": Decimal("-0.01"),
    "3.": Decimal("3.00"),
    "1.5E+2": Decimal("150.00"),
    "5e-3": Decimal("0.01"),
    "1e-999999999": Decimal("0.00"),
    "9999999999999999.994": Decimal("9999999999999999.99"),
    **dict.fromkeys(
        [
            "9999999999999999.995",
            "1e999999999",
            "",
            ".",
            "NaN",
            "inf",
            "$5",
            "1,299.00",
            "5d",
            "\t5",
            "٥",
        ]
    ),
}
QUANTITY_CASES = {
    "3": 3,
    " -2 ": -2,
    "+007": 7,
    "2147483647": 2**31 - 1,
    **dict.fromkeys(["2147483648", "1.0", "1e2", ""]),
}
TIMESTAMP_CASES = {
    "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    **dict.fromkeys(
        [
            "2023-02-29 10:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 10:00:60",
            "2024-1-1 10:00:00",
            "",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-01-01",
            "2024-01-01T10:00:00",
            "2024-01-01 10:00:00 ",
            "2024-01-01 10:00:00.5",
        ]
    ),
}

field_strategy = st.text(alphabet='a ,"\\\té\U0001f600', max_size=6)
records_strategy = st.lists(
    st.lists(field_strategy, min_size=1, max_size=4), min_size=30, max_size=60
)


def apply_to_values(spark, column_fn, values):
    result_df = make_df(spark, "value string", zip(values)).select(
        column_fn(F.col("value"))
    )
    return [result for (result,) in result_df.collect()]


def split(spark, lines):
    fields_df = make_df(spark, "line string", zip(lines)).select(
        text.split_csv(F.col("line")).alias("fields")
    )
    return fields_df.select(
        F.size("fields"),
        F.array(*(text.csv_field("fields", index) for index in range(4))),
    ).collect()


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (text.parse_amount, AMOUNT_CASES),
        (text.parse_quantity, QUANTITY_CASES),
        (text.parse_time, TIMESTAMP_CASES),
    ],
)
def test_values_parse_strictly_or_become_null(spark, parse, cases):
    assert dict(zip(cases, apply_to_values(spark, parse, cases), strict=True)) == cases


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(records_strategy, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_split_csv_round_trips_stdlib_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    parsed_records = [
        values for _, values in split(spark, buffer.getvalue().splitlines())
    ]
    assert parsed_records == [record + [""] * (4 - len(record)) for record in records]


def test_trailing_commas_add_no_fields(spark):
    expected_counts = {
        "": 1,
        ",,,": 1,
        "a,,": 1,
        ",a": 2,
        "a,,b": 3,
        '"a,",,': 1,
        'a,"",': 2,
    }
    assert [count for count, _ in split(spark, expected_counts)] == list(
        expected_counts.values()
    )


def test_long_quoted_field_is_not_truncated(spark):
    field = 'x",' * 200_000
    ((_, values),) = split(spark, ['1,"' + field.replace('"', '""') + '",end'])
    assert values == ["1", field, "end", ""]


def test_json_and_csv_serialization_round_trips(spark):
    values = [
        "plain",
        " padded ",
        "a,b",
        'say "hi"',
        "back\\slash",
        "two\nlines",
        "tab\t",
        "\U0001f600",
        "null",
    ]
    assert [
        json.loads(value) for value in apply_to_values(spark, text.json_text, values)
    ] == values
    assert (
        next(
            csv.reader(
                io.StringIO(",".join(apply_to_values(spark, text.csv_text, values)))
            )
        )
        == values
    )
