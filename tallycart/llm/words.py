"""Word-matching patterns and column expressions for long texts."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.functions.text import prevent_inlining

# Matches one or more characters other than ASCII whitespace.
SPACED_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches one or more ASCII alphanumeric or non-ASCII characters.
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def extract_words(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_columns_computed_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each once per row. Later columns may reference earlier ones.

    Spark inlines regular column expressions into the filters and lambdas that use them, but does not inline generators.
    """
    for name, expr in columns.items():
        input_df = input_df.withColumn(name, prevent_inlining(expr))
    return input_df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` or its lambdas reference it repeatedly."""
    return F.transform(F.array(value), body)[0]
