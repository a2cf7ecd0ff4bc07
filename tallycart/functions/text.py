"""Parse and format values in text files. Malformed values become null and never fail a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycart.functions.measures import MONEY_TYPE

# Matches one CSV field and its comma, capturing the field without its surrounding quotes. Possessive quantifiers
# keep matching linear and avoid stack overflows for fields of any length.
_CSV_FIELD_PATTERN = r'"?((?<=")(?:[^"]++|"")*+(?=",)|[^,]*+)"?,'
_TRAILING_COMMAS_PATTERN = r"(?<!,),++\z"

# Accepted formats for amounts, quantities and timestamps (yyyy-MM-dd HH:mm:ss).
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_AMOUNT_PATTERN = rf"\A *{_DECIMAL_PATTERN} *\z"
_SCIENTIFIC_AMOUNT_PATTERN = rf"\A *{_DECIMAL_PATTERN}[eE][+-]?[0-9]++ *\z"
_QUANTITY_PATTERN = r"\A *[+-]?[0-9]++ *\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer does not inline it into every expression that uses it."""
    return F.explode(F.array(value))


def split_csv(line: Column) -> Column:
    """Split a CSV line into fields for ``csv_field``. Trailing commas are ignored; an empty line has one field."""
    trimmed_line = F.when(
        line.endswith(","), F.regexp_replace(line, _TRAILING_COMMAS_PATTERN, "")
    ).otherwise(line)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(trimmed_line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(trimmed_line, ",")
    )


def csv_field(fields_col: str, index: int) -> Column:
    """Return the unescaped field at a zero-based index of a ``split_csv`` column, or an empty string if missing."""
    return F.coalesce(
        F.replace(F.get(fields_col, index), F.lit('""'), F.lit('"')), F.lit("")
    )


def parse_amount(text: Column, money_type: str = MONEY_TYPE) -> Column:
    """Parse a monetary amount that fits ``money_type``, rounding half cents away from zero."""
    amount = text.try_cast(money_type)
    # Rounding 1e-999999999 as a decimal would compute a power of ten with that many digits.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    scientific_amount = F.when(is_near_zero, 0).otherwise(amount)
    return F.when(text.rlike(_PLAIN_AMOUNT_PATTERN), amount).when(
        text.rlike(_SCIENTIFIC_AMOUNT_PATTERN), scientific_amount
    )


def parse_quantity(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return F.when(text.rlike(_QUANTITY_PATTERN), text.try_cast("int"))


def parse_time(text: Column) -> Column:
    """Parse a ``timestamp_ntz`` with a valid calendar date, independent of the session time zone."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def csv_text(text: Column) -> Column:
    """Format ``text`` as a CSV field, quoting only when necessary."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def json_text(text: Column) -> Column:
    """Encode ``text`` as a JSON string."""
    return F.to_json(text.cast("variant"))
