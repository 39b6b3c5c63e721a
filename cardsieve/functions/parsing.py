"""Strict string parsing. Spark's casts are more lenient, so each input is validated with a regex first."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType

from cardsieve.functions.numeric import finite_or_null

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = _DATE + r"[ T]\d\d:\d\d:\d\d"
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# Matches 20 or more significant digits, which cannot fit in a bigint.
_TOO_PRECISE = r"[+-]?[0.]*+[1-9](?:\.?\d){18}[0.]*+[1-9]"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def parse_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` (space or `T` separator) as TIMESTAMP_NTZ; return null if invalid."""
    return _null_unless_matches(text, _TIME).try_cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse `yyyy-MM-dd` as a date; return null if invalid."""
    return _null_unless_matches(text, _DATE).try_cast("date")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double; return null if invalid or non-finite."""
    return finite_or_null(_null_unless_matches(text, _DECIMAL).try_cast("double"))


def parse_integer(text: Column, integer_type: DataType) -> Column:
    """Parse digits with an optional sign as `integer_type`; return null if invalid or out of range."""
    return _null_unless_matches(text, _INTEGER).try_cast(integer_type)


def parse_whole_number(text: Column) -> Column:
    """Parse an integer-valued decimal (`12`, `12.0`, `1.2e1`) as an exact bigint; otherwise return null."""
    valid_text = _null_unless_matches(text, f"(?!{_TOO_PRECISE}){_DECIMAL}")
    decimal_value = valid_text.try_cast("decimal(38,19)")
    integer_value = decimal_value.try_cast("bigint")
    underflowed = (integer_value == 0) & (valid_text.try_cast("double") != 0)
    return when(
        (decimal_value == integer_value.cast("decimal(38,19)")) & ~underflowed,
        integer_value,
    )
