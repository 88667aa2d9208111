"""Strict type conversions that return null for invalid values instead of raising or coercing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate with regexes because Spark's casts also accept strings like "NaN", "1d" or a bare date.
DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)


def is_finite(number: Column) -> Column:
    """Check that a double is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(number) < float("inf")


def whole_number(number: Column) -> Column:
    """Cast a number to bigint, returning null if it is fractional or out of range."""
    return F.when((number % 1 == 0) & (number < 2.0**63), number.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse a decimal string with an optional sign and exponent as a finite double."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def parse_integer(text: Column) -> Column:
    """Parse an integer-valued string such as ``3``, ``03``, ``3.0`` or ``0.3e1`` as a bigint.

    A double would lose precision on large values, so the string is rounded as a decimal instead.
    It is accepted as an integer if rounding leaves its significant digits unchanged.
    """
    digits = F.trim(F.regexp_replace(text, "[eE].*|[-+.]", ""), F.lit("0"))
    is_safe_magnitude = F.abs(text.try_cast("double")).between(0.5, 2.0**64)
    rounded = F.when(is_safe_magnitude, text.try_cast("decimal(20)"))
    return (
        F.when(text.rlike(r"\A\d++\z"), text.try_cast("long"))
        .when(~text.rlike(DECIMAL_PATTERN), None)
        .when(digits == "", 0)
        .when(
            digits == F.trim(rounded.cast("string"), F.lit("-0")),
            rounded.try_cast("long"),
        )
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with up to six fractional digits."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
