"""English date labels and number formatting for reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered to match day_of_week (0-based) and month_of_year (1-based).
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def _label_or_number(number: Column, labels: Sequence[str], start: int) -> Column:
    label = F.get(F.lit(list(labels)), (number - start).cast("int"))
    has_label = number.between(start, start + len(labels) - 1)
    return F.when(has_label, label).otherwise(number.cast("string"))


def weekday_name(day: Column) -> Column:
    """Map 0-6 to ``Sunday`` through ``Saturday``; other values are cast to string."""
    return _label_or_number(day, WEEKDAYS, 0)


def month_name(month: Column) -> Column:
    """Map 1-12 to ``January`` through ``December``; other values are cast to string."""
    return _label_or_number(month, MONTHS, 1)


def month_abbreviation(month: Column) -> Column:
    """Map 1-12 to ``Jan`` through ``Dec``; other values are cast to string."""
    return _label_or_number(month, [name[:3] for name in MONTHS], 1)


def format_measure(value: Column, number_format: str = "%.6f") -> Column:
    """Format a number printf-style, without the thousands separators ``format_number`` adds."""
    return F.format_string(number_format, value)
