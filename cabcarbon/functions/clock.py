"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``unix_timestamp``, ``date_trunc`` and ``timestampdiff`` all use the session time zone and give
wrong results around DST transitions. Subtracting two ``timestamp_ntz`` values does not, so this
module measures time from a fixed epoch, early enough that every offset is positive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"
MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def time_bucket_sql(timestamp_col: str, bucket_seconds: int) -> str:
    """Return the Spark SQL expression for a timestamp's bucket index (see ``slot``)."""
    return f"(({timestamp_col} - {ORIGIN}) DIV INTERVAL '{bucket_seconds}' SECOND)"


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL '{seconds}' SECOND")


def slot(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return F.expr(time_bucket_sql(timestamp_col, bucket_seconds))


def time_bucket_start(bucket_col: str, bucket_seconds: int) -> Column:
    """Return the start timestamp of a time bucket, given its index."""
    return F.expr(ORIGIN) + interval_seconds(bucket_seconds) * F.col(bucket_col)


def to_micros(timestamp_col: str) -> Column:
    """Convert a timestamp to microseconds since ``ORIGIN``."""
    return F.expr(f"({timestamp_col} - {ORIGIN}) DIV {MICROSECOND}")


def from_micros(micros_col: str) -> Column:
    """Convert microseconds since ``ORIGIN`` to a timestamp; the inverse of ``to_micros``."""
    return F.expr(f"{ORIGIN} + {MICROSECOND} * {micros_col}")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    elapsed = F.expr(MICROSECOND) * F.unix_micros(timestamp)
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


def pickup_date() -> Column:
    """Return the pickup date, aliased as ``pickup_date``."""
    return F.col("pickup_datetime").cast("date").alias("pickup_date")


def pickup_month() -> Column:
    """Return the first day of the pickup month, aliased as ``month_start``."""
    return F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("month_start")


def pickup_year() -> Column:
    """Return the calendar year of the pickup, aliased as ``pickup_year``."""
    return F.year("pickup_datetime").cast("long").alias("pickup_year")
