"""Column expressions for building and parsing monthly trip file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Takes fleet, year and month. Works with both Python's % operator and Spark's format_string.
MONTHLY_FILE_FORMAT = "%s_tripdata_%04d-%02d.parquet"
FILE_MONTH_PATTERN = r"\A\d{4}-(0[1-9]|1[0-2])\.parquet\z"
FILE_MONTH_LENGTH = len("yyyy-mm.parquet")


def monthly_file_name(fleet_col: str, year_col: str, month_col: str) -> Column:
    """Build the monthly trip file name from the fleet, year and month columns."""
    return F.format_string(MONTHLY_FILE_FORMAT, fleet_col, year_col, month_col)


def file_month(file_name_col: str) -> Column:
    """Parse the month start date from a ``yyyy-mm.parquet`` suffix; null if there is no match."""
    suffix = F.right(file_name_col, F.lit(FILE_MONTH_LENGTH))
    return F.when(
        suffix.rlike(FILE_MONTH_PATTERN), F.substring_index(suffix, ".", 1).cast("date")
    )


def decode_uri(uri: Column) -> Column:
    """Percent-decode a file URI, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def path_segment(uri: Column, from_end: int = 1) -> Column:
    """Extract a URI path segment, counting from the end: 1 is the file name, 2 its folder."""
    segment = F.substring_index(F.substring_index(uri, "/", -from_end), "/", 1)
    return F.when(uri.contains("%"), decode_uri(segment)).otherwise(segment)


def file_key() -> Column:
    """Return ``source_file`` if it is a safe folder name, otherwise its SHA-256 digest."""
    is_path_safe = F.col("source_file").rlike(r"\A[a-z][a-z0-9_.-]{0,62}\z")
    return F.when(is_path_safe, F.col("source_file")).otherwise(
        F.sha2("source_file", 256)
    )
