"""Handling of monthly files that were republished with corrections.

Reissues are raw trips with an ``issued_at`` timestamp. Rows with the same file and timestamp form
one issue, which is a full snapshot of that file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_columns
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.schemas import RAW_TRIPS_SCHEMA, TRIP_DEDUP_KEY
from cabcarbon.sources.scratch import checkpoint

FILE = ["fleet", "source_file"]
ISSUE_KEY = [*FILE, "issued_at"]


def get_latest_issues(df: DataFrame) -> DataFrame:
    """Return the ``issued_at`` and ``row_count`` of the latest issue of each file."""
    return checkpoint(
        df.groupBy(*ISSUE_KEY)
        .agg(F.count("*").alias("row_count"))
        .groupBy(*FILE)
        .agg(F.max(F.struct("issued_at", "row_count")).alias("latest"))
        .select(*FILE, "latest.*")
    )


def filter_by_issues(reissues: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the reissued rows that belong to the given issues."""
    return reissues.join(broadcast_if_small(issues), ISSUE_KEY, "left_semi")


def filter_by_files(raw_trips: DataFrame, files: DataFrame) -> DataFrame:
    """Return the raw rows from the given source files."""
    return raw_trips.join(broadcast_if_small(files), FILE, "left_semi")


def replace_reissued_rows(
    raw_trips: DataFrame, reissues: DataFrame, issues: DataFrame
) -> DataFrame:
    """Replace the raw rows of each file in ``issues`` with the rows of that issue."""
    unaffected_rows = raw_trips.join(broadcast_if_small(issues), FILE, "left_anti")
    replacements = filter_by_issues(reissues, issues)
    return unaffected_rows.select(*RAW_TRIPS_SCHEMA.names).union(
        replacements.select(*RAW_TRIPS_SCHEMA.names)
    )


def diff_reissues(raw_trips: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count unchanged, removed and added rows for each file's latest issue, duplicates included."""
    latest_issues = get_latest_issues(reissues)
    row_key = [*TRIP_DEDUP_KEY, "source_file"]
    old_rows = filter_by_files(raw_trips, latest_issues).selectExpr(
        *row_key, "1 AS old_rows", "0 AS new_rows"
    )
    new_rows = filter_by_issues(reissues, latest_issues).selectExpr(
        *row_key, "0 AS old_rows", "1 AS new_rows"
    )
    unchanged_count = F.sum(F.least("old_rows", "new_rows")).alias("unchanged_rows")
    return (
        old_rows.union(new_rows)
        .groupBy(*row_key)
        .agg(*sum_columns("old_rows", "new_rows"))
        .groupBy(*FILE)
        .agg(unchanged_count, *sum_columns("old_rows", "new_rows"))
        .join(latest_issues, FILE)
        .selectExpr(
            *ISSUE_KEY,
            "old_rows",
            "new_rows",
            "unchanged_rows",
            "old_rows - unchanged_rows AS removed_rows",
            "new_rows - unchanged_rows AS added_rows",
        )
    )
