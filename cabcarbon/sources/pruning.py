"""Physical layout of the large tables, and filters for partition pruning and data skipping."""

import heapq
from collections.abc import Iterable
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.clock import pickup_month
from cabcarbon.functions.filenames import file_key
from cabcarbon.schemas import DATE, STRING
from cabcarbon.settings import DateRange, Fleet
from cabcarbon.sources.table import LayoutColumn

FILE_KEY = LayoutColumn("file_key", STRING, file_key)
PICKUP_MONTH = LayoutColumn("pickup_month", DATE, pickup_month)

# Deduplication leaves trips hash-partitioned. Partitioning by month would need a second shuffle or
# write one small file per task and month. Sorting avoids both and lets readers skip Parquet pages.
SORTED_BY_MONTH = {"sort_by": (PICKUP_MONTH.name,), "layout_columns": (PICKUP_MONTH,)}

# Bad timestamps can spread pickups over centuries; these limits keep the predicates small.
MAX_LISTED_DAYS = 50_000
MAX_MONTH_RANGES = 32


def fleet_filter(fleets: Iterable[Fleet]) -> Column:
    """Return a partition filter for the given fleets."""
    return F.col("fleet").isin([fleet.name for fleet in fleets])


def source_file_filter(files: DataFrame) -> Column:
    """Return a ``raw_trips`` partition filter for the given source files."""
    keys = files.select(file_key()).collect()
    return F.col(FILE_KEY.name).isin([key for (key,) in keys])


def _month_range_filter(months: Iterable[int]) -> Column:
    """Cover the month starts (epoch days) with a few range predicates, skipping the largest gaps."""
    sorted_months = sorted(set(months))
    gaps = [(start, end) for start, end in pairwise(sorted_months) if end - start > 31]
    largest_gaps = sorted(
        heapq.nlargest(MAX_MONTH_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [sorted_months[0], *chain.from_iterable(largest_gaps), sorted_months[-1]]
    predicates = [
        f"{PICKUP_MONTH.name} BETWEEN date_from_unix_date({first}) AND date_from_unix_date({last})"
        for first, last in batched(bounds, 2)
    ]
    return F.expr(" OR ".join(predicates))


def pickup_day_filter(rows: DataFrame) -> Column:
    """Return a filter that restricts a ``SORTED_BY_MONTH`` table to the pickup days in ``rows``.

    Duplicates share a pickup time, so they cannot fall on any other day. Month range predicates are
    added so that Parquet can skip pages. If there are too many days to list, all rows match.
    """
    day_sql = "unix_date(DATE(pickup_datetime))"
    days_df = rows.select(F.expr(day_sql), F.unix_date(pickup_month())).distinct()
    month_by_day = dict(days_df.take(MAX_LISTED_DAYS + 1))
    if len(month_by_day) > MAX_LISTED_DAYS:
        return F.lit(True)
    null_filter = F.col(PICKUP_MONTH.name).isNull() & F.lit(None in month_by_day)
    month_by_day.pop(None, None)
    if not month_by_day:
        return null_filter
    day_filter = F.expr(f"{day_sql} IN ({', '.join(map(str, month_by_day))})")
    return (null_filter | _month_range_filter(month_by_day.values())) & (
        null_filter | day_filter
    )


def period_filter(period: DateRange) -> Column:
    """Return a filter that restricts a ``SORTED_BY_MONTH`` table to pickups within ``period``."""
    month_filter = F.col(PICKUP_MONTH.name).between(
        period.first.replace(day=1), period.last
    )
    return month_filter & period.contains("pickup_datetime")
