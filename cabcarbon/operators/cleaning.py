"""The cleaning rules and duplicate removal."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.clock import interval_seconds
from cabcarbon.functions.hashing import trip_fingerprint
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.operators.membership import flag_possible_matches
from cabcarbon.schemas import (
    CLEANED_TRIPS_SCHEMA,
    DOUBLE,
    TRIP_SCHEMA,
    TRIP_COLUMNS,
    TRIP_DEDUP_KEY,
)
from cabcarbon.settings import LIMITS, Limits
from cabcarbon.sources.scratch import checkpoint

MAY_REPEAT = "may_repeat"


def broken_rules(limits: Limits = LIMITS) -> dict[str, Column]:
    """Each rule, in order, with the condition under which a row breaks it.

    No condition is ever null, so an unknown value breaks no rule. Spelling out ``isNotNull``
    instead of using ``coalesce`` lets the negated conditions reach the Parquet scan.
    """
    passengers = F.col("passenger_count")
    miles = F.col("trip_distance")
    elapsed = F.col("dropoff_datetime") - F.col("pickup_datetime")
    has_times = F.expr("pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL")
    return {
        "blank": F.expr(" AND ".join(f"{name} IS NULL" for name in TRIP_COLUMNS)),
        "zero_passengers": passengers.isNotNull() & (passengers == 0),
        "zero_distance": miles.isNotNull() & (miles == 0),
        "long_distance": F.isnan(miles)
        | (miles.isNotNull() & (miles > limits.max_miles)),
        "long_duration": has_times & (elapsed > interval_seconds(limits.max_seconds)),
    }


def any_of(conditions: Iterable[Column]) -> Column:
    """Whether at least one of the conditions holds."""
    return reduce(or_, conditions)


def filter_valid_rows(
    rows: DataFrame, limits: Limits = LIMITS, rules: Iterable[str] | None = None
) -> DataFrame:
    """The rows, repeats included, that break no rule, or none of the named ``rules``."""
    broken = broken_rules(limits)
    return rows.filter(~any_of(broken[name] for name in rules or broken))


def rejected_rows(rows: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """The rows that break a rule, with the names of all rules they break in ``reasons``."""
    broken = broken_rules(limits)
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in broken.items())
    )
    return rows.filter(any_of(broken.values())).withColumn("reasons", reasons)


def deduplicate_trips(rows: DataFrame) -> DataFrame:
    """One row per trip, whichever files it came in. Nulls equal nulls and NaN equals NaN.

    Each task drops its own repeats before the shuffle, so a much-copied row overloads none.
    """
    # Unlike distinct(), groupBy() keeps the order of the keys.
    return rows.groupBy(*TRIP_DEDUP_KEY).count().selectExpr(*CLEANED_TRIPS_SCHEMA.names)


def clean(rows: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """The distinct trips that break no rule."""
    return deduplicate_trips(filter_valid_rows(rows, limits))


def flag_duplicate_candidates(rows: DataFrame) -> DataFrame:
    """Add ``may_repeat``, which is true for all copies of a repeated trip and for few other rows.

    Only fingerprints are shuffled, at once, and the repeated ones go back to the rows as a Bloom
    filter. Rows that already have the flag keep it, so several operators can share that work.
    """
    if MAY_REPEAT in rows.columns:
        return rows
    keyed = rows.withColumn("repeat_key", trip_fingerprint())
    repeated = checkpoint(
        keyed.groupBy("repeat_key").count().filter("count > 1").drop("count")
    )
    flagged = flag_possible_matches(keyed, repeated, F.col("repeat_key"), MAY_REPEAT)
    return flagged.drop("repeat_key")


def split_duplicate_candidates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that are sure to occur once, and the few that must be compared whole.

    Grouping turns -0.0 into 0.0. The former rows need no grouping, so they get that here.
    """
    flagged = flag_duplicate_candidates(rows)
    unsigned = {
        field.name: F.col(field.name) + 0.0
        for field in TRIP_SCHEMA
        if field.dataType == DOUBLE
    }
    single = flagged.filter(~F.col(MAY_REPEAT)).withColumns(unsigned)
    return single.drop(MAY_REPEAT), find_duplicate_candidates(flagged)


def keep_first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per trip: the copy whose ``source_file`` sorts first.

    Trips that occur once stay in their tasks, and the others are gathered by file.

    The few files are numbered first. The least number is found in a hash table, whereas the least
    name would need all rows sorted.
    """
    single, repeats = split_duplicate_candidates(rows)
    others = [
        name for name in repeats.columns if name not in (*TRIP_DEDUP_KEY, "source_file")
    ]
    delivery = F.struct("source_file", *others).alias("delivery")
    rank = F.row_number().over(Window.partitionBy("fleet").orderBy("delivery"))
    files = rows.select("fleet", delivery).distinct()
    ranks = broadcast_if_small(checkpoint(files.withColumn("rank", rank)))
    return single.union(
        repeats.select(*TRIP_DEDUP_KEY, delivery)
        .join(ranks, ["fleet", "delivery"])
        .groupBy(*TRIP_DEDUP_KEY)
        .agg(F.min("rank").alias("rank"))
        .join(ranks, ["fleet", "rank"])
        .select(*TRIP_DEDUP_KEY, "delivery.*")
        .selectExpr(*single.columns)
        .hint("rebalance", "fleet", "source_file")
    )


def find_duplicate_candidates(rows: DataFrame) -> DataFrame:
    """All copies of the trips that occur more than once, among few other rows."""
    return flag_duplicate_candidates(rows).filter(MAY_REPEAT).drop(MAY_REPEAT)


def find_duplicate_deliveries(rows: DataFrame) -> DataFrame:
    """One row for each trip and each file that holds it, except the file that sorts first."""
    first_file = F.min("source_file").over(Window.partitionBy(*TRIP_DEDUP_KEY))
    per_file = (
        find_duplicate_candidates(rows).distinct().withColumn("first_file", first_file)
    )
    return per_file.filter("source_file > first_file").drop("first_file")


def find_new_trips(arrivals: DataFrame, seen: DataFrame) -> DataFrame:
    """The distinct trips among ``arrivals`` that are not in ``seen``.

    One aggregation over both sides removes repeats and known trips together. An anti-join would
    need a shuffle more, and would send all copies of a trip to one task.
    """
    return (
        arrivals.selectExpr(*TRIP_DEDUP_KEY, "false AS is_seen")
        .union(seen.selectExpr(*TRIP_DEDUP_KEY, "true AS is_seen"))
        .groupBy(*TRIP_DEDUP_KEY)
        .agg(F.bool_or("is_seen").alias("is_seen"))
        .filter("NOT is_seen")
        .selectExpr(*CLEANED_TRIPS_SCHEMA.names)
    )
