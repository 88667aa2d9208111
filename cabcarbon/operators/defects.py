"""Data quality metrics for the defects that cleaning detects and removes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.formulas import HAS_DISTANCE, HAS_DURATION
from cabcarbon.functions.hashing import trip_fingerprint
from cabcarbon.operators.cleaning import (
    MAY_REPEAT,
    any_of,
    broken_rules,
    flag_duplicate_candidates,
    split_duplicate_candidates,
)
from cabcarbon.operators.grids import fill_grid, build_fleet_grid
from cabcarbon.schemas import TRIP_COLUMNS, TRIP_DEDUP_KEY
from cabcarbon.settings import FLEETS, LIMITS, Fleet, Limits


def row_counts(
    raw: DataFrame, cleaned: DataFrame, fleets: Sequence[Fleet] = FLEETS
) -> DataFrame:
    """Return ``raw_rows``, ``cleaned_rows`` and ``removed_rows`` for each fleet."""
    raw_counts = raw.groupBy("fleet").agg(F.count("*").alias("raw_rows"))
    cleaned_counts = cleaned.groupBy("fleet").agg(F.count("*").alias("cleaned_rows"))
    counts = fill_grid(
        build_fleet_grid(raw.sparkSession, fleets),
        raw_counts.join(cleaned_counts, "fleet", "left"),
    )
    return counts.withColumn("removed_rows", F.col("raw_rows") - F.col("cleaned_rows"))


def build_row_checks(limits: Limits = LIMITS) -> dict[str, Column]:
    """Return the cleaning rules plus two informational checks that do not reject rows."""
    return {
        **broken_rules(limits),
        "hundred_passengers": F.col("passenger_count").eqNullSafe(100),
        "null_passengers": F.col("passenger_count").isNull(),
    }


def count_trips(rows: DataFrame, **dimensions: Column) -> DataFrame:
    """Count total rows (``copies``) and distinct ``trips`` by fleet and the given dimensions.

    Only duplicate candidates are grouped by their trip columns. All other rows with the same fleet
    and dimensions share one group, so tasks count them without holding them in memory.
    """
    masked_columns = {
        name: F.expr(f"IF({MAY_REPEAT}, {name}, NULL)") for name in TRIP_COLUMNS
    }
    distinct_count = F.expr(f"IF({MAY_REPEAT}, 1, copies)")
    return (
        flag_duplicate_candidates(rows)
        .withColumns(dimensions | masked_columns)
        .groupBy(*TRIP_DEDUP_KEY, MAY_REPEAT, *dimensions)
        .agg(F.count("*").alias("copies"))
        .groupBy("fleet", *dimensions)
        .agg(F.sum("copies").alias("copies"), F.sum(distinct_count).alias("trips"))
    )


def checked_trips(rows: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Return each distinct trip with its row count (``copies``) and a flag for each row check."""
    unique_rows, candidates = split_duplicate_candidates(rows.select(*TRIP_DEDUP_KEY))
    candidate_counts = candidates.groupBy(*TRIP_DEDUP_KEY).agg(
        F.count("*").alias("copies")
    )
    counts = unique_rows.selectExpr("*", "1L AS copies").union(candidate_counts)
    return counts.withColumns(build_row_checks(limits) | {"trips": F.lit(1)})


def checked_fingerprints(rows: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Approximate ``checked_trips`` by shuffling a hash of each trip instead of its columns.

    Hash collisions can cause false positives but never false negatives, so finding no duplicates
    here proves that there are none. The check flags are packed into a bitmask for the shuffle.
    """
    checks = build_row_checks(limits)
    bitmask = sum(
        check.cast("int") * (1 << bit) for bit, check in enumerate(checks.values())
    )
    flags = {
        name: F.bit_get("bits", F.lit(bit)) == 1 for bit, name in enumerate(checks)
    }
    grouped = rows.groupBy(
        trip_fingerprint().alias("fingerprint"), "fleet", bitmask.alias("bits")
    )
    counts = grouped.agg(F.count("*").alias("copies"))
    return counts.withColumns(flags | {"trips": F.lit(1)}).drop("bits")


def build_affected_row_exprs(limits: Limits = LIMITS) -> dict[str, Column]:
    """Build each audit check's affected row count expression from ``copies`` and ``trips``."""
    check_counts = {
        name: F.expr(f"IF({name}, copies, 0)") for name in build_row_checks(limits)
    }
    return {
        "rows": F.col("copies"),
        "duplicates": F.expr("copies - trips"),
        **check_counts,
    }


def count_defects(
    checked: DataFrame, limits: Limits = LIMITS, keys: Sequence[str] = ("fleet",)
) -> DataFrame:
    """Aggregate checked trips into a ``row_count`` per group and ``check_name``."""
    count_exprs = build_affected_row_exprs(limits)
    totals = checked.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items())
    )
    return totals.unpivot(list(keys), list(count_exprs), "check_name", "row_count")


def _build_audit_report(counts: DataFrame, fleets: Sequence[Fleet]) -> DataFrame:
    check_names = F.explode(F.lit(list(build_affected_row_exprs())))
    grid = build_fleet_grid(counts.sparkSession, fleets).withColumn(
        "check_name", check_names
    )
    removed_count = F.col("raw_count") - F.col("cleaned_count")
    return (
        grid.join(counts, grid.columns, "left")
        .fillna(0)
        .withColumn("removed_count", removed_count)
    )


def compare_defects(
    raw_counts: DataFrame, cleaned_counts: DataFrame, fleets: Sequence[Fleet] = FLEETS
) -> DataFrame:
    """Compare the raw and cleaned ``count_defects`` results for every fleet and check."""
    raw_counts = raw_counts.withColumnRenamed("row_count", "raw_count")
    cleaned_counts = cleaned_counts.withColumnRenamed("row_count", "cleaned_count")
    return _build_audit_report(
        raw_counts.join(cleaned_counts, ["fleet", "check_name"], "full"), fleets
    )


def cleaning_audit(
    raw: DataFrame,
    cleaned: DataFrame | None = None,
    limits: Limits = LIMITS,
    fleets: Sequence[Fleet] = FLEETS,
) -> DataFrame:
    """Count the rows affected by each defect independently, before and after cleaning.

    If ``cleaned`` is omitted, its counts are derived from the same aggregation as the raw counts.
    """
    if cleaned is not None:
        counts = (
            count_defects(checked_trips(rows, limits), limits)
            for rows in (raw, cleaned)
        )
        return compare_defects(*counts, fleets)
    is_rejected = any_of(map(F.col, broken_rules(limits)))
    stage_names = ["raw_count", "cleaned_count"]
    stages = F.when(is_rejected, F.lit(stage_names[:1])).otherwise(F.lit(stage_names))
    stage_counts = (
        count_trips(raw, **build_row_checks(limits))
        .withColumn("stage", F.explode(stages))
        .withColumn("copies", F.expr("IF(stage = 'raw_count', copies, trips)"))
    )
    counts = count_defects(stage_counts, limits, ["fleet", "stage"]).groupBy(
        "fleet", "check_name"
    )
    pivoted = counts.pivot("stage", stage_names).sum("row_count")
    return _build_audit_report(pivoted, fleets)


def count_row_outcomes(
    raw: DataFrame, limits: Limits = LIMITS, fleets: Sequence[Fleet] = FLEETS
) -> DataFrame:
    """Count each raw row once, under the first step that removes it or as ``kept``."""
    drop_rules = {
        **broken_rules(limits),
        "not_positive": F.expr(f"({HAS_DISTANCE} AND {HAS_DURATION}) IS NOT TRUE"),
    }
    drop_reasons = [F.when(condition, name) for name, condition in drop_rules.items()]
    counts = count_trips(raw, fate=F.coalesce(*drop_reasons, F.lit("kept"))).selectExpr(
        "fleet", "stack(2, fate, trips, 'duplicate', copies - trips) AS (outcome, part)"
    )
    outcomes = F.posexplode(F.lit(["duplicate", *drop_rules, "kept"])).alias(
        "position", "outcome"
    )
    fleet_total = F.sum("row_count").over(Window.partitionBy("fleet"))
    return (
        build_fleet_grid(raw.sparkSession, fleets)
        .select("fleet", outcomes)
        .join(counts, ["fleet", "outcome"], "left")
        .groupBy(
            "fleet", "outcome", (F.col("position") + 1).cast("long").alias("rule_order")
        )
        .agg(F.coalesce(F.sum("part"), F.lit(0)).alias("row_count"))
        .withColumn("share", F.try_divide("row_count", fleet_total))
    )


def compute_file_quality(raw: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Count violations per rule and total rejected rows for each file. Supports streaming input."""
    violations = broken_rules(limits)
    return (
        raw.withColumns(violations)
        .groupBy("fleet", "source_file")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(name).alias(name) for name in violations),
            F.count_if(any_of(map(F.col, violations))).alias("rejected_rows"),
        )
        .withColumn("rejected_share", F.col("rejected_rows") / F.col("row_count"))
    )
