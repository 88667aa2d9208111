"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_columns, trip_count
from cabcarbon.functions.clock import pickup_month, pickup_year
from cabcarbon.functions.hashing import trip_fingerprint
from cabcarbon.operators.distribution import PERCENTS
from cabcarbon.operators.geography import filter_known_routes
from cabcarbon.schemas import ROUTE_COLUMNS

# Merge each fleet's sketches by shard first, so that no single task receives every partial sketch.
NUM_SHARDS = 64

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
REGISTER_BITS = 14


def estimate_co2_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = PERCENTS, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate trip CO2 quantiles per fleet and year, to within ``rank_error`` in relative rank."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        "trip_co2_kgs", probabilities, math.ceil(1 / rank_error)
    )
    return (
        trips.groupBy("fleet", pickup_year())
        .agg(trip_count(), estimates.alias("estimates"))
        .selectExpr(
            "fleet",
            "pickup_year",
            "trips",
            *(
                f"estimates[{index}] AS p{percentile}_kg"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_duplicate_rate(raw_trips: DataFrame) -> DataFrame:
    """Estimate each fleet's duplicate rate, with a standard error of about 0.1%.

    Only partial aggregates are shuffled. Duplicates hash to the same shard, so per-shard distinct
    counts are additive and their errors largely cancel out.
    """
    distinct_estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg("fingerprint", REGISTER_BITS)
    )
    return (
        raw_trips.select("fleet", trip_fingerprint().alias("fingerprint"))
        .groupBy("fleet", F.pmod("fingerprint", F.lit(NUM_SHARDS)))
        .agg(F.count("*").alias("row_count"), distinct_estimate.alias("estimate"))
        .groupBy("fleet")
        .agg(*sum_columns("row_count", "estimate"))
        .selectExpr(
            "fleet", "row_count", "least(estimate, row_count) AS distinct_estimate"
        )
        .withColumn("duplicate_share", F.expr("1 - distinct_estimate / row_count"))
    )


def build_monthly_route_sketches(trips: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of routes per fleet and month, unaffected by duplicate trips."""
    sketch = F.hll_sketch_agg(F.xxhash64(*ROUTE_COLUMNS), REGISTER_BITS + 1)
    return (
        filter_known_routes(trips)
        .groupBy(pickup_month(), "fleet")
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct routes by month, year and overall (``all``)."""
    period_labels = F.array(
        F.format_string("%04d-%02d", F.year("month_start"), F.month("month_start")),
        F.format_string("%04d", F.year("month_start")),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period_label", F.explode(period_labels))
        .groupBy("fleet", "period_label")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("route_estimate"))
    )


def estimate_frequent_routes(
    raw_trips: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return all routes with at least ``min_share`` of a fleet's rows, and none below half of that.

    A frequent-items sketch tracking k routes has a count error below 3 / k of the rows. It is sized
    to keep the error within ``min_share / 8``, and routes are filtered at ``0.75 * min_share``.
    """
    max_items_tracked = math.ceil(24 / min_share)
    top_k = math.ceil(2 / min_share)
    top_routes_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        filter_known_routes(raw_trips)
        .select(
            "fleet",
            F.concat_ws(" ", *ROUTE_COLUMNS).alias("route"),
            (F.spark_partition_id() % NUM_SHARDS).alias("shard"),
        )
        .groupBy("fleet", "shard")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(route, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("fleet")
        .agg(*sum_columns("rows"), F.expr(top_routes_sql).alias("routes"))
        .selectExpr("fleet", "rows", "inline(routes) AS (route, row_estimate)")
        .filter(F.col("row_estimate") >= 0.75 * min_share * F.col("rows"))
        .selectExpr(
            "fleet",
            "BIGINT(split_part(route, ' ', 1)) AS pulocationid",
            "BIGINT(split_part(route, ' ', 2)) AS dolocationid",
            "row_estimate",
        )
    )
