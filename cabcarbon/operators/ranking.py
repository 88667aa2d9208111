"""Ranks, percentiles and top-N selection for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task shuffles only its
    local top rows, so large groups are not a bottleneck.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("long"))


def _value_bucket(value: Column) -> Column:
    """Return a monotonically non-decreasing log-scale bucket index. Buckets are about 3% wide."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value) * 100) * 32)


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute cumulative counts per group and distinct value. Values must be finite.

    ``ties`` counts rows equal to the value and ``at_most`` counts rows less than or equal to it;
    ``group_size`` and ``group_mean`` describe the group. Rows are pre-aggregated by value. The
    running count is then computed within narrow value buckets and offset by the counts of lower
    buckets, which avoids sorting a whole group in one task.
    """
    bucket_cols = [*group_cols, "value_range"]
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("ties"))
        .withColumn("value_range", _value_bucket(F.col(value_col)))
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_stats = (
        value_counts.groupBy(*bucket_cols)
        .agg(
            F.sum("ties").alias("size"),
            F.sum(F.col("ties") * F.col(value_col)).alias("total"),
        )
        .select(
            F.struct(*bucket_cols).alias("range"),
            (
                F.sum("size").over(group_window.orderBy("value_range")) - F.col("size")
            ).alias("below"),
            F.sum("size").over(group_window).alias("group_size"),
            (
                F.sum("total").over(group_window) / F.sum("size").over(group_window)
            ).alias("group_mean"),
        )
    )
    cumulative_count = F.col("below") + F.sum("ties").over(
        Window.partitionBy("range").orderBy(value_col)
    )
    # A struct join key is null-safe and adds no inferred filter, so both sides reuse one aggregate.
    return (
        value_counts.withColumn("range", F.struct(*bucket_cols))
        .join(bucket_stats, "range")
        .select(
            *group_cols,
            value_col,
            "ties",
            cumulative_count.alias("at_most"),
            "group_size",
            "group_mean"
        )
    )


def contains_rank(rank: Column) -> Column:
    """Return whether a ``compute_value_ranks`` row covers the given 1-based ascending rank."""
    return (F.col("at_most") - F.col("ties") < rank) & (rank <= F.col("at_most"))


def interpolated_percentile(value_col: str, probability: float) -> Column:
    """Aggregate ``compute_value_ranks`` output into an exact, linearly interpolated percentile."""
    rank = 1 + probability * (F.col("group_size") - 1)
    lower = F.max(F.when(contains_rank(F.floor(rank)), F.col(value_col)))
    upper = F.max(F.when(contains_rank(F.ceil(rank)), F.col(value_col)))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def compute_binned_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    resolution: float,
    probability: float = 0.5,
) -> DataFrame:
    """Compute each group's non-null count (``rows``) and ``quantile`` to within ``resolution``.

    Unlike ``percentile_approx``, the result is independent of partitioning. The window processes
    one row per bin, so this suits values with a bounded range, such as logarithms.
    """
    group_window = Window.partitionBy(*group_cols)
    return (
        df.select(*group_cols, value.alias("value"))
        .filter("value IS NOT NULL")
        .groupBy(*group_cols, F.floor(F.col("value") / resolution).alias("bin"))
        .agg(F.count("*").alias("ties"), F.min("value").alias("quantile"))
        .select(
            "*",
            F.sum("ties").over(group_window.orderBy("bin")).alias("at_most"),
            F.sum("ties").over(group_window).alias("rows"),
        )
        .filter(contains_rank(F.ceil(F.col("rows") * probability)))
        .select(*group_cols, "rows", "quantile")
    )
