"""Raw data profiling: column statistics, durations, duplicates, delivery lags and coverage gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.clock import pickup_date, pickup_month
from cabcarbon.functions.filenames import file_month
from cabcarbon.functions.formulas import DURATION_HOURS
from cabcarbon.operators.cleaning import (
    broken_rules,
    filter_valid_rows,
    find_duplicate_candidates,
)
from cabcarbon.operators.grids import build_fleet_grid
from cabcarbon.schemas import (
    DOUBLE,
    LONG,
    STRING,
    TRIP_DEDUP_KEY,
    TIMESTAMP_NTZ,
    schema,
)
from cabcarbon.settings import (
    FLEETS,
    LIMITS,
    REPORTING_PERIOD,
    DateRange,
    Fleet,
    Limits,
)
from cabcarbon.sources.literals import create_literal_df

# To preserve its type, each profiled value is stored in the matching field; the others are null.
TYPED_VALUE_SCHEMA = schema(
    whole=LONG, fraction=DOUBLE, moment=TIMESTAMP_NTZ, text=STRING
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null, NaN and exact distinct counts, and its min and max.

    The distinct count, min and max exclude nulls and NaNs. Columns are unpivoted and counted by
    value in a single pass, which distributes high-cardinality columns across all tasks.
    """
    supported_types = [field.dataType for field in TYPED_VALUE_SCHEMA]
    stack_args = []
    for position, column in enumerate(df.schema):
        if column.dataType not in supported_types:
            raise TypeError(f"Cannot profile the column {column.simpleString()}")
        stack_args.append(f"{position}L")
        stack_args += [
            (
                column.name
                if dtype == column.dataType
                else f"CAST(NULL AS {dtype.simpleString()})"
            )
            for dtype in supported_types
        ]
    stacked_cols = ["position", *TYPED_VALUE_SCHEMA.names]
    is_null = F.expr(
        " AND ".join(f"{name} IS NULL" for name in TYPED_VALUE_SCHEMA.names)
    )
    is_nan = F.isnan("fraction")
    numeric_value = F.coalesce(
        F.col("whole").cast("double"), F.when(~is_nan, F.col("fraction"))
    )
    profile = (
        df.selectExpr(
            f"stack({len(df.columns)}, {', '.join(stack_args)}) AS ({', '.join(stacked_cols)})"
        )
        .groupBy(*stacked_cols)
        .agg(F.count("*").alias("rows"))
        .groupBy("position")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_null, F.col("rows"))).alias("null_count"),
            F.sum(F.when(is_nan, F.col("rows"))).alias("nan_count"),
            F.count_if(~is_null & ~is_nan).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.min("moment").alias("min_time"),
            F.max("moment").alias("max_time"),
        )
    )
    column_lookup = create_literal_df(
        df.sparkSession,
        enumerate(df.columns),
        schema(position=LONG, column_name=STRING),
    )
    count_cols = [name for name in profile.columns if name.endswith("_count")]
    return (
        column_lookup.join(profile, "position", "left")
        .fillna(0, count_cols)
        .drop("position")
    )


def profile_duration_hours(raw_trips: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Count total, overlong and reversed rows by fleet and hour boundaries crossed (signed)."""
    return raw_trips.groupBy(
        "fleet", F.expr(DURATION_HOURS).alias("duration_hours")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(broken_rules(limits)["long_duration"]).alias("over_one_day"),
        F.count_if(F.expr("dropoff_datetime < pickup_datetime")).alias("reversed_rows"),
    )


def count_duplicates_by_source(raw_trips: DataFrame) -> DataFrame:
    """Count duplicate rows by the trip's first source file and the file containing the duplicate.

    Only duplicate candidates are shuffled as full rows. They are pre-aggregated by file, so each
    window partition has at most one row per file.
    """
    first_file = F.min("source_file").over(Window.partitionBy(*TRIP_DEDUP_KEY))
    return (
        find_duplicate_candidates(filter_valid_rows(raw_trips, rules=["blank"]))
        .groupBy(*TRIP_DEDUP_KEY, "source_file")
        .agg(F.count("*").alias("copies"))
        .withColumn("first_file", first_file)
        .withColumn(
            "surplus", F.expr("IF(source_file = first_file, copies - 1, copies)")
        )
        .filter("surplus > 0")
        .groupBy("fleet", "first_file", F.col("source_file").alias("repeat_file"))
        .agg(
            F.sum("surplus").alias("surplus_rows"), F.count("*").alias("repeated_trips")
        )
    )


def profile_delivery_lags(raw_trips: DataFrame) -> DataFrame:
    """Count rows by fleet and lag in calendar months from pickup to the source file's month."""
    lag_sql = "12L * (year(file_month) - year(month_start)) + month(file_month) - month(month_start)"
    fleet_window = Window.partitionBy("fleet")
    known_lag_count = F.sum(F.when(F.col("lag_months").isNotNull(), F.col("row_count")))
    cumulative_share = known_lag_count.over(
        fleet_window.orderBy("lag_months")
    ) / known_lag_count.over(fleet_window)
    return (
        raw_trips.groupBy("fleet", "source_file", pickup_month())
        .agg(F.count("*").alias("rows"))
        .withColumn("file_month", file_month("source_file"))
        .groupBy("fleet", F.expr(lag_sql).alias("lag_months"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("source_file").alias("files"),
        )
        .withColumn("cumulative_share", cumulative_share)
    )


def find_coverage_gaps(
    raw_trips: DataFrame,
    period: DateRange = REPORTING_PERIOD,
    fleets: Sequence[Fleet] = FLEETS,
) -> DataFrame:
    """Return each maximal range of consecutive days in the period where a fleet has no pickups."""
    pickup_dates = raw_trips.filter(period.contains("pickup_datetime")).select(
        "fleet", pickup_date()
    )
    day_after_period = build_fleet_grid(raw_trips.sparkSession, fleets).select(
        "fleet", F.date_add(F.lit(period.last), 1)
    )
    previous_date = F.lag("pickup_date").over(
        Window.partitionBy("fleet").orderBy("pickup_date")
    )
    return (
        pickup_dates.distinct()
        .union(day_after_period)
        .select(
            "fleet",
            F.coalesce(F.date_add(previous_date, 1), F.lit(period.first)).alias(
                "gap_start"
            ),
            F.date_sub("pickup_date", 1).alias("gap_end"),
        )
        .withColumn("gap_days", F.expr("datediff(gap_end, gap_start) + 1L"))
        .filter("gap_days > 0")
    )
