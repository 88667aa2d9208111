"""Find the trips, periods and groups with the highest and lowest CO2 emissions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import total_kg, trip_count
from cabcarbon.functions.labels import format_measure, month_name, weekday_name
from cabcarbon.operators.ranking import get_top_n_per_group
from cabcarbon.schemas import TRIP_TIME_COLUMNS

# Maps each recurring calendar grain to the trip column that holds its bucket.
GRAINS = {
    "hour": "hour_of_day",
    "weekday": "day_of_week",
    "week": "week_of_year",
    "month": "month_of_year",
}
EXTREME_LABELS = ("heaviest", "lightest")

# Compare means at this precision so that floating-point summation order cannot break ties.
TIE_DECIMALS = 9


def avg_by_group(
    trips: DataFrame, key: str, measure: str = "trip_co2_kgs"
) -> DataFrame:
    """Average a measure per fleet and key, ignoring null keys and null measures."""
    return (
        trips.filter(F.col(key).isNotNull())
        .groupBy("fleet", key)
        .agg(F.count(measure).alias("trips"), F.avg(measure).alias("mean_value"))
    )


def find_extreme_keys(
    means: DataFrame, group_keys: Sequence[str], key: str, mean_column: str
) -> DataFrame:
    """Find the keys with the highest and lowest mean per group, breaking ties by smallest key."""
    rounded_mean = F.round(mean_column, TIE_DECIMALS)
    result_fields = [F.col(key).alias("key"), F.col(mean_column).alias("mean")]
    return (
        means.filter(F.col(mean_column).isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.min(F.struct(-rounded_mean, *result_fields)).alias("highest"),
            F.min(F.struct(rounded_mean, *result_fields)).alias("lowest"),
            F.count("*").alias("group_count"),
        )
        .selectExpr(
            *group_keys,
            "highest.key AS highest_key",
            "highest.mean AS highest_mean",
            "lowest.key AS lowest_key",
            "lowest.mean AS lowest_mean",
            "group_count",
        )
    )


def find_group_extremes(
    trips: DataFrame,
    key: str,
    measure: str = "trip_co2_kgs",
    number_format: str = "%.3f",
) -> DataFrame:
    """Find each fleet's keys with the highest and lowest mean, and add a summary message."""
    message = F.format_string(
        f"Mean {measure} is highest for {key} %s, at %s, and lowest for {key} %s, at %s.",
        F.col("highest_key").cast("string"),
        format_measure(F.col("highest_mean"), number_format),
        F.col("lowest_key").cast("string"),
        format_measure(F.col("lowest_mean"), number_format),
    )
    means = avg_by_group(trips, key, measure)
    return find_extreme_keys(means, ["fleet"], key, "mean_value").withColumn(
        "message", message
    )


def build_calendar_profile(
    trips: DataFrame,
    group_keys: Sequence[str] = ("fleet",),
    grains: Sequence[str] = tuple(GRAINS),
) -> DataFrame:
    """Compute the trip count, total CO2 and mean CO2 per grain and bucket in a single pass."""
    return (
        trips.selectExpr(
            *group_keys, "trip_co2_kgs", *(f"{GRAINS[g]} AS {g}" for g in grains)
        )
        .unpivot([*group_keys, "trip_co2_kgs"], list(grains), "grain", "bucket")
        .filter("bucket IS NOT NULL")
        .groupBy(*group_keys, "grain", "bucket")
        .agg(trip_count(), total_kg())
        .withColumn("avg_kg", F.col("total_kg") / F.col("trips"))
    )


def find_calendar_extremes(
    trips: DataFrame,
    group_keys: Sequence[str] = ("fleet",),
    grains: Sequence[str] = tuple(GRAINS),
) -> DataFrame:
    """Find the buckets with the highest and lowest mean CO2 per trip for each grain."""
    profile = build_calendar_profile(trips, group_keys, grains)
    return find_extreme_keys(
        profile, [*group_keys, "grain"], "bucket", "avg_kg"
    ).selectExpr(
        *group_keys,
        "grain",
        "highest_key AS heaviest_bucket",
        "highest_mean AS heaviest_avg_kg",
        "lowest_key AS lightest_bucket",
        "lowest_mean AS lightest_avg_kg",
    )


def bucket_label(bucket_column: str) -> Column:
    """Format a bucket as a weekday name, month name or number, based on the row's ``grain``."""
    grain = F.col("grain")
    bucket = F.col(bucket_column)
    return (
        F.when(grain == "weekday", weekday_name(bucket))
        .when(grain == "month", month_name(bucket))
        .otherwise(bucket.cast("string"))
    )


def get_top_co2_trips(
    trips: DataFrame, n: int = 1, group_keys: Sequence[str] = ("fleet",)
) -> DataFrame:
    """Return the top ``n`` trips by CO2 per group, breaking ties by earliest, then shortest."""
    trip_details = trips.select(
        *group_keys,
        *TRIP_TIME_COLUMNS,
        "trip_distance",
        "trip_co2_kgs",
        "duration_minutes",
    )
    order_by = [
        F.desc("trip_co2_kgs"),
        *TRIP_TIME_COLUMNS,
        "trip_distance",
        "duration_minutes",
    ]
    ranked = get_top_n_per_group(trip_details, group_keys, order_by, n, "trip_rank")
    return ranked.select(
        *group_keys, "trip_rank", *trip_details.columns[len(group_keys) :]
    )


def findings(trips: DataFrame) -> DataFrame:
    """Build nine labelled findings per fleet: its top CO2 trip and both extremes of each grain."""
    formatted_kg = format_measure(F.col("co2_kgs"))
    period_findings = (
        find_calendar_extremes(trips)
        .selectExpr(
            "fleet",
            "grain",
            "stack(2, 'heaviest', heaviest_bucket, heaviest_avg_kg,"
            " 'lightest', lightest_bucket, lightest_avg_kg) AS (extreme, bucket, co2_kgs)",
        )
        .withColumn("bucket_label", bucket_label("bucket"))
        .withColumn("finding", F.concat_ws("_", "extreme", "grain"))
        .withColumn(
            "message",
            F.format_string(
                "The %s %s of the %s fleet is %s, with a mean of %s kg of CO2 per trip.",
                "extreme",
                "grain",
                "fleet",
                "bucket_label",
                formatted_kg,
            ),
        )
    )
    trip_findings = (
        get_top_co2_trips(trips)
        .withColumnRenamed("trip_co2_kgs", "co2_kgs")
        .withColumn("finding", F.lit("largest_trip"))
        .withColumn(
            "message",
            F.format_string(
                "The largest trip of the %s fleet began at %s and gave %s kg of CO2.",
                "fleet",
                F.col("pickup_datetime").cast("string"),
                formatted_kg,
            ),
        )
    )
    return trip_findings.unionByName(period_findings, allowMissingColumns=True).select(
        "fleet",
        "finding",
        "bucket",
        "bucket_label",
        "co2_kgs",
        *TRIP_TIME_COLUMNS,
        "trip_distance",
        "duration_minutes",
        "message",
    )
