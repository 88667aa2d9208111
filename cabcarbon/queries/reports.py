"""Reports on the trips, hours, weekdays, weeks and months with the highest and lowest CO2."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.functions.clock import pickup_year
from cabcarbon.operators import extremes, series
from cabcarbon.queries.shared_sql import (
    BUCKETED_CTE,
    FINDINGS_CTE,
    WITH_CO2,
    WITH_TRIPS,
)
from cabcarbon.settings import DEFAULT_SCOPE, Scope
from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.warehouse import Warehouse


def trip_findings(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each fleet's top CO2 trip and its highest and lowest CO2 periods from raw rows."""
    return extremes.findings(Dataset.within(spark, folder, scope).co2_trips()).drop(
        "message"
    )


TRIP_FINDINGS_SQL = f"{WITH_CO2}, {FINDINGS_CTE} SELECT * FROM findings"


def largest_trip(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the trip with the highest CO2 for each fleet."""
    trips = Dataset.within(spark, folder, scope).co2_trips()
    return extremes.get_top_co2_trips(trips).drop("trip_rank")


LARGEST_TRIP_SQL = f"""{WITH_CO2}, {FINDINGS_CTE}
SELECT fleet, pickup_datetime, dropoff_datetime, trip_distance, co2_kgs AS trip_co2_kgs,
    duration_minutes
FROM findings WHERE finding = 'largest_trip'
"""


def _find_extremes_by_grain(data: Dataset, grain: str) -> DataFrame:
    labels = {
        f"{extreme}_label": extremes.bucket_label(f"{extreme}_bucket")
        for extreme in extremes.EXTREME_LABELS
    }
    return extremes.find_calendar_extremes(
        data.co2_trips(), grains=[grain]
    ).withColumns(labels)


EXTREME_PERIODS = f"""{WITH_CO2}, {FINDINGS_CTE}
SELECT heavy.fleet, heavy.finding[10:] AS grain,
    heavy.bucket AS heaviest_bucket, heavy.co2_kgs AS heaviest_avg_kg,
    light.bucket AS lightest_bucket, light.co2_kgs AS lightest_avg_kg,
    heavy.bucket_label AS heaviest_label, light.bucket_label AS lightest_label
FROM findings AS heavy JOIN findings AS light ON heavy.fleet = light.fleet
    AND heavy.finding LIKE 'heaviest%' AND light.finding = 'lightest_' || heavy.finding[10:]
"""


def extreme_hours(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the pickup hours with the highest and lowest mean CO2 per trip."""
    return _find_extremes_by_grain(Dataset.within(spark, folder, scope), "hour")


EXTREME_HOURS_SQL = f"{EXTREME_PERIODS} WHERE grain = 'hour'"


def extreme_weekdays(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the weekdays with the highest and lowest mean CO2 per trip."""
    return _find_extremes_by_grain(Dataset.within(spark, folder, scope), "weekday")


EXTREME_WEEKDAYS_SQL = f"{EXTREME_PERIODS} WHERE grain = 'weekday'"


def extreme_weeks(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the ISO weeks with the highest and lowest mean CO2 per trip."""
    return _find_extremes_by_grain(Dataset.within(spark, folder, scope), "week")


EXTREME_WEEKS_SQL = f"{EXTREME_PERIODS} WHERE grain = 'week'"


def extreme_months(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the months with the highest and lowest mean CO2 per trip."""
    return _find_extremes_by_grain(Dataset.within(spark, folder, scope), "month")


EXTREME_MONTHS_SQL = f"{EXTREME_PERIODS} WHERE grain = 'month'"


def monthly_chart_series(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Save and return chart data for total CO2 by month of year, with one series per fleet."""
    trips = Dataset.within(spark, folder, scope).co2_trips()
    comparison = series.monthly_comparison(trips, scope.fleets)
    return (
        Warehouse.at(spark, output)
        .save("monthly_comparison", comparison)
        .orderBy("month")
    )


MONTHLY_CHART_SERIES_SQL = f"""{WITH_CO2}
SELECT month, strftime(make_date(2023, month, 1), '%b') AS month_label,
    coalesce(sum(kg) FILTER (fleet = 'yellow'), 0) AS yellow_total_kg,
    coalesce(sum(kg) FILTER (fleet = 'green'), 0) AS green_total_kg
FROM range(1, 13) AS months(month) LEFT JOIN co2 ON month_of_year = month
GROUP BY month ORDER BY month
"""


def co2_calendar_profile(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return trip count, total CO2 and mean CO2 per hour, weekday, week and month, sorted."""
    profile = extremes.build_calendar_profile(
        Dataset.within(spark, folder, scope).co2_trips()
    )
    return profile.orderBy("fleet", "grain", "bucket")


CO2_CALENDAR_PROFILE_SQL = f"""{WITH_CO2}, {BUCKETED_CTE}
SELECT fleet, grain, bucket, count(*) AS trips, sum(kg) AS total_kg, avg(kg) AS avg_kg
FROM bucketed GROUP BY ALL ORDER BY fleet, grain, bucket
"""


def avg_by_group(
    spark: SparkSession,
    folder: str,
    key: str = "pulocationid",
    measure: str = "avg_mph",
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Average ``measure``, grouped and sorted by fleet and ``key`` (default: speed by pickup zone)."""
    data = Dataset.within(spark, folder, scope)
    trips = data.trips()
    if not {key, measure} <= set(trips.columns):
        trips = data.co2_trips()
    return extremes.avg_by_group(trips, key, measure).orderBy("fleet", key)


AVG_BY_GROUP_SQL = f"""{WITH_TRIPS}
SELECT fleet, pulocationid, count(avg_mph) AS trips, avg(avg_mph) AS mean_value
FROM trips WHERE pulocationid IS NOT NULL GROUP BY ALL ORDER BY fleet, pulocationid
"""


def group_extremes(
    spark: SparkSession,
    folder: str,
    key: str = "dolocationid",
    measure: str = "trip_co2_kgs",
    number_format: str = "%.3f",
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the keys with the highest and lowest mean ``measure`` (default: CO2 by dropoff zone)."""
    trips = Dataset.within(spark, folder, scope).co2_trips()
    return extremes.find_group_extremes(trips, key, measure, number_format)


GROUP_EXTREMES_SQL = f"""{WITH_CO2},
means AS (
    SELECT fleet, dolocationid AS key, avg(kg) AS mean FROM co2 WHERE key IS NOT NULL GROUP BY ALL
)
SELECT fleet,
    first(key ORDER BY round(mean, 9) DESC, key) AS highest_key,
    first(mean ORDER BY round(mean, 9) DESC, key) AS highest_mean,
    first(key ORDER BY round(mean, 9), key) AS lowest_key,
    first(mean ORDER BY round(mean, 9), key) AS lowest_mean,
    count(*) AS group_count,
    printf(
        'Mean trip_co2_kgs is highest for dolocationid %d, at %.3f,'
            || ' and lowest for dolocationid %d, at %.3f.',
        highest_key, round(highest_mean::VARCHAR::DECIMAL(38, 20), 3),
        lowest_key, round(lowest_mean::VARCHAR::DECIMAL(38, 20), 3)
    ) AS message
FROM means GROUP BY fleet
"""


def yearly_extremes(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each year's hours, weekdays, weeks and months with the highest and lowest mean CO2."""
    trips = Dataset.within(spark, folder, scope).co2_trips().select("*", pickup_year())
    return extremes.find_calendar_extremes(trips, ["fleet", "pickup_year"])


YEARLY_EXTREMES_SQL = f"""{WITH_CO2}, {BUCKETED_CTE},
means AS (SELECT fleet, pickup_year, grain, bucket, avg(kg) AS mean FROM bucketed GROUP BY ALL)
SELECT fleet, pickup_year, grain,
    first(bucket ORDER BY round(mean, 9) DESC, bucket) AS heaviest_bucket,
    first(mean ORDER BY round(mean, 9) DESC, bucket) AS heaviest_avg_kg,
    first(bucket ORDER BY round(mean, 9), bucket) AS lightest_bucket,
    first(mean ORDER BY round(mean, 9), bucket) AS lightest_avg_kg
FROM means GROUP BY ALL
"""


def largest_trips_by_year(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the top 10 trips by CO2 for each fleet and year."""
    trips = Dataset.within(spark, folder, scope).co2_trips().select("*", pickup_year())
    return extremes.get_top_co2_trips(trips, 10, ["fleet", "pickup_year"])


LARGEST_TRIPS_BY_YEAR_SQL = f"""{WITH_CO2}
SELECT fleet, pickup_year,
    row_number() OVER (
        PARTITION BY fleet, pickup_year
        ORDER BY kg DESC, pickup_datetime, dropoff_datetime, trip_distance
    ) AS trip_rank,
    pickup_datetime, dropoff_datetime, trip_distance, kg AS trip_co2_kgs, duration_minutes
FROM co2 QUALIFY trip_rank <= 10
"""


def hour_weekday_grid(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return trip counts and CO2 for all 168 hours of the week, pivoted by fleet."""
    return series.build_hour_weekday_grid(
        Dataset.within(spark, folder, scope).co2_trips(), scope.fleets
    )


HOUR_WEEKDAY_GRID_SQL = f"""{WITH_CO2},
week AS (SELECT hour // 24 AS day_of_week, hour % 24 AS hour_of_day FROM range(168) AS hours(hour))
SELECT day_of_week, hour_of_day,
    count(*) FILTER (fleet = 'yellow') AS yellow_trips,
    count(*) FILTER (fleet = 'green') AS green_trips,
    avg(kg) FILTER (fleet = 'yellow') AS yellow_avg_kg,
    avg(kg) FILTER (fleet = 'green') AS green_avg_kg,
    coalesce(sum(kg), 0) AS total_kg
FROM week LEFT JOIN co2 USING (day_of_week, hour_of_day) GROUP BY ALL
"""
