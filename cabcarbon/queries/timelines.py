"""Monthly, daily and hourly time series of CO2 and trip volume."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.operators import occupancy, series
from cabcarbon.queries.shared_sql import WITH_CO2, WITH_TRIPS
from cabcarbon.settings import REPORTING_PERIOD, DateRange
from cabcarbon.sources.dataset import Dataset

# `daily`: each fleet's totals for every day of the reporting period.
WITH_DAILY = f"""{WITH_CO2},
days AS (
    SELECT fleet, unnest(range(DATE '2015-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE
        AS pickup_date
    FROM fleets
),
daily AS (
    SELECT fleet, pickup_date, count(kg) AS trips, coalesce(sum(kg), 0) AS total_kg
    FROM days LEFT JOIN co2 USING (fleet, pickup_date) GROUP BY ALL
)"""


def year_month_totals(
    spark: SparkSession, folder: str, period: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Return monthly CO2 for a period, with year-to-date totals and year-over-year ratios."""
    return series.with_year_on_year(
        series.build_monthly_series(Dataset(spark, folder).co2_trips(), period)
    )


YEAR_MONTH_TOTALS_SQL = f"""{WITH_DAILY},
monthly AS (
    SELECT fleet, date_trunc('month', pickup_date)::DATE AS month_start,
        sum(trips)::BIGINT AS trips, sum(total_kg) AS total_kg
    FROM daily GROUP BY ALL
)
SELECT *,
    sum(total_kg) OVER (PARTITION BY fleet, year(month_start) ORDER BY month_start)
        AS year_to_date_kg,
    total_kg / nullif(lag(total_kg, 12) OVER (PARTITION BY fleet ORDER BY month_start), 0)
        AS ratio_to_prior_year
FROM monthly
"""


def daily_rolling_co2(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily CO2 with trailing 7-day and 28-day averages."""
    return series.with_trailing_averages(
        series.build_daily_series(Dataset(spark, folder).co2_trips())
    )


DAILY_ROLLING_CO2_SQL = f"""{WITH_DAILY}
SELECT *,
    if(pickup_date >= '2015-01-07', avg(total_kg) OVER (by_day ROWS 6 PRECEDING), NULL)
        AS avg_kg_7d,
    if(pickup_date >= '2015-01-28', avg(total_kg) OVER (by_day ROWS 27 PRECEDING), NULL)
        AS avg_kg_28d
FROM daily WINDOW by_day AS (PARTITION BY fleet ORDER BY pickup_date)
"""


def unusual_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return outlier days with CO2 above 2x or below 0.5x the same-weekday median of nearby weeks."""
    return series.find_outlier_days(
        series.build_daily_series(Dataset(spark, folder).co2_trips())
    )


UNUSUAL_DAYS_SQL = f"""{WITH_DAILY},
nearby AS (SELECT *, pickup_date + unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS other FROM daily)
SELECT nearby.fleet, nearby.pickup_date, nearby.total_kg, median(daily.total_kg) AS baseline_kg,
    nearby.total_kg / baseline_kg AS ratio
FROM nearby JOIN daily ON daily.fleet = nearby.fleet AND daily.pickup_date = other
GROUP BY 1, 2, 3 HAVING baseline_kg > 0 AND round(ratio, 6) NOT BETWEEN 0.5 AND 2
"""


def co2_by_hour_driven(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly emissions, prorating each trip's CO2 across the hours it overlaps."""
    return occupancy.compute_hourly_inventory(Dataset(spark, folder).co2_trips())


CO2_BY_HOUR_DRIVEN_SQL = f"""{WITH_CO2},
parts AS (
    SELECT *, unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR))
        AS hour_start
    FROM co2
)
SELECT fleet, hour_start, count(*) AS active_trips,
    sum(kg * (
        epoch_us(least(dropoff_datetime, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(pickup_datetime, hour_start))
    ) / (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime))) AS total_kg
FROM parts GROUP BY ALL
"""


def peak_concurrent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily peak number of concurrent trips and the time it was reached."""
    return occupancy.compute_daily_peak_concurrency(Dataset(spark, folder).trips())


PEAK_CONCURRENT_TRIPS_SQL = f"""{WITH_TRIPS},
changes AS (
    SELECT fleet, unnest([1, -1, 0]) AS change,
        unnest([pickup_datetime, dropoff_datetime, dropoff_datetime::DATE::TIMESTAMP]) AS instant
    FROM trips
),
levels AS (
    SELECT fleet, instant, sum(change) OVER (PARTITION BY fleet ORDER BY instant) AS level
    FROM changes
)
SELECT fleet, instant::DATE AS service_date, max(level)::BIGINT AS peak_trips,
    first(instant ORDER BY level DESC, instant) AS peak_at
FROM levels WHERE level > 0 GROUP BY ALL
"""
