"""Streaming queries. Each one runs over the trip tables until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.queries.preparation import ENRICH_TRIPS_SQL
from cabcarbon.queries.shared_sql import (
    FILE_MONTH_SQL,
    RULE_COLUMNS_SQL,
    WITH_CLEANED,
    WITH_CO2,
    WITH_RAW,
)
from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.warehouse import Warehouse
from cabcarbon.streaming.extremes import RunningExtremes
from cabcarbon.streaming.ingest import CleanAndEnrich, FileQuality, RawIngest
from cabcarbon.streaming.refunds import RefundMatches
from cabcarbon.streaming.source import TripStream, watch_trips
from cabcarbon.streaming.spells import ZoneSessions
from cabcarbon.streaming.totals import (
    DailyTotalsPublisher,
    MonthlyTotals,
    SlidingDistrictTotals,
)


def _read_trip_stream(data: Dataset) -> TripStream:
    return watch_trips(
        data.spark, {fleet: data.trips_path(fleet) for fleet in data.fleets}
    )


def stream_ingest_trips(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest both fleets' files exactly once and return the raw table."""
    return RawIngest(Warehouse.at(spark, output)).catch_up(
        _read_trip_stream(Dataset(spark, folder))
    )


STREAM_INGEST_TRIPS_SQL = f"{WITH_RAW} SELECT * FROM raw"


def stream_clean_enrich(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean and enrich trips as they arrive, deduplicating across micro-batches."""
    data = Dataset(spark, folder)
    return CleanAndEnrich(Warehouse.at(spark, output), data).catch_up(
        _read_trip_stream(data)
    )


STREAM_CLEAN_ENRICH_SQL = ENRICH_TRIPS_SQL


def stream_file_quality(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain rule violation counts for each monthly file during ingestion."""
    return FileQuality(Warehouse.at(spark, output)).catch_up(
        _read_trip_stream(Dataset(spark, folder))
    )


STREAM_FILE_QUALITY_SQL = f"""{WITH_CLEANED}
SELECT fleet, source_file, count(*) AS row_count, count(*) FILTER (blank) AS blank,
    count(*) FILTER (zero_passengers) AS zero_passengers,
    count(*) FILTER (zero_distance) AS zero_distance,
    count(*) FILTER (long_distance) AS long_distance,
    count(*) FILTER (long_duration) AS long_duration,
    count(*) FILTER (true IN ({RULE_COLUMNS_SQL})) AS rejected_rows,
    rejected_rows / row_count AS rejected_share
FROM flagged GROUP BY fleet, source_file
"""


def stream_monthly_totals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain monthly totals, applying late-arriving trips to their pickup month."""
    data = Dataset(spark, folder)
    return MonthlyTotals(Warehouse.at(spark, output), data).catch_up(
        _read_trip_stream(data)
    )


STREAM_MONTHLY_TOTALS_SQL = f"""{WITH_CO2}
SELECT fleet, month_start, count(*) AS trips, sum(trip_distance) AS total_miles,
    sum(kg) AS total_kg, max(kg) AS max_kg
FROM co2 GROUP BY ALL
"""


def stream_daily_close(
    spark: SparkSession,
    folder: str,
    allowed_days_late: int = 7,
    output: str | None = None,
) -> DataFrame:
    """Compute daily totals, excluding trips that exceed the allowed lateness or are misdated."""
    data = Dataset(spark, folder)
    job = DailyTotalsPublisher(
        Warehouse.at(spark, output), data, allowed_days_late=allowed_days_late
    )
    return job.catch_up(_read_trip_stream(data))


STREAM_DAILY_CLOSE_SQL = f"""{WITH_CLEANED},
timely AS (
    SELECT DISTINCT * EXCLUDE (source_file, file_month)
    FROM (SELECT *, {FILE_MONTH_SQL} AS file_month FROM flagged)
    WHERE pickup_datetime >= file_month - INTERVAL 7 DAY
        AND pickup_datetime < file_month + INTERVAL 1 MONTH
        AND true NOT IN ({RULE_COLUMNS_SQL})
        AND trip_distance > 0 AND date_diff('minute', pickup_datetime, dropoff_datetime) > 0
)
SELECT fleet, pickup_datetime::DATE AS pickup_date, count(*) AS trips,
    sum(trip_distance * co2_grams_per_mile / 1000) AS total_kg
FROM timely JOIN vehicle_emissions ON vehicle_type = fleet || '_taxi' GROUP BY ALL
"""


def stream_running_extremes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update each fleet's top CO2 trip and highest and lowest mean CO2 hours every micro-batch."""
    data = Dataset(spark, folder)
    return RunningExtremes(Warehouse.at(spark, output), data).catch_up(
        _read_trip_stream(data)
    )


STREAM_RUNNING_EXTREMES_SQL = f"""{WITH_CO2},
largest AS (
    SELECT DISTINCT ON (fleet) fleet, kg AS largest_kg, pickup_datetime AS largest_pickup,
        dropoff_datetime AS largest_dropoff
    FROM co2 ORDER BY fleet, kg DESC, pickup_datetime, dropoff_datetime
),
means AS (SELECT fleet, hour_of_day AS hour, avg(kg) AS mean FROM co2 GROUP BY ALL)
SELECT largest.*,
    first(hour ORDER BY round(mean, 9) DESC, hour) AS heaviest_hour,
    first(mean ORDER BY round(mean, 9) DESC, hour) AS heaviest_avg_kg,
    first(hour ORDER BY round(mean, 9), hour) AS lightest_hour,
    first(mean ORDER BY round(mean, 9), hour) AS lightest_avg_kg
FROM largest JOIN means USING (fleet) GROUP BY ALL
"""


def stream_sliding_district_co2(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate CO2 per pickup district over three-hour windows that slide every hour."""
    data = Dataset(spark, folder)
    return SlidingDistrictTotals(Warehouse.at(spark, output), data).catch_up(
        _read_trip_stream(data)
    )


STREAM_SLIDING_DISTRICT_CO2_SQL = f"""{WITH_CO2},
spans AS (
    SELECT *, date_trunc('hour', pickup_datetime) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM co2 LEFT JOIN taxi_zones ON locationid = pulocationid
)
SELECT district, window_start, count(*) AS trips, sum(kg) AS total_kg FROM spans GROUP BY ALL
"""


def stream_zone_spells(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize pickups by zone with a 10-minute maximum gap, keeping sessions of 3+ pickups."""
    data = Dataset(spark, folder)
    return ZoneSessions(Warehouse.at(spark, output), data).catch_up(
        _read_trip_stream(data)
    )


STREAM_ZONE_SPELLS_SQL = f"""{WITH_CO2},
marked AS (
    SELECT *, pickup_datetime > lag(pickup_datetime) OVER (
        PARTITION BY pulocationid ORDER BY pickup_datetime
    ) + INTERVAL 600 SECOND AS after_break
    FROM co2 WHERE pulocationid IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (
        PARTITION BY pulocationid ORDER BY pickup_datetime
    ) AS spell
    FROM marked
)
SELECT pulocationid, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
    count(*) AS trips, sum(kg) AS total_kg
FROM numbered GROUP BY pulocationid, spell HAVING count(*) >= 3
"""


def stream_refund_matches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return charges with a matching refund, regardless of the delay between their arrivals."""
    return RefundMatches(Warehouse.at(spark, output)).catch_up(
        _read_trip_stream(Dataset(spark, folder))
    )


STREAM_REFUND_MATCHES_SQL = f"""{WITH_RAW},
payments AS (
    SELECT fleet, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
        total_amount AS charged_amount
    FROM raw
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND isfinite(total_amount)
)
SELECT * FROM payments WHERE charged_amount > 0
INTERSECT SELECT * REPLACE (-charged_amount AS charged_amount) FROM payments
"""
