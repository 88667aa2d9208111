"""Queries for trip cleaning, enrichment and row count reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.operators import cleaning, defects, enrichment
from cabcarbon.plans import clean, load, transform
from cabcarbon.queries.shared_sql import (
    EXPECTED_FILES_CTE,
    RULE_COLUMNS_SQL,
    WITH_CLEANED,
    WITH_CO2,
    WITH_RAW,
)
from cabcarbon.settings import YEARS
from cabcarbon.sources.csv_files import read_export
from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.landing import expected_files
from cabcarbon.sources.warehouse import Warehouse


def source_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each fleet's expected monthly source files with the number of rows received."""
    dataset = Dataset(spark, folder)
    join_keys = ["fleet", "source_file"]
    file_row_counts = (
        dataset.raw_trips().groupBy(*join_keys).agg(F.count("*").alias("row_count"))
    )
    return (
        expected_files(spark, dataset.fleets, YEARS)
        .join(file_row_counts, join_keys, "left")
        .fillna(0)
    )


SOURCE_MANIFEST_SQL = f"""{WITH_RAW}, {EXPECTED_FILES_CTE}
SELECT fleet, source_file, file_year, file_month, count(raw.fleet) AS row_count
FROM expected LEFT JOIN raw USING (fleet, source_file) GROUP BY ALL
"""


def union_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Union the raw trips of both fleets under a common schema."""
    return Dataset(spark, folder).raw_trips()


UNION_TRIPS_SQL = f"{WITH_RAW} SELECT * FROM raw"


def dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each fleet's trips across all source files, without applying cleaning rules."""
    return cleaning.deduplicate_trips(Dataset(spark, folder).raw_trips())


DEDUPE_TRIPS_SQL = f"{WITH_RAW} SELECT DISTINCT * EXCLUDE (source_file) FROM raw"


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw, cleaned and removed row counts per fleet."""
    dataset = Dataset(spark, folder)
    return defects.row_counts(dataset.raw_trips(), dataset.cleaned_trips())


ROW_COUNTS_SQL = f"""{WITH_CLEANED}
SELECT *, raw_rows - cleaned_rows AS removed_rows FROM (
    SELECT fleet, (SELECT count(*) FROM raw WHERE raw.fleet = fleets.fleet) AS raw_rows,
        (SELECT count(*) FROM cleaned WHERE cleaned.fleet = fleets.fleet) AS cleaned_rows
    FROM fleets
)
"""


def clean_trips(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write, verify and return the table of valid, deduplicated trips."""
    warehouse = Warehouse.at(spark, output)
    clean.clean(Dataset(spark, folder).raw_trips(), warehouse)
    return warehouse.cleaned_trips.read().drop("load_batch")


CLEAN_TRIPS_SQL = f"{WITH_CLEANED} SELECT * FROM cleaned"


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows affected by each data quality issue, before and after cleaning."""
    dataset = Dataset(spark, folder)
    cleaned_trips = (
        dataset.cleaned_trips() if dataset.warehouse.cleaned_trips.exists() else None
    )
    return defects.cleaning_audit(dataset.raw_trips(), cleaned_trips)


CLEANING_AUDIT_SQL = f"""{WITH_CLEANED},
copies AS (
    SELECT *, true NOT IN ({RULE_COLUMNS_SQL}) AS is_kept, count(*) AS copies
    FROM (SELECT * EXCLUDE (source_file) FROM flagged) GROUP BY ALL
),
checks AS (
    SELECT fleet, copies, is_kept, unnest([
        'rows', 'duplicates', 'blank', 'zero_passengers', 'zero_distance', 'long_distance',
        'long_duration', 'hundred_passengers', 'null_passengers'
    ]) AS check_name,
    unnest([true, true, {RULE_COLUMNS_SQL}, passenger_count = 100, passenger_count IS NULL]) AS applies
    FROM fleets LEFT JOIN copies USING (fleet)
)
SELECT fleet, check_name,
    coalesce(sum(copies - (check_name = 'duplicates')::INT) FILTER (applies), 0)::BIGINT
        AS raw_count,
    count(*) FILTER (applies AND is_kept AND check_name <> 'duplicates') AS cleaned_count,
    raw_count - cleaned_count AS removed_count
FROM checks GROUP BY fleet, check_name
"""


def rows_removed_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Count each raw row once, either under the first step that removes it or as kept."""
    return defects.count_row_outcomes(Dataset(spark, folder).raw_trips())


ROWS_REMOVED_BY_RULE_SQL = f"""{WITH_CLEANED},
fates AS (
    SELECT fleet, CASE
        WHEN row_number() OVER (PARTITION BY trip) > 1 THEN 1
        WHEN true IN ({RULE_COLUMNS_SQL}) THEN 1 + list_position([{RULE_COLUMNS_SQL}], true)
        WHEN trip_distance > 0 AND date_diff('minute', pickup_datetime, dropoff_datetime) > 0 THEN 8
        ELSE 7
    END AS rule_order
    FROM (SELECT * EXCLUDE (source_file) FROM flagged) AS trip
),
outcomes AS (
    SELECT fleet, unnest(range(1, 9)) AS rule_order, unnest([
        'duplicate', 'blank', 'zero_passengers', 'zero_distance', 'long_distance', 'long_duration',
        'not_positive', 'kept'
    ]) AS outcome
    FROM fleets
)
SELECT fleet, outcome, outcomes.rule_order, count(fates.fleet) AS row_count,
    row_count / nullif(sum(row_count) OVER (PARTITION BY fleet), 0) AS share
FROM outcomes LEFT JOIN fates USING (fleet, rule_order)
GROUP BY fleet, outcome, outcomes.rule_order
"""


def quarantine_rejected_trips(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine raw rows that fail a cleaning rule, with source file and all rejection reasons."""
    return clean.quarantine(
        Dataset(spark, folder).raw_trips(), Warehouse.at(spark, output)
    )


QUARANTINE_REJECTED_TRIPS_SQL = f"""{WITH_CLEANED}
SELECT fleet, source_file,
    concat_ws(',',
        if(blank, 'blank', NULL), if(zero_passengers, 'zero_passengers', NULL),
        if(zero_distance, 'zero_distance', NULL), if(long_distance, 'long_distance', NULL),
        if(long_duration, 'long_duration', NULL)
    ) AS reasons,
    * EXCLUDE (fleet, source_file, {RULE_COLUMNS_SQL})
FROM flagged WHERE true IN ({RULE_COLUMNS_SQL})
"""


def enrich_trips(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add CO2, duration, speed and calendar columns, export to CSV and read the export back."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.at(spark, output)
    clean.store_cleaned(dataset.raw_trips(), warehouse)
    load.store_lookup(dataset.lookup(), warehouse)
    transform.transform(warehouse, warehouse)
    return read_export(spark, warehouse.exports_folder)


ENRICH_TRIPS_SQL = f"""{WITH_CO2}
SELECT fleet, pickup_datetime, dropoff_datetime, trip_distance, vendorid, ratecodeid,
    passenger_count, pulocationid, dolocationid, payment_type, co2_grams_per_mile,
    kg AS trip_co2_kgs, duration_minutes, avg_mph, hour_of_day, day_of_week, week_of_year,
    month_of_year
FROM enriched
"""


def transform_dropped_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned trips dropped during enrichment, with the reason for each."""
    return enrichment.find_dropped_trips(Dataset(spark, folder).cleaned_trips())


TRANSFORM_DROPPED_TRIPS_SQL = f"""{WITH_CLEANED}
SELECT fleet, pickup_datetime, dropoff_datetime, trip_distance,
    date_diff('minute', pickup_datetime, dropoff_datetime) AS duration_minutes,
    date_diff('hour', pickup_datetime, dropoff_datetime) AS duration_hours,
    if(duration_minutes > 0, trip_distance / (duration_minutes / 60), 0) AS avg_mph,
    if(trip_distance > 0, if(duration_minutes > 0, NULL, 'duration'), 'distance') AS drop_reason
FROM cleaned WHERE drop_reason IS NOT NULL
"""
