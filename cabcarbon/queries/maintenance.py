"""Table maintenance queries: incremental loads, reissued files and revised emission factors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.operators import conform, reissues
from cabcarbon.plans import clean, compaction, corrections, editions, load
from cabcarbon.queries.shared_sql import (
    FINDINGS_CTE,
    RULE_COLUMNS_SQL,
    WITH_CLEANED,
    WITH_CO2,
    WITH_RAW,
)
from cabcarbon.schemas import RAW_TRIPS_SCHEMA
from cabcarbon.settings import REPORTING_PERIOD, YEARS, YELLOW
from cabcarbon.sources.dataset import Dataset, build_source_schema
from cabcarbon.sources.literals import create_literal_df
from cabcarbon.sources.versions import VersionedTable
from cabcarbon.sources.warehouse import Warehouse

# `latest`: each file's latest reissue, cast to the original types. `corrected`: reissues applied.
WITH_REISSUES = """
WITH latest AS (
    SELECT * EXCLUDE (curb_fee) REPLACE (
        try_cast(if(passenger_count % 1 = 0, passenger_count, NULL) AS BIGINT) AS passenger_count,
        try_cast(if(ratecodeid % 1 = 0, ratecodeid, NULL) AS BIGINT) AS ratecodeid
    )
    FROM yellow_reissues QUALIFY issued_at = max(issued_at) OVER (PARTITION BY source_file)
),
corrected AS (
    SELECT source_file, NULL::TIMESTAMP AS issued_at, * EXCLUDE (source_file)
    FROM yellow_trips ANTI JOIN latest USING (source_file)
    UNION ALL BY NAME SELECT * FROM latest
)"""


def align_drifted_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load original and reissued yellow files into one table, reconciling schema drift."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.at(spark, output)
    table = warehouse.table("aligned_trips", build_source_schema(YELLOW))
    table.write(create_literal_df(spark, [], table.schema))
    source_paths = [dataset.trips_path(YELLOW), dataset.path("yellow_reissues")]
    warehouse.table("schema_drift").write(
        load.append_drifted_files(source_paths, table)
    )
    return table.read()


ALIGN_DRIFTED_FILES_SQL = """
SELECT * FROM yellow_trips
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, curb_fee) REPLACE (
    try_cast(if(passenger_count % 1 = 0, passenger_count, NULL) AS BIGINT) AS passenger_count,
    try_cast(if(ratecodeid % 1 = 0, ratecodeid, NULL) AS BIGINT) AS ratecodeid
)
FROM yellow_reissues
"""


def append_new_months(
    spark: SparkSession,
    folder: str,
    new_year: int = YEARS[-1],
    output: str | None = None,
) -> DataFrame:
    """Build the cleaned table without the `new_year` files, then merge them in incrementally."""
    raw_trips = Dataset(spark, folder).raw_trips()
    warehouse = Warehouse.at(spark, output)
    is_new = F.col("source_file").contains(f"_{new_year}-")
    clean.store_cleaned(raw_trips.filter(~is_new), warehouse)
    clean.merge_new_trips(raw_trips.filter(is_new), warehouse, "new")
    return warehouse.cleaned_trips.read()


APPEND_NEW_MONTHS_SQL = f"""{WITH_CLEANED}
SELECT * EXCLUDE (source_file, {RULE_COLUMNS_SQL}),
    if(bool_and(contains(source_file, '_2024-')), 'new', 'base') AS load_batch
FROM flagged WHERE true NOT IN ({RULE_COLUMNS_SQL}) GROUP BY ALL
"""


def dedupe_in_place(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the raw trips to a table, deduplicate it in place and return the result."""
    table = Warehouse.at(spark, output).table("delivered_trips", RAW_TRIPS_SCHEMA)
    table.write(Dataset(spark, folder).raw_trips())
    return corrections.dedupe_in_place(table)


DEDUPE_IN_PLACE_SQL = f"""{WITH_RAW}
SELECT fleet, min(source_file) AS source_file, * EXCLUDE (fleet, source_file) FROM raw GROUP BY ALL
"""


def replace_reissued_months(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the stored yellow trips after replacing each reissued file with its latest version."""
    dataset = Dataset(spark, folder, [YELLOW])
    warehouse = Warehouse.at(spark, output)
    load.store_raw(dataset.raw_trips(), warehouse)
    corrections.apply_reissues(dataset.reissues(YELLOW), warehouse)
    corrected_trips = conform.to_fleet_layout(warehouse.raw_trips.read(), YELLOW)
    return corrected_trips.select("source_file", "issued_at", *YELLOW.file_schema.names)


REPLACE_REISSUED_MONTHS_SQL = f"{WITH_REISSUES} SELECT * FROM corrected"


def reissue_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Count unchanged, removed and added rows in the latest reissue of each yellow file."""
    dataset = Dataset(spark, folder, [YELLOW])
    return reissues.diff_reissues(dataset.raw_trips(), dataset.reissues(YELLOW)).drop(
        "fleet"
    )


REISSUE_DIFF_SQL = f"""{WITH_REISSUES},
unchanged AS (
    SELECT * FROM yellow_trips INTERSECT ALL SELECT * EXCLUDE (issued_at) FROM corrected
),
counts AS (
    SELECT source_file, issued_at,
        (SELECT count(*) FROM yellow_trips WHERE source_file = latest.source_file) AS old_rows,
        count(*) AS new_rows,
        (SELECT count(*) FROM unchanged WHERE source_file = latest.source_file) AS unchanged_rows
    FROM latest GROUP BY source_file, issued_at
)
SELECT *, old_rows - unchanged_rows AS removed_rows, new_rows - unchanged_rows AS added_rows
FROM counts
"""


def restate_monthly_totals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the yellow fleet's stored monthly totals before and after applying reissues."""
    dataset = Dataset(spark, folder, [YELLOW])
    warehouse = Warehouse.at(spark, output)
    raw_trips = dataset.raw_trips()
    lookup = dataset.lookup()
    corrections.store_monthly_totals(raw_trips, lookup, warehouse)
    restated_totals = corrections.restate_monthly_totals(
        raw_trips, dataset.reissues(YELLOW), lookup, warehouse
    )
    return restated_totals.drop("fleet")


RESTATE_MONTHLY_TOTALS_SQL = f"""{WITH_REISSUES},
versions AS (
    SELECT false AS is_after, * EXCLUDE (source_file) FROM yellow_trips
    UNION SELECT true, * EXCLUDE (source_file, issued_at) FROM corrected
),
co2 AS (
    SELECT is_after, date_trunc('month', tpep_pickup_datetime)::DATE AS month_start,
        trip_distance * co2_grams_per_mile / 1000 AS kg
    FROM versions JOIN vehicle_emissions ON vehicle_type = 'yellow_taxi'
    WHERE passenger_count IS DISTINCT FROM 0 AND trip_distance > 0 AND trip_distance <= 100
        AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 1 DAY
        AND date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) > 0
)
SELECT month_start,
    count(*) FILTER (NOT is_after) AS trips_before, sum(if(is_after, 0, kg)) AS kg_before,
    count(*) FILTER (is_after) AS trips_after, sum(if(is_after, kg, 0)) AS kg_after
FROM co2 GROUP BY month_start
"""


def upsert_emission_factors(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_PERIOD.last,
    output: str | None = None,
) -> DataFrame:
    """Upsert revisions effective on or before `as_of` into the emission factor lookup table."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.at(spark, output)
    load.store_lookup(dataset.lookup(), warehouse)
    return corrections.upsert_factors(dataset.revisions(), warehouse, as_of)


UPSERT_EMISSION_FACTORS_SQL = """
SELECT * EXCLUDE (valid_from) FROM (
    SELECT * FROM vehicle_emissions
    UNION ALL BY NAME
    SELECT * FROM emission_revisions
    WHERE vehicle_type IS NOT NULL AND co2_grams_per_mile IS NOT NULL AND valid_from <= '2024-12-31'
)
QUALIFY row_number() OVER (
    PARTITION BY vehicle_type ORDER BY valid_from DESC NULLS LAST, revision_id DESC
) = 1
"""


def live_emissions_view(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Query yearly CO2 from the same view before and after updating the emission factors."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.at(spark, output)
    clean.store_cleaned(dataset.raw_trips(), warehouse)
    load.store_lookup(dataset.lookup(), warehouse)
    return corrections.apply_last_entered_factors(dataset.revisions(), warehouse)


LIVE_EMISSIONS_VIEW_SQL = f"""{WITH_CO2},
entered AS (
    SELECT vehicle_type, arg_max(co2_grams_per_mile, revision_id) AS factor
    FROM emission_revisions WHERE co2_grams_per_mile IS NOT NULL GROUP BY vehicle_type
)
SELECT fleet, pickup_year, count(*) AS trips, sum(kg) AS kg_before,
    sum(trip_distance * coalesce(factor, co2_grams_per_mile) / 1000) AS kg_after
FROM co2 LEFT JOIN entered ON vehicle_type = fleet || '_taxi' GROUP BY ALL
"""


def compact_trip_table(
    spark: SparkSession,
    folder: str,
    rows_per_file: int = 1_000_000,
    output: str | None = None,
) -> DataFrame:
    """Compact a raw table of monthly loads into a few files per fleet and pickup year."""
    table = VersionedTable(
        spark, Warehouse.at(spark, output).path("trip_archive"), RAW_TRIPS_SCHEMA
    )
    if not table.current().parts:
        compaction.deliver(Dataset(spark, folder).raw_trips(), table)
    compaction.compact(table, rows_per_file)
    table.clean_up()
    return table.read().select(F.input_file_name().alias("data_file"), "*")


def corrections_to_report(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_PERIOD.last,
    output: str | None = None,
) -> DataFrame:
    """Return the report findings before and after deduplication, reissues and factor revisions."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.at(spark, output)
    load.store_raw(dataset.raw_trips(), warehouse)
    load.store_lookup(dataset.lookup(), warehouse)
    return editions.apply_corrections(
        warehouse, dataset.reissues(YELLOW), dataset.revisions(), as_of
    )


FINDINGS_WITH_TOTALS = f"""{WITH_CO2}, {FINDINGS_CTE}
SELECT * FROM findings
JOIN (SELECT fleet, count(*) AS fleet_trips, sum(kg) AS fleet_kg FROM co2 GROUP BY 1) USING (fleet)
"""

CORRECTED_FINDINGS = FINDINGS_WITH_TOTALS.replace("yellow_trips", "reissued").replace(
    "vehicle_emissions", "revised"
)

CORRECTIONS_TO_REPORT_SQL = f"""{WITH_REISSUES},
reissued AS (SELECT * EXCLUDE (issued_at) FROM corrected),
revised AS ({UPSERT_EMISSION_FACTORS_SQL})
SELECT 'original' AS edition, * FROM ({FINDINGS_WITH_TOTALS})
UNION ALL SELECT 'corrected', * FROM ({CORRECTED_FINDINGS})
"""
