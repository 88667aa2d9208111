"""Data quality audits of the source data and of issues that cleaning does not catch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.operators import (
    conform,
    factors,
    geography,
    plausibility,
    profiling,
    resends,
)
from cabcarbon.queries.shared_sql import (
    FILE_MONTH_SQL,
    WITH_CLEANED,
    WITH_CO2,
    WITH_RAW,
    WITH_TRIPS,
)
from cabcarbon.schemas import STRING, TIMESTAMP_NTZ
from cabcarbon.settings import FLEETS
from cabcarbon.sources.dataset import Dataset


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each fleet's source columns: null, NaN and distinct counts, and value range."""
    dataset = Dataset(spark, folder)
    profiles = {
        fleet.name: profiling.profile_columns(
            dataset.delivered(fleet).drop("source_file")
        )
        for fleet in dataset.fleets
    }
    return conform.union_all(
        profile.select(F.lit(name).alias("fleet"), "*")
        for name, profile in profiles.items()
    )


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{fleet.name}' AS fleet, '{column.name}' AS column_name, count(*) AS row_count,
        count(*) - count(value) AS null_count, count(*) FILTER (isnan(number)) AS nan_count,
        count(DISTINCT value) FILTER (isnan(number) IS NOT TRUE) AS distinct_count,
        min(number) FILTER (NOT isnan(number)) AS min_value,
        max(number) FILTER (NOT isnan(number)) AS max_value,
        min(moment) AS min_time, max(moment) AS max_time
    FROM (
        SELECT {column.name} AS value,
            {"NULL" if column.dataType in (STRING, TIMESTAMP_NTZ) else "value"}::DOUBLE AS number,
            {"value" if column.dataType == TIMESTAMP_NTZ else "NULL"}::TIMESTAMP AS moment
        FROM {fleet.name}_trips
    )
    """ for fleet in FLEETS for column in fleet.file_schema)


def duration_hours_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows by signed duration in clock hours to expose reversed times and stuck meters."""
    return profiling.profile_duration_hours(Dataset(spark, folder).raw_trips())


DURATION_HOURS_PROFILE_SQL = f"""{WITH_CLEANED}
SELECT fleet, date_diff('hour', pickup_datetime, dropoff_datetime) AS duration_hours,
    count(*) AS row_count, count(*) FILTER (long_duration) AS over_one_day,
    count(*) FILTER (dropoff_datetime < pickup_datetime) AS reversed_rows
FROM flagged GROUP BY ALL
"""


def cross_file_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate trips by the source files of the first occurrence and of the duplicate."""
    return profiling.count_duplicates_by_source(Dataset(spark, folder).raw_trips())


CROSS_FILE_DUPLICATES_SQL = f"""{WITH_CLEANED},
grouped AS (
    SELECT * EXCLUDE (source_file), list(source_file ORDER BY source_file) AS files
    FROM flagged WHERE NOT blank GROUP BY ALL
),
surplus AS (
    SELECT fleet, trip, files[1] AS first_file, unnest(files[2:]) AS repeat_file
    FROM (SELECT fleet, files, row_number() OVER () AS trip FROM grouped)
)
SELECT fleet, first_file, repeat_file, count(*) AS surplus_rows,
    count(DISTINCT trip) AS repeated_trips
FROM surplus GROUP BY ALL
"""


def delivery_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows by the lag in months between pickup and delivery."""
    return profiling.profile_delivery_lags(Dataset(spark, folder).raw_trips())


DELIVERY_LAG_PROFILE_SQL = f"""{WITH_RAW},
lags AS (
    SELECT fleet, date_diff('month', pickup_datetime, {FILE_MONTH_SQL}) AS lag_months,
        count(*) AS row_count, count(DISTINCT source_file) AS files
    FROM raw GROUP BY ALL
)
SELECT *, (
    SELECT sum(if(other.lag_months <= lags.lag_months, other.row_count, NULL))
        / sum(other.row_count)
    FROM lags AS other WHERE other.fleet = lags.fleet AND other.lag_months IS NOT NULL
) AS cumulative_share
FROM lags
"""


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date ranges in which a fleet has no trip records."""
    return profiling.find_coverage_gaps(Dataset(spark, folder).raw_trips())


COVERAGE_GAPS_SQL = f"""{WITH_RAW},
uncovered AS (
    SELECT fleet, unnest(range(DATE '2015-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS day
    FROM fleets
    EXCEPT SELECT fleet, pickup_datetime::DATE FROM raw
),
runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY fleet ORDER BY day))::INT AS run FROM uncovered
)
SELECT fleet, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days
FROM runs GROUP BY fleet, run
"""


def factor_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each join key (vehicle type or fleet name) matches exactly one row per lookup."""
    dataset = Dataset(spark, folder)
    lookups = {
        "vehicle_emissions": dataset.lookup(),
        "emission_revisions": dataset.revisions(),
    }
    candidate_keys = [
        (f.name, key) for f in dataset.fleets for key in (f.vehicle_type, f.name)
    ]
    return factors.audit_factor_coverage(dataset.trips(), lookups, candidate_keys)


FACTOR_COVERAGE_AUDIT_SQL = f"""{WITH_TRIPS},
listed AS (
    SELECT vehicle_type, 'vehicle_emissions' AS lookup_table FROM vehicle_emissions
    UNION ALL SELECT vehicle_type, 'emission_revisions' FROM emission_revisions
),
checks AS (
    SELECT *, unnest(['vehicle_emissions', 'emission_revisions']) AS lookup_table,
        (SELECT count(*) FROM trips WHERE trips.fleet = candidates.fleet) AS trips
    FROM (SELECT fleet, unnest([fleet || '_taxi', fleet]) AS vehicle_type FROM fleets) AS candidates
)
SELECT fleet, vehicle_type, lookup_table, count(listed.vehicle_type) AS matches,
    ['unmatched', 'ok', 'repeated'][1 + least(matches, 2)] AS status,
    trips, trips * count(*) AS enriched_rows
FROM checks LEFT JOIN listed USING (vehicle_type, lookup_table)
GROUP BY fleet, vehicle_type, lookup_table, trips
"""


def refund_double_counting(spark: SparkSession, folder: str) -> DataFrame:
    """Report the CO2 double-counted by refunds that duplicate a trip with negated amounts."""
    return plausibility.audit_refund_double_counting(Dataset(spark, folder).co2_trips())


REFUND_DOUBLE_COUNTING_SQL = f"""{WITH_CO2},
rides AS (
    SELECT fleet, pickup_year, kg, count(*) FILTER (total_amount < 0) AS refunded,
        least(refunded, count(*) FILTER (total_amount > 0)) AS pairs
    FROM co2 WHERE isfinite(total_amount)
    GROUP BY fleet, pickup_year, kg, vendorid, pickup_datetime, dropoff_datetime, pulocationid,
        dolocationid, trip_distance, abs(total_amount)
)
SELECT fleet, pickup_year, sum(refunded)::BIGINT AS refunds, sum(pairs)::BIGINT AS matched_pairs,
    refunds - matched_pairs AS unmatched_refunds, sum(pairs * kg) AS double_counted_kg
FROM rides WHERE refunded > 0 GROUP BY fleet, pickup_year
"""


def implausible_speed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips with implausible speeds and sum their CO2, per meter vendor."""
    return plausibility.audit_implausible_speeds(Dataset(spark, folder).co2_trips())


IMPLAUSIBLE_SPEED_AUDIT_SQL = f"""{WITH_CO2}
SELECT fleet, vendorid, count(*) AS trips, count(*) FILTER (mph > 80) AS too_fast,
    count(*) FILTER (mph < 1) AS too_slow, sum(if(mph BETWEEN 1 AND 80, 0, kg)) AS suspect_kg,
    sum(kg) AS total_kg, max(mph) AS max_mph
FROM (SELECT *, round(avg_mph, 6) AS mph FROM co2) GROUP BY ALL
"""


def unbalanced_bill_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips whose total differs from the sum of their charges, per meter vendor and year."""
    return plausibility.audit_unbalanced_bills(Dataset(spark, folder).trips())


UNBALANCED_BILL_AUDIT_SQL = f"""{WITH_TRIPS},
bills AS (
    SELECT *,
        total_amount - list_sum([
            0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            congestion_surcharge, airport_fee, ehail_fee
        ]) AS difference,
        if(isfinite(difference), abs(difference) > 0.005, NULL) AS is_unbalanced
    FROM trips
)
SELECT fleet, vendorid, pickup_year, count(*) AS trips,
    count(*) - count(is_unbalanced) AS unchecked, count(*) FILTER (is_unbalanced) AS unbalanced,
    sum(if(is_unbalanced, difference, 0)) AS net_difference
FROM bills GROUP BY ALL
"""


def unlisted_zone_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find trip zone IDs missing from the zone table, with the CO2 not attributed to a district."""
    dataset = Dataset(spark, folder)
    return geography.find_unmatched_zones(dataset.co2_trips(), dataset.zones())


UNLISTED_ZONE_AUDIT_SQL = f"""{WITH_CO2}
SELECT locationid, trip_end, min(pickup_datetime) AS first_pickup,
    max(pickup_datetime) AS last_pickup, count(*) AS trips, sum(kg) AS total_kg
FROM co2 UNPIVOT (locationid FOR trip_end IN (pulocationid AS 'pickup', dolocationid AS 'dropoff'))
WHERE locationid NOT IN (SELECT locationid FROM taxi_zones) GROUP BY ALL
"""


def route_distance_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips over twice their route's median distance, with their excess CO2."""
    return plausibility.route_outliers(Dataset(spark, folder).co2_trips())


ROUTE_DISTANCE_OUTLIERS_SQL = f"""{WITH_CO2},
routes AS (
    SELECT pulocationid, dolocationid,
        list(trip_distance ORDER BY trip_distance)[(count(*) + 1) // 2] AS median_miles
    FROM co2 GROUP BY ALL HAVING count(*) >= 5
)
SELECT fleet, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_distance,
    median_miles, kg * (1 - median_miles / trip_distance) AS excess_kg
FROM co2 JOIN routes USING (pulocationid, dolocationid) WHERE trip_distance > 2 * median_miles
"""


def resent_trip_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate trips resent with shifted timestamps and report their excess CO2."""
    return resends.find_resent_clusters(Dataset(spark, folder).co2_trips())


RESENT_TRIP_CLUSTERS_SQL = f"""{WITH_CO2},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM co2),
links AS MATERIALIZED (
    SELECT one.id, other.id AS linked
    FROM numbered AS one
    JOIN numbered AS other USING (fleet, vendorid, pulocationid, dolocationid, trip_distance)
    WHERE one.id <> other.id
        AND abs(epoch_us(one.pickup_datetime) - epoch_us(other.pickup_datetime)) <= 60000000
        AND abs(epoch_us(one.dropoff_datetime) - epoch_us(other.dropoff_datetime)) <= 60000000
),
reachable AS (
    SELECT id, linked FROM links
    UNION SELECT reachable.id, links.linked FROM reachable JOIN links ON links.id = reachable.linked
),
members AS (SELECT id, min(linked) AS cluster FROM reachable GROUP BY id)
SELECT fleet, vendorid, pulocationid, dolocationid, trip_distance,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
    min(dropoff_datetime) AS first_dropoff, count(*) AS trips,
    (count(*) - 1) * max(kg) AS surplus_kg
FROM numbered JOIN members USING (id)
GROUP BY cluster, fleet, vendorid, pulocationid, dolocationid, trip_distance
"""
