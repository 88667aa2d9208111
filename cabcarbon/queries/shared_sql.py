"""Shared ``WITH`` clauses for the DuckDB queries. Each one builds on the previous one."""

# Defines `fleets` and `raw`, the union of both fleets' rows with standardized column names.
WITH_RAW = """
WITH RECURSIVE fleets(fleet) AS (VALUES ('yellow'), ('green')),
raw AS (
    SELECT 'yellow' AS fleet, *
        RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS fleet, *
        RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
    FROM green_trips
)"""

RULE_COLUMNS_SQL = "blank, zero_passengers, zero_distance, long_distance, long_duration"

# `flagged`: raw rows with one flag per cleaning rule. `cleaned`: deduplicated valid rows.
WITH_CLEANED = f"""{WITH_RAW},
flagged AS (
    SELECT *,
        coalesce(pickup_datetime, dropoff_datetime) IS NULL AND store_and_fwd_flag IS NULL
            AND coalesce(
                vendorid, passenger_count, trip_distance, ratecodeid, pulocationid, dolocationid,
                payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                improvement_surcharge, total_amount, congestion_surcharge, airport_fee, ehail_fee,
                trip_type
            ) IS NULL AS blank,
        coalesce(passenger_count = 0, false) AS zero_passengers,
        coalesce(trip_distance = 0, false) AS zero_distance,
        coalesce(trip_distance > 100 OR isnan(trip_distance), false) AS long_distance,
        coalesce(dropoff_datetime > pickup_datetime + INTERVAL 1 DAY, false) AS long_duration
    FROM raw
),
cleaned AS (
    SELECT DISTINCT * EXCLUDE (source_file, {RULE_COLUMNS_SQL}) FROM flagged WHERE true NOT IN ({RULE_COLUMNS_SQL})
)"""

# `trips`: cleaned trips with positive distance and duration, plus derived columns.
WITH_TRIPS = f"""{WITH_CLEANED},
trips AS (
    SELECT *,
        date_diff('minute', pickup_datetime, dropoff_datetime) AS duration_minutes,
        trip_distance / (duration_minutes / 60) AS avg_mph,
        hour(pickup_datetime) AS hour_of_day, isodow(pickup_datetime) % 7 AS day_of_week,
        week(pickup_datetime) AS week_of_year, month(pickup_datetime) AS month_of_year,
        year(pickup_datetime) AS pickup_year, pickup_datetime::DATE AS pickup_date,
        date_trunc('month', pickup_datetime)::DATE AS month_start
    FROM cleaned
    WHERE trip_distance > 0 AND duration_minutes > 0
)"""

# `enriched`: trips with their CO2 as `kg`. `co2`: enriched trips where `kg` is not null.
WITH_CO2 = f"""{WITH_TRIPS},
enriched AS (
    SELECT trips.*, co2_grams_per_mile, trip_distance * co2_grams_per_mile / 1000 AS kg
    FROM trips LEFT JOIN vehicle_emissions ON vehicle_type = fleet || '_taxi'
),
co2 AS (SELECT * FROM enriched WHERE kg IS NOT NULL)"""

# Requires the `co2` CTE. `bucketed`: one row per trip and calendar grain.
BUCKETED_CTE = """
bucketed AS (
    SELECT * FROM co2 UNPIVOT (bucket FOR grain IN (
        hour_of_day AS 'hour', day_of_week AS 'weekday', week_of_year AS 'week',
        month_of_year AS 'month'
    ))
)"""

# Requires the `co2` CTE. `findings`: each fleet's top CO2 trip and max/min bucket per grain.
FINDINGS_CTE = f"""{BUCKETED_CTE},
means AS (SELECT fleet, grain, bucket, avg(kg) AS co2_kgs FROM bucketed GROUP BY ALL),
findings AS (
    SELECT fleet, extreme || '_' || grain AS finding, bucket,
        CASE
            WHEN grain = 'weekday' AND bucket BETWEEN 0 AND 6
                THEN dayname(DATE '2023-01-01' + bucket::INT)
            WHEN grain = 'month' AND bucket BETWEEN 1 AND 12
                THEN monthname(make_date(2023, bucket, 1))
            ELSE bucket::VARCHAR
        END AS bucket_label,
        co2_kgs
    FROM (SELECT *, unnest(['heaviest', 'lightest']) AS extreme, unnest([-1, 1]) AS sign FROM means)
    QUALIFY row_number() OVER (
        PARTITION BY fleet, grain, extreme ORDER BY sign * round(co2_kgs, 9), bucket
    ) = 1
    UNION ALL BY NAME
    SELECT fleet, 'largest_trip' AS finding, kg AS co2_kgs,
        pickup_datetime, dropoff_datetime, trip_distance, duration_minutes
    FROM co2
    QUALIFY row_number() OVER (
        PARTITION BY fleet
        ORDER BY kg DESC, pickup_datetime, dropoff_datetime, trip_distance, duration_minutes
    ) = 1
)"""

# Requires the `fleets` CTE. `expected`: the monthly files expected for the reporting years.
EXPECTED_FILES_CTE = """
expected AS (
    SELECT fleet, 2015 + number // 12 AS file_year, 1 + number % 12 AS file_month,
        printf('%s_tripdata_%d-%02d.parquet', fleet, file_year, file_month) AS source_file
    FROM (SELECT fleet, unnest(range(120)) AS number FROM fleets)
)"""

# Parses the YYYY-MM suffix of `source_file` into the first day of that month.
FILE_MONTH_SQL = r"""try_strptime(
    regexp_extract(source_file, '(\d{4}-(0[1-9]|1[0-2]))\.parquet$', 1), '%Y-%m'
)"""
