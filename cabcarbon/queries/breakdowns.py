"""CO2 breakdowns by location, rate code, vehicle, passenger and trip distance."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.operators import breakdowns, distribution, factors, geography, pooling
from cabcarbon.queries.shared_sql import WITH_CO2
from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.warehouse import Warehouse


def zone_co2_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return CO2 by pickup zone, with district and fleet subtotals."""
    dataset = Dataset(spark, folder)
    return geography.build_zone_rollup(dataset.co2_trips(), dataset.zones())


ZONE_CO2_ROLLUP_SQL = f"""{WITH_CO2}
SELECT ['zone', 'district', 'fleet'][1 + grouping(pulocationid) + grouping(district)]
        AS rollup_level,
    fleet, district, pulocationid, zone_name, count(*) AS trips, sum(kg) AS total_kg
FROM co2 LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY fleet, ROLLUP (district, (pulocationid, zone_name))
"""


def top_routes_by_co2(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fleet's top 20 routes by total CO2."""
    return geography.get_top_routes(Dataset(spark, folder).co2_trips())


TOP_ROUTES_BY_CO2_SQL = f"""{WITH_CO2},
routes AS (
    SELECT fleet, pulocationid, dolocationid, count(*) AS trips, sum(kg) AS total_kg,
        total_kg / nullif(sum(total_kg) OVER (PARTITION BY fleet), 0) AS fleet_share
    FROM co2 GROUP BY fleet, pulocationid, dolocationid
)
SELECT fleet,
    row_number() OVER (
        PARTITION BY fleet ORDER BY round(total_kg, 5) DESC, pulocationid, dolocationid
    ) AS route_rank,
    * EXCLUDE (fleet)
FROM routes WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL QUALIFY route_rank <= 20
"""


def district_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return CO2 by origin and destination district, pivoted by fleet."""
    dataset = Dataset(spark, folder)
    return geography.compute_district_flows(dataset.co2_trips(), dataset.zones())


DISTRICT_FLOWS_SQL = f"""{WITH_CO2}
SELECT origin.district AS from_district, destination.district AS to_district, count(*) AS trips,
    coalesce(sum(kg) FILTER (fleet = 'yellow'), 0) AS yellow_kg,
    coalesce(sum(kg) FILTER (fleet = 'green'), 0) AS green_kg,
    sum(kg) / nullif(sum(sum(kg)) OVER (PARTITION BY origin.district), 0) AS origin_share
FROM co2
LEFT JOIN taxi_zones AS origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones AS destination ON destination.locationid = dolocationid
GROUP BY origin.district, destination.district
"""


def co2_cube(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write and return a cube of totals by year, vendor, rate code and payment type."""
    cube = breakdowns.build_co2_cube(Dataset(spark, folder).co2_trips())
    return Warehouse.at(spark, output).save("co2_cube", cube)


CO2_CUBE_SQL = f"""{WITH_CO2}
SELECT fleet,
    concat(grouping(pickup_year), grouping(vendorid), grouping(ratecodeid), grouping(payment_type))
        AS rolled_up,
    pickup_year, vendorid, ratecodeid, payment_type,
    count(*) AS trips, sum(trip_distance) AS total_miles, sum(kg) AS total_kg
FROM co2 GROUP BY fleet, CUBE (pickup_year, vendorid, ratecodeid, payment_type)
"""


def co2_by_dated_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly CO2 using the emission factor in effect on each trip's pickup date."""
    dataset = Dataset(spark, folder)
    return factors.compute_co2_by_effective_factor(
        dataset.trips(), dataset.lookup(), dataset.revisions()
    )


CO2_BY_DATED_FACTOR_SQL = f"""{WITH_CO2},
history AS (
    SELECT vehicle_type, valid_from, max(revision_id) AS revision_id,
        arg_max(co2_grams_per_mile, revision_id) AS factor
    FROM emission_revisions WHERE co2_grams_per_mile IS NOT NULL GROUP BY ALL
),
dated AS (
    SELECT fleet, pickup_year, revision_id,
        coalesce(factor, enriched.co2_grams_per_mile) AS co2_grams_per_mile,
        count(*) AS trips, sum(trip_distance) AS total_miles
    FROM enriched ASOF LEFT JOIN history
        ON vehicle_type = fleet || '_taxi' AND pickup_date >= valid_from
    GROUP BY ALL
)
SELECT *, total_miles * co2_grams_per_mile / 1000 AS total_kg FROM dated
"""


def co2_change_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose year-over-year CO2 change into trip count, distance and emission factor effects."""
    return factors.decompose_co2_change(co2_by_dated_factor(spark, folder))


CO2_CHANGE_BY_CAUSE_SQL = f"""
WITH years AS (
    SELECT fleet, pickup_year, sum(trips) AS n, sum(total_miles) AS miles, sum(total_kg) AS kg
    FROM ({CO2_BY_DATED_FACTOR_SQL}) WHERE total_kg IS NOT NULL GROUP BY ALL HAVING kg > 0
),
ratios AS (
    SELECT now.fleet, now.pickup_year, now.kg AS total_kg, now.kg - past.kg AS change_kg,
        now.n / past.n AS n_ratio, now.miles / past.miles AS miles_ratio,
        now.kg / past.kg AS kg_ratio,
        if(abs(kg_ratio - 1) < 1e-12, now.kg, change_kg / ln(kg_ratio)) AS weight
    FROM years AS now
    JOIN years AS past ON past.fleet = now.fleet AND past.pickup_year = now.pickup_year - 1
)
SELECT fleet, pickup_year, total_kg, change_kg, weight * ln(n_ratio) AS trips_effect_kg,
    weight * ln(miles_ratio / n_ratio) AS length_effect_kg,
    weight * ln(kg_ratio / miles_ratio) AS factor_effect_kg
FROM ratios
"""


def vehicle_swap_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate each fleet's yearly CO2 and fuel use with alternative vehicle types."""
    dataset = Dataset(spark, folder)
    return breakdowns.simulate_vehicle_swaps(dataset.co2_trips(), dataset.lookup())


VEHICLE_SWAP_SAVINGS_SQL = f"""{WITH_CO2},
years AS (
    SELECT fleet, pickup_year, co2_grams_per_mile AS own_factor,
        sum(trip_distance) AS total_miles, sum(kg) AS actual_kg
    FROM co2 GROUP BY ALL
),
options AS (SELECT *, unnest(['yellow', 'green']) AS fleet FROM vehicle_emissions)
SELECT fleet, pickup_year, vehicle_type, total_miles, actual_kg,
    total_miles * co2_grams_per_mile / 1000 AS swapped_kg,
    total_miles * (own_factor - co2_grams_per_mile) / 1000 AS saved_kg,
    if(mpg_city > 0, total_miles / mpg_city, NULL) AS city_gallons,
    if(mpg_highway > 0, total_miles / mpg_highway, NULL) AS highway_gallons
FROM years JOIN options USING (fleet)
"""


def co2_per_passenger(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly CO2 per passenger and per passenger mile, and the CO2 share of solo trips."""
    return breakdowns.compute_co2_per_passenger(Dataset(spark, folder).co2_trips())


CO2_PER_PASSENGER_SQL = f"""{WITH_CO2},
counted AS (SELECT *, if(passenger_count BETWEEN 1 AND 9, passenger_count, NULL) AS people FROM co2)
SELECT fleet, pickup_year, count(people) AS counted_trips,
    count(*) - count(people) AS unknown_trips,
    coalesce(sum(people), 0)::BIGINT AS passengers,
    sum(kg) FILTER (people > 0) / sum(people) AS kg_per_passenger,
    sum(kg) FILTER (people > 0) / sum(people * trip_distance) AS kg_per_passenger_mile,
    sum(if(people = 1, kg, 0)) / nullif(sum(kg) FILTER (people > 0), 0) AS solo_kg_share
FROM counted GROUP BY ALL
"""


def co2_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact percentiles of trip CO2 for each pickup hour."""
    return distribution.co2_percentiles(Dataset(spark, folder).co2_trips())


CO2_PERCENTILES_SQL = f"""{WITH_CO2}
SELECT fleet, hour_of_day, count(*) AS trips, quantile_cont(kg, 0.5) AS p50_kg,
    quantile_cont(kg, 0.9) AS p90_kg, quantile_cont(kg, 0.99) AS p99_kg, max(kg) AS max_kg
FROM co2 GROUP BY ALL
"""


def co2_by_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return trip counts, CO2 and cumulative shares by distance, rounded up to whole miles."""
    return distribution.aggregate_by_distance_band(Dataset(spark, folder).co2_trips())


CO2_BY_DISTANCE_BAND_SQL = f"""{WITH_CO2},
bands AS (
    SELECT fleet, band_miles, count(kg) AS trips, coalesce(sum(kg), 0) AS total_kg
    FROM (SELECT fleet, unnest(range(1, 101)) AS band_miles FROM fleets)
    LEFT JOIN (SELECT *, ceil(trip_distance)::BIGINT AS band_miles FROM co2)
        USING (fleet, band_miles)
    GROUP BY ALL
)
SELECT *,
    sum(trips) OVER so_far / nullif(sum(trips) OVER whole, 0) AS cumulative_trip_share,
    sum(total_kg) OVER so_far / nullif(sum(total_kg) OVER whole, 0) AS cumulative_kg_share
FROM bands WINDOW whole AS (PARTITION BY fleet), so_far AS (PARTITION BY fleet ORDER BY band_miles)
"""


def trip_rank_in_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each trip within its fleet and pickup zone."""
    return distribution.rank_in_zone(Dataset(spark, folder).co2_trips())


TRIP_RANK_IN_ZONE_SQL = f"""{WITH_CO2}
SELECT fleet, pulocationid, pickup_datetime, dropoff_datetime, kg AS trip_co2_kgs,
    cume_dist() OVER (PARTITION BY fleet, pulocationid ORDER BY trip_distance) AS zone_percentile,
    kg / nullif(avg(kg) OVER (PARTITION BY fleet, pulocationid), 0) AS ratio_to_zone_mean
FROM co2 WHERE pulocationid IS NOT NULL
"""


def poolable_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and CO2 of trips that could have been pooled, by pickup hour."""
    return pooling.poolable_trips(Dataset(spark, folder).co2_trips())


POOLABLE_TRIPS_SQL = f"""{WITH_CO2},
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM co2 AS other
        WHERE other.pulocationid = trip.pulocationid AND other.dolocationid = trip.dolocationid
            AND other.pickup_datetime BETWEEN trip.pickup_datetime - INTERVAL 300 SECOND
                AND trip.pickup_datetime + INTERVAL 300 SECOND
            AND least(other.passenger_count, trip.passenger_count) > 0
            AND other.passenger_count::HUGEINT + trip.passenger_count <= 4
            AND (other.pickup_datetime <> trip.pickup_datetime
                OR other.dropoff_datetime <> trip.dropoff_datetime)
    ) AS is_poolable
    FROM co2 AS trip
)
SELECT fleet, hour_of_day, count(*) AS trips, sum(kg) AS total_kg,
    count(*) FILTER (is_poolable) AS poolable_trips, sum(if(is_poolable, kg, 0)) AS poolable_kg
FROM judged GROUP BY ALL
"""
