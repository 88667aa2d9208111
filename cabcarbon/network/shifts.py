"""Chain trips into likely vehicle shifts to estimate empty (deadhead) miles.

Trips have no vehicle id, so chains are inferred rather than observed. A vehicle is assumed to keep
its fleet and meter vendor, serve one trip at a time, and work within one twelve-hour shift. Each
pickup is matched to the most recently available vehicle in the same zone, falling back to the same
travel area. Only the direct distance between fares is counted, not cruising, so empty miles are
underestimated.

Trips are shuffled once into batches of complete depots (shift, fleet and vendor groups). Oversized
depots are instead partitioned by location and by time blocks of a few minutes. Matches across
blocks use the count of available vehicles carried into each block, and chains are labelled by joins.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import trip_count
from cabcarbon.functions.clock import HOUR, MICROS_PER_SECOND, to_micros, slot
from cabcarbon.functions.formulas import co2_kgs
from cabcarbon.functions.hashing import trip_fingerprint
from cabcarbon.network.areas import detect_travel_areas
from cabcarbon.network.depots import DEPOT_KEYS, Columns, ShiftRules, chain_depots
from cabcarbon.network.small_graphs import IN_MEMORY_EDGE_LIMIT, collect_if_small
from cabcarbon.operators.components import connected_components
from cabcarbon.operators.geography import filter_known_routes
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.operators.ranking import compute_binned_quantiles
from cabcarbon.schemas import DOUBLE, LONG, ROUTE_COLUMNS, TRIP_TIME_COLUMNS, schema
from cabcarbon.sources.scratch import checkpoint, materialize

TRIP_DETAIL_COLUMNS = (
    "vendorid",
    *TRIP_TIME_COLUMNS,
    "trip_distance",
    "co2_grams_per_mile",
)
CHAINED_COLUMNS = ["fleet", "chain", *TRIP_DETAIL_COLUMNS, "empty_miles"]
PLACE_KEYS = [*DEPOT_KEYS, "place"]

# Target number of trips per batch when small depots are processed together.
BATCH_TRIPS = 50_000

SHIFT_RULES = ShiftRules()


def _median_miles_by_zone_pair(trips: DataFrame) -> DataFrame:
    """Return the trip count and median distance per undirected zone pair, lower zone id first."""
    pair = [
        F.least(*ROUTE_COLUMNS).alias("pulocationid"),
        F.greatest(*ROUTE_COLUMNS).alias("dolocationid"),
    ]
    distances = filter_known_routes(trips).select(*pair, "trip_distance")
    medians = compute_binned_quantiles(
        distances, ROUTE_COLUMNS, F.col("trip_distance"), resolution=0.05
    )
    return medians.toDF(*ROUTE_COLUMNS, "trips", "miles")


def _build_trip_events(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Unpivot each trip into a pickup event (-1 available vehicle) and a dropoff event (+1)."""
    return (
        trips.withColumns(
            {
                "start": to_micros("pickup_datetime"),
                "end": to_micros("dropoff_datetime"),
            }
        )
        .selectExpr(
            *DEPOT_KEYS,
            "number",
            "fingerprint",
            "stack(2, -1, start, pulocationid, 1, end, dolocationid) AS (change, moment, zone)",
        )
        .join(areas.toDF("zone", "area"), "zone")
    )


def _match_latest_dropoffs(events: DataFrame, block_seconds: int) -> DataFrame:
    """Return matched pickups, each with the latest available dropoff at its location as ``freed``.

    Available vehicles at a location form a stack whose height is a running sum. As in bracket
    matching, a pickup pairs with the last dropoff that raised the stack to the current height.
    Within a time block, only the first and last event at each height can remain unmatched, and
    only those are passed on to cross-block matching.
    """
    sort_cols = ["ready", F.desc("change"), "fingerprint", "number"]
    block_keys = [*PLACE_KEYS, "block"]

    def with_adjacent_events(df: DataFrame, partition_keys: list[str]) -> DataFrame:
        height_window = Window.partitionBy(*partition_keys, "height").orderBy(
            *sort_cols
        )
        prev_event = F.lag(F.struct("number", "moment", "zone")).over(height_window)
        return df.withColumns(
            {"freed": prev_event, "taker": F.lead("number").over(height_window)}
        )

    events = events.withColumn(
        "block", F.expr(f"ready DIV {block_seconds * MICROS_PER_SECOND}")
    )
    running_sum = F.sum("change").over(
        Window.partitionBy(*block_keys).orderBy(*sort_cols)
    )
    block_events = with_adjacent_events(
        events.withColumn("height", running_sum + F.expr("INT(change < 0)")), block_keys
    )
    block_offset = F.sum("net").over(
        Window.partitionBy(*PLACE_KEYS).orderBy("block")
    ) - F.col("net")
    block_totals = events.groupBy(*block_keys).agg(F.sum("change").alias("net"))
    unmatched = (
        block_events.filter("IF(change < 0, freed IS NULL, taker IS NULL)")
        .join(
            block_totals.select(*block_keys, block_offset.alias("inherited")),
            block_keys,
        )
        .withColumn("height", F.col("height") + F.col("inherited"))
        .drop("inherited")
    )
    combined = block_events.unionByName(with_adjacent_events(unmatched, PLACE_KEYS))
    return combined.filter("change < 0 AND freed IS NOT NULL")


def _link_previous_trips(
    events: DataFrame,
    location_col: str,
    delay_seconds: int,
    distances: DataFrame,
    rules: ShiftRules,
) -> DataFrame:
    """Link pickups one-to-one to ``previous`` trips that ended at the same location.

    The previous trip must have ended at least ``delay_seconds`` before the pickup.
    """
    ready_time = F.expr(
        f"IF(change > 0, moment + {delay_seconds * MICROS_PER_SECOND}, moment)"
    )
    join_condition = F.expr(
        "pulocationid = least(zone, freed.zone) AND dolocationid = greatest(zone, freed.zone)"
    )
    idle_seconds = (F.col("moment") - F.col("freed.moment")) / MICROS_PER_SECOND
    keyed_events = events.withColumns(
        {"ready": ready_time, "place": F.col(location_col)}
    )
    return materialize(
        _match_latest_dropoffs(keyed_events, rules.block_seconds)
        .join(distances, join_condition)
        .filter(idle_seconds <= rules.max_idle_seconds)
        .filter(F.col("miles") <= rules.max_empty_mph * idle_seconds / HOUR)
        .selectExpr("number", "freed.number AS previous", "miles AS empty_miles"),
        "hand-overs",
    )


def _chain_by_joins(
    trips: DataFrame, areas: DataFrame, routes: DataFrame, rules: ShiftRules
) -> DataFrame:
    """Chain trips using joins, which handles any depot size but shuffles at every step."""
    events = _build_trip_events(trips, broadcast_if_small(areas))
    distances = broadcast_if_small(routes)
    zone_links = _link_previous_trips(
        events, "zone", rules.seconds_within_zone, distances, rules
    )
    matched = zone_links.selectExpr(
        "stack(2, number, -1, previous, 1) AS (number, change)"
    )
    unmatched = events.join(matched, matched.columns, "left_anti")
    links = zone_links.union(
        _link_previous_trips(
            unmatched, "area", rules.seconds_within_area, distances, rules
        )
    )
    chains = connected_components(links.select("number", "previous")).toDF(
        "number", "chain"
    )
    return (
        trips.join(links, "number", "left")
        .join(chains, "number", "left")
        .selectExpr(
            "fleet",
            "coalesce(chain, number) AS chain",
            *TRIP_DETAIL_COLUMNS,
            "coalesce(empty_miles, 0D) AS empty_miles",
        )
    )


def _chain_in_batches(
    trips: DataFrame, areas: Columns, routes: Columns, rules: ShiftRules
) -> DataFrame:
    """Chain trips with a single shuffle. Each depot must fit in one task."""
    sc = trips.sparkSession.sparkContext
    broadcast_lookups = sc.broadcast((areas, routes))
    num_batches = max(trips.count() // BATCH_TRIPS, sc.defaultParallelism)
    fields = schema(trips.schema, chain=LONG, empty_miles=DOUBLE)

    def chain_batch(batch: pa.Table) -> pa.Table:
        return chain_depots(batch, *broadcast_lookups.value, rules).select(
            CHAINED_COLUMNS
        )

    batched = trips.withColumn(
        "batch", F.pmod(F.xxhash64(*DEPOT_KEYS), F.lit(num_batches))
    ).groupBy("batch")
    return batched.applyInArrow(
        chain_batch, schema(**{name: fields[name].dataType for name in CHAINED_COLUMNS})
    )


def _find_depots_to_split(trips: DataFrame, rules: ShiftRules) -> DataFrame:
    """Return the hash of each ``depot`` that is too large for a task or has a null fleet or time."""
    has_nulls = F.expr(
        " OR ".join(f"{name} IS NULL" for name in ("fleet", *TRIP_TIME_COLUMNS))
    )
    needs_split = (F.count("*") > rules.depot_trips) | F.bool_or(has_nulls)
    depots = trips.groupBy(F.xxhash64(*DEPOT_KEYS).alias("depot")).agg(
        needs_split.alias("is_split")
    )
    return checkpoint(depots.filter("is_split").select("depot"))


def chain_trips(trips: DataFrame, rules: ShiftRules = SHIFT_RULES) -> DataFrame:
    """Return each trip with its ``chain`` id and the ``empty_miles`` driven to its pickup."""
    offset_pickup_time = f"pickup_datetime - INTERVAL '{rules.first_shift_hour}' HOUR"
    keyed_trips = trips.select(
        slot(offset_pickup_time, rules.shift_hours * HOUR).alias("shift"),
        "fleet",
        F.coalesce(F.col("vendorid").cast("string"), F.lit("")).alias("vendor"),
        trip_fingerprint().alias("fingerprint"),
        F.monotonically_increasing_id().alias("number"),
        *ROUTE_COLUMNS,
        *TRIP_DETAIL_COLUMNS,
    )
    shift_trips = materialize(keyed_trips, "shift-trips")
    routes = checkpoint(_median_miles_by_zone_pair(shift_trips))
    areas = checkpoint(detect_travel_areas(routes))
    lookups = [
        collect_if_small(table, IN_MEMORY_EDGE_LIMIT) for table in (areas, routes)
    ]
    if None in lookups:
        return _chain_by_joins(shift_trips, areas, routes, rules)
    if (split_depots := _find_depots_to_split(shift_trips, rules)).isEmpty():
        return _chain_in_batches(shift_trips, *lookups, rules)

    split_depots = broadcast_if_small(split_depots)
    join_condition = F.xxhash64(*DEPOT_KEYS) == F.col("depot")
    batch_chains = _chain_in_batches(
        shift_trips.join(split_depots, join_condition, "left_anti"), *lookups, rules
    )
    join_chains = _chain_by_joins(
        shift_trips.join(split_depots, join_condition, "left_semi"),
        areas,
        routes,
        rules,
    )
    return batch_chains.union(join_chains)


def summarize_vehicle_shifts(chained_trips: DataFrame) -> DataFrame:
    """Aggregate ``chain_trips`` output into one row per chain, with fare and empty miles and CO2."""
    return (
        chained_trips.groupBy("chain", "fleet", "vendorid")
        .agg(
            F.min("pickup_datetime").alias("shift_start"),
            F.max("dropoff_datetime").alias("shift_end"),
            trip_count(),
            F.sum("trip_distance").alias("fare_miles"),
            F.sum("empty_miles").alias("empty_miles"),
            F.sum(F.expr(co2_kgs("trip_distance"))).alias("fare_kg"),
            F.sum(F.expr(co2_kgs("empty_miles"))).alias("empty_kg"),
        )
        .drop("chain")
    )
