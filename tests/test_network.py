"""Test in-memory and distributed zone graph algorithms against linear algebra and brute-force references."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from cabcarbon.network import areas, flow_rank, paths, shifts
from cabcarbon.network.small_graphs import IN_MEMORY_EDGE_LIMIT
from cabcarbon.queries import network
from cabcarbon.schemas import LONG, ROUTE_COLUMNS, schema
from cabcarbon.sources.literals import create_literal_df
from tests.builders import (
    co2_trips,
    offset_timestamp,
    collect_records,
    make_trip,
    values,
)
from tests.comparison import assert_same_rows
from tests.plans import get_explain_output, session_settings

IN_MEMORY_AND_DISTRIBUTED = pytest.mark.parametrize(
    "limit", [IN_MEMORY_EDGE_LIMIT, 0], ids=["memory", "cluster"]
)


def compute_stationary_distribution(routes, damping):
    zones, indexes = np.unique(np.array(routes), return_inverse=True)
    counts = np.zeros((len(zones), len(zones)))
    np.add.at(counts, tuple(indexes.reshape(-1, 2).T), 1)
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = damping * counts / counts.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(zones)
    return dict(zip(zones, np.linalg.matrix_power(transition_matrix, 1024)[0]))


def compute_shortest_paths(trips):
    """Return the lowest-CO2 path costs from one fleet's busiest zone, using Floyd-Warshall."""
    origin = trips.pulocationid.value_counts().sort_index().idxmax()
    edge_weights = (
        trips.groupby(list(ROUTE_COLUMNS))
        .kg.agg(["mean", "size"])
        .query("size >= 3")["mean"]
    )
    zones = sorted({zone for edge in edge_weights.index for zone in edge})
    cost = (
        edge_weights.unstack()
        .reindex(index=zones, columns=zones)
        .fillna(np.inf)
        .to_numpy()
    )
    for via in range(len(zones)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    costs_from_origin = zip(zones, cost[zones.index(origin)])
    return {
        zone: kg for zone, kg in costs_from_origin if zone != origin and np.isfinite(kg)
    }


@IN_MEMORY_AND_DISTRIBUTED
def test_flow_rank_handles_self_loops_and_dangling_nodes(spark, limit):
    routes = [(1, 1), (1, 2), (1, 2), (2, 3), (3, 1), (3, 4), (5, 1)]
    rows = [
        make_trip(offset_timestamp(n), route=route)
        for n, route in enumerate([*routes, (6, None)])
    ]
    ranked_df = flow_rank.flow_rank(co2_trips(spark, rows), 0.3, 1e-6, limit)
    assert dict(values(ranked_df, "locationid", "score")) == pytest.approx(
        compute_stationary_distribution(routes, 0.3), abs=1e-6
    )
    assert values(ranked_df, "locationid", "departures", "arrivals")[3:] == [
        (4, 0, 1),
        (5, 1, 0),
    ]


def test_sample_flow_rank_matches_stationary_distribution(
    spark, sample_folder, sample_trips
):
    expected = compute_stationary_distribution(
        sample_trips[list(ROUTE_COLUMNS)].dropna(), 0.85
    )
    actual = values(network.zone_flow_rank(spark, sample_folder), "locationid", "score")
    assert dict(actual) == pytest.approx(expected, rel=1e-9)


@IN_MEMORY_AND_DISTRIBUTED
def test_lower_co2_multi_hop_path_is_preferred_to_direct_route(spark, limit):
    edge_miles = {(1, 2): 2.5, (2, 3): 2.5, (3, 4): 2.5, (1, 4): 25.0, (4, 5): 5.0}
    edge_miles |= {(5, 1): 1.0, (8, 9): 1.0}
    rows = [
        make_trip(offset_timestamp(n), miles=miles, route=edge)
        for edge, miles in edge_miles.items()
        for n in range(3)
    ]
    rows += [make_trip(offset_timestamp(n), miles=0.1, route=(1, 5)) for n in range(2)]
    paths_df = paths.lowest_co2_paths(co2_trips(spark, rows), in_memory_limit=limit)
    assert values(paths_df, "origin_id", "locationid", "path_kg", "direct_kg") == [
        (1, 2, 1.0, 1.0),
        (1, 3, 2.0, None),
        (1, 4, 3.0, 10.0),
        (1, 5, 5.0, None),
    ]


def test_sample_paths_match_floyd_warshall(spark, sample_folder, sample_trips):
    paths_df = network.lowest_co2_paths(spark, sample_folder)
    for fleet, trips in sample_trips.groupby("fleet"):
        fleet_paths = dict(
            values(paths_df.where(paths_df.fleet == fleet), "locationid", "path_kg")
        )
        assert fleet_paths == pytest.approx(compute_shortest_paths(trips))


@IN_MEMORY_AND_DISTRIBUTED
def test_detects_planted_travel_areas(spark, limit):
    rng = random.Random(0)
    flows = [
        (a, b, rng.randint(20, 40) if a // 6 == b // 6 else rng.randint(1, 2))
        for a, b in combinations(range(18), 2)
    ]
    routes_df = create_literal_df(
        spark, flows, schema(pulocationid=LONG, dolocationid=LONG, trips=LONG)
    )
    areas_df = areas.detect_travel_areas(routes_df, in_memory_limit=limit)
    assert values(areas_df, "locationid", "area_id") == [
        (zone, zone // 6 * 6) for zone in range(18)
    ]


def test_in_memory_and_distributed_areas_match_on_random_graph(spark):
    rng = random.Random(1)
    flows = [(*rng.choices(range(-5, 25), k=2), rng.randint(1, 4)) for _ in range(90)]
    routes_df = create_literal_df(
        spark, flows, schema(pulocationid=LONG, dolocationid=LONG, trips=LONG)
    )
    assert_same_rows(
        areas.detect_travel_areas(routes_df, in_memory_limit=0),
        areas.detect_travel_areas(routes_df),
    )


def test_sample_areas_have_high_modularity_and_preserve_totals(
    spark, sample_folder, sample_trips
):
    routed_trips = sample_trips.dropna(subset=list(ROUTE_COLUMNS))
    zones = network.zone_communities(spark, sample_folder).toPandas()
    assert sorted(zones.locationid) == sorted(
        np.unique(routed_trips[list(ROUTE_COLUMNS)])
    )
    assert (zones.kg_within + zones.kg_leaving).sum() == pytest.approx(
        routed_trips.kg.sum()
    )
    area_by_zone = zones.set_index("locationid").area_id
    endpoint_areas = routed_trips[list(ROUTE_COLUMNS)].apply(
        lambda zone_ids: zone_ids.map(area_by_zone)
    )
    intra_area_share = (
        endpoint_areas.pulocationid == endpoint_areas.dolocationid
    ).mean()
    random_baseline = (endpoint_areas.stack().value_counts(normalize=True) ** 2).sum()
    assert intra_area_share == pytest.approx(
        zones.trips_within.sum() / len(routed_trips)
    )
    assert intra_area_share > 0.5
    assert intra_area_share - random_baseline >= 0.42

    flows = network.travel_area_flows(spark, sample_folder).toPandas()
    assert flows.trips.sum() == len(routed_trips)
    assert flows.query("from_area == to_area").trips.sum() == zones.trips_within.sum()


def test_consecutive_trips_are_chained_into_one_shift(spark):
    stops = [1, 2, 1, 2, 1, 2, 1]
    shift_trips = [
        make_trip(offset_timestamp(900 * n), 600, 2.0, route)
        for n, route in enumerate(pairwise(stops))
    ]
    adjacent_zone_trip = make_trip(offset_timestamp(900 * 7), 600, 2.0, (2, 2))
    intra_zone_trips = [
        make_trip(offset_timestamp(90_000), 300, 0.5, (z, z), vendorid=v)
        for z in (1, 2)
        for v in (2, None)
    ]
    other_area_trips = [
        make_trip(offset_timestamp(-90_000 * n), route=(8, 9)) for n in range(1, 30)
    ]
    chained_df = shifts.chain_trips(
        co2_trips(
            spark,
            [*shift_trips, adjacent_zone_trip, *intra_zone_trips, *other_area_trips],
        )
    )
    multi_trip_shifts_df = shifts.summarize_vehicle_shifts(chained_df).where(
        "trips > 1"
    )
    assert values(multi_trip_shifts_df, "trips", "fare_miles", "empty_miles") == [
        (7, 14.0, 5 * 0.5 + 2.0)
    ]


def build_chains_sequentially(trips, rules):
    """Build reference chains with a stack of idle vehicles, matching per zone and then across a single area."""
    predecessors = {}
    for by_zone, delay in (
        (True, rules.seconds_within_zone),
        (False, rules.seconds_within_area),
    ):
        ids_with_successor, idle_vehicles = set(predecessors.values()), defaultdict(
            list
        )
        events = [
            (t[0], 1, n, t[2]) for n, t in enumerate(trips) if n not in predecessors
        ]
        events += [
            (t[1] + delay, 0, n, t[3])
            for n, t in enumerate(trips)
            if n not in ids_with_successor
        ]
        for event_time, is_pickup, trip_id, zone in sorted(events):
            stack = idle_vehicles[by_zone and zone]
            if not is_pickup:
                stack.append(trip_id)
            elif (
                stack
                and 120 <= event_time - trips[previous_id := stack.pop()][1] <= 3_600
            ):
                predecessors[trip_id] = previous_id
    chains = defaultdict(list)
    for trip_id, trip in enumerate(trips):
        while trip_id in predecessors:
            trip_id = predecessors[trip_id]
        chains[trip_id].append(offset_timestamp(trip[0]))
    return sorted(map(sorted, chains.values()))


@pytest.mark.parametrize(
    ("block_seconds", "partitions"), [(7, 5), (300, 1), (10**6, 3)]
)
def test_dense_day_chains_match_sequential_reference_for_any_partitioning(
    spark, block_seconds, partitions
):
    rng = random.Random(0)
    rules = shifts.ShiftRules(block_seconds=block_seconds)
    starts = [rng.uniform(0, 20_000) for _ in range(3_000)]
    routes = [(1, 2), (2, 3), (3, 1), (1, 3)]
    trips = [
        (start, start + rng.uniform(90, 900), *rng.choice(routes)) for start in starts
    ]
    trips += [
        (-90_000.0 * zone, -90_000.0 * zone + 300, zone, zone) for zone in (1, 2, 3)
    ]
    rows = [
        make_trip(offset_timestamp(start), end - start, 1.0, route)
        for start, end, *route in trips
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        chained_trips = shifts.chain_trips(co2_trips(spark, rows), rules).toPandas()
    actual_chains = chained_trips.groupby("chain").pickup_datetime.agg(sorted)
    assert sorted(actual_chains) == build_chains_sequentially(trips, rules)
    assert chained_trips.empty_miles.sum() == len(trips) - len(actual_chains)


def test_chains_satisfy_shift_rules_and_preserve_trip_count(awkward):
    rules = shifts.ShiftRules()
    rows = collect_records(
        shifts.chain_trips(awkward.co2_trips()).orderBy("chain", "pickup_datetime")
    )
    assert len(rows) == awkward.co2_trips().count()
    links = [(a, b) for a, b in pairwise(rows) if a["chain"] == b["chain"]]
    assert links
    for previous_trip, next_trip in links:
        idle_seconds = (
            next_trip["pickup_datetime"] - previous_trip["dropoff_datetime"]
        ).total_seconds()
        assert rules.seconds_within_zone <= idle_seconds < rules.max_idle_seconds + 1
        assert next_trip["empty_miles"] <= rules.max_empty_mph * idle_seconds / 3600
        assert previous_trip["vendorid"] == next_trip["vendorid"]


def test_unskewed_depots_are_chained_with_one_shuffle(awkward):
    plan = get_explain_output(shifts.chain_trips(awkward.co2_trips()))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    ("depot_trips", "block_seconds"), [(0, 7), (500, 300), (0, 10**6)]
)
def test_splitting_skewed_depots_preserves_chains(
    spark, warehouse, depot_trips, block_seconds
):
    rng = random.Random(1)
    zones = [1, 1, 2, 2, 3, 4, 5, None]
    rows = [
        make_trip(
            offset_timestamp(rng.randrange(15_000, 27_000, 60)),
            rng.randrange(60, 900, 60),
            rng.choice([0.5, 1.0, 4.0]),
            rng.choices(zones, k=2),
            vendorid=rng.choice([1, 1, 1, 1, 2, None]),
        )
        for _ in range(3_000)
    ]
    trips_df = warehouse.save("trips", co2_trips(spark, rows))
    split_rules = shifts.ShiftRules(
        depot_trips=depot_trips, block_seconds=block_seconds
    )
    expected = shifts.chain_trips(trips_df).toArrow()
    assert len(expected["chain"].unique()) < expected.num_rows / 2
    assert_same_rows(shifts.chain_trips(trips_df, split_rules), expected)


def test_trips_with_null_zones_form_single_trip_chains(spark):
    trips_df = co2_trips(
        spark,
        [make_trip(offset_timestamp(2_000 * n), route=(None, None)) for n in range(3)],
    )
    assert values(
        shifts.summarize_vehicle_shifts(shifts.chain_trips(trips_df)), "trips"
    ) == [1, 1, 1]
