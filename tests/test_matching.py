"""Brute-force checks for operators that avoid pairwise joins and full per-group sorts."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from cabcarbon.operators import pooling, ranking, resends
from cabcarbon.operators.components import connected_components
from cabcarbon.schemas import (
    DOUBLE,
    LONG,
    ROUTE_COLUMNS,
    TRIP_TIME_COLUMNS,
    TIMESTAMP_NTZ,
    schema,
)
from cabcarbon.sources.literals import create_literal_df
from cabcarbon.streaming import spells
from tests.builders import co2_trips, offset_timestamp, make_trip, values

BEFORE_MIDNIGHT = datetime(2024, 1, 1, 23, 30)


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(150), 150)))
    edges += [(399, leaf) for leaf in range(150, 200)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    actual_df = connected_components(
        create_literal_df(spark, edges, schema(a=LONG, b=LONG))
    )
    labels = find_connected_components(range(400), edges)
    expected = [(node, label) for node, label in labels.items() if node != label]
    assert values(actual_df, "node", "component") == expected


def test_long_chain_converges_to_one_component(spark):
    actual_df = connected_components(
        spark.range(10_000).selectExpr("id", "id + 1 AS next")
    )
    assert values(actual_df, "component") == [0] * 10_000


@pytest.mark.parametrize("step", [1, 20])
def test_resent_clusters_match_brute_force_components(spark, step):
    rng = random.Random(step)
    rows = [
        make_trip(
            offset_timestamp(rng.randrange(0, 3600, step), BEFORE_MIDNIGHT),
            seconds=rng.randrange(600, 1200, step) + rng.choice([0, 0, 1e-6]),
            tip_amount=float(i),
        )
        for i in range(400)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if all(
            abs(rows[a][column] - rows[b][column]) <= timedelta(seconds=60)
            for column in TRIP_TIME_COLUMNS
        )
    ]
    labels = find_connected_components(range(len(rows)), edges)
    expected = []
    for cluster, size in Counter(labels.values()).items():
        members = [rows[index] for index, label in labels.items() if label == cluster]
        pickups, dropoffs = (
            [row[column] for row in members] for column in TRIP_TIME_COLUMNS
        )
        if size > 1:
            expected.append(
                (min(pickups), max(pickups), min(dropoffs), size, 4.0 * (size - 1))
            )
    actual_df = resends.find_resent_clusters(co2_trips(spark, rows))
    assert values(actual_df, *actual_df.columns[-5:]) == sorted(expected)


@pytest.mark.parametrize(("wait", "seats"), [(300, 4), (100, 6)])
def test_poolable_trips_match_brute_force_search(spark, wait, seats):
    rng = random.Random(wait)
    rows = [
        make_trip(
            offset_timestamp(
                rng.randrange(0, 30_000, 100) + rng.choice([0, 0, 1e-6]),
                BEFORE_MIDNIGHT,
            ),
            seconds=rng.choice([600, 600, 700]),
            route=rng.choice([(1, 2), (1, 2), (2, 1), (1, None)]),
            fleet=rng.choice(["yellow", "green"]),
            passenger_count=rng.choice([-1, 1, 2, 2, 3, 3, 4, 5]),
            tip_amount=float(i),
        )
        for i in range(500)
    ]

    def can_pool(left, right):
        passenger_counts = [left["passenger_count"], right["passenger_count"]]
        return (
            all(
                left[column] is not None and left[column] == right[column]
                for column in ROUTE_COLUMNS
            )
            and abs(left["pickup_datetime"] - right["pickup_datetime"])
            <= timedelta(seconds=wait)
            and min(passenger_counts) > 0
            and sum(passenger_counts) <= seats
            and any(left[column] != right[column] for column in TRIP_TIME_COLUMNS)
        )

    poolable_rows = [row for row in rows if any(can_pool(row, other) for other in rows)]
    expected = Counter(
        (row["fleet"], row["pickup_datetime"].hour) for row in poolable_rows
    )
    actual_df = pooling.poolable_trips(co2_trips(spark, rows), wait, seats)
    counts = values(actual_df, "fleet", "hour_of_day", "poolable_trips")
    assert Counter({(fleet, hour): count for fleet, hour, count in counts}) == expected


def test_sessions_spanning_blocks_and_batches_match_sequential_scan(spark):
    gap_seconds, rng = 2, random.Random(0)
    block_seconds = gap_seconds * spells.SLOTS_PER_BLOCK
    random_offsets = rng.choices(range(30 * block_seconds), k=12 * block_seconds)
    offsets = random_offsets + list(
        range(40 * block_seconds, 43 * block_seconds, gap_seconds)
    )
    rng.shuffle(offsets)
    input_schema = schema(
        pulocationid=LONG, pickup_datetime=TIMESTAMP_NTZ, trip_co2_kgs=DOUBLE
    )
    first_batch_df, second_batch_df = (
        spells.aggregate_by_slot(
            create_literal_df(
                spark, [(1, offset_timestamp(t), 1.0) for t in batch], input_schema
            ),
            gap_seconds,
        )
        for batch in (offsets[::2], offsets[1::2])
    )
    sorted_offsets = np.sort(offsets)
    sessions = [
        session.tolist()
        for session in np.split(
            sorted_offsets, np.flatnonzero(np.diff(sorted_offsets) > gap_seconds) + 1
        )
    ]
    expected = [
        (offset_timestamp(session[0]), offset_timestamp(session[-1]), len(session))
        for session in sessions
        if len(session) >= 3
    ]
    actual_df = spells.sessionize(first_batch_df.union(second_batch_df), gap_seconds, 3)
    assert values(actual_df, "first_pickup", "last_pickup", "trips") == expected


def test_percentiles_of_continuous_and_tied_values_are_exact(spark):
    rng = np.random.default_rng(0)
    groups = {
        1: rng.normal(0, 50, 3000),
        2: rng.integers(0, 3, 500) * 1.0,
        3: np.array([7.0]),
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    input_df = create_literal_df(spark, rows, schema(key=LONG, x=DOUBLE))
    ranks_df = ranking.compute_value_ranks(input_df, ["key"], "x")
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.99, "most": 1.0}
    actual_df = ranks_df.groupBy("key").agg(
        *(
            ranking.interpolated_percentile("x", probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
    for key, *percentiles in values(actual_df, "key", *probabilities):
        assert percentiles == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


def test_binned_quantiles_are_accurate_and_independent_of_partitioning(spark):
    samples = np.random.default_rng(0).normal(0, 1, 5000)
    input_df = create_literal_df(
        spark, [(1, x) for x in [*samples, None]], schema(key=LONG, x=DOUBLE)
    )
    original_result, repartitioned_result = (
        values(
            ranking.compute_binned_quantiles(df, ["key"], df.x, 0.01, 0.9),
            "rows",
            "quantile",
        )
        for df in (input_df, input_df.repartition(7))
    )
    assert (
        original_result
        == repartitioned_result
        == [(5000, pytest.approx(np.quantile(samples, 0.9), abs=0.011))]
    )
