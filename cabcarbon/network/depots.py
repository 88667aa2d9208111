"""Chain the trips of complete depots within a single task.

A depot is the group of trips sharing a shift, fleet and meter vendor. Chains never span depots, so
a task holding a complete depot can match and label its trips without another shuffle.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from cabcarbon.functions.clock import HOUR, MICROS_PER_SECOND
from cabcarbon.schemas import ROUTE_COLUMNS, TRIP_TIME_COLUMNS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEPOT_KEYS = ["shift", "fleet", "vendor"]

Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class ShiftRules:
    """Constraints for assigning consecutive trips to the same vehicle.

    A depot with more than ``depot_trips`` trips is partitioned across tasks by location and by
    time blocks of ``block_seconds``. Neither setting affects the resulting chains.
    """

    shift_hours: int = 12
    first_shift_hour: int = 5
    seconds_within_zone: int = 60
    seconds_within_area: int = 600
    max_idle_seconds: int = 3_600
    max_empty_mph: float = 30.0
    block_seconds: int = 300
    depot_trips: int = 500_000


def _match_lifo(
    location: np.ndarray, ready_time: np.ndarray, is_dropoff: np.ndarray
) -> np.ndarray:
    """Match events per location in LIFO order. Return two index rows: dropoffs and pickups."""
    order = np.lexsort([ready_time, location])
    height = np.cumsum(np.where(is_dropoff[order], 1, -1)) + ~is_dropoff[order]
    by_height = np.lexsort([height, location[order]])
    order = order[by_height]
    height = height[by_height]
    prev_idx, next_idx = order[:-1], order[1:]
    is_same_level = (location[prev_idx] == location[next_idx]) & (
        height[:-1] == height[1:]
    )
    return np.stack([prev_idx, next_idx])[
        :, is_same_level & is_dropoff[prev_idx] & ~is_dropoff[next_idx]
    ]


def _propagate_min(values: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """Return the minimum value reachable from each row via ``pointers``, using pointer jumping."""
    for _ in range(len(pointers).bit_length()):
        values = np.minimum(values, values[pointers])
        pointers = pointers[pointers]
    return values


def chain_depots(
    trips: pa.Table, areas: Columns, routes: Columns, rules: ShiftRules
) -> pa.Table:
    """Add ``chain`` (the lowest trip ``number`` in the chain) and ``empty_miles`` to each trip."""
    zones = pa.array(areas["locationid"])

    def get_zone_indices(ids: pa.ChunkedArray | np.ndarray) -> np.ndarray:
        return pc.index_in(ids, zones).fill_null(-1).to_numpy().astype(np.int64)

    def encode_zone_pair(zone_a: np.ndarray, zone_b: np.ndarray) -> np.ndarray:
        return np.minimum(zone_a, zone_b) * len(zones) + np.maximum(zone_a, zone_b)

    # Tie-break order for simultaneous events: dropoffs before pickups, then by fingerprint.
    trips = trips.sort_by([("fingerprint", "ascending"), ("number", "ascending")])
    row_idx = np.arange(trips.num_rows)
    trip_idx = np.tile(row_idx, 2)
    is_dropoff = np.repeat([True, False], len(row_idx))
    event_time = np.concatenate(
        [trips[name].cast(pa.int64()).to_numpy() for name in TRIP_TIME_COLUMNS[::-1]]
    )
    zone_idx = np.concatenate(
        [get_zone_indices(trips[name]) for name in ROUTE_COLUMNS[::-1]]
    )
    depot_idx = (
        trips.select(DEPOT_KEYS)
        .to_pandas()
        .groupby(DEPOT_KEYS)
        .ngroup()
        .to_numpy()[trip_idx]
    )
    route_keys = pd.Index(
        encode_zone_pair(*(get_zone_indices(routes[name]) for name in ROUTE_COLUMNS))
    )

    prev_trip = row_idx.copy()
    next_trip = row_idx.copy()
    empty_miles = np.zeros(len(row_idx))
    is_candidate = zone_idx >= 0
    for zone_to_location, delay_seconds in (
        (np.arange(len(zones)), rules.seconds_within_zone),
        (get_zone_indices(areas["area_id"]), rules.seconds_within_area),
    ):
        events = np.flatnonzero(is_candidate)
        location = depot_idx[events] * len(zones) + zone_to_location[zone_idx[events]]
        ready_time = event_time[events] + is_dropoff[events] * (
            delay_seconds * MICROS_PER_SECOND
        )
        dropoff, pickup = events[_match_lifo(location, ready_time, is_dropoff[events])]
        idle_seconds = (event_time[pickup] - event_time[dropoff]) / MICROS_PER_SECOND
        route_idx = route_keys.get_indexer(
            encode_zone_pair(zone_idx[dropoff], zone_idx[pickup])
        )
        miles = np.where(route_idx >= 0, routes["miles"][route_idx], np.nan)
        is_feasible = (idle_seconds <= rules.max_idle_seconds) & (
            miles <= rules.max_empty_mph * idle_seconds / HOUR
        )
        dropoff = dropoff[is_feasible]
        pickup = pickup[is_feasible]
        prev_trip[trip_idx[pickup]], next_trip[trip_idx[dropoff]] = (
            trip_idx[dropoff],
            trip_idx[pickup],
        )
        empty_miles[trip_idx[pickup]] = miles[is_feasible]
        is_candidate[dropoff] = is_candidate[pickup] = False

    trip_ids = trips["number"].to_numpy()
    chain_ids = np.minimum(
        _propagate_min(trip_ids, prev_trip), _propagate_min(trip_ids, next_trip)
    )
    return trips.append_column("chain", [chain_ids]).append_column(
        "empty_miles", [empty_miles]
    )
