"""Estimate the effect of pickup hour on trip CO2, controlling for pickup zone.

This is a least-squares fit with hour and zone fixed effects. Demeaning trips within each zone
eliminates the zone effects from the normal equations. That step runs in Spark, leaving 24 equations
per fleet to solve on the driver, regardless of the number of zones and trips.
"""

from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_columns, total_kg, trip_count
from cabcarbon.schemas import DOUBLE, LONG, STRING, schema
from cabcarbon.sources.literals import create_literal_df

HOURS = range(24)
ADJUSTED_MEANS_SCHEMA = schema(
    fleet=STRING, hour_of_day=LONG, trips=LONG, avg_kg=DOUBLE, adjusted_avg_kg=DOUBLE
)


def _build_normal_equations(trips: DataFrame) -> DataFrame:
    """Build one equation per fleet and hour. Each window partition has at most 24 hourly totals.

    ``excess`` is the hour's total CO2 after subtracting the zone means, and ``overlap`` measures
    how much it shares pickup zones with each hour of the day.
    """
    zone_window = Window.partitionBy("fleet", "pulocationid")
    overlap_exprs = [
        f"sum(trips / zone_trips * coalesce(zone_hours[{hour}], 0))" for hour in HOURS
    ]
    return (
        trips.filter("pulocationid IS NOT NULL")
        .groupBy("fleet", "pulocationid", "hour_of_day")
        .agg(trip_count(), total_kg())
        .select(
            "*",
            F.sum("trips").over(zone_window).alias("zone_trips"),
            F.sum("total_kg").over(zone_window).alias("zone_kg"),
            F.collect_list(F.struct("hour_of_day", "trips"))
            .over(zone_window)
            .alias("zone_hours"),
        )
        .withColumn("zone_hours", F.map_from_entries("zone_hours"))
        .groupBy("fleet", "hour_of_day")
        .agg(
            F.expr("sum(total_kg - trips * zone_kg / zone_trips) AS excess"),
            F.expr(f"array({', '.join(overlap_exprs)}) AS overlap"),
            *sum_columns("trips", "total_kg"),
        )
    )


def _solve_hour_effects(equations: Sequence[Row]) -> np.ndarray:
    """Solve one fleet's normal equations for the hour effects.

    The effects are identified only up to a constant within each connected component of hours
    linked by shared zones. Adding the component's trip shares to its equations constrains the
    trip-weighted effects to sum to 0.
    """
    hours = [row.hour_of_day for row in equations]
    trip_counts = np.array([row.trips for row in equations], dtype=float)
    overlap = np.array([row.overlap for row in equations])[:, hours]
    component_trips = np.linalg.matrix_power(overlap > 0, len(hours)) * trip_counts
    trip_shares = component_trips / component_trips.sum(axis=1, keepdims=True)
    coefficient_matrix = (
        np.eye(len(hours)) - overlap / trip_counts[:, None] + trip_shares
    )
    return np.linalg.solve(
        coefficient_matrix, np.array([row.excess for row in equations]) / trip_counts
    )


def zone_adjusted_hour_means(trips: DataFrame) -> DataFrame:
    """Compute raw and zone-adjusted (fleet mean plus hour effect) mean CO2 per fleet and hour."""
    rows = []
    for fleet, group in groupby(
        sorted(_build_normal_equations(trips).collect()), attrgetter("fleet")
    ):
        equations = list(group)
        fleet_mean = sum(row.total_kg for row in equations) / sum(
            row.trips for row in equations
        )
        rows += [
            (
                fleet,
                row.hour_of_day,
                row.trips,
                row.total_kg / row.trips,
                fleet_mean + effect,
            )
            for row, effect in zip(equations, _solve_hour_effects(equations))
        ]
    return create_literal_df(trips.sparkSession, rows, ADJUSTED_MEANS_SCHEMA)
