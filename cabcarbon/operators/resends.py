"""Detection of near-duplicate trips that a meter resent with slightly shifted timestamps.

Trips with equal ``MATCH_COLUMNS`` are treated as (pickup, dropoff) points, with an edge between two
points if they are within the tolerance on both axes. Clusters are the connected components. They
are computed exactly, without enumerating all pairs, in three steps:

1. Group points that are consecutive by pickup time and share an edge into a *run*. Drop points
   with no nearby pickup, which is nearly all of them.
2. Use a grid with cell size equal to the tolerance to generate at most five edges per point. These
   connect the same runs as the full edge set.
3. Merge the runs using connected components.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import trip_count
from cabcarbon.functions.clock import MICROS_PER_SECOND, from_micros, to_micros
from cabcarbon.operators.components import connected_components
from cabcarbon.schemas import ROUTE_COLUMNS
from cabcarbon.sources.scratch import checkpoint

MATCH_COLUMNS = ("fleet", "vendorid", *ROUTE_COLUMNS, "trip_distance")

# Length of the time blocks that partition run detection, as a multiple of the tolerance.
BLOCK_LENGTH_IN_TOLERANCES = 360

# The cell itself and half of its neighbours; the other half is covered by symmetry.
NEIGHBOUR_CELL_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def _assign_points_to_runs(trips: DataFrame, tolerance_micros: int) -> DataFrame:
    """Return candidate cluster points with their ``run``, identified by the run's first point."""
    block_micros = tolerance_micros * BLOCK_LENGTH_IN_TOLERANCES
    pickup_window = Window.partitionBy("block", *MATCH_COLUMNS).orderBy("start", "end")
    start, end = F.col("start"), F.col("end")
    is_near_previous = start - F.lag(start).over(pickup_window) <= tolerance_micros
    is_near_next = F.lead(start).over(pickup_window) - start <= tolerance_micros
    is_near_boundary = ~(start % block_micros).between(
        tolerance_micros, block_micros - tolerance_micros - 1
    )
    continues_run = is_near_previous & (
        F.abs(end - F.lag(end).over(pickup_window)) <= tolerance_micros
    )
    new_run_id = F.when(
        F.expr("continues_run IS NOT TRUE"), F.struct("start", "end", *MATCH_COLUMNS)
    )
    return (
        trips.dropna(subset=MATCH_COLUMNS)
        .groupBy(
            to_micros("pickup_datetime").alias("start"),
            to_micros("dropoff_datetime").alias("end"),
            *MATCH_COLUMNS,
        )
        .agg(trip_count(), F.max("trip_co2_kgs").alias("kg"))
        .withColumn("block", F.expr(f"start DIV {block_micros}"))
        .withColumns(
            {
                "continues_run": continues_run,
                "may_be_linked": is_near_previous | is_near_next | is_near_boundary,
            }
        )
        .filter("may_be_linked OR trips > 1")
        .withColumn("run", F.last(new_run_id, ignorenulls=True).over(pickup_window))
        .select("run", "start", "end", "trips", "kg")
    )


def _build_run_edges(points: DataFrame, tolerance_micros: int) -> DataFrame:
    """Build edges between runs, linking each point to at most one point per neighbouring cell.

    All points in a cell are connected, so one edge per cell is enough. A neighbour is within
    tolerance if and only if its in-cell coordinates, multiplied by the cell offset, do not exceed
    the point's on either axis. Sorting by x with a running minimum of y checks this in one sweep.
    """
    stack_args = ", ".join(
        f"{dx}, {dy}, {is_neighbour}"
        for dx, dy in NEIGHBOUR_CELL_OFFSETS
        for is_neighbour in (0, 1)
    )
    cell_points = points.selectExpr(
        "*",
        f"stack({2 * len(NEIGHBOUR_CELL_OFFSETS)}, {stack_args}) AS (dx, dy, is_neighbour)",
    ).selectExpr(
        "*",
        *(f"run.{name}" for name in MATCH_COLUMNS),
        f"start DIV {tolerance_micros} - is_neighbour * dx AS cell_x",
        f"end DIV {tolerance_micros} - is_neighbour * dy AS cell_y",
        f"start % {tolerance_micros} * dx AS x",
        f"end % {tolerance_micros} * dy AS y",
    )
    sweep_window = Window.partitionBy(
        "cell_x", "cell_y", "dx", "dy", *MATCH_COLUMNS
    ).orderBy("x")
    best_neighbour = F.min(
        F.when(F.col("is_neighbour") == 1, F.struct("y", "run"))
    ).over(sweep_window)
    return (
        cell_points.withColumn("best", best_neighbour)
        .filter("is_neighbour = 0 AND best.y <= y")
        .selectExpr("run", "best.run AS linked_run")
    )


def find_resent_clusters(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Summarize clusters of two or more trips. ``surplus_kg`` is the CO2 of all but one trip."""
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    points = checkpoint(_assign_points_to_runs(trips, tolerance_micros))
    run_components = connected_components(_build_run_edges(points, tolerance_micros))
    return (
        points.join(run_components.withColumnRenamed("node", "run"), "run", "left")
        .groupBy(F.coalesce("component", "run").alias("cluster"))
        .agg(
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
            F.min("end").alias("first_end"),
            F.sum("trips").alias("trips"),
            F.max("kg").alias("kg"),
        )
        .filter("trips > 1")
        .select(
            *(f"cluster.{name}" for name in MATCH_COLUMNS),
            from_micros("first_start").alias("first_pickup"),
            from_micros("last_start").alias("last_pickup"),
            from_micros("first_end").alias("first_dropoff"),
            "trips",
            ((F.col("trips") - 1) * F.col("kg")).alias("surplus_kg"),
        )
    )
