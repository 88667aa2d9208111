"""Gap-based sessionization of pickups by zone.

Pickups are bucketed into slots as long as the session gap. A zone's pickups within one slot always
share a session, so slots can be pre-aggregated in any number of batches. Slots are merged within
blocks of about a week. Only partial sessions at block boundaries, two per block, are sorted by zone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_columns, total_kg, trip_count
from cabcarbon.functions.clock import interval_seconds, slot, time_bucket_sql
from cabcarbon.operators.enrichment import filter_known_co2
from cabcarbon.operators.membership import flag_possible_matches
from cabcarbon.schemas import DOUBLE, LONG, TIMESTAMP_NTZ, schema
from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.warehouse import Warehouse
from cabcarbon.streaming.base import NewTripsJob

SESSIONS_SCHEMA = schema(
    pulocationid=LONG,
    first_pickup=TIMESTAMP_NTZ,
    last_pickup=TIMESTAMP_NTZ,
    trips=LONG,
    total_kg=DOUBLE,
)

SESSION_BOUND_COLUMNS = ("first_pickup", "last_pickup")
SLOTS_PER_BLOCK = 1000

# Stored sessions are looked up by their start and end time buckets, each this many slots wide.
SLOTS_PER_TIME_BUCKET = 12

# Partition key for stored sessions that cross a year boundary.
SPANNING = "spanning"


def aggregate_by_slot(trips_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the first and last pickup, trip count and total CO2 for each zone and slot."""
    return (
        trips_df.filter("pulocationid IS NOT NULL")
        .groupBy(slot("pickup_datetime", gap_seconds), "pulocationid")
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            trip_count(),
            total_kg(),
        )
        .select(*SESSIONS_SCHEMA.names)
    )


def _merge_intervals(intervals_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge intervals that overlap or are at most ``gap_seconds`` apart, per zone and ``block``."""
    window = Window.partitionBy("block", "pulocationid").orderBy("first_pickup")
    prev_max_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_break",
            F.col("first_pickup") - prev_max_end > interval_seconds(gap_seconds),
        )
        .withColumn("spell", F.count_if("after_break").over(window))
        .groupBy("block", "pulocationid", "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            *sum_columns("trips", "total_kg"),
        )
    )


def sessionize(slots_df: DataFrame, gap_seconds: int, min_trips: int) -> DataFrame:
    """Build sessions of at least ``min_trips`` trips from any number of ``aggregate_by_slot`` batches."""
    block_seconds = gap_seconds * SLOTS_PER_BLOCK
    gap_sql = f"INTERVAL '{gap_seconds}' SECOND"
    intervals_df = _merge_intervals(
        slots_df.withColumn("block", slot("first_pickup", block_seconds)), gap_seconds
    )
    is_interior = slot(f"first_pickup - {gap_sql}", block_seconds) == slot(
        f"last_pickup + {gap_sql}", block_seconds
    )
    rekeyed_df = intervals_df.withColumn("block", F.when(is_interior, F.col("block")))
    candidates_df = rekeyed_df.filter(~is_interior | (F.col("trips") >= min_trips))
    sessions_df = _merge_intervals(candidates_df, gap_seconds)
    return sessions_df.filter(F.col("trips") >= min_trips).select(
        *SESSIONS_SCHEMA.names
    )


def _get_affected_time_buckets(intervals_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Return each zone, year and time bucket where a stored session could merge with an interval."""
    gap_sql = f"INTERVAL '{gap_seconds}' SECOND"
    bounds_sql = (
        f"explode(array(first_pickup - {gap_sql}, last_pickup + {gap_sql})) AS reach"
    )
    bucket_sql = time_bucket_sql("reach", gap_seconds * SLOTS_PER_TIME_BUCKET)
    return (
        intervals_df.selectExpr("pulocationid", bounds_sql)
        .selectExpr(
            "pulocationid", "STRING(year(reach)) AS year", f"{bucket_sql} AS stretch"
        )
        .distinct()
    )


def merge_sessions(
    existing_df: DataFrame, slots_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge ``aggregate_by_slot`` output into sessions of any size, without shuffling unaffected ones."""
    start_bucket, end_bucket = (
        slot(column, gap_seconds * SLOTS_PER_TIME_BUCKET)
        for column in SESSION_BOUND_COLUMNS
    )
    flagged_df = flag_possible_matches(
        existing_df.withColumn("stretch", start_bucket),
        _get_affected_time_buckets(slots_df, gap_seconds),
        F.xxhash64("pulocationid", "stretch"),
        "is_near",
    )
    is_affected = F.col("is_near") | (start_bucket != end_bucket)
    intervals_df = (
        flagged_df.filter(is_affected)
        .select(*SESSIONS_SCHEMA.names)
        .union(sessionize(slots_df, gap_seconds, 1))
    )
    merged_df = _merge_intervals(
        intervals_df.withColumn("block", F.lit(0)), gap_seconds
    )
    return (
        flagged_df.filter(~is_affected)
        .select(*SESSIONS_SCHEMA.names)
        .union(merged_df.select(*SESSIONS_SCHEMA.names))
    )


class ZoneSessions(NewTripsJob):
    """Maintains pickup sessions per zone. A late-arriving trip can extend a session or merge two.

    Sessions of all sizes are stored partitioned by year; a batch rewrites only the affected years.
    """

    name = "zone_spells"

    def __init__(
        self,
        warehouse: Warehouse,
        data: Dataset,
        gap_seconds: int = 600,
        min_trips: int = 3,
    ) -> None:
        super().__init__(warehouse, data)
        self.gap_seconds = gap_seconds
        self.min_trips = min_trips
        self.table = self.open_table("spells", SESSIONS_SCHEMA)

    def publish(self, enriched_df: DataFrame, batch_id: int) -> None:
        if self.table.current().batch_id >= batch_id:
            return
        batch_totals_df = aggregate_by_slot(
            filter_known_co2(enriched_df), self.gap_seconds
        )
        slots_df = self.table.read_parts(self.table.stage(batch_totals_df))
        year_rows = (
            _get_affected_time_buckets(slots_df, self.gap_seconds)
            .select("year")
            .distinct()
            .collect()
        )
        affected_partitions = [SPANNING, *(row.year for row in year_rows)]
        start_year, end_year = (
            F.year(column).cast("string") for column in SESSION_BOUND_COLUMNS
        )
        merged_df = merge_sessions(
            self.table.read(affected_partitions), slots_df, self.gap_seconds
        )
        staged_parts = self.table.stage_by(
            merged_df, F.when(start_year == end_year, start_year).otherwise(SPANNING)
        )
        self.table.publish(staged_parts, affected_partitions, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().filter(F.col("trips") >= self.min_trips)
