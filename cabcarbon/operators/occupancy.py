"""Hourly emissions and concurrency, treating trips as half-open intervals [pickup, dropoff)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    from_micros,
    to_micros,
    time_bucket_start,
)


def split_into_slots(trips: DataFrame, slot_seconds: int) -> DataFrame:
    """Explode each trip into one row per clock-aligned ``slot`` of ``slot_seconds`` it overlaps.

    ``start`` and ``end`` bound the trip; ``part_start`` and ``part_end`` bound its overlap with the
    slot. All are in microseconds. The duration limit applied during cleaning caps the fan-out.
    """
    slot_micros = slot_seconds * MICROS_PER_SECOND
    return (
        trips.withColumns(
            {
                "start": to_micros("pickup_datetime"),
                "end": to_micros("dropoff_datetime"),
            }
        )
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {slot_micros}, (end - 1) DIV {slot_micros})) AS slot",
        )
        .selectExpr(
            "*",
            f"greatest(start, slot * {slot_micros}) AS part_start",
            f"least(end, (slot + 1) * {slot_micros}) AS part_end",
        )
    )


def compute_hourly_inventory(trips: DataFrame) -> DataFrame:
    """Compute CO2 per fleet and hourly bucket, prorating each trip by its time in the bucket."""
    prorated_kg = F.expr("trip_co2_kgs * ((part_end - part_start) / (end - start))")
    return (
        split_into_slots(trips, HOUR)
        .groupBy("slot", "fleet")
        .agg(F.count("*").alias("active_trips"), F.sum(prorated_kg).alias("total_kg"))
        .select(
            "fleet",
            time_bucket_start("slot", HOUR).alias("hour_start"),
            "active_trips",
            "total_kg",
        )
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per fleet and day, and the time the peak is first reached.

    Trips are split at midnight, so each day starts from zero. Each segment emits +1 at its start
    and -1 at its end. The running sum is computed within each minute, then offset by the day's
    earlier minutes, so no window partition holds more than one minute of events, even on busy days.
    """
    deltas = (
        split_into_slots(trips, DAY)
        .selectExpr(
            "fleet",
            "slot",
            "stack(2, part_start, 1, part_end, -1) AS (instant, change)",
        )
        .groupBy("instant", "fleet", "slot")
        .agg(F.sum("change").alias("change"))
        .selectExpr("*", f"instant DIV {MINUTE * MICROS_PER_SECOND} AS minute")
    )
    minute_window = Window.partitionBy("minute", "fleet", "slot").orderBy("instant")
    minute_stats = (
        deltas.withColumn("rise", F.sum("change").over(minute_window))
        .groupBy("minute", "fleet", "slot")
        .agg(
            F.sum("change").alias("net_change"),
            F.max("rise").alias("rise"),
            F.min_by("instant", F.struct(-F.col("rise"), "instant")).alias("instant"),
        )
    )
    day_window = Window.partitionBy("slot", "fleet").orderBy("minute")
    active_at_minute_start = F.sum("net_change").over(day_window) - F.col("net_change")
    return (
        minute_stats.withColumn("level", active_at_minute_start + F.col("rise"))
        .groupBy("slot", "fleet")
        .agg(
            F.max("level").alias("peak_trips"),
            F.min_by("instant", F.struct(-F.col("level"), "instant")).alias("instant"),
        )
        .select(
            "fleet",
            time_bucket_start("slot", DAY).cast("date").alias("service_date"),
            "peak_trips",
            from_micros("instant").alias("peak_at"),
        )
    )
