"""Streaming jobs that aggregate trips by month, day and sliding window."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.functions.aggregates import (
    sum_columns,
    total_kg,
    total_miles,
    trip_count,
)
from cabcarbon.functions.clock import pickup_date, pickup_month
from cabcarbon.functions.filenames import file_month
from cabcarbon.operators.enrichment import filter_known_co2
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.schemas import (
    DATE,
    DOUBLE,
    LONG,
    RAW_TRIPS_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.warehouse import Warehouse
from cabcarbon.streaming.base import NewTripsJob, append_once


class PeriodTotals(NewTripsJob):
    """Upserts totals per ``group`` and ``period`` into a table partitioned by year.

    Each micro-batch merges its subtotals into the affected partitions and leaves the rest unchanged.
    """

    columns: ClassVar[StructType]
    group: ClassVar[str] = "fleet"
    period: ClassVar[str]

    def __init__(self, warehouse: Warehouse, data: Dataset) -> None:
        super().__init__(warehouse, data)
        self.table = self.open_table("totals", self.columns)

    @abstractmethod
    def subtotals(self, trips_df: DataFrame) -> DataFrame:
        """Aggregate the trips of one micro-batch."""

    def merged(self, subtotals_df: DataFrame) -> DataFrame:
        """Merge the subtotals of multiple micro-batches."""
        return subtotals_df.groupBy(self.period, self.group).agg(
            *sum_columns("trips", "total_kg")
        )

    def publish(self, enriched_df: DataFrame, batch_id: int) -> None:
        if self.table.current().batch_id >= batch_id:
            return
        subtotals_df = self.table.read_parts(
            self.table.stage(self.subtotals(filter_known_co2(enriched_df)))
        )
        year = F.year(self.period).cast("string")
        affected_years = [
            value for (value,) in subtotals_df.select(year).distinct().collect()
        ]
        totals_df = self.merged(
            self.table.read(affected_years).union(subtotals_df)
        ).repartition(year)
        self.table.publish(self.table.stage_by(totals_df, year), batch_id=batch_id)


class MonthlyTotals(PeriodTotals):
    """Maintains monthly totals per fleet; a late-arriving trip updates its pickup month."""

    name = "monthly_totals"
    period = "month_start"
    columns = schema(
        fleet=STRING,
        month_start=DATE,
        trips=LONG,
        total_miles=DOUBLE,
        total_kg=DOUBLE,
        max_kg=DOUBLE,
    )

    def subtotals(self, trips_df: DataFrame) -> DataFrame:
        max_kg = F.max("trip_co2_kgs").alias("max_kg")
        by_month = trips_df.groupBy("fleet", pickup_month())
        return by_month.agg(trip_count(), total_miles(), total_kg(), max_kg)

    def merged(self, subtotals_df: DataFrame) -> DataFrame:
        max_kg = F.max("max_kg").alias("max_kg")
        by_month = subtotals_df.groupBy("fleet", "month_start")
        return by_month.agg(*sum_columns("trips", "total_miles", "total_kg"), max_kg)


def exclusion_reason(allowed_days_late: int) -> Column:
    """Return the reason a row is excluded from the daily totals, or null if it is included.

    Lateness is measured against the month of the row's source file rather than a watermark, so
    arrival order does not matter and a future timestamp cannot cause other rows to be dropped.
    """
    month = F.col("file_month")
    day = F.col("pickup_datetime").cast("date")
    return (
        F.when(month.isNull(), "no_file_month")
        .when(day.isNull(), "no_pickup")
        .when(day > F.last_day(month), "pickup_after_file_month")
        .when(day < F.date_sub(month, allowed_days_late), "too_late")
    )


class DailyTotalsPublisher(PeriodTotals):
    """Publishes daily totals of on-time rows and quarantines the rest."""

    name = "daily_close"
    period = "pickup_date"
    columns = schema(fleet=STRING, pickup_date=DATE, trips=LONG, total_kg=DOUBLE)

    def __init__(
        self, warehouse: Warehouse, data: Dataset, allowed_days_late: int = 7
    ) -> None:
        super().__init__(warehouse, data)
        self.allowed_days_late = allowed_days_late
        self.set_aside = self.open_table(
            "set_aside", schema(RAW_TRIPS_SCHEMA, reason=STRING)
        )

    def process(self, raw_df: DataFrame, batch_id: int) -> None:
        dated_df = raw_df.withColumn("file_month", file_month("source_file"))
        flagged_df = dated_df.withColumn(
            "reason", exclusion_reason(self.allowed_days_late)
        )
        append_once(self.set_aside, flagged_df.filter("reason IS NOT NULL"), batch_id)
        super().process(flagged_df.filter("reason IS NULL"), batch_id)

    def subtotals(self, trips_df: DataFrame) -> DataFrame:
        return trips_df.groupBy("fleet", pickup_date()).agg(trip_count(), total_kg())


class SlidingDistrictTotals(PeriodTotals):
    """Aggregates CO2 per pickup district over ``span_hours`` windows that slide on the hour."""

    name = "sliding_district_co2"
    group = "district"
    period = "window_start"
    columns = schema(
        district=STRING, window_start=TIMESTAMP_NTZ, trips=LONG, total_kg=DOUBLE
    )

    def __init__(
        self, warehouse: Warehouse, data: Dataset, span_hours: int = 3
    ) -> None:
        super().__init__(warehouse, data)
        self.span_hours = span_hours

    def subtotals(self, trips_df: DataFrame) -> DataFrame:
        districts_df = self.data.zones().selectExpr(
            "locationid AS pulocationid", "district"
        )
        return (
            trips_df.join(broadcast_if_small(districts_df), "pulocationid", "left")
            .select(
                "*", F.window("pickup_datetime", f"{self.span_hours} hours", "1 hour")
            )
            .groupBy(F.col("window.start").alias("window_start"), "district")
            .agg(trip_count(), total_kg())
        )
