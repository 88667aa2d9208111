"""Streaming jobs that write raw trips, enriched trips and data quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_columns
from cabcarbon.operators import cleaning, defects
from cabcarbon.schemas import ENRICHED_TRIPS_SCHEMA, RAW_TRIPS_SCHEMA
from cabcarbon.settings import LIMITS, Limits
from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.literals import create_literal_df
from cabcarbon.sources.warehouse import Warehouse
from cabcarbon.streaming.base import NewTripsJob, StreamJob, append_once, update_once


class RawIngest(StreamJob):
    """Appends every incoming row to the raw table exactly once."""

    name = "ingest_trips"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = self.open_table("raw_trips", RAW_TRIPS_SCHEMA)

    def process(self, raw_df: DataFrame, batch_id: int) -> None:
        append_once(self.table, raw_df, batch_id)


class CleanAndEnrich(NewTripsJob):
    """Appends cleaned and enriched trips to a single table."""

    name = "clean_enrich"

    def __init__(self, warehouse: Warehouse, data: Dataset) -> None:
        super().__init__(warehouse, data)
        self.table = self.open_table("enriched_trips", ENRICHED_TRIPS_SCHEMA)

    def publish(self, enriched_df: DataFrame, batch_id: int) -> None:
        append_once(self.table, enriched_df, batch_id)


class FileQuality(StreamJob):
    """Maintains running counts of rule violations. The state is one row of counters per file."""

    name = "file_quality"

    def __init__(self, warehouse: Warehouse, limits: Limits = LIMITS) -> None:
        super().__init__(warehouse)
        self.limits = limits
        empty_df = defects.compute_file_quality(
            create_literal_df(warehouse.spark, [], RAW_TRIPS_SCHEMA), limits
        )
        self.table = self.open_table("file_quality", empty_df.schema)

    def process(self, raw_df: DataFrame, batch_id: int) -> None:
        def merge_batch(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(
                    defects.compute_file_quality(raw_df, self.limits)
                )
                .groupBy("fleet", "source_file")
                .agg(
                    *sum_columns("row_count", *cleaning.broken_rules(), "rejected_rows")
                )
                .withColumn(
                    "rejected_share", F.col("rejected_rows") / F.col("row_count")
                )
            )

        update_once(self.table, merge_batch, batch_id)
