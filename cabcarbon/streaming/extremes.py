"""Track each fleet's highest-CO2 trip and its hours with the highest and lowest average CO2."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_columns, total_kg, trip_count
from cabcarbon.operators.enrichment import filter_known_co2
from cabcarbon.operators.extremes import find_extreme_keys
from cabcarbon.schemas import (
    DOUBLE,
    LONG,
    STRING,
    TRIP_TIME_COLUMNS,
    TIMESTAMP_NTZ,
    schema,
)
from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.warehouse import Warehouse
from cabcarbon.streaming.base import NewTripsJob, update_once

# CO2 is negated so that min() selects the highest-CO2 trip, breaking ties by earliest pickup.
RANKED_TRIP_SCHEMA = schema(
    negated_kg=DOUBLE, pickup=TIMESTAMP_NTZ, dropoff=TIMESTAMP_NTZ
)
HOURLY_SUBTOTALS_SCHEMA = schema(
    fleet=STRING,
    hour_of_day=LONG,
    trips=LONG,
    total_kg=DOUBLE,
    largest=RANKED_TRIP_SCHEMA,
)
FINDINGS_SCHEMA = schema(
    fleet=STRING,
    largest_kg=DOUBLE,
    largest_pickup=TIMESTAMP_NTZ,
    largest_dropoff=TIMESTAMP_NTZ,
    heaviest_hour=LONG,
    heaviest_avg_kg=DOUBLE,
    lightest_hour=LONG,
    lightest_avg_kg=DOUBLE,
)


def _compute_findings(subtotals_df: DataFrame) -> DataFrame:
    avg_kg = (F.sum("total_kg") / F.sum("trips")).alias("avg_kg")
    hourly_avg_df = subtotals_df.groupBy("fleet", "hour_of_day").agg(avg_kg)
    largest_trips_df = subtotals_df.groupBy("fleet").agg(
        F.min("largest").alias("largest")
    )
    extreme_hours_df = find_extreme_keys(
        hourly_avg_df, ["fleet"], "hour_of_day", "avg_kg"
    )
    return largest_trips_df.join(extreme_hours_df, "fleet").selectExpr(
        "fleet",
        "-largest.negated_kg AS largest_kg",
        "largest.pickup AS largest_pickup",
        "largest.dropoff AS largest_dropoff",
        "highest_key AS heaviest_hour",
        "highest_mean AS heaviest_avg_kg",
        "lowest_key AS lightest_hour",
        "lowest_mean AS lightest_avg_kg",
    )


class RunningExtremes(NewTripsJob):
    """Recomputes the findings after each batch from 24 stored hourly subtotals per fleet."""

    name = "running_extremes"

    def __init__(self, warehouse: Warehouse, data: Dataset) -> None:
        super().__init__(warehouse, data)
        self.hours = self.open_table("hours", HOURLY_SUBTOTALS_SCHEMA)
        self.table = self.open_table("findings", FINDINGS_SCHEMA)

    def publish(self, enriched_df: DataFrame, batch_id: int) -> None:
        sort_key = F.struct(-F.col("trip_co2_kgs"), *TRIP_TIME_COLUMNS).cast(
            RANKED_TRIP_SCHEMA
        )
        trips_by_hour = filter_known_co2(enriched_df).groupBy("hour_of_day", "fleet")
        batch_totals_df = trips_by_hour.agg(
            trip_count(), total_kg(), F.min(sort_key).alias("largest")
        )

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            grouped = existing_df.unionByName(batch_totals_df).groupBy(
                "fleet", "hour_of_day"
            )
            return grouped.agg(
                *sum_columns("trips", "total_kg"), F.min("largest").alias("largest")
            )

        update_once(self.hours, merge_batch, batch_id)
        update_once(
            self.table, lambda _: _compute_findings(self.hours.read()), batch_id
        )
