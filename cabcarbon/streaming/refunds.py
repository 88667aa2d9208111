"""Match refunds to the charges they reverse, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.parsing import is_finite
from cabcarbon.schemas import (
    DOUBLE,
    LONG,
    ROUTE_COLUMNS,
    STRING,
    TRIP_TIME_COLUMNS,
    TIMESTAMP_NTZ,
    schema,
)
from cabcarbon.sources.warehouse import Warehouse
from cabcarbon.streaming.base import StreamJob, append_once

PAYMENT_SCHEMA = schema(
    fleet=STRING,
    vendorid=LONG,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    pulocationid=LONG,
    dolocationid=LONG,
    charged_amount=DOUBLE,
)

# Flags for the ``sides`` bitmask, which records whether a payment's charge and refund were seen.
CHARGE = 1
REFUND = 2


class RefundMatches(StreamJob):
    """Appends each payment once, in the batch that completes its charge/refund pair.

    Charges and refunds are aggregated into a bitmask rather than joined, so duplicates add no
    rows. A history row is written whenever a payment's bitmask changes.
    """

    name = "refund_matches"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = self.open_table("matches", PAYMENT_SCHEMA)
        history_schema = schema(PAYMENT_SCHEMA, sides=LONG)
        self.history = self.open_history(
            "payments", history_schema, F.xxhash64(*PAYMENT_SCHEMA.names)
        )

    def process(self, raw_df: DataFrame, batch_id: int) -> None:
        amount = F.col("total_amount")
        payments_df = (
            raw_df.filter(
                "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL"
            )
            .filter(is_finite(amount) & (amount != 0))
            .withColumn("charged_amount", F.abs(amount))
            .select(
                *PAYMENT_SCHEMA.names,
                F.when(amount > 0, CHARGE).otherwise(REFUND).alias("sides")
            )
        )
        history_df = self.history.matching(payments_df, batch_id)
        changed_df = (
            payments_df.selectExpr(*PAYMENT_SCHEMA.names, "sides", "0L AS known_sides")
            .union(history_df.selectExpr(*PAYMENT_SCHEMA.names, "sides", "sides"))
            .groupBy(
                *TRIP_TIME_COLUMNS,
                "fleet",
                "vendorid",
                *ROUTE_COLUMNS,
                "charged_amount"
            )
            .agg(
                F.bit_or("sides").alias("sides"),
                F.bit_or("known_sides").alias("known_sides"),
            )
            .filter("sides <> known_sides")
        )
        recorded_df = self.history.add(changed_df, batch_id)
        append_once(
            self.table,
            recorded_df.filter(F.col("sides") == (CHARGE | REFUND)),
            batch_id,
        )
