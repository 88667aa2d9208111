"""Join strategy selection based on row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 250_000


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``row_limit`` rows.

    A larger DataFrame is returned unchanged. Spark then shuffles both sides of the join, and AQE
    splits skewed partitions. The size check triggers an action, so ``df`` should be cheap to read.
    """
    is_small = df.select().offset(row_limit).isEmpty()
    return F.broadcast(df) if is_small else df
