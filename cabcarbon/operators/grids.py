"""Dense grids of report keys, so that fleets and periods without trips still appear in reports.

Grid sizes depend only on parameters, never on the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.settings import DateRange, Fleet


def build_number_grid(
    spark: SparkSession, col_name: str, first: int, last: int
) -> DataFrame:
    """Return one row per integer from ``first`` to ``last``, inclusive."""
    return spark.range(first, last + 1, numPartitions=1).toDF(col_name)


def cross_join_fleets(df: DataFrame, fleets: Sequence[Fleet]) -> DataFrame:
    """Replicate each row once per fleet, adding a ``fleet`` column."""
    return df.select(
        F.explode(F.lit([fleet.name for fleet in fleets])).alias("fleet"), "*"
    )


def build_fleet_grid(spark: SparkSession, fleets: Sequence[Fleet]) -> DataFrame:
    """Return one row per fleet."""
    return cross_join_fleets(spark.range(0, 1, numPartitions=1), fleets).select("fleet")


def build_day_grid(spark: SparkSession, period: DateRange) -> DataFrame:
    """Return one ``pickup_date`` row per day in the period."""
    day_offsets = build_number_grid(spark, "offset", 0, period.days - 1)
    return day_offsets.selectExpr(
        f"date_add(DATE '{period.first}', INT(offset)) AS pickup_date"
    )


def build_month_grid(spark: SparkSession, period: DateRange) -> DataFrame:
    """Return one ``month_start`` row per month that overlaps the period."""
    month_offsets = build_number_grid(spark, "offset", 0, period.months - 1)
    first_month = period.first.replace(day=1)
    return month_offsets.selectExpr(
        f"add_months(DATE '{first_month}', INT(offset)) AS month_start"
    )


def fill_grid(grid: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join the totals onto the grid and fill missing values with 0."""
    return grid.join(totals, grid.columns, "left").fillna(0)
