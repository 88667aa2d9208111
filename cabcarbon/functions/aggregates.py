"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trip_count() -> Column:
    """Return the trip count, aliased as ``trips``."""
    return F.count("*").alias("trips")


def total_kg() -> Column:
    """Return the total trip CO2, aliased as ``total_kg``."""
    return F.sum("trip_co2_kgs").alias("total_kg")


def total_miles() -> Column:
    """Return the total trip distance, aliased as ``total_miles``."""
    return F.sum("trip_distance").alias("total_miles")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column and keep its name, for rolling up pre-aggregated totals."""
    return [F.sum(name).alias(name) for name in columns]


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))
