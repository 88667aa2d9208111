"""CO2 time series.

Trips are aggregated by period first. Window functions only run over those aggregates, so their
input size is bounded by the number of calendar periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_where, total_kg, trip_count
from cabcarbon.functions.clock import pickup_date, pickup_month
from cabcarbon.functions.labels import month_abbreviation
from cabcarbon.operators.grids import (
    build_day_grid,
    fill_grid,
    cross_join_fleets,
    build_month_grid,
    build_number_grid,
)
from cabcarbon.settings import FLEETS, REPORTING_PERIOD, DateRange, Fleet


def monthly_comparison(trips: DataFrame, fleets: Sequence[Fleet] = FLEETS) -> DataFrame:
    """Return total CO2 for months 1 to 12 across all years, pivoted by fleet, in month order."""
    totals = trips.groupBy(F.col("month_of_year").alias("month")).agg(
        *(
            sum_where(F.col("fleet") == fleet.name, "trip_co2_kgs").alias(
                f"{fleet.name}_total_kg"
            )
            for fleet in fleets
        )
    )
    label = month_abbreviation(F.col("month")).alias("month_label")
    months = fill_grid(build_number_grid(trips.sparkSession, "month", 1, 12), totals)
    return months.select("month", label, *totals.columns[1:]).orderBy("month")


def build_hour_weekday_grid(
    trips: DataFrame, fleets: Sequence[Fleet] = FLEETS
) -> DataFrame:
    """Return trip count and mean CO2 for all 168 hours of the week, pivoted by fleet."""
    kg_by_fleet = {
        f.name: F.when(F.col("fleet") == f.name, F.col("trip_co2_kgs")) for f in fleets
    }
    totals = trips.groupBy("day_of_week", "hour_of_day").agg(
        *(F.count(kg).alias(f"{name}_trips") for name, kg in kg_by_fleet.items()),
        *(F.avg(kg).alias(f"{name}_avg_kg") for name, kg in kg_by_fleet.items()),
        total_kg(),
    )
    week_grid = build_number_grid(trips.sparkSession, "hour", 0, 7 * 24 - 1).selectExpr(
        "hour DIV 24 AS day_of_week", "hour % 24 AS hour_of_day"
    )
    additive_cols = [*(f"{name}_trips" for name in kg_by_fleet), "total_kg"]
    return week_grid.join(totals, week_grid.columns, "left").fillna(0, additive_cols)


def build_monthly_series(
    trips: DataFrame,
    period: DateRange = REPORTING_PERIOD,
    fleets: Sequence[Fleet] = FLEETS,
) -> DataFrame:
    """Return monthly trip count and CO2 per fleet for the period, zero-filling empty months."""
    totals = (
        trips.filter(period.contains("pickup_datetime"))
        .groupBy("fleet", pickup_month())
        .agg(trip_count(), total_kg())
    )
    return fill_grid(
        cross_join_fleets(build_month_grid(trips.sparkSession, period), fleets), totals
    )


def with_year_on_year(monthly_series: DataFrame) -> DataFrame:
    """Add year-to-date CO2 and the year-on-year ratio to ``build_monthly_series`` output."""
    ytd_window = Window.partitionBy("fleet", F.year("month_start")).orderBy(
        "month_start"
    )
    prior_year_kg = F.lag("total_kg", 12).over(
        Window.partitionBy("fleet").orderBy("month_start")
    )
    return monthly_series.withColumn("prior_kg", prior_year_kg).select(
        *monthly_series.columns,
        F.sum("total_kg").over(ytd_window).alias("year_to_date_kg"),
        F.try_divide("total_kg", "prior_kg").alias("ratio_to_prior_year"),
    )


def build_daily_series(
    trips: DataFrame,
    period: DateRange = REPORTING_PERIOD,
    fleets: Sequence[Fleet] = FLEETS,
) -> DataFrame:
    """Return daily trip count and CO2 per fleet for the period, zero-filling empty days."""
    totals = (
        trips.filter(period.contains("pickup_datetime"))
        .groupBy("fleet", pickup_date())
        .agg(trip_count(), total_kg())
    )
    return fill_grid(
        cross_join_fleets(build_day_grid(trips.sparkSession, period), fleets), totals
    )


def with_trailing_averages(
    daily_series: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Add trailing CO2 averages to ``build_daily_series`` output, null until the window is full."""
    averages = {}
    for window_size in window_sizes:
        window = (
            Window.partitionBy("fleet")
            .orderBy("pickup_date")
            .rowsBetween(1 - window_size, 0)
        )
        is_full = F.count("*").over(window) == window_size
        averages[f"avg_kg_{window_size}d"] = F.when(
            is_full, F.avg("total_kg").over(window)
        )
    return daily_series.withColumns(averages)


def find_outlier_days(
    daily_series: DataFrame, weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Return days whose ratio of CO2 to baseline is above ``factor`` or below ``1 / factor``.

    Expects ``build_daily_series`` output. A day's baseline is the median for the same weekday over
    the ``weeks`` weeks before and after it.
    """
    weekday_window = Window.partitionBy("fleet", F.dayofweek("pickup_date")).orderBy(
        "pickup_date"
    )
    peer_totals = [
        F.lag("total_kg", offset).over(weekday_window)
        for offset in range(-weeks, weeks + 1)
        if offset
    ]
    median_sql = "(get(peers, INT((size(peers) - 1) / 2)) + get(peers, INT(size(peers) / 2))) / 2"
    return (
        daily_series.withColumn(
            "peers", F.array_sort(F.array_compact(F.array(*peer_totals)))
        )
        .selectExpr("fleet", "pickup_date", "total_kg", f"{median_sql} AS baseline_kg")
        .withColumn("ratio", F.try_divide("total_kg", "baseline_kg"))
        .filter(~F.round("ratio", 6).between(1 / factor, factor))
    )
