"""Forecast monthly CO2 with a multiplicative model: level * seasonality * trend.

All three components are medians, so the forecast is robust to a temporary dip or an outlier month.
The input is monthly totals, which is a few hundred rows regardless of the number of trips.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# A month below this fraction of the rolling median is assumed to be missing its source file and to
# contain only late-arriving rows.
MIN_SHARE_OF_NEIGHBOURS = 0.2

# The year-over-year growth factor is clamped to this range.
MIN_TREND = 0.8
MAX_TREND = 1.25


def _median(value: Column | str, window: WindowSpec) -> Column:
    return F.percentile(value, 0.5).over(window)


def forecast_year(monthly_totals: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` from earlier years in the ``build_monthly_series`` output.

    ``actual_kg`` is the observed total, and ``baseline_kg`` is the seasonal naive forecast (the
    same month of the previous year).
    """
    fleet_window = Window.partitionBy("fleet")
    ordered_window = fleet_window.orderBy("month_start")
    year_window = Window.partitionBy("fleet", F.year("month_start"))
    month_window = Window.partitionBy("fleet", F.month("month_start"))
    history = F.col("history")
    years_ahead = F.col("years_ahead")
    rolling_median = _median(history, ordered_window.rowsBetween(-3, 3))
    trend = F.coalesce(_median("growth", fleet_window), F.lit(1.0))
    is_recent = (
        F.count("usable").over(ordered_window.rowsBetween(0, Window.unboundedFollowing))
        <= 12
    )
    season_trend_factor = F.col("season") * F.pow("trend", years_ahead)
    return (
        monthly_totals.repartition("fleet")
        .withColumn(
            "years_ahead",
            F.year("month_start") - year + (F.month("month_start") - 1) / 12,
        )
        .withColumn("history", F.when(years_ahead < 0, F.col("total_kg")))
        .withColumn(
            "usable",
            F.when(history > MIN_SHARE_OF_NEIGHBOURS * rolling_median, history),
        )
        .withColumn(
            "growth", F.col("usable") / F.lag("usable", 12).over(ordered_window)
        )
        .withColumn(
            "trend", F.least(F.greatest(trend, F.lit(MIN_TREND)), F.lit(MAX_TREND))
        )
        .withColumn("detrended", F.col("usable") / F.pow("trend", years_ahead))
        .withColumn(
            "relative", F.col("detrended") / F.avg("detrended").over(year_window)
        )
        .withColumn("season", F.coalesce(_median("relative", month_window), F.lit(1.0)))
        .withColumn(
            "recent_level", F.when(is_recent, F.col("usable") / season_trend_factor)
        )
        .select(
            "fleet",
            "month_start",
            F.col("total_kg").alias("actual_kg"),
            F.coalesce(
                _median("recent_level", fleet_window) * season_trend_factor, F.lit(0.0)
            ).alias("forecast_kg"),
            F.lag(history, 12).over(ordered_window).alias("baseline_kg"),
        )
        .filter(F.year("month_start") == year)
    )
