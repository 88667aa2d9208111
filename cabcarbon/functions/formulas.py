"""Formulas for derived trip columns.

They are defined as Spark SQL strings so that DataFrame code and catalog views can share them.
"""

from cabcarbon.functions.clock import HOUR, MINUTE, time_bucket_sql


def _time_bucket_diff_sql(seconds: int) -> str:
    return f"({time_bucket_sql('dropoff_datetime', seconds)} - {time_bucket_sql('pickup_datetime', seconds)})"


def co2_kgs(miles_expr: str) -> str:
    """Return SQL that converts miles to kg of CO2 using the row's ``co2_grams_per_mile``."""
    return f"{miles_expr} * co2_grams_per_mile / 1000"


# Durations count boundaries crossed, not elapsed time: 10:00:59 to 10:01:01 is one minute.
DURATION_MINUTES = _time_bucket_diff_sql(MINUTE)
DURATION_HOURS = _time_bucket_diff_sql(HOUR)

TRIP_CO2_KGS = co2_kgs("trip_distance")

# day_of_week ranges from 0 (Sunday) to 6 (Saturday). week_of_year is the ISO week, 1 to 53.
TRIP_FEATURES = {
    "duration_minutes": DURATION_MINUTES,
    "avg_mph": f"IF({DURATION_MINUTES} > 0, trip_distance / ({DURATION_MINUTES} / 60), 0D)",
    "hour_of_day": "BIGINT(hour(pickup_datetime))",
    "day_of_week": "BIGINT(dayofweek(pickup_datetime) - 1)",
    "week_of_year": "BIGINT(weekofyear(pickup_datetime))",
    "month_of_year": "BIGINT(month(pickup_datetime))",
}

# Speed and CO2 are only meaningful for trips with a positive distance and duration.
HAS_DISTANCE = "trip_distance > 0"
HAS_DURATION = f"{DURATION_MINUTES} > 0"
