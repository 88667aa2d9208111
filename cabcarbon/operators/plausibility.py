"""Plausibility checks for trips that pass the cleaning rules but still distort the CO2 figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_where, total_kg, trip_count
from cabcarbon.functions.clock import pickup_year
from cabcarbon.functions.parsing import is_finite
from cabcarbon.operators.geography import filter_known_routes
from cabcarbon.operators.ranking import contains_rank, compute_value_ranks
from cabcarbon.schemas import CHARGE_COLUMNS, ROUTE_COLUMNS, TRIP_TIME_COLUMNS


def audit_refund_double_counting(trips: DataFrame) -> DataFrame:
    """Report refunds that duplicate a charged trip and the double-counted CO2, per fleet and year.

    Charges and refunds are counted per ride instead of joined. The number of matched pairs is the
    smaller of the two counts.
    """
    amount = F.col("total_amount")
    matched_pairs = F.least("refunds", "charges")
    return (
        trips.filter(is_finite(amount))
        .groupBy(
            *TRIP_TIME_COLUMNS,
            "fleet",
            "vendorid",
            *ROUTE_COLUMNS,
            "trip_distance",
            F.abs(amount),
        )
        .agg(
            F.count_if(amount < 0).alias("refunds"),
            F.count_if(amount > 0).alias("charges"),
            F.max("trip_co2_kgs").alias("kg"),
        )
        .filter("refunds > 0")
        .withColumn("pairs", matched_pairs)
        .groupBy("fleet", pickup_year())
        .agg(
            F.sum("refunds").alias("refunds"),
            F.sum("pairs").alias("matched_pairs"),
            F.sum(F.col("refunds") - F.col("pairs")).alias("unmatched_refunds"),
            F.sum(F.col("pairs") * F.col("kg")).alias("double_counted_kg"),
        )
    )


def audit_implausible_speeds(
    trips: DataFrame, min_mph: float = 1.0, max_mph: float = 80.0
) -> DataFrame:
    """Count trips with out-of-range speeds and sum their CO2, per fleet and meter vendor."""
    too_fast = F.col("mph") > max_mph
    too_slow = F.col("mph") < min_mph
    return (
        trips.withColumn("mph", F.round("avg_mph", 6))
        .groupBy("fleet", "vendorid")
        .agg(
            trip_count(),
            F.count_if(too_fast).alias("too_fast"),
            F.count_if(too_slow).alias("too_slow"),
            sum_where(too_fast | too_slow, "trip_co2_kgs").alias("suspect_kg"),
            total_kg(),
            F.max("mph").alias("max_mph"),
        )
    )


def route_outliers(
    trips: DataFrame, min_trips: int = 5, factor: float = 2.0
) -> DataFrame:
    """Return trips longer than ``factor`` times their route's exact lower median distance.

    The medians have no broadcast hint: AQE uses their runtime size to either broadcast them or
    split the skewed partitions of high-volume routes.
    """
    known_route_trips = filter_known_routes(trips)
    medians = (
        compute_value_ranks(known_route_trips, ROUTE_COLUMNS, "trip_distance")
        .filter(contains_rank(F.ceil(F.col("group_size") / 2)))
        .filter(F.col("group_size") >= min_trips)
        .select(*ROUTE_COLUMNS, F.col("trip_distance").alias("median_miles"))
    )
    return (
        known_route_trips.join(medians, list(ROUTE_COLUMNS))
        .filter(F.col("trip_distance") > factor * F.col("median_miles"))
        .selectExpr(
            "fleet",
            *TRIP_TIME_COLUMNS,
            *ROUTE_COLUMNS,
            "trip_distance",
            "median_miles",
            "trip_co2_kgs * (1 - median_miles / trip_distance) AS excess_kg",
        )
    )


def audit_unbalanced_bills(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Count trips whose total differs from the sum of their charges, per fleet, vendor and year.

    Null charges count as 0. Bills with a null total or a non-finite amount are ``unchecked``.
    ``net_difference`` is the sum of total minus charges over the unbalanced bills.
    """
    charge_sum_sql = " + ".join(f"coalesce({name}, 0D)" for name in CHARGE_COLUMNS)
    difference = F.expr(f"total_amount - ({charge_sum_sql})")
    is_unbalanced = F.abs("difference") > tolerance
    return (
        trips.withColumn("difference", F.when(is_finite(difference), difference))
        .groupBy("fleet", "vendorid", pickup_year())
        .agg(
            trip_count(),
            F.count_if(F.isnull("difference")).alias("unchecked"),
            F.count_if(is_unbalanced).alias("unbalanced"),
            sum_where(is_unbalanced, "difference").alias("net_difference"),
        )
    )
