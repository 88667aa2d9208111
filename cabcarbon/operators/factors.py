"""Emission factor revisions, history and fleet coverage checks."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_columns, total_miles, trip_count
from cabcarbon.functions.clock import pickup_date
from cabcarbon.functions.formulas import co2_kgs
from cabcarbon.operators.conform import union_all
from cabcarbon.operators.enrichment import map_vehicles_to_fleets, with_emission_factor
from cabcarbon.operators.ranking import get_top_n_per_group
from cabcarbon.schemas import STRING, VEHICLE_EMISSIONS_SCHEMA, schema
from cabcarbon.settings import FLEETS, Fleet
from cabcarbon.sources.literals import create_literal_df

# A revision with a null in any of these columns cannot be applied.
REQUIRED_REVISION_COLUMNS = ("vehicle_type", "co2_grams_per_mile", "valid_from")


def find_incomplete_revisions(revisions: DataFrame) -> DataFrame:
    """Return revisions with nulls in required columns, listing those columns in ``lacks``."""
    null_columns = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in REQUIRED_REVISION_COLUMNS)
    )
    return revisions.withColumn("lacks", null_columns).filter("lacks <> ''")


def _get_latest_revisions(
    revisions: DataFrame, keys: Sequence[str], *order_by: str
) -> DataFrame:
    return get_top_n_per_group(
        revisions, keys, [F.desc(name) for name in order_by], 1, "rank"
    ).drop("rank")


def apply_revisions(lookup: DataFrame, revisions: DataFrame, as_of: date) -> DataFrame:
    """Upsert each vehicle type's latest valid revision as of the given date into the lookup."""
    valid_revisions = revisions.dropna(subset=REQUIRED_REVISION_COLUMNS).filter(
        F.col("valid_from") <= as_of
    )
    latest = _get_latest_revisions(
        valid_revisions, ["vehicle_type"], "valid_from", "revision_id"
    )
    unchanged = lookup.join(valid_revisions, "vehicle_type", "left_anti")
    return latest.select(*VEHICLE_EMISSIONS_SCHEMA.names, "revision_id").unionByName(
        unchanged, allowMissingColumns=True
    )


def with_last_entered_factors(lookup: DataFrame, revisions: DataFrame) -> DataFrame:
    """Update existing vehicle types with their last entered factor, ignoring effective dates."""
    with_factors = revisions.dropna(subset="co2_grams_per_mile")
    latest = _get_latest_revisions(with_factors, ["vehicle_type"], "revision_id")
    changes = latest.selectExpr(
        "vehicle_type", "co2_grams_per_mile AS entered", "revision_id"
    )
    return (
        lookup.select(*VEHICLE_EMISSIONS_SCHEMA.names)
        .join(changes, "vehicle_type", "left")
        .withColumn("co2_grams_per_mile", F.coalesce("entered", "co2_grams_per_mile"))
        .drop("entered")
    )


def compute_co2_by_effective_factor(
    trips: DataFrame,
    lookup: DataFrame,
    revisions: DataFrame,
    fleets: Sequence[Fleet] = FLEETS,
) -> DataFrame:
    """Compute yearly CO2 using the revision in effect on each trip's pickup date.

    This is an as-of join on daily totals: totals and revisions are unioned, and the latest revision
    is forward-filled by date within each fleet. Dates before the first revision use the lookup.
    """
    valid_revisions = revisions.dropna(subset=REQUIRED_REVISION_COLUMNS)
    latest_per_day = _get_latest_revisions(
        valid_revisions, ["vehicle_type", "valid_from"], "revision_id"
    )
    changes = map_vehicles_to_fleets(latest_per_day, fleets).selectExpr(
        "fleet",
        "valid_from AS pickup_date",
        "struct(revision_id, co2_grams_per_mile) AS revision",
    )
    daily_totals = trips.groupBy("fleet", pickup_date()).agg(
        trip_count(), total_miles()
    )
    date_window = Window.partitionBy("fleet").orderBy("pickup_date")
    with_revisions = (
        daily_totals.unionByName(changes, allowMissingColumns=True)
        .withColumn("revision", F.last("revision", ignorenulls=True).over(date_window))
        .filter("trips IS NOT NULL")
    )
    effective_factor = F.coalesce("revision.co2_grams_per_mile", "co2_grams_per_mile")
    return (
        with_emission_factor(with_revisions, lookup, fleets)
        .groupBy(
            "fleet",
            F.year("pickup_date").cast("long").alias("pickup_year"),
            F.col("revision.revision_id").alias("revision_id"),
            effective_factor.alias("co2_grams_per_mile"),
        )
        .agg(*sum_columns("trips", "total_miles"))
        .withColumn("total_kg", F.expr(co2_kgs("total_miles")))
    )


def audit_factor_coverage(
    trips: DataFrame,
    lookups: Mapping[str, DataFrame],
    candidates: Sequence[tuple[str, str]],
) -> DataFrame:
    """Report how each (fleet, vehicle type) candidate would join to each lookup during enrichment.

    An ``unmatched`` type leaves CO2 null, and a ``repeated`` one duplicates the fleet's trips.
    """
    checks = create_literal_df(
        trips.sparkSession,
        [(*candidate, name) for candidate in candidates for name in lookups],
        schema(fleet=STRING, vehicle_type=STRING, lookup_table=STRING),
    )
    lookup_keys = union_all(
        lookup.select("vehicle_type", F.lit(name).alias("lookup_table"))
        for name, lookup in lookups.items()
    )
    match_counts = lookup_keys.groupBy(*lookup_keys.columns).agg(
        F.count("*").alias("matches")
    )
    return (
        checks.join(match_counts, lookup_keys.columns, "left")
        .join(trips.groupBy("fleet").agg(trip_count()), "fleet", "left")
        .fillna(0)
        .selectExpr(
            *checks.columns,
            "matches",
            "CASE matches WHEN 0 THEN 'unmatched' WHEN 1 THEN 'ok' ELSE 'repeated' END AS status",
            "trips",
            "trips * greatest(matches, 1) AS enriched_rows",
        )
    )


def decompose_co2_change(co2_totals: DataFrame) -> DataFrame:
    """Decompose year-over-year CO2 change into trip count, trip length and emission factor effects.

    The input is the result of ``compute_co2_by_effective_factor``. CO2 is the product of the three
    drivers, so the change is allocated by their log ratios to the prior year, with no residual.
    This is the logarithmic mean Divisia index (Ang, 2005). Both years must have positive CO2.
    """
    drivers = {
        "trips": "trips",
        "length": "total_miles / trips",
        "factor": "total_kg / total_miles",
    }
    year_window = Window.partitionBy("fleet").orderBy("pickup_year")
    log_drivers = [F.expr(f"ln({sql})").alias(name) for name, sql in drivers.items()]
    weight = (
        "coalesce(try_divide(change_kg, log1p(change_kg / prior.total_kg)), total_kg)"
    )
    yearly_totals = (
        co2_totals.filter("total_kg IS NOT NULL")
        .groupBy("fleet", "pickup_year")
        .agg(*sum_columns("trips", "total_miles", "total_kg"))
        .filter("total_kg > 0")
        .select("fleet", "pickup_year", "total_kg", *log_drivers)
    )
    return (
        yearly_totals.withColumn(
            "prior", F.lag(F.struct(*yearly_totals.columns)).over(year_window)
        )
        .filter("prior.pickup_year = pickup_year - 1")
        .withColumn("change_kg", F.expr("total_kg - prior.total_kg"))
        .selectExpr(
            "fleet",
            "pickup_year",
            "total_kg",
            "change_kg",
            *(
                f"{weight} * ({name} - prior.{name}) AS {name}_effect_kg"
                for name in drivers
            ),
        )
    )
