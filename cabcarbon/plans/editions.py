"""Propagate corrections through every stored stage and save the findings before and after."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.plans import corrections
from cabcarbon.plans.full_run import refresh
from cabcarbon.settings import FLEETS, LIMITS, DateRange, Fleet, Limits
from cabcarbon.sources.pruning import period_filter
from cabcarbon.sources.warehouse import Warehouse


def apply_corrections(
    warehouse: Warehouse,
    reissued: DataFrame,
    revisions: DataFrame,
    as_of: date,
    fleets: Sequence[Fleet] = FLEETS,
    limits: Limits = LIMITS,
    period: DateRange | None = None,
) -> DataFrame:
    """Deduplicate raw trips, apply reissues and upsert factors; return ``findings_editions``.

    The ``original`` edition contains the findings from before the loaded files were first
    corrected, and ``corrected`` contains the current findings. Rerunning after an interruption
    produces the same result.
    """

    def build_edition(name: str) -> DataFrame:
        findings = refresh(warehouse, fleets, limits, period).drop("message")
        trips = warehouse.enriched_trips.read(period and period_filter(period))
        totals = trips.groupBy("fleet").agg(
            F.count("*").alias("fleet_trips"), F.sum("trip_co2_kgs").alias("fleet_kg")
        )
        return findings.join(totals, "fleet").select(F.lit(name).alias("edition"), "*")

    original = warehouse.table("original_findings")
    load_settings = (warehouse.raw_trips.lineage.read().origin, limits, period, *fleets)
    if not original.is_current(load_settings):
        with original.rebuilding(settings=load_settings):
            original.write(build_edition("original"))
    corrections.dedupe_in_place(warehouse.raw_trips)
    corrections.apply_reissues(reissued, warehouse)
    corrections.upsert_factors(revisions, warehouse, as_of)
    return warehouse.save(
        "findings_editions", original.read().unionByName(build_edition("corrected"))
    )
