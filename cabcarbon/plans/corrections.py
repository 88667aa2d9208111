"""Idempotent jobs that correct stored tables. Each is safe to rerun after an interruption."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.errors import VerificationError
from cabcarbon.functions.aggregates import total_kg, total_miles, trip_count
from cabcarbon.functions.clock import pickup_month, pickup_year
from cabcarbon.functions.formulas import co2_kgs
from cabcarbon.functions.hashing import trip_fingerprint
from cabcarbon.operators import cleaning, enrichment, factors, reissues
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.plans.transform import create_live_view
from cabcarbon.schemas import DATE, DOUBLE, LONG, STRING, schema
from cabcarbon.settings import FLEETS, LIMITS, Fleet, Limits
from cabcarbon.sources.pruning import FILE_KEY, source_file_filter
from cabcarbon.sources.scratch import checkpoint
from cabcarbon.sources.table import Table
from cabcarbon.sources.warehouse import Warehouse, get_duplicate_deliveries_table

MONTHLY_TOTALS_SCHEMA = schema(
    fleet=STRING, month_start=DATE, trips=LONG, total_kg=DOUBLE
)


def dedupe_in_place(raw_table: Table) -> DataFrame:
    """Deduplicate a raw table in place, keeping each trip's first delivery, and return the result.

    If the table supports reissues, duplicates from other files are recorded first, so a trip can
    be restored if it is withdrawn from its first file. The set of distinct trips is unchanged, so
    downstream stages stay up to date.
    """
    is_partitioned_by_file = FILE_KEY in raw_table.layout_columns

    def deduplicate(raw: DataFrame) -> DataFrame:
        if not is_partitioned_by_file:
            return cleaning.keep_first_deliveries(raw)
        flagged = cleaning.flag_duplicate_candidates(raw)
        get_duplicate_deliveries_table(raw_table).append(
            cleaning.find_duplicate_deliveries(flagged)
        )
        return cleaning.keep_first_deliveries(flagged)

    return raw_table.untracked.rewrite(deduplicate)


def _find_pending_issues(reissued: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the latest issue of each file that is missing, outdated or partially written."""
    issues = reissues.get_latest_issues(reissued)
    applied = warehouse.applied_issues.read_or_empty().groupBy(*reissues.FILE)
    latest = applied.agg(F.max("issued_at").alias("applied"))
    pending = issues.join(latest, reissues.FILE, "left").filter(
        "(applied >= issued_at) IS NOT TRUE"
    )
    return checkpoint(pending.select(*reissues.ISSUE_KEY))


def _restore_shared_trips(raw_table: Table, pending: DataFrame) -> None:
    """Restore trips that were removed from other files as duplicates of rows in pending files."""
    duplicates_table = get_duplicate_deliveries_table(raw_table)
    if not duplicates_table.exists():
        return
    duplicates = duplicates_table.rewrite(
        lambda df: df.join(
            broadcast_if_small(pending), reissues.FILE, "left_anti"
        ).distinct()
    )
    superseded = reissues.filter_by_files(
        raw_table.read(source_file_filter(pending)), pending
    )
    superseded = superseded.select(trip_fingerprint().alias("leaving")).distinct()
    join_condition = trip_fingerprint() == F.col("leaving")
    shared = checkpoint(duplicates.join(superseded, join_condition, "left_semi"))
    missing = shared.subtract(
        raw_table.read(source_file_filter(shared.select("source_file").distinct()))
    )
    raw_table.append(missing.hint("rebalance", *reissues.FILE))


def apply_reissues(reissued: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the latest issue of each reissued file into ``raw_trips``, ignoring stale issues.

    Other files are not rewritten. Trips that ``dedupe_in_place`` removed from them as duplicates
    of rows in a file being replaced are restored first.
    """
    pending = _find_pending_issues(reissued, warehouse)
    if pending.isEmpty():
        return
    _restore_shared_trips(warehouse.raw_trips, pending)
    updates = reissues.filter_by_issues(reissued, pending)
    warehouse.raw_trips.replace_partitions(updates.hint("rebalance", *reissues.FILE))
    warehouse.applied_issues.append(pending)


def get_monthly_totals_table(warehouse: Warehouse) -> Table:
    """Return the table of trip counts and CO2 totals per fleet and pickup month."""
    return warehouse.table("monthly_totals", MONTHLY_TOTALS_SCHEMA)


def _compute_monthly_totals(
    raw: DataFrame, lookup: DataFrame, fleets: Sequence[Fleet], limits: Limits
) -> DataFrame:
    trips = enrichment.filter_measurable_trips(cleaning.clean(raw, limits))
    totals = checkpoint(
        trips.groupBy("fleet", pickup_month()).agg(trip_count(), total_miles())
    )
    with_factors = enrichment.filter_known_co2(
        enrichment.with_emission_factor(totals, lookup, fleets)
    )
    total_kg_expr = f"{co2_kgs('total_miles')} AS total_kg"
    return with_factors.selectExpr("fleet", "month_start", "trips", total_kg_expr)


def store_monthly_totals(
    raw: DataFrame,
    lookup: DataFrame,
    warehouse: Warehouse,
    fleets: Sequence[Fleet] = FLEETS,
    limits: Limits = LIMITS,
) -> None:
    """Overwrite ``monthly_totals`` with totals computed from the raw rows."""
    get_monthly_totals_table(warehouse).write(
        _compute_monthly_totals(raw, lookup, fleets, limits)
    )


def restate_monthly_totals(
    raw: DataFrame,
    reissued: DataFrame,
    lookup: DataFrame,
    warehouse: Warehouse,
    fleets: Sequence[Fleet] = FLEETS,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Update ``monthly_totals`` for reissued files; return each month's totals before and after.

    Only pickup months with withdrawn or reissued rows are recomputed. They are recomputed from all
    files, since another file may contain the same trip. ``raw`` must still include the withdrawn
    rows, so run this before ``apply_reissues``.
    """
    keys = ["fleet", "month_start"]
    issues = reissues.get_latest_issues(reissued)
    withdrawn = reissues.filter_by_files(raw, issues).select("fleet", pickup_month())
    affected = withdrawn.union(reissued.select("fleet", pickup_month())).distinct()
    affected = broadcast_if_small(checkpoint(affected))
    corrected = reissues.replace_reissued_rows(raw, reissued, issues).select(
        "*", pickup_month()
    )
    restated = _compute_monthly_totals(
        corrected.join(affected, keys, "left_semi"), lookup, fleets, limits
    )

    table = get_monthly_totals_table(warehouse)
    before = checkpoint(table.read())
    after = table.rewrite(
        lambda df: df.join(affected, keys, "left_anti").unionByName(restated)
    )
    comparison = before.toDF(*keys, "trips_before", "kg_before").join(
        after.toDF(*keys, "trips_after", "kg_after"), keys, "full"
    )
    return warehouse.save("monthly_restatement", comparison.fillna(0))


def _require_unique_vehicle_types(lookup: DataFrame) -> DataFrame:
    lookup = checkpoint(lookup)
    duplicate = lookup.groupBy("vehicle_type").count().filter("count > 1").first()
    if duplicate:
        raise VerificationError(
            f"The lookup would repeat vehicle type {duplicate.vehicle_type!r}"
        )
    return lookup


def upsert_factors(
    revisions: DataFrame, warehouse: Warehouse, as_of: date
) -> DataFrame:
    """Upsert the revisions in effect on ``as_of`` into ``vehicle_emissions``; return the result.

    Revisions that cannot be applied are written to ``incomplete_revisions``. The lookup is not
    rewritten if nothing changes, or if the result would contain duplicate vehicle types.
    """
    warehouse.table("incomplete_revisions").write(
        factors.find_incomplete_revisions(revisions)
    )
    table = warehouse.vehicle_emissions
    lookup = table.settled()
    revised = _require_unique_vehicle_types(
        factors.apply_revisions(lookup, revisions, as_of)
    )
    if not revised.select(*lookup.columns).exceptAll(lookup).isEmpty():
        table.rewrite(lambda _: revised)
    warehouse.refresh(table)
    return table.read()


def apply_last_entered_factors(
    revisions: DataFrame, warehouse: Warehouse, fleets: Sequence[Fleet] = FLEETS
) -> DataFrame:
    """Update the lookup with the last entered factors; return yearly CO2 before and after.

    Both totals are queried from the same live view, so no trips are rewritten.
    """
    view = create_live_view(warehouse, fleets)

    def snapshot_totals(column_name: str) -> DataFrame:
        trips = enrichment.filter_known_co2(warehouse.spark.table(view))
        totals = trips.groupBy("fleet", pickup_year()).agg(trip_count(), total_kg())
        return checkpoint(totals.withColumnRenamed("total_kg", column_name))

    before = snapshot_totals("kg_before")
    warehouse.vehicle_emissions.rewrite(
        lambda lookup: factors.with_last_entered_factors(lookup, revisions)
    )
    warehouse.refresh(warehouse.vehicle_emissions)
    return before.join(
        snapshot_totals("kg_after").drop("trips"), ["fleet", "pickup_year"]
    )
