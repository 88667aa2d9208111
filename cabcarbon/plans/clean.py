"""Stage 2: validate and deduplicate raw rows into the cleaned trips table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cabcarbon.errors import VerificationError
from cabcarbon.functions.hashing import trip_fingerprint
from cabcarbon.operators import cleaning, defects
from cabcarbon.operators.membership import filter_possible_matches
from cabcarbon.schemas import LONG, STRING, TRIP_SCHEMA, schema
from cabcarbon.settings import FLEETS, LIMITS, Fleet, Limits
from cabcarbon.sources.literals import create_literal_df
from cabcarbon.sources.pruning import source_file_filter, pickup_day_filter
from cabcarbon.sources.table import Table
from cabcarbon.sources.warehouse import Warehouse

BASE_BATCH = "base"
DEFECT_COUNTS_SCHEMA = schema(fleet=STRING, check_name=STRING, row_count=LONG)
QUARANTINE_SCHEMA = schema(
    schema(fleet=STRING, source_file=STRING, reasons=STRING), TRIP_SCHEMA
)


def clean(
    raw: DataFrame | Table,
    warehouse: Warehouse,
    limits: Limits = LIMITS,
    fleets: Sequence[Fleet] = FLEETS,
) -> DataFrame:
    """Overwrite and verify ``cleaned_trips``, then write and return ``cleaning_audit``.

    If ``raw`` is a stored table, the cleaned trips become stale when that table changes.

    The audit's ``rows`` check reports before, after and removed row counts per fleet. Raw counts
    are collected as observed metrics during the write, and only duplicates are shuffled in full.
    """
    checks = defects.build_affected_row_exprs(limits)
    metric_exprs = [
        F.sum(F.when(F.col("fleet") == fleet.name, affected_rows)).alias(
            f"{check} {fleet.name}"
        )
        for fleet in fleets
        for check, affected_rows in checks.items()
    ]
    observation = Observation()
    inputs, raw_df = ([raw], raw.read()) if isinstance(raw, Table) else ([], raw)
    with warehouse.cleaned_trips.rebuilding(inputs, (limits, *fleets)) as table:
        cleaned = table.replace(
            defects.checked_trips(raw_df, limits)
            .observe(observation, *metric_exprs)
            .filter(~cleaning.any_of(map(F.col, cleaning.broken_rules(limits))))
            .withColumn("load_batch", F.lit(BASE_BATCH))
        )
        counts_after = verify_cleaned(cleaned, limits)
    warehouse.refresh(warehouse.cleaned_trips)
    metrics = observation.get
    counts = [
        (f.name, check, metrics[f"{check} {f.name}"])
        for f in fleets
        for check in checks
    ]
    counts_before = create_literal_df(warehouse.spark, counts, DEFECT_COUNTS_SCHEMA)
    audit = defects.compare_defects(counts_before, counts_after, fleets)
    return warehouse.save("cleaning_audit", audit)


def verify_cleaned(cleaned: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Return the defect counts, or raise if any trip is a duplicate or violates a cleaning rule."""
    required_checks = {"duplicates", *cleaning.broken_rules(limits)}
    # Fingerprints rule out duplicates cheaply, but confirming one requires comparing full rows.
    for check in (defects.checked_fingerprints, defects.checked_trips):
        counts = defects.count_defects(check(cleaned, limits), limits).collect()
        failures = [
            row for row in counts if row.check_name in required_checks and row.row_count
        ]
        if not failures:
            return create_literal_df(cleaned.sparkSession, counts, DEFECT_COUNTS_SCHEMA)
    details = ", ".join(
        f"{row.fleet} {row.check_name}: {row.row_count}" for row in failures
    )
    raise VerificationError(f"The cleaned trips are not clean ({details})")


def store_cleaned(
    raw: DataFrame, warehouse: Warehouse, limits: Limits = LIMITS
) -> None:
    """Overwrite ``cleaned_trips``, skipping the audit and verification that ``clean`` runs."""
    cleaned = cleaning.clean(raw, limits)
    warehouse.cleaned_trips.write(cleaned.withColumn("load_batch", F.lit(BASE_BATCH)))
    warehouse.refresh(warehouse.cleaned_trips)


def merge_new_trips(
    raw: DataFrame, warehouse: Warehouse, load_batch: str, limits: Limits = LIMITS
) -> None:
    """Clean ``raw`` and append the trips that are not already in ``cleaned_trips``.

    Existing files are never rewritten. Only the incoming pickup days are read, and only candidate
    duplicates are shuffled. Rerunning, even after an interruption, appends only the missing trips.
    """
    incoming = cleaning.filter_valid_rows(raw, limits)
    existing = warehouse.cleaned_trips.untracked.read(pickup_day_filter(incoming))
    new_trips = cleaning.find_new_trips(
        incoming, filter_possible_matches(existing, incoming, trip_fingerprint())
    )
    warehouse.cleaned_trips.append(
        new_trips.withColumn("load_batch", F.lit(load_batch))
    )
    warehouse.refresh(warehouse.cleaned_trips.untracked)


def merge_loaded_files(
    file_names: Sequence[str],
    warehouse: Warehouse,
    load_batch: str,
    limits: Limits = LIMITS,
) -> None:
    """Merge the given ``raw_trips`` files into ``cleaned_trips``.

    The table is up to date once all newly loaded files have been merged.
    """
    files = create_literal_df(
        warehouse.spark, zip(file_names), schema(source_file=STRING)
    )
    merge_new_trips(
        warehouse.raw_trips.read(source_file_filter(files)),
        warehouse,
        load_batch,
        limits,
    )
    warehouse.cleaned_trips.lineage.note_merged(warehouse.raw_trips.lineage, file_names)


def quarantine(
    raw: DataFrame, warehouse: Warehouse, limits: Limits = LIMITS
) -> DataFrame:
    """Split raw rows into ``passing_trips`` and ``quarantined_trips``, and return the latter."""
    valid = warehouse.save("passing_trips", cleaning.filter_valid_rows(raw, limits))
    quarantine_table = warehouse.table("quarantined_trips", QUARANTINE_SCHEMA)
    rejected = quarantine_table.replace(cleaning.rejected_rows(raw, limits))
    actual = valid.select().union(rejected.select()).count()
    expected = raw.count()
    if actual != expected:
        raise VerificationError(
            f"{actual} rows were passed or quarantined, out of {expected}"
        )
    return rejected
