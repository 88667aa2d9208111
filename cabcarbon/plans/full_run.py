"""Run all four stages as a resumable pipeline, or refresh only the stale stages."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cabcarbon.plans.analyze import analyze
from cabcarbon.plans.clean import clean
from cabcarbon.plans.load import load
from cabcarbon.plans.transform import transform
from cabcarbon.settings import FLEETS, LIMITS, YEARS, DateRange, Fleet, Limits
from cabcarbon.sources.storage import Storage
from cabcarbon.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Records a run's arguments once its load stage finishes. Cleared when the run completes.
PROGRESS_FILE = "unfinished_run.txt"


def refresh(
    warehouse: Warehouse,
    fleets: Sequence[Fleet] = FLEETS,
    limits: Limits = LIMITS,
    period: DateRange | None = None,
) -> DataFrame:
    """Rebuild stale stages downstream of the load, and return the findings.

    A stage is skipped if it finished with the same settings and its inputs have not changed since.
    """
    findings = warehouse.table("findings")
    if not warehouse.cleaned_trips.is_current((limits, *fleets)):
        logger.info("Starting stage clean")
        clean(warehouse.raw_trips, warehouse, limits, fleets)
    if not warehouse.enriched_trips.is_current(tuple(fleets)):
        logger.info("Starting stage transform")
        transform(warehouse, warehouse, fleets)
    if not findings.is_current((period, *fleets)):
        logger.info("Starting stage analyze")
        analyze(warehouse, warehouse, fleets, period)
    return findings.read()


def run(
    landing_folder: str,
    lookup_csv: str,
    warehouse: Warehouse,
    fleets: Sequence[Fleet] = FLEETS,
    years: Sequence[int] | None = YEARS,
    limits: Limits = LIMITS,
    period: DateRange | None = None,
) -> DataFrame:
    """Run the load, clean, transform and analyze stages, and return the findings.

    A stage failure aborts the run, and the next call with the same arguments resumes at that stage.
    After a successful run, or if the arguments change, all stages run again.
    """
    storage = Storage(warehouse.spark)
    progress_path = warehouse.path(PROGRESS_FILE)
    inputs = (str(landing_folder), str(lookup_csv), list(fleets), years and list(years))
    settings = repr((*inputs, limits, period))
    if storage.read_text(progress_path) != settings:
        logger.info("Starting stage load")
        storage.write_text(progress_path, "")
        load(landing_folder, lookup_csv, warehouse, fleets, years)
        storage.write_text(progress_path, settings)
    findings = refresh(warehouse, fleets, limits, period)
    storage.write_text(progress_path, "")
    return findings
