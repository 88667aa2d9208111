"""Stage 4: build the findings and monthly comparison from stored or exported enriched trips."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cabcarbon.errors import MissingColumnsError
from cabcarbon.operators import export_lines, extremes, series
from cabcarbon.settings import FLEETS, DateRange, Fleet
from cabcarbon.sources import csv_files
from cabcarbon.sources.pruning import period_filter, fleet_filter
from cabcarbon.sources.table import Table
from cabcarbon.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MAX_REPORTED_REJECTIONS = 20


def write_report(
    trips: DataFrame,
    warehouse: Warehouse,
    fleets: Sequence[Fleet] = FLEETS,
    inputs: Sequence[Table] = (),
    settings: object = "",
) -> DataFrame:
    """Write ``monthly_comparison`` and ``findings`` with their lineage; return the findings."""
    with warehouse.table("findings").rebuilding(inputs, settings) as findings:
        with warehouse.table("monthly_comparison").rebuilding(
            inputs, settings
        ) as comparison:
            comparison.write(series.monthly_comparison(trips, fleets))
        return findings.replace(extremes.findings(trips))


def analyze(
    source: Warehouse,
    target: Warehouse,
    fleets: Sequence[Fleet] = FLEETS,
    period: DateRange | None = None,
) -> DataFrame:
    """Report on the fleets' stored enriched trips, optionally filtered by pickup period."""
    predicate = (
        fleet_filter(fleets) & period_filter(period) if period else fleet_filter(fleets)
    )
    enriched = source.enriched_trips.read(predicate)
    trips = export_lines.filter_valid_measures(
        export_lines.filter_complete_trips(enriched)
    )
    return write_report(
        trips, target, fleets, [source.enriched_trips], (period, *fleets)
    )


def prepare_exports(
    lines: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Parse CSV export lines and return the trips that are valid for analysis.

    Files missing required columns are skipped and recorded in ``rejected_exports``. Up to
    ``MAX_REPORTED_REJECTIONS`` of them are listed in a warning, or an error if ``strict`` is set.
    """
    headers = export_lines.parse_file_headers(lines)
    rejected = headers.filter("missing_columns <> ''").select(
        "export_file", "missing_columns"
    )
    warehouse.table("rejected_exports").write(rejected)
    reported = rejected.orderBy("export_file").take(MAX_REPORTED_REJECTIONS)
    if reported:
        details = "; ".join(
            f"{row.export_file} lacks {row.missing_columns}" for row in reported
        )
        message = f"Rejected exports, listed in {warehouse.path('rejected_exports')}: {details}"
        if strict:
            raise MissingColumnsError(message)
        logger.warning(message)
    return export_lines.parse_analysis_trips(lines, headers)


def analyze_export_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    fleets: Sequence[Fleet] = FLEETS,
    strict: bool = False,
) -> DataFrame:
    """Parse CSV export lines once into ``analysis_trips``, then report on that table."""
    trips = warehouse.save("analysis_trips", prepare_exports(lines, warehouse, strict))
    return write_report(trips, warehouse, fleets)


def analyze_exports(
    export_folder: str,
    warehouse: Warehouse,
    fleets: Sequence[Fleet] = FLEETS,
    strict: bool = False,
) -> DataFrame:
    """Report on a folder of CSV exports, which must contain an export for every fleet."""
    paths = csv_files.find_exports(warehouse.spark, export_folder, fleets)
    lines = csv_files.read_export_lines(warehouse.spark, paths)
    return analyze_export_lines(lines, warehouse, fleets, strict)
