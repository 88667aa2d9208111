"""Run multiple streaming reports against a shared trip history."""

from pyspark.sql import DataFrame

from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.warehouse import Warehouse
from cabcarbon.streaming.base import NewTripsJob
from cabcarbon.streaming.extremes import RunningExtremes
from cabcarbon.streaming.ingest import CleanAndEnrich
from cabcarbon.streaming.spells import ZoneSessions
from cabcarbon.streaming.totals import MonthlyTotals, SlidingDistrictTotals

REPORTS = (
    CleanAndEnrich,
    MonthlyTotals,
    RunningExtremes,
    SlidingDistrictTotals,
    ZoneSessions,
)


class AllReports(NewTripsJob):
    """Deduplicates each batch once and fans the new trips out to all ``reports``, keyed by name.

    Run separately, each of these jobs would maintain and query its own trip history.
    """

    name = "all_reports"

    def __init__(self, warehouse: Warehouse, data: Dataset) -> None:
        super().__init__(warehouse, data)
        self.reports = {
            report_cls.name: report_cls(self.folder, data) for report_cls in REPORTS
        }
        self.table = self.reports[RunningExtremes.name].table

    def publish(self, enriched_df: DataFrame, batch_id: int) -> None:
        for report in self.reports.values():
            report.publish(enriched_df, batch_id)
            report.clean_up()
