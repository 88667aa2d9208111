"""Read access to a folder of tables used by queries.

Input tables are Parquet files or folders named ``<name>.parquet``. If the folder is a warehouse,
its stored raw trips, cleaned trips and lookup take precedence over the input tables. This lets
reports read only the columns they need instead of repeating deduplication.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabcarbon import schemas
from cabcarbon.operators import cleaning, conform, enrichment
from cabcarbon.settings import FLEETS, LIMITS, DateRange, Fleet, Limits, Scope
from cabcarbon.sources.pruning import period_filter, fleet_filter
from cabcarbon.sources.splits import read_in_small_splits
from cabcarbon.sources.storage import Storage, join, escape_glob
from cabcarbon.sources.warehouse import Warehouse


def build_source_schema(fleet: Fleet) -> StructType:
    """Build the ``<fleet>_trips`` schema: ``source_file`` followed by the monthly file's columns."""
    return schemas.schema(schemas.schema(source_file=schemas.STRING), fleet.file_schema)


@dataclass(frozen=True)
class Dataset:
    """Lazy readers for the input tables and for trips at each pipeline stage."""

    spark: SparkSession
    folder: str
    fleets: Sequence[Fleet] = FLEETS
    limits: Limits = LIMITS
    period: DateRange | None = None

    @classmethod
    def within(cls, spark: SparkSession, folder: str, scope: Scope) -> Self:
        """Create a dataset whose cleaned trips are filtered to ``scope``."""
        return cls(spark, folder, scope.fleets, scope.limits, scope.period)

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse rooted at this folder, whose tables may not exist."""
        return Warehouse(self.spark, self.folder)

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return join(self.folder, f"{name}.parquet")

    def trips_path(self, fleet: Fleet) -> str:
        """Return the path of a fleet's source trip table."""
        return self.path(f"{fleet.name}_trips")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with the given schema, or infer the schema from its files."""
        Storage(self.spark).require(self.path(name), f"Table {name}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(escape_glob(self.path(name)))

    def delivered(self, fleet: Fleet) -> DataFrame:
        """Return one fleet's raw rows with their source column names."""
        if self.warehouse.raw_trips.exists():
            return conform.to_fleet_layout(self.raw_trips(), fleet)
        read_args = f"{fleet.name}_trips", build_source_schema(fleet)
        return read_in_small_splits(
            self.spark, lambda spark: replace(self, spark=spark).read(*read_args)
        )

    def raw_trips(self) -> DataFrame:
        """Return the raw rows of all fleets with standardized column names."""
        if self.warehouse.raw_trips.exists():
            return self.warehouse.raw_trips.read(fleet_filter(self.fleets)).drop(
                "issued_at"
            )
        return conform.union_all(
            conform.from_fleet_layout(self.delivered(fleet), fleet)
            for fleet in self.fleets
        )

    def cleaned_trips(self) -> DataFrame:
        """Return the deduplicated trips in the period that pass all cleaning rules.

        Stored trips were already filtered when cleaned, so custom limits can only remove more rows.
        """
        if not self.warehouse.cleaned_trips.exists():
            raw_trips = self.raw_trips()
            period_trips = (
                raw_trips.filter(self.period.contains("pickup_datetime"))
                if self.period
                else raw_trips
            )
            return cleaning.clean(period_trips, self.limits)
        stored_trips = self.warehouse.cleaned_trips.read(
            self.period and period_filter(self.period)
        )
        stored_trips = stored_trips.filter(fleet_filter(self.fleets)).drop("load_batch")
        return (
            stored_trips
            if self.limits == LIMITS
            else cleaning.filter_valid_rows(stored_trips, self.limits)
        )

    def trips(self) -> DataFrame:
        """Return cleaned trips with positive distance and duration, plus speed and calendar columns."""
        return enrichment.filter_measurable_trips(self.cleaned_trips())

    def co2_trips(self) -> DataFrame:
        """Return ``trips`` enriched with CO2, for fleets whose vehicle type is in the lookup."""
        return enrichment.filter_known_co2(
            enrichment.with_co2(self.trips(), self.lookup(), self.fleets)
        )

    def reissues(self, fleet: Fleet) -> DataFrame:
        """Read a fleet's republished files as raw trips with an ``issued_at`` column."""
        reissue_schema = schemas.schema(
            build_source_schema(fleet), issued_at=schemas.TIMESTAMP_NTZ
        )
        aligned_trips = conform.align_to_schema(
            self.read(f"{fleet.name}_reissues"), reissue_schema
        )
        return conform.from_fleet_layout(aligned_trips, fleet)

    def lookup(self) -> DataFrame:
        """Read the lookup table of emission factors by vehicle type."""
        if self.warehouse.vehicle_emissions.exists():
            return self.warehouse.vehicle_emissions.read().drop("revision_id")
        return self.read("vehicle_emissions", schemas.VEHICLE_EMISSIONS_SCHEMA)

    def revisions(self) -> DataFrame:
        """Read the change log of the emission lookup."""
        return self.read("emission_revisions", schemas.EMISSION_REVISIONS_SCHEMA)

    def zones(self) -> DataFrame:
        """Read the name and district of each taxi zone."""
        return self.read("taxi_zones", schemas.TAXI_ZONES_SCHEMA)

    def export_lines(self) -> DataFrame:
        """Read the archived CSV exports, one row per line."""
        return self.read("trip_export_lines", schemas.EXPORT_LINES_SCHEMA)
