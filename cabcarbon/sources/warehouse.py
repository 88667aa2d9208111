"""The warehouse directory and the tables that jobs store in it."""

import hashlib
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabcarbon import schemas
from cabcarbon.schemas import LONG, STRING, TIMESTAMP_NTZ
from cabcarbon.sources.pruning import FILE_KEY, SORTED_BY_MONTH
from cabcarbon.sources.scratch import create_scratch_folder
from cabcarbon.sources.storage import Storage, join
from cabcarbon.sources.table import Table

# Output tables of the four pipeline stages, which have lineage tracking enabled.
TRACKED_TABLES = (
    "raw_trips",
    "vehicle_emissions",
    "cleaned_trips",
    "enriched_trips",
    "findings",
    "monthly_comparison",
)

# Tracked tables with one row per trip.
LARGE_TABLES = ("raw_trips", "cleaned_trips", "enriched_trips")


def quote_sql_string(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_duplicate_deliveries_table(raw_table: Table) -> Table:
    """Return the table of rows removed from ``raw_table`` as duplicates of an earlier file's trips."""
    path = f"{raw_table.path}.other_deliveries"
    return Table(raw_table.spark, path, raw_table.schema, is_log=True)


class Warehouse:
    """Named tables under one directory. ``register`` adds them to ``database`` in the catalog."""

    def __init__(
        self, spark: SparkSession, folder: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        digest = hashlib.sha256(self.folder.encode()).hexdigest()
        self.database = database or f"cabcarbon_{digest[:12]}"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary warehouse that is deleted on exit."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Self:
        """Return the warehouse at ``folder``, or a ``scratch`` warehouse if none is given."""
        return cls(spark, folder) if folder else cls.scratch(spark)

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse directory."""
        return join(self.folder, *parts)

    def table(self, name: str, schema: StructType | None = None, **options) -> Table:
        """Return the named table. See ``Table`` for the available ``options``."""
        flags = {"is_tracked": name in TRACKED_TABLES, "is_large": name in LARGE_TABLES}
        return Table(self.spark, self.path(name), schema, **flags, **options)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table, such as a report, and return its stored rows."""
        return self.table(name).replace(df)

    @property
    def raw_trips(self) -> Table:
        """Raw rows, with one partition per source file; ``issued_at`` is set for reissued files."""
        return self.table(
            "raw_trips",
            schemas.schema(schemas.RAW_TRIPS_SCHEMA, issued_at=TIMESTAMP_NTZ),
            partition_by=("fleet", FILE_KEY.name),
            layout_columns=(FILE_KEY,),
        )

    @property
    def loaded_files(self) -> Table:
        """Log of the source files that have been fully loaded into ``raw_trips``."""
        table_schema = schemas.schema(fleet=STRING, source_file=STRING, row_count=LONG)
        return self.table("loaded_files", table_schema, is_log=True)

    @property
    def applied_issues(self) -> Table:
        """Log of the reissued files that have fully replaced their previously loaded rows."""
        table_schema = schemas.schema(
            fleet=STRING, source_file=STRING, issued_at=TIMESTAMP_NTZ
        )
        return self.table("applied_issues", table_schema, is_log=True)

    @property
    def cleaned_trips(self) -> Table:
        """Deduplicated, validated trips; ``load_batch`` is the batch that first loaded each trip."""
        table_schema = schemas.schema(schemas.CLEANED_TRIPS_SCHEMA, load_batch=STRING)
        return self.table(
            "cleaned_trips", table_schema, partition_by=("fleet",), **SORTED_BY_MONTH
        )

    @property
    def enriched_trips(self) -> Table:
        """Trips enriched with CO2, duration, speed and calendar columns."""
        table_schema = schemas.ENRICHED_TRIPS_SCHEMA
        return self.table(
            "enriched_trips", table_schema, partition_by=("fleet",), **SORTED_BY_MONTH
        )

    @property
    def vehicle_emissions(self) -> Table:
        """The emissions lookup table; ``revision_id`` is set for rows from the revision log."""
        table_schema = schemas.schema(
            schemas.VEHICLE_EMISSIONS_SCHEMA, revision_id=LONG
        )
        return self.table("vehicle_emissions", table_schema)

    @property
    def exports_folder(self) -> str:
        """The output directory for the CSV export of enriched trips."""
        return self.path("exports")

    def register(self, table: Table) -> str:
        """Register an external table in the session catalog and return its qualified name."""
        table.require_settled()
        warehouse_uri = Storage(self.spark).qualified(self.folder)
        qualified_name = f"{self.database}.{table.name}"
        partition_cols = ", ".join(table.partition_by)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database}"
            f" LOCATION {quote_sql_string(join(warehouse_uri, 'managed'))}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.stored_schema.toDDL()}) USING parquet"
            f"{f' PARTITIONED BY ({partition_cols})' if partition_cols else ''}"
            f" LOCATION {quote_sql_string(join(warehouse_uri, table.name))}"
        )
        if partition_cols:
            self.spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(qualified_name)
        return qualified_name

    def refresh(self, table: Table) -> None:
        """Refresh a table's catalog metadata, if registered, so that SQL queries see its changes."""
        if self.spark.catalog.tableExists(f"{self.database}.{table.name}"):
            self.register(table)
