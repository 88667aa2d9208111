"""CSV I/O: read the emission lookup, and write and read enriched trip exports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.errors import MissingInputError
from cabcarbon.functions.filenames import decode_uri
from cabcarbon.operators import conform
from cabcarbon.operators.export_lines import REQUIRED_COLUMNS
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.schemas import (
    ENRICHED_TRIPS_SCHEMA,
    STRING,
    VEHICLE_EMISSIONS_SCHEMA,
    schema,
)
from cabcarbon.settings import Fleet
from cabcarbon.sources.literals import create_literal_df
from cabcarbon.sources.scratch import checkpoint, materialize
from cabcarbon.sources.storage import Storage, join, escape_glob

# Spark's default format would truncate timestamps to milliseconds.
EXPORT_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the emission lookup, matching columns by header name and failing on type mismatches."""
    Storage(spark).require(path, "Emission lookup")
    header = [
        name.lower()
        for name in spark.read.csv(escape_glob(str(path)), header=True).columns
    ]
    conform.require_columns(header, VEHICLE_EMISSIONS_SCHEMA.names, path)
    expected_types = {field.name: field.dataType for field in VEHICLE_EMISSIONS_SCHEMA}
    file_schema = schema(**{name: expected_types.get(name, STRING) for name in header})
    df = spark.read.csv(
        escape_glob(str(path)),
        file_schema,
        header=True,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )
    return df.select(*VEHICLE_EMISSIONS_SCHEMA.names)


def write_export(
    enriched_trips: DataFrame, folder: str, fleets: Sequence[Fleet]
) -> None:
    """Overwrite the CSV export, partitioned by fleet. Fleets with no trips get a header-only file."""
    spark = enriched_trips.sparkSession
    Storage(spark).require_replaceable(folder)
    writer = enriched_trips.select(*ENRICHED_TRIPS_SCHEMA.names).write.partitionBy(
        "fleet"
    )
    writer.options(partitionOverwriteMode="static", **EXPORT_OPTIONS).csv(
        folder, mode="overwrite"
    )
    for fleet in fleets:
        partition_path = join(folder, f"fleet={fleet.name}")
        if not Storage(spark).exists(partition_path):
            empty_df = create_literal_df(spark, [], ENRICHED_TRIPS_SCHEMA).drop("fleet")
            empty_df.write.csv(partition_path, header=True)


def check_export(spark: SparkSession, folder: str) -> None:
    """Raise if any fleet's export is missing columns required for analysis."""
    for fleet_folder in Storage(spark).children(folder):
        header = spark.read.csv(escape_glob(fleet_folder.path), header=True).columns
        conform.require_columns(header, REQUIRED_COLUMNS, fleet_folder.path)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_export``, failing on mismatched headers or malformed values."""
    Storage(spark).require(folder, "CSV export")
    reader = spark.read.schema(ENRICHED_TRIPS_SCHEMA).options(**EXPORT_OPTIONS)
    df = reader.csv(escape_glob(folder), enforceSchema=False, mode="FAILFAST")
    return df.select(*ENRICHED_TRIPS_SCHEMA.names)


def find_exports(
    spark: SparkSession, folder: str, fleets: Sequence[Fleet]
) -> dict[str, list[str]]:
    """List each fleet's export paths, matching ``fleet=<fleet>`` or ``<fleet>_trips*.csv``."""
    storage = Storage(spark)
    storage.require(folder, "CSV export")
    entries = sorted(storage.children(folder))
    exports = {}
    for fleet in fleets:
        exports[fleet.name] = [
            entry.path
            for entry in entries
            if entry.name == f"fleet={fleet.name}"
            or (
                entry.name.startswith(f"{fleet.name}_trips")
                and entry.name.endswith(".csv")
            )
        ]
        if not exports[fleet.name]:
            raise MissingInputError(
                f"No CSV export of the {fleet.name} fleet in {folder}"
            )
    return exports


def read_export_lines(
    spark: SparkSession, paths_by_fleet: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read each fleet's CSV files, from any producer, as numbered lines for ``operators.export_lines``.

    Large files are read in multiple splits. A line number is the position within the split plus
    the line count of all preceding splits, so lines are never sorted and no task holds a whole file.
    Positions are materialized because split boundaries can change when the cluster is resized.
    """
    positioned_lines = conform.union_all(
        spark.read.text([escape_glob(path) for path in files]).select(
            F.lit(fleet).alias("fleet"),
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
        for fleet, files in paths_by_fleet.items()
    )
    lines = materialize(positioned_lines, "export-lines")
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("uri").orderBy("split_start")
    )
    split_offsets = (
        lines.groupBy("uri", "split_start")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "uri",
            "split_start",
            decode_uri(F.col("uri")).alias("export_file"),
            (cumulative_line_count - F.col("last_position")).alias("shift"),
        )
    )
    lines_with_offsets = lines.join(
        broadcast_if_small(checkpoint(split_offsets)), ["uri", "split_start"]
    )
    return lines_with_offsets.selectExpr(
        "export_file", "fleet", "position + shift AS line_no", "line_text"
    )
