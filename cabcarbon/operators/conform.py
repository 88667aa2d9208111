"""Conform data from different fleets and file layouts to a common schema.

Columns that already match are selected without an alias. Catalyst's constraint propagation copies
constraints for every combination of aliases, and the blank-row rule references 21 columns.
"""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    StructField,
    StructType,
    TimestampType,
)

from cabcarbon.errors import MissingColumnsError
from cabcarbon.functions.clock import to_utc_ntz
from cabcarbon.functions.parsing import parse_integer, whole_number
from cabcarbon.schemas import (
    LONG,
    STRING,
    TRIP_SCHEMA,
    TRIP_COLUMNS,
    TRIP_TIME_COLUMNS,
    TIMESTAMP_NTZ,
)
from cabcarbon.settings import Fleet


class SchemaChange(NamedTuple):
    """A column-level difference between a file's schema and the declared schema."""

    column_name: str
    change: str
    found_type: str | None
    declared_type: str | None


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing the required columns missing from a source, if any."""
    missing = sorted(set(required).difference(columns))
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def _cast_column(source_field: StructField | None, target_type: DataType) -> Column:
    if source_field is None:
        return F.lit(None).cast(target_type)
    column = F.col(source_field.name)
    if source_field.dataType == target_type:
        return column
    if target_type == LONG and isinstance(source_field.dataType, FractionalType):
        return whole_number(column)
    if target_type == LONG and source_field.dataType == STRING:
        return parse_integer(F.trim(column))
    if target_type == TIMESTAMP_NTZ and isinstance(
        source_field.dataType, TimestampType
    ):
        return to_utc_ntz(column)
    return column.try_cast(target_type)


def _index_fields_by_name(schema: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in schema}


def build_aligned_columns(
    source_schema: StructType, target_schema: StructType
) -> list[Column]:
    """Build the column expressions that convert the source schema to the target schema."""
    source_fields = _index_fields_by_name(source_schema)
    source_name_types = {(field.name, field.dataType) for field in source_schema}
    return [
        (
            F.col(field.name)
            if (field.name, field.dataType) in source_name_types
            else _cast_column(source_fields.get(key), field.dataType).alias(field.name)
        )
        for key, field in _index_fields_by_name(target_schema).items()
    ]


def align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Align a DataFrame to the target schema, matching columns by case-insensitive name.

    Extra columns are dropped and missing ones are filled with null. Values that do not fit the
    target type also become null: a passenger count of 2.0 becomes 2, but 1.5 becomes null.
    """
    return df.select(*build_aligned_columns(df.schema, target_schema))


def detect_schema_changes(
    source_schema: StructType, target_schema: StructType
) -> list[SchemaChange]:
    """List the columns that are ``missing``, ``retyped`` or ``dropped`` in ``align_to_schema``."""
    actual = {
        key: field.dataType.simpleString()
        for key, field in _index_fields_by_name(source_schema).items()
    }
    expected = {
        key: field.dataType.simpleString()
        for key, field in _index_fields_by_name(target_schema).items()
    }
    changes = []
    for name in expected | actual:
        if name not in actual:
            changes.append(SchemaChange(name, "missing", None, expected[name]))
        elif name not in expected:
            changes.append(SchemaChange(name, "dropped", actual[name], None))
        elif actual[name] != expected[name]:
            changes.append(SchemaChange(name, "retyped", actual[name], expected[name]))
    return changes


def from_fleet_layout(df: DataFrame, fleet: Fleet) -> DataFrame:
    """Convert a fleet's rows to the common trip schema and add ``fleet``, keeping extra columns."""
    column_mapping = fleet.file_columns
    extra_columns = [name for name in df.columns if name not in column_mapping.values()]
    null_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in TRIP_SCHEMA
        if f.name not in column_mapping
    }
    return (
        df.withColumnsRenamed(
            {column_mapping[name]: name for name in TRIP_TIME_COLUMNS}
        )
        .withColumns({"fleet": F.lit(fleet.name), **null_columns})
        .selectExpr("fleet", *extra_columns, *TRIP_COLUMNS)
    )


def to_fleet_layout(df: DataFrame, fleet: Fleet) -> DataFrame:
    """Return one fleet's rows with its source column names, reversing ``from_fleet_layout``."""
    extra_columns = [
        name for name in df.columns if name not in ("fleet", *TRIP_COLUMNS)
    ]
    fleet_rows = df.filter(F.col("fleet") == fleet.name).selectExpr(
        *extra_columns, *fleet.file_columns
    )
    return fleet_rows.withColumnsRenamed(
        {name: fleet.file_columns[name] for name in TRIP_TIME_COLUMNS}
    )
