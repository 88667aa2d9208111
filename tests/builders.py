"""Builders for small test inputs. All trips, fares and emission factors are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cabcarbon import FLEETS, schemas
from cabcarbon.operators import cleaning, enrichment
from cabcarbon.sources.dataset import build_source_schema
from cabcarbon.sources.literals import create_literal_df

DEFAULT_PICKUP_TIME = datetime(2024, 1, 7, 10)
EMISSIONS_LOOKUP_ROWS = [
    ("yellow_taxi", "gasoline", 20, 30, 400, 2018),
    ("green_taxi", "gasoline", 25, 35, 300, 2019),
    ("battery_cab", "electric", None, 0, 0, None),
]


def make_trip(
    pickup=DEFAULT_PICKUP_TIME,
    seconds=1800,
    miles=10.0,
    route=(1, 2),
    fleet="yellow",
    **columns,
):
    """Build a raw trip row. Defaults to a 10-mile, 30-minute yellow taxi trip (4 kg of CO2)."""
    return {
        **dict.fromkeys(schemas.RAW_TRIPS_SCHEMA.names),
        "fleet": fleet,
        "source_file": f"{fleet}_tripdata_{pickup:%Y-%m}.parquet",
        "vendorid": 1,
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": miles,
        "pulocationid": route[0],
        "dolocationid": route[1],
        "fare_amount": 20.0,
        "total_amount": 25.0,
        **columns,
    }


def make_null_row(fleet="yellow"):
    return {**make_trip(fleet=fleet), **dict.fromkeys(schemas.TRIP_COLUMNS)}


def offset_timestamp(seconds, start=DEFAULT_PICKUP_TIME):
    return start + timedelta(seconds=seconds)


def make_df(spark, rows, schema):
    return create_literal_df(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def make_raw_trips_df(spark, rows):
    return make_df(spark, rows, schemas.RAW_TRIPS_SCHEMA)


def make_lookup_df(spark, rows=EMISSIONS_LOOKUP_ROWS):
    return create_literal_df(spark, rows, schemas.VEHICLE_EMISSIONS_SCHEMA)


def co2_trips(spark, rows):
    """Build report input by cleaning the raw rows and adding all derived columns."""
    trips_df = enrichment.filter_measurable_trips(
        cleaning.clean(make_raw_trips_df(spark, rows))
    )
    return enrichment.with_co2(trips_df, make_lookup_df(spark))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples for multiple columns, sorted with nulls last."""
    rows = [tuple(row.values()) for row in collect_records(df.selectExpr(*columns))]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def write_parquet(path: Path, rows, schema) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def to_fleet_source_rows(rows, fleet):
    fleet_rows = [row for row in rows if row["fleet"] == fleet.name]
    return [
        {fleet.file_columns.get(name, name): row[name] for name in row}
        for row in fleet_rows
    ]


def write_landing_files(directory: Path, rows) -> str:
    """Write raw rows as monthly files, with one subdirectory per fleet."""
    for fleet in FLEETS:
        (directory / fleet.name).mkdir(parents=True, exist_ok=True)
        fleet_rows = to_fleet_source_rows(rows, fleet)
        for name in {row["source_file"] for row in fleet_rows}:
            file_rows = [row for row in fleet_rows if row["source_file"] == name]
            write_parquet(directory / fleet.name / name, file_rows, fleet.file_schema)
    return str(directory)


def write_lookup_csv(path: Path) -> str:
    lines = [schemas.VEHICLE_EMISSIONS_SCHEMA.names, *EMISSIONS_LOOKUP_ROWS]
    path.write_text(
        "\n".join(",".join("" if v is None else str(v) for v in row) for row in lines)
    )
    return str(path)


def write_dataset(directory: Path, trips=(), reissues=(), **tables) -> str:
    """Write all tables of a ``Dataset``. Omitted tables are empty, except the emissions lookup."""
    for fleet in FLEETS:
        path = directory / f"{fleet.name}_trips.parquet"
        write_parquet(
            path, to_fleet_source_rows(trips, fleet), build_source_schema(fleet)
        )
    reissue_fields = {
        field.name: field.dataType for field in build_source_schema(FLEETS[0])[::-1]
    }
    reissue_fields |= dict.fromkeys(
        ["passenger_count", "ratecodeid", "curb_fee"], schemas.DOUBLE
    )
    write_parquet(
        directory / "yellow_reissues.parquet",
        to_fleet_source_rows(reissues, FLEETS[0]),
        schemas.schema(**reissue_fields, issued_at=schemas.TIMESTAMP_NTZ),
    )
    table_schemas = {
        "vehicle_emissions": schemas.VEHICLE_EMISSIONS_SCHEMA,
        "emission_revisions": schemas.EMISSION_REVISIONS_SCHEMA,
        "taxi_zones": schemas.TAXI_ZONES_SCHEMA,
        "trip_export_lines": schemas.EXPORT_LINES_SCHEMA,
    }
    tables.setdefault("vehicle_emissions", EMISSIONS_LOOKUP_ROWS)
    for name, schema in table_schemas.items():
        write_parquet(directory / f"{name}.parquet", tables.get(name, []), schema)
    return str(directory)


def list_data_files(directory: str) -> set[Path]:
    """List Parquet part files recursively. A rewritten file gets a new name."""
    return set(Path(directory).rglob("part-*.parquet"))


def write_with_corrupt_page(path: Path) -> None:
    """Write a Parquet file with a valid footer and first row group, but a corrupt page in the second."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({"vendorid": range(20_000)}), path, row_group_size=10_000)
    with path.open("r+b") as file:
        file.seek(pq.read_metadata(path).row_group(1).column(0).data_page_offset)
        file.write(b"\xff" * 64)
