"""Stage 3: enrich cleaned trips and publish them as a table, a CSV export or a live view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cabcarbon.functions import formulas
from cabcarbon.operators.enrichment import enrich
from cabcarbon.schemas import ENRICHED_TRIPS_SCHEMA
from cabcarbon.settings import FLEETS, Fleet
from cabcarbon.sources import csv_files
from cabcarbon.sources.splits import read_in_small_splits
from cabcarbon.sources.warehouse import Warehouse, quote_sql_string


def transform(
    source: Warehouse, target: Warehouse, fleets: Sequence[Fleet] = FLEETS
) -> DataFrame:
    """Overwrite ``enriched_trips`` and its CSV export, and return the stored trips.

    Each fleet's ``vehicle_type`` is the join key into the emissions lookup table.
    """
    spark = source.spark
    inputs = (source.cleaned_trips, source.vehicle_emissions)
    cleaned_name, lookup_name = map(source.register, inputs)
    cleaned = read_in_small_splits(spark, lambda session: session.table(cleaned_name))
    lookup = spark.table(lookup_name)
    with target.enriched_trips.rebuilding(inputs, tuple(fleets)) as table:
        enriched = table.replace(enrich(cleaned, lookup, fleets))
        csv_files.write_export(enriched, target.exports_folder, fleets)
        csv_files.check_export(spark, target.exports_folder)
    target.refresh(target.enriched_trips)
    return enriched


def create_live_view(
    warehouse: Warehouse,
    fleets: Sequence[Fleet] = FLEETS,
    name: str = "live_enriched_trips",
) -> str:
    """Create a catalog view of enriched trips over the stored tables; return its qualified name.

    The view is not materialized, so every query reflects the current emission factors.
    """
    derived = {"trip_co2_kgs": formulas.TRIP_CO2_KGS, **formulas.TRIP_FEATURES}
    columns = [
        f"{derived.get(column, column)} AS {column}"
        for column in ENRICHED_TRIPS_SCHEMA.names
    ]
    when_clauses = [
        f"WHEN {quote_sql_string(f.name)} THEN {quote_sql_string(f.vehicle_type)}"
        for f in fleets
    ]
    view = f"{warehouse.database}.{name}"
    warehouse.spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT {", ".join(columns)}
        FROM {warehouse.register(warehouse.cleaned_trips)}
        LEFT JOIN {warehouse.register(warehouse.vehicle_emissions)}
            ON vehicle_type = CASE fleet {" ".join(when_clauses)} END
        WHERE {formulas.HAS_DISTANCE} AND {formulas.HAS_DURATION}
        """)
    return view
