"""Schemas for the input data and the stored trip tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the nullable ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


TRIP_SCHEMA = schema(
    vendorid=LONG,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=LONG,
    trip_distance=DOUBLE,
    ratecodeid=LONG,
    store_and_fwd_flag=STRING,
    pulocationid=LONG,
    dolocationid=LONG,
    payment_type=LONG,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    ehail_fee=DOUBLE,
    trip_type=LONG,
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
TRIP_TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
ROUTE_COLUMNS = ("pulocationid", "dolocationid")

# Monetary columns that sum to ``total_amount``.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
)

# Trip columns that only some fleets record.
OPTIONAL_COLUMNS = ("airport_fee", "ehail_fee", "trip_type")

# Trips have no ID, so rows are duplicates if all of these columns match. Pickup time comes first
# because Spark sorts by the leading key when it falls back from hash to sort-based aggregation.
TRIP_DEDUP_KEY = (
    *TRIP_TIME_COLUMNS,
    "fleet",
    *(name for name in TRIP_COLUMNS if name not in TRIP_TIME_COLUMNS),
)

RAW_TRIPS_SCHEMA = schema(schema(fleet=STRING, source_file=STRING), TRIP_SCHEMA)
CLEANED_TRIPS_SCHEMA = schema(schema(fleet=STRING), TRIP_SCHEMA)
ENRICHED_TRIPS_SCHEMA = schema(
    fleet=STRING,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    trip_distance=DOUBLE,
    vendorid=LONG,
    ratecodeid=LONG,
    passenger_count=LONG,
    pulocationid=LONG,
    dolocationid=LONG,
    payment_type=LONG,
    co2_grams_per_mile=LONG,
    trip_co2_kgs=DOUBLE,
    duration_minutes=LONG,
    avg_mph=DOUBLE,
    hour_of_day=LONG,
    day_of_week=LONG,
    week_of_year=LONG,
    month_of_year=LONG,
)

VEHICLE_EMISSIONS_SCHEMA = schema(
    vehicle_type=STRING,
    fuel_type=STRING,
    mpg_city=LONG,
    mpg_highway=LONG,
    co2_grams_per_mile=LONG,
    vehicle_year_avg=LONG,
)
EMISSION_REVISIONS_SCHEMA = schema(
    schema(revision_id=LONG), VEHICLE_EMISSIONS_SCHEMA, valid_from=DATE
)
TAXI_ZONES_SCHEMA = schema(locationid=LONG, district=STRING, zone_name=STRING)
EXPORT_LINES_SCHEMA = schema(
    export_file=STRING, fleet=STRING, line_no=LONG, line_text=STRING
)
