"""Parse and validate potentially malformed CSV exports line by line.

The input has one row per line: ``export_file``, ``fleet``, ``line_no`` and ``line_text``. Spark's
CSV reader applies one header to all files; here each file is parsed with its own header. Exports
are never quoted, so every comma is a delimiter. Lines are joined to their header rather than
grouped by file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_where
from cabcarbon.functions.formulas import TRIP_FEATURES
from cabcarbon.functions.parsing import parse_integer, parse_number, parse_timestamp
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.sources.scratch import checkpoint

# Parser for each column required by the analysis.
PARSERS = {
    "pickup_datetime": parse_timestamp,
    "dropoff_datetime": parse_timestamp,
    "trip_distance": parse_number,
    "trip_co2_kgs": parse_number,
    "duration_minutes": parse_number,
    "avg_mph": parse_number,
    "hour_of_day": parse_integer,
    "day_of_week": parse_integer,
    "week_of_year": parse_integer,
    "month_of_year": parse_integer,
}
REQUIRED_COLUMNS = tuple(PARSERS)
NON_NULL_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance",
    "trip_co2_kgs",
)
LINE_KEY = ("fleet", "export_file", "line_no")


def _field_count() -> Column:
    return (
        F.octet_length("line_text")
        - F.octet_length(F.replace("line_text", F.lit(",")))
        + 1
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header field count, required column positions and missing columns.

    A file without a line 1 is treated as having an empty header. The result is computed eagerly.
    """
    positions = F.transform(
        F.lit(list(REQUIRED_COLUMNS)), lambda c: F.array_position("names", c)
    )
    missing = F.array_except(F.lit(sorted(REQUIRED_COLUMNS)), "names")
    return checkpoint(
        lines.selectExpr("export_file", "IF(line_no = 1, line_text, NULL) AS header")
        .distinct()
        .groupBy("export_file")
        .agg(F.expr("coalesce(split(max(header), ','), array()) AS names"))
        .select(
            "export_file",
            F.size("names").cast("long").alias("header_fields"),
            positions.cast("array<int>").alias("positions"),
            F.array_join(missing, ",").alias("missing_columns"),
        )
    )


def extract_text_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Extract required columns as trimmed strings from well-formed data lines of accepted files."""
    field_exprs = [
        f"trim(try_element_at(fields, positions[{index}])) AS {name}"
        for index, name in enumerate(REQUIRED_COLUMNS)
    ]
    return (
        lines.filter("line_no > 1")
        .join(broadcast_if_small(headers.filter("missing_columns = ''")), "export_file")
        .filter(_field_count() == F.col("header_fields"))
        .withColumn("fields", F.split("line_text", ","))
        .selectExpr(*LINE_KEY, *field_exprs)
    )


def cast_fields(raw_fields: DataFrame) -> DataFrame:
    """Cast the output of ``extract_text_fields`` to typed columns; invalid values become null."""
    parsed = F.struct(
        *(parse(F.col(name)).alias(name) for name, parse in PARSERS.items())
    )
    # The generator blocks predicate pushdown, so downstream filters do not split and parse again.
    return raw_fields.select(*LINE_KEY, F.inline(F.array(parsed)))


def filter_complete_trips(trips: DataFrame) -> DataFrame:
    """Drop rows with a null pickup time, dropoff time, distance or CO2 value."""
    return trips.dropna(subset=NON_NULL_COLUMNS)


def filter_valid_measures(trips: DataFrame) -> DataFrame:
    """Keep rows with a positive distance and duration and non-negative CO2."""
    return trips.filter(
        "trip_distance > 0 AND duration_minutes > 0 AND trip_co2_kgs >= 0"
    )


def parse_analysis_trips(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse export lines into valid trips for analysis, without recomputing or deduplicating."""
    return filter_valid_measures(
        filter_complete_trips(cast_fields(extract_text_fields(lines, headers)))
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Check each file for required columns and count lines with the wrong number of fields."""
    return (
        lines.groupBy("export_file", _field_count().alias("field_count"))
        .agg(F.count_if(F.col("line_no") > 1).alias("lines"))
        .join(parse_file_headers(lines), "export_file")
        .withColumn("accepted", F.col("missing_columns") == "")
        .groupBy("export_file", "accepted", "missing_columns", "header_fields")
        .agg(
            F.sum("lines").alias("data_lines"),
            sum_where(F.expr("field_count <> header_fields"), "lines").alias(
                "malformed_lines"
            ),
        )
    )


def audit_fields(lines: DataFrame) -> DataFrame:
    """Count valid, empty and unparseable values per fleet and required column."""
    count_exprs = [
        F.struct(
            F.count(parse(F.col(name))).alias("valid_values"),
            F.count_if(F.col(name) == "").alias("empty_values"),
        ).alias(name)
        for name, parse in PARSERS.items()
    ]
    return (
        extract_text_fields(lines, parse_file_headers(lines))
        .groupBy("fleet")
        .agg(F.count("*").alias("lines"), *count_exprs)
        .unpivot(["fleet", "lines"], list(REQUIRED_COLUMNS), "column_name", "tally")
        .selectExpr(
            "fleet",
            "column_name",
            "tally.*",
            "lines - tally.valid_values - tally.empty_values AS invalid_values",
        )
    )


def audit_consistency(trips: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Count mismatches between exported and recomputed values per file and derived column.

    The input is the result of ``parse_analysis_trips``. Analysis uses exported values as is, so a
    Sunday encoded as 7 would be treated as an eighth weekday. Values match if they differ by at
    most ``tolerance``, relative to the recomputed value.
    """
    recomputed = {name: F.expr(sql) for name, sql in TRIP_FEATURES.items()}
    count_exprs = [
        F.struct(
            F.count(name).alias("checked_values"),
            F.count_if(
                F.abs(F.col(name) - expected) > tolerance * F.abs(expected)
            ).alias("wrong_values"),
        ).alias(name)
        for name, expected in recomputed.items()
    ]
    return (
        trips.groupBy("export_file")
        .agg(*count_exprs)
        .unpivot("export_file", list(TRIP_FEATURES), "column_name", "tally")
        .select("export_file", "column_name", "tally.*")
    )
