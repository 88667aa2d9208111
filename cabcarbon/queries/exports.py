"""Queries that parse, audit and report on archived CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.operators import export_lines
from cabcarbon.plans import analyze
from cabcarbon.queries.shared_sql import FINDINGS_CTE
from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.warehouse import Warehouse

# `lines` splits each line and attaches its file's header. `cells` casts each required value.
# `prepared` keeps the rows that are valid for analysis.
WITH_EXPORTS = r"""
WITH required(columns) AS (
    SELECT ['pickup_datetime', 'dropoff_datetime', 'trip_distance', 'trip_co2_kgs',
        'duration_minutes', 'avg_mph', 'hour_of_day', 'day_of_week', 'week_of_year',
        'month_of_year']
),
lines AS (
    SELECT fleet, export_file, line_no, string_split(line_text, ',') AS fields,
        coalesce(max(if(line_no = 1, fields, NULL)) OVER (PARTITION BY export_file), []) AS header,
        (SELECT columns FROM required) AS required
    FROM trip_export_lines
),
cells AS (
    SELECT fleet, export_file, line_no, column_name,
        trim(fields[list_position(header, column_name)], ' ') AS text,
        if(
            column_name LIKE '%datetime' AND text NOT LIKE '% 24:%'
                AND regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?'),
            try_cast(text AS TIMESTAMP), NULL
        ) AS moment,
        if(
            regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
            try_cast(text AS DOUBLE), NULL
        ) AS decimal,
        if(
            column_name NOT LIKE '%datetime' AND isfinite(decimal)
                AND (NOT contains(column_name, '_of_') OR decimal = floor(decimal)),
            decimal, NULL
        ) AS number
    FROM (SELECT *, unnest(required) AS column_name FROM lines)
    WHERE line_no > 1 AND len(fields) = len(header) AND list_has_all(header, required)
),
prepared AS (
    SELECT fleet, export_file, line_no,
        max(moment) FILTER (column_name = 'pickup_datetime') AS pickup_datetime,
        max(moment) FILTER (column_name = 'dropoff_datetime') AS dropoff_datetime,
        max(number) FILTER (column_name = 'trip_distance') AS trip_distance,
        max(number) FILTER (column_name = 'trip_co2_kgs') AS trip_co2_kgs,
        max(number) FILTER (column_name = 'duration_minutes') AS duration_minutes,
        max(number) FILTER (column_name = 'avg_mph') AS avg_mph,
        try_cast(max(number) FILTER (column_name = 'hour_of_day') AS BIGINT) AS hour_of_day,
        try_cast(max(number) FILTER (column_name = 'day_of_week') AS BIGINT) AS day_of_week,
        try_cast(max(number) FILTER (column_name = 'week_of_year') AS BIGINT) AS week_of_year,
        try_cast(max(number) FILTER (column_name = 'month_of_year') AS BIGINT) AS month_of_year
    FROM cells GROUP BY fleet, export_file, line_no
    HAVING pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
        AND trip_distance > 0 AND duration_minutes > 0 AND trip_co2_kgs >= 0
)"""


def prepare_analysis(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse each export file using its own header and return the trips valid for analysis."""
    lines = Dataset(spark, folder).export_lines()
    return analyze.prepare_exports(lines, Warehouse.at(spark, output))


PREPARE_ANALYSIS_SQL = f"{WITH_EXPORTS} SELECT * FROM prepared"


def emissions_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report each fleet's highest-CO2 trip and highest- and lowest-CO2 periods from the exports."""
    lines = Dataset(spark, folder).export_lines()
    return analyze.analyze_export_lines(lines, Warehouse.at(spark, output))


EMISSIONS_REPORT_SQL = f"""{WITH_EXPORTS},
co2 AS (SELECT *, trip_co2_kgs AS kg FROM prepared),
{FINDINGS_CTE}
SELECT *, if(
    finding = 'largest_trip',
    printf(
        'The largest trip of the %s fleet began at %s and gave %.6f kg of CO2.',
        fleet, pickup_datetime::VARCHAR, round(co2_kgs::VARCHAR::DECIMAL(38, 20), 6)
    ),
    printf(
        'The %s of the %s fleet is %s, with a mean of %.6f kg of CO2 per trip.',
        replace(finding, '_', ' '), fleet, bucket_label, round(co2_kgs::VARCHAR::DECIMAL(38, 20), 6)
    )
) AS message
FROM findings
"""


def export_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing required columns and malformed line counts per export file."""
    return export_lines.audit_files(Dataset(spark, folder).export_lines())


EXPORT_FILE_AUDIT_SQL = f"""{WITH_EXPORTS},
checked AS (
    SELECT *, [name FOR name IN list_sort(required) IF NOT list_contains(header, name)] AS absent
    FROM lines
)
SELECT export_file, len(absent) = 0 AS accepted,
    coalesce(array_to_string(absent, ','), '') AS missing_columns, len(header) AS header_fields,
    count(*) FILTER (line_no > 1) AS data_lines,
    count(*) FILTER (line_no > 1 AND len(fields) <> len(header)) AS malformed_lines
FROM checked GROUP BY ALL
"""


def export_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid, empty and invalid exported values per fleet and required column."""
    return export_lines.audit_fields(Dataset(spark, folder).export_lines())


EXPORT_FIELD_AUDIT_SQL = f"""{WITH_EXPORTS}
SELECT fleet, column_name, count(moment) + count(number) AS valid_values,
    count(*) FILTER (text = '') AS empty_values,
    count(*) - valid_values - empty_values AS invalid_values
FROM cells GROUP BY fleet, column_name
"""


def export_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each export file's duration, speed and calendar columns against recomputed values."""
    lines = Dataset(spark, folder).export_lines()
    parsed_trips = export_lines.parse_analysis_trips(
        lines, export_lines.parse_file_headers(lines)
    )
    return export_lines.audit_consistency(parsed_trips)


EXPORT_CONSISTENCY_AUDIT_SQL = f"""{WITH_EXPORTS},
compared AS (
    SELECT export_file,
        unnest((SELECT columns[5:] FROM required)) AS column_name,
        unnest([duration_minutes, avg_mph, hour_of_day, day_of_week, week_of_year, month_of_year])
            AS found,
        unnest([
            minutes, if(minutes > 0, trip_distance * 60 / minutes, 0), hour(pickup_datetime),
            isodow(pickup_datetime) % 7, week(pickup_datetime), month(pickup_datetime)
        ]) AS due
    FROM (SELECT *, date_diff('minute', pickup_datetime, dropoff_datetime) AS minutes FROM prepared)
)
SELECT export_file, column_name, count(found) AS checked_values,
    count(*) FILTER (abs(found - due) > abs(due) / 1000) AS wrong_values
FROM compared GROUP BY ALL
"""
