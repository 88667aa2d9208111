"""Tests for writing, reading and validating CSV exports on disk."""

from datetime import datetime

import pytest

from cabcarbon import FLEETS
from cabcarbon.errors import MissingColumnsError, MissingInputError
from cabcarbon.operators import enrichment
from cabcarbon.operators.export_lines import REQUIRED_COLUMNS
from cabcarbon.plans import analyze
from cabcarbon.sources import csv_files
from tests.builders import make_lookup_df, make_raw_trips_df, make_trip, values
from tests.comparison import assert_same_rows
from tests.plans import session_settings

CSV_HEADER = ",".join(REQUIRED_COLUMNS)
VALID_CSV_LINE = "2024-01-07 10:00:00,2024-01-07 10:30:00,10,1234.5,30,20,10,7,1,1"


def test_export_preserves_nulls_and_microseconds_and_overwrites_output(
    spark, warehouse
):
    edge_case_trip = make_trip(
        datetime(2024, 3, 10, 2, 30, 0, 1), miles=1e-7, vendorid=None
    )
    for rows in ([make_trip(fleet="green")], [edge_case_trip, make_trip()]):
        enriched_df = enrichment.enrich(
            make_raw_trips_df(spark, rows), make_lookup_df(spark)
        )
        csv_files.write_export(enriched_df, warehouse.exports_folder, FLEETS)
        csv_files.check_export(spark, warehouse.exports_folder)
        assert_same_rows(
            csv_files.read_export(spark, warehouse.exports_folder), enriched_df
        )


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    lines = ["x" * (line_no % 37) for line_no in range(1, 2001)]
    paths = [tmp_path / "a b.csv", tmp_path / "c.csv"]
    for path in paths:
        path.write_text("\n".join(lines) + "\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        lines_df = csv_files.read_export_lines(
            spark, {"green": [str(path) for path in paths]}
        )
        actual = values(
            lines_df, "substring_index(export_file, '/', -1)", "line_no", "line_text"
        )
    assert actual == [
        (path.name, *line) for path in paths for line in enumerate(lines, start=1)
    ]


def test_rejects_file_missing_required_columns_and_reports_filename(
    tmp_path, warehouse, caplog
):
    (tmp_path / "yellow_trips.csv").write_text(f"{CSV_HEADER}\n{VALID_CSV_LINE}\n")
    (tmp_path / "green_trips_1.csv").write_text(
        f"{CSV_HEADER.replace('avg_mph', 'mph')}\n{VALID_CSV_LINE}\n"
    )
    expected_error = "green_trips_1.csv lacks avg_mph"

    findings_df = analyze.analyze_exports(str(tmp_path), warehouse)

    assert expected_error in caplog.text
    assert values(findings_df, "fleet") == ["yellow"] * 9
    assert values(
        findings_df.filter("finding = 'heaviest_weekday'"), "bucket_label"
    ) == ["7"]
    assert all("1234.500000" in message for message in values(findings_df, "message"))
    monthly_df = warehouse.table("monthly_comparison").read()
    assert values(monthly_df, "yellow_total_kg", "green_total_kg") == [(0, 0)] * 11 + [
        (1234.5, 0)
    ]
    with pytest.raises(MissingColumnsError, match=expected_error):
        analyze.analyze_exports(str(tmp_path), warehouse, strict=True)


def test_missing_export_raises_descriptive_error(tmp_path, warehouse):
    with pytest.raises(MissingInputError, match="CSV export not found"):
        analyze.analyze_exports(str(tmp_path / "absent"), warehouse)
    (tmp_path / "yellow_trips.csv").write_text(CSV_HEADER)
    with pytest.raises(MissingInputError, match="green fleet"):
        analyze.analyze_exports(str(tmp_path), warehouse)
