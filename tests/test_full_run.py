"""End-to-end pipeline tests using the Python API and the CLI."""

from datetime import date, datetime

import pytest

from cabcarbon import Dataset, DateRange, Fleet, cli
from cabcarbon.errors import StaleTableError
from cabcarbon.models.staged import StagedModel
from cabcarbon.plans import clean, full_run
from cabcarbon.queries import quality, reports
from cabcarbon.streaming.totals import MonthlyTotals
from tests.builders import (
    list_data_files,
    write_landing_files,
    make_trip,
    values,
    write_dataset,
    write_lookup_csv,
)

ROWS = [
    make_trip(),
    make_trip(source_file="yellow_tripdata_2024-02.parquet"),
    make_trip(datetime(2023, 7, 7), miles=50.0),
    make_trip(miles=500.0),
    make_trip(fleet="green"),
]


@pytest.fixture
def inputs(tmp_path):
    return write_landing_files(tmp_path / "landing", ROWS), write_lookup_csv(
        tmp_path / "lookup.csv"
    )


def largest_kg(warehouse):
    return values(
        warehouse.table("findings").read().filter("finding = 'largest_trip'"), "co2_kgs"
    )


def test_failed_run_resumes_and_new_run_rebuilds(inputs, warehouse, monkeypatch):
    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run, "transform", fail)
        full_run.run(*inputs, warehouse)
    completed_files = list_data_files(warehouse.folder)
    assert not warehouse.table("findings").exists()

    assert full_run.run(*inputs, warehouse).count() == 18
    assert completed_files < list_data_files(warehouse.folder)
    assert largest_kg(warehouse) == [3.0, 20.0]
    audit_df = warehouse.table("cleaning_audit").read().filter("check_name = 'rows'")
    assert values(audit_df, "raw_count", "cleaned_count") == [(1, 1), (4, 2)]

    full_run.run(
        *inputs, warehouse, period=DateRange(date(2024, 1, 7), date(2024, 1, 7))
    )
    assert completed_files.isdisjoint(list_data_files(warehouse.folder))
    assert largest_kg(warehouse) == [3.0, 4.0]


def test_cli_runs_stages_individually(spark, tmp_path, inputs, warehouse, capsys):
    def run_cli(*args):
        return cli.main([*args, "--output", warehouse.folder], spark)

    landing_dir, lookup_path = inputs
    assert run_cli("clean") == 1
    assert (
        run_cli(
            "load", "--landing", landing_dir, "--lookup", lookup_path, "--years", "2024"
        )
        == 0
    )
    assert run_cli("clean", "--max-miles", "600") == 0

    late_trip = make_trip(datetime(2024, 5, 5), miles=20.0, fleet="green")
    assert (
        run_cli(
            "load-new",
            "--landing",
            write_landing_files(tmp_path / "landing", [late_trip]),
            "--years",
            "2024",
        )
        == 0
    )
    assert run_cli("transform") == 1
    assert run_cli("merge", "--files", late_trip["source_file"]) == 0

    assert run_cli("transform", "--fleets", "yellow", "green=yellow_taxi") == 0
    assert run_cli("analyze", "--fleets", "green") == 0
    assert largest_kg(warehouse) == [8.0]
    assert run_cli("analyze") == 0
    assert largest_kg(warehouse) == [8.0, 200.0]
    assert run_cli("analyze-exports", "--exports", warehouse.exports_folder) == 0
    assert largest_kg(warehouse) == [8.0, 200.0]
    assert "The heaviest month of the green fleet is May" in capsys.readouterr().out


def test_cli_runs_queries_and_streams(spark, inputs, awkward_folder, warehouse):
    folder_args = ["--data", awkward_folder, "--output", warehouse.folder]
    assert cli.main(["query", "row_counts", *folder_args], spark) == 0
    assert values(warehouse.table("row_counts").read(), "fleet") == ["green", "yellow"]
    assert (
        cli.main(
            ["stream", "monthly_totals", "--landing", inputs[0], *folder_args], spark
        )
        == 0
    )
    totals_df = MonthlyTotals(warehouse, Dataset(spark, awkward_folder)).result()
    assert values(totals_df, "total_kg") == [3.0, 4.0, 20.0]


def test_corrections_block_stale_reads_and_match_full_rebuild(
    spark, tmp_path, inputs, warehouse
):
    def run_cli(*args):
        return cli.main([*args, "--output", warehouse.folder], spark)

    # The January reissue removes a trip that is duplicated in the February file.
    reissue = make_trip(miles=20.0, issued_at=datetime(2024, 6, 1))
    revision = (1, "yellow_taxi", None, None, None, 200, None, date(2024, 1, 1))
    data_dir = write_dataset(
        tmp_path / "data", reissues=[reissue], emission_revisions=[revision]
    )
    full_run.run(*inputs, warehouse)
    assert run_cli("dedupe") == run_cli("restate", "yellow", "--data", data_dir) == 0
    assert values(warehouse.table("monthly_restatement").read(), "kg_after") == [
        3.0,
        12.0,
        20.0,
    ]
    assert run_cli("reissue", "yellow", "--data", data_dir) == 0
    assert run_cli("analyze") == 1
    with pytest.raises(StaleTableError, match="raw_trips"):
        reports.largest_trip(spark, warehouse.folder)
    assert run_cli("refresh") == 0
    cleaned_files = list_data_files(warehouse.cleaned_trips.path)

    assert run_cli("revise-factors", "--data", data_dir, "--as-of", "2024-12-31") == 0
    with pytest.raises(StaleTableError):
        largest_kg(warehouse)
    assert run_cli("refresh") == 0
    assert values(warehouse.enriched_trips.read(), "trip_co2_kgs") == [
        2.0,
        3.0,
        4.0,
        10.0,
    ]

    stage_files = cleaned_files | list_data_files(warehouse.enriched_trips.path)
    assert (
        run_cli("correct", "yellow", "--data", data_dir, "--as-of", "2024-12-31") == 0
    )
    assert stage_files < list_data_files(warehouse.folder)


def test_queries_accept_parameters_and_persist_outputs(
    spark, awkward_folder, warehouse
):
    def run_query(*args):
        folder_args = ["--data", awkward_folder, "--output", warehouse.folder]
        return cli.main(["query", *args, *folder_args], spark)

    filter_args = ["--fleets", "green", "--period", "2024-01-01..2024-12-31"]
    assert (
        run_query(
            "avg_by_group",
            "--set",
            "key=vendorid",
            "measure=trip_distance",
            *filter_args
        )
        == 0
    )
    means_df = warehouse.table("avg_by_group").read()
    assert (means_df.columns[1], set(values(means_df, "fleet"))) == (
        "vendorid",
        {"green"},
    )
    assert (
        run_query("avg_by_group", "--set", "colour=red")
        == run_query("row_counts", *filter_args)
        == 1
    )

    assert run_query("predict_trip_co2") == 0
    assert StagedModel.load(
        spark, warehouse.path("predict_trip_co2.tables/models/co2_predictions")
    )
    assert (
        not warehouse.table("predict_trip_co2.tables/co2_predictions_quality")
        .read()
        .isEmpty()
    )


def test_parses_fleet_and_year_arguments():
    assert cli.parse_fleet("blue=van:bpep_") == Fleet("blue", "bpep_", "van")
    assert cli.parse_years("2019-2021") == range(2019, 2022)
    assert cli.parse_years("all") is None
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["transform", "--output", "x", "--fleets", "blue"]
        )
