"""Command-line interface with one subcommand per job."""

import dataclasses
import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.errors import CabCarbonError
from cabcarbon.plans import (
    analyze,
    clean,
    compaction,
    corrections,
    editions,
    full_run,
    load,
    transform,
)
from cabcarbon.queries.catalog import discover_queries
from cabcarbon.schemas import RAW_TRIPS_SCHEMA
from cabcarbon.session import create_cluster_session, create_local_session
from cabcarbon.settings import (
    DEFAULT_SCOPE,
    FLEETS,
    LIMITS,
    YEARS,
    DateRange,
    Fleet,
    Limits,
    Scope,
)
from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.storage import join
from cabcarbon.sources.versions import VersionedTable
from cabcarbon.sources.warehouse import Warehouse, get_duplicate_deliveries_table
from cabcarbon.streaming.base import StreamJob
from cabcarbon.streaming.combined import AllReports
from cabcarbon.streaming.extremes import RunningExtremes
from cabcarbon.streaming.ingest import CleanAndEnrich, FileQuality, RawIngest
from cabcarbon.streaming.landing import LandingFolder, watch_deliveries
from cabcarbon.streaming.refunds import RefundMatches
from cabcarbon.streaming.source import watch_trips
from cabcarbon.streaming.spells import ZoneSessions
from cabcarbon.streaming.totals import (
    DailyTotalsPublisher,
    MonthlyTotals,
    SlidingDistrictTotals,
)

logger = logging.getLogger("cabcarbon")

MAX_DISPLAY_ROWS = 50

STREAM_JOBS: dict[str, Callable[[Warehouse, Dataset], StreamJob]] = {
    RawIngest.name: lambda warehouse, dataset: RawIngest(warehouse),
    FileQuality.name: lambda warehouse, dataset: FileQuality(warehouse, dataset.limits),
    RefundMatches.name: lambda warehouse, dataset: RefundMatches(warehouse),
    CleanAndEnrich.name: CleanAndEnrich,
    MonthlyTotals.name: MonthlyTotals,
    DailyTotalsPublisher.name: DailyTotalsPublisher,
    RunningExtremes.name: RunningExtremes,
    SlidingDistrictTotals.name: SlidingDistrictTotals,
    ZoneSessions.name: ZoneSessions,
    AllReports.name: AllReports,
}


def parse_fleet(text: str) -> Fleet:
    """'yellow', 'yellow=hybrid_cab' for another vehicle, or 'blue=van:bpep_' for a new fleet."""
    name, _, spec = text.partition("=")
    vehicle_type, has_prefix, prefix = spec.partition(":")
    if has_prefix:
        return Fleet(name, prefix, vehicle_type)
    for fleet in FLEETS:
        if fleet.name == name:
            return dataclasses.replace(
                fleet, vehicle_type=vehicle_type or fleet.vehicle_type
            )
    raise ArgumentTypeError(
        f"describe the fleet as {name}=VEHICLE_TYPE:TIMESTAMP_PREFIX"
    )


def parse_years(text: str) -> range | None:
    """Parse '2024', '2015-2024' or 'all' (every file, regardless of its name)."""
    start, _, end = text.partition("-")
    return None if text == "all" else range(int(start), int(end or start) + 1)


def parse_period(text: str) -> DateRange:
    """Parse the pickup date range to report on, such as '2024-01-01..2024-06-30'."""
    start, _, end = text.partition("..")
    return DateRange(date.fromisoformat(start), date.fromisoformat(end))


# Parsers for ``--set`` values, keyed by the query parameter's type annotation.
VALUE_PARSERS = {str: str, int: int, date: date.fromisoformat}


def _build_limits(args: Namespace) -> Limits:
    return Limits(args.max_miles, args.max_seconds)


def _get_source_warehouse(args: Namespace, target: Warehouse) -> Warehouse:
    return Warehouse(target.spark, args.input) if args.input else target


def _select_messages(findings_df: DataFrame) -> DataFrame:
    return findings_df.orderBy("fleet", "finding").select("message")


def _run(args: Namespace, output: Warehouse) -> DataFrame:
    """Run all four pipeline stages, resuming if the previous run was interrupted."""
    findings_df = full_run.run(
        args.landing,
        args.lookup,
        output,
        args.fleets,
        args.years,
        _build_limits(args),
        args.period,
    )
    return _select_messages(findings_df)


def _load(args: Namespace, output: Warehouse) -> DataFrame:
    """Overwrite the raw tables with the data in the landing folder."""
    return load.load(args.landing, args.lookup, output, args.fleets, args.years)


def _clean(args: Namespace, output: Warehouse) -> DataFrame:
    """Rebuild and audit the cleaned trips."""
    return clean.clean(
        _get_source_warehouse(args, output).raw_trips,
        output,
        _build_limits(args),
        args.fleets,
    )


def _transform(args: Namespace, output: Warehouse) -> DataFrame:
    """Rebuild the enriched trips and their CSV export."""
    return (
        transform.transform(_get_source_warehouse(args, output), output, args.fleets)
        .groupBy("fleet")
        .count()
    )


def _analyze(args: Namespace, output: Warehouse) -> DataFrame:
    """Generate reports from the stored enriched trips."""
    return _select_messages(
        analyze.analyze(
            _get_source_warehouse(args, output), output, args.fleets, args.period
        )
    )


def _analyze_exports(args: Namespace, output: Warehouse) -> DataFrame:
    """Generate reports from a folder of CSV exports."""
    return _select_messages(
        analyze.analyze_exports(args.exports, output, args.fleets, args.strict)
    )


def _load_new(args: Namespace, output: Warehouse) -> None:
    """Incrementally load new files from the landing folder into the raw trips."""
    load.load_new_files(args.landing, output, args.fleets, args.years)


def _merge(args: Namespace, output: Warehouse) -> None:
    """Merge new trips from the given loaded files into the cleaned trips."""
    clean.merge_loaded_files(args.files, output, args.batch, _build_limits(args))


def _quarantine(args: Namespace, output: Warehouse) -> DataFrame:
    """Apply the cleaning rules to the raw trips and write valid and rejected rows separately."""
    rejected_df = clean.quarantine(
        _get_source_warehouse(args, output).raw_trips.read(),
        output,
        _build_limits(args),
    )
    return rejected_df.groupBy("fleet", "reasons").count()


def _dedupe(args: Namespace, output: Warehouse) -> None:
    """Deduplicate the raw trips in place."""
    corrections.dedupe_in_place(output.raw_trips)


def _reissue(args: Namespace, output: Warehouse) -> None:
    """Replace a fleet's files in the raw trips with their latest reissued versions."""
    corrections.apply_reissues(
        Dataset(output.spark, args.data).reissues(args.fleet), output
    )


def _revise_factors(args: Namespace, output: Warehouse) -> DataFrame:
    """Upsert the revision log into the emission lookup table as of a given date."""
    revisions_df = Dataset(output.spark, args.data).revisions()
    return corrections.upsert_factors(revisions_df, output, args.as_of)


def _refresh(args: Namespace, output: Warehouse) -> DataFrame:
    """Rerun the stages whose inputs have changed."""
    return _select_messages(
        full_run.refresh(output, args.fleets, _build_limits(args), args.period)
    )


def _correct(args: Namespace, output: Warehouse) -> DataFrame:
    """Run dedupe, reissue, revise-factors and refresh; keep the findings before and after."""
    dataset = Dataset(output.spark, args.data)
    changes = dataset.reissues(args.fleet), dataset.revisions(), args.as_of
    return editions.apply_corrections(
        output, *changes, args.fleets, _build_limits(args), args.period
    )


def _restate(args: Namespace, output: Warehouse) -> DataFrame:
    """Show how reissued files change the stored monthly totals. Run this before reissue."""
    raw_df = output.raw_trips.read()
    lookup_df = output.vehicle_emissions.read()
    common_args = output, args.fleets, _build_limits(args)
    if not corrections.get_monthly_totals_table(output).exists():
        corrections.store_monthly_totals(raw_df, lookup_df, *common_args)
    reissued_df = Dataset(output.spark, args.data).reissues(args.fleet)
    delivered_df = raw_df.unionByName(
        get_duplicate_deliveries_table(output.raw_trips).read_or_empty()
    )
    return corrections.restate_monthly_totals(
        delivered_df, reissued_df, lookup_df, *common_args
    )


def _compact(args: Namespace, output: Warehouse) -> None:
    """Compact the raw table of the ingest_trips stream, clustering it by pickup time."""
    table = VersionedTable(output.spark, output.path(args.table), RAW_TRIPS_SCHEMA)
    compaction.compact(table, args.rows_per_file)
    for folder in table.superseded():
        logger.info(
            "Superseded, and free to remove once no reader needs it: %s", folder
        )


def _watch(args: Namespace, output: Warehouse) -> DataFrame:
    """Stream a landing folder into a raw table, handling retried and reissued files."""
    job = LandingFolder(output)
    deliveries_df = watch_deliveries(
        output.spark, args.landing, args.fleets, args.years or YEARS
    )
    job.start(deliveries_df, args.every).awaitTermination()
    return job.result()


def _stream(args: Namespace, output: Warehouse) -> DataFrame:
    """Run a streaming job on the per-fleet subfolders of the landing folder."""
    dataset = Dataset(output.spark, args.data, args.fleets, _build_limits(args))
    job = STREAM_JOBS[args.job](output, dataset)
    folders = {fleet: join(args.landing, fleet.name) for fleet in args.fleets}
    job.start(watch_trips(output.spark, folders), args.every).awaitTermination()
    return job.result()


def _build_query_arguments(args: Namespace, output: Warehouse) -> dict[str, object]:
    """Convert CLI options to query keyword arguments, raising on any unsupported option."""
    params = inspect.signature(discover_queries()[args.query]).parameters
    scope = Scope(tuple(args.fleets), _build_limits(args), args.period)
    kwargs = {}
    if "output" in params:
        kwargs["output"] = output.path(f"{args.query}.tables")
    if "period" in params and args.period:
        kwargs["period"], scope = args.period, dataclasses.replace(scope, period=None)
    if "scope" in params:
        kwargs["scope"] = scope
    elif scope != DEFAULT_SCOPE:
        raise CabCarbonError(f"{args.query} cannot be given fleets, limits or a period")
    for name, _, text in (setting.partition("=") for setting in args.set):
        parse = name in params and VALUE_PARSERS.get(params[name].annotation)
        if name == "folder" or not parse:
            raise CabCarbonError(f"{args.query} has no parameter {name} to set")
        kwargs[name] = parse(text)
    return kwargs


def _query(args: Namespace, output: Warehouse) -> DataFrame:
    """Run a built-in query, saving its result as QUERY and any other tables in QUERY.tables."""
    query = discover_queries()[args.query]
    return output.save(
        args.query,
        query(output.spark, args.data, **_build_query_arguments(args, output)),
    )


OPTIONS = {
    "fleet": {"type": parse_fleet},
    "job": {"choices": STREAM_JOBS},
    "query": {
        "choices": discover_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "--landing": {"required": True, "help": "folder of the monthly Parquet files"},
    "--lookup": {"required": True, "help": "CSV file of emission factors"},
    "--exports": {"required": True, "help": "folder of the CSV exports"},
    "--data": {
        "required": True,
        "help": "a warehouse, or a folder of <table>.parquet inputs",
    },
    "--input": {"help": "warehouse folder to read (default: the output)"},
    "--output": {"required": True, "help": "warehouse folder to write"},
    "--fleets": {
        "nargs": "+",
        "type": parse_fleet,
        "default": FLEETS,
        "help": parse_fleet.__doc__,
    },
    "--years": {"type": parse_years, "default": YEARS, "help": parse_years.__doc__},
    "--period": {"type": parse_period, "help": parse_period.__doc__},
    "--max-miles": {
        "type": float,
        "default": LIMITS.max_miles,
        "help": "default: %(default)s",
    },
    "--max-seconds": {
        "type": int,
        "default": LIMITS.max_seconds,
        "help": "default: %(default)s",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail if an export lacks required columns",
    },
    "--files": {"nargs": "+", "required": True, "help": "names of loaded files"},
    "--batch": {"default": "new", "help": "load_batch to give the added trips"},
    "--as-of": {"required": True, "type": date.fromisoformat},
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--set": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "query parameters",
    },
    "--table": {
        "default": f"streams/{RawIngest.name}/raw_trips",
        "help": "default: %(default)s",
    },
    "--rows-per-file": {
        "type": int,
        "default": 1_000_000,
        "help": "default: %(default)s",
    },
    "--local": {
        "type": int,
        "metavar": "CORES",
        "help": "run on so many cores of this machine",
    },
}
RULE_OPTIONS = ("--max-miles", "--max-seconds")
SCOPE_OPTIONS = ("--fleets", *RULE_OPTIONS, "--period")
COMMANDS = {
    "run": (
        _run,
        "--landing",
        "--lookup",
        "--fleets",
        "--years",
        *RULE_OPTIONS,
        "--period",
    ),
    "load": (_load, "--landing", "--lookup", "--fleets", "--years"),
    "clean": (_clean, "--input", "--fleets", *RULE_OPTIONS),
    "transform": (_transform, "--input", "--fleets"),
    "analyze": (_analyze, "--input", "--fleets", "--period"),
    "analyze-exports": (_analyze_exports, "--exports", "--fleets", "--strict"),
    "load-new": (_load_new, "--landing", "--fleets", "--years"),
    "merge": (_merge, "--files", "--batch", *RULE_OPTIONS),
    "quarantine": (_quarantine, "--input", *RULE_OPTIONS),
    "dedupe": (_dedupe,),
    "reissue": (_reissue, "fleet", "--data"),
    "revise-factors": (_revise_factors, "--data", "--as-of"),
    "refresh": (_refresh, *SCOPE_OPTIONS),
    "correct": (_correct, "fleet", "--data", "--as-of", *SCOPE_OPTIONS),
    "restate": (_restate, "fleet", "--data", "--fleets", *RULE_OPTIONS),
    "compact": (_compact, "--table", "--rows-per-file"),
    "watch": (_watch, "--landing", "--fleets", "--years", "--every"),
    "stream": (
        _stream,
        "job",
        "--landing",
        "--data",
        "--fleets",
        *RULE_OPTIONS,
        "--every",
    ),
    "query": (_query, "query", "--data", "--set", *SCOPE_OPTIONS),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        "cabcarbon", description="Carbon accounting for taxi fleets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, *options) in COMMANDS.items():
        summary = inspect.getdoc(action)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for option in (*options, "--output", "--local"):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand, show the first rows of its result, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = spark or (
        create_local_session(args.local) if args.local else create_cluster_session()
    )
    try:
        result_df = args.action(args, Warehouse(spark, args.output))
    except CabCarbonError as error:
        logger.error("%s", error)
        return 1
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
