"""Command-line interface: run ``python -m sectorflow`` or submit ``sectorflow/__main__.py``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import fields

from pyspark.sql import SparkSession

from sectorflow.errors import RefusedInput, SectorflowError
from sectorflow.ingest.bound_rates import ingest_bound_tariffs
from sectorflow.ingest.concordance import ingest_concordance
from sectorflow.ingest.customs import ingest_trade
from sectorflow.landing import Landing
from sectorflow.plans.inputs import SectorInputs
from sectorflow.plans.rebuild import RawFiles, Rebuild, built_inputs, publish_rebuild
from sectorflow.plans.run import check_partners, run_sectors
from sectorflow.queries import QUERIES
from sectorflow.session import build_session
from sectorflow.sources.delimited import EXPORT_OPTIONS, export
from sectorflow.sources.scratch import expiring_steps
from sectorflow.streaming.alerts import UnmappedAlertStream
from sectorflow.streaming.sectors import MonthlySectorStream, SectorTariffStream
from sectorflow.streaming.trade import TradeStream
from sectorflow.warehouse.catalog import DATABASE, private_database
from sectorflow.warehouse.queries import landed_database
from sectorflow.warehouse.sql_files import export_sql_file

LANDING_HELP = "a folder of raw Parquet tables"
RAW_FILES = [field.name for field in fields(RawFiles)]
INGEST_FUNCTIONS = {
    "trade": ingest_trade,
    "bound-rates": ingest_bound_tariffs,
    "concordance": ingest_concordance,
}
# Stream name -> (stream class, function that loads its static tables from a landing directory).
STREAMS = {
    "trade": (TradeStream, lambda data: []),
    "sectors": (SectorTariffStream, lambda data: [data.model(data.applied_schedule())]),
    "months": (MonthlySectorStream, lambda data: [data.sector_links()]),
    "alerts": (UnmappedAlertStream, lambda data: [data.concordance()]),
}


def _load_inputs(spark: SparkSession, args: argparse.Namespace) -> SectorInputs:
    return (
        Landing(spark, args.landing)
        if args.landing
        else built_inputs(spark, args.built)
    )


def run(spark: SparkSession, args: argparse.Namespace) -> str:
    """Write one year's sector trade and tariffs for the given partners as a JSON document."""
    result = run_sectors(
        _load_inputs(spark, args),
        args.partners,
        args.year,
        schedule=args.schedule,
        sector_map=args.sector_map,
        exempt_intermediates=args.exempt_intermediates,
    )
    return result.write(args.output)


def partners(spark: SparkSession, args: argparse.Namespace) -> str:
    """Check that the partners exist in the trade data; if not, list the available partners."""
    check = check_partners(_load_inputs(spark, args), args.partners)
    if not check:
        raise RefusedInput(str(check))
    return str(check)


def rebuild(spark: SparkSession, args: argparse.Namespace) -> str:
    """Rebuild all tables from raw files, skipping stages already completed in the output."""
    raw_files = RawFiles(*(getattr(args, name) for name in RAW_FILES))
    Rebuild(spark, raw_files, args.output, line_breaks=args.line_breaks).run()
    return args.output


def ingest(spark: SparkSession, args: argparse.Namespace) -> str:
    """Ingest one type of raw CSV into a cleaned table and quarantine invalid rows."""
    table = f"{args.output}/table"
    quarantine = f"{args.output}/quarantine"
    INGEST_FUNCTIONS[args.kind](
        spark, args.source, table, quarantine, line_breaks=args.line_breaks
    )
    return table


def stream(spark: SparkSession, args: argparse.Namespace) -> str:
    """Incrementally update a table from incoming customs lines, resuming from the last run."""
    stream_cls, load_tables = STREAMS[args.kind]
    job = stream_cls(
        spark, args.arrivals, args.output, *load_tables(Landing(spark, args.landing))
    )
    job.start(every=args.every).awaitTermination()
    return args.output


def sql(spark: SparkSession, args: argparse.Namespace) -> str:
    """Run a SQL file on a directory's tables (default: the live tables) and export the result."""
    with ExitStack() as stack:
        database = DATABASE
        if args.landing:
            database = stack.enter_context(
                landed_database(Landing(spark, args.landing))
            )
        if args.built:
            database = stack.enter_context(private_database(spark))
            publish_rebuild(spark, args.built, database)
        options = {"as_text": args.as_text, "database": database}
        export_sql_file(spark, args.file, args.output, args.format, **options)
    return args.output


def query(spark: SparkSession, args: argparse.Namespace) -> str:
    """Run a built-in query on a landing directory and export the result."""
    export(QUERIES[args.name](spark, args.landing), args.output, args.format)
    return args.output


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sectorflow")
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (run, partners, rebuild, ingest, stream, sql, query):
        parsers[command] = subparsers.add_parser(command.__name__, help=command.__doc__)
        parsers[command].set_defaults(command=command)

    for command in (run, partners):
        parsers[command].add_argument("partners", help="names separated by commas")
    for command in (run, partners, sql):
        source_group = parsers[command].add_mutually_exclusive_group(
            required=command is not sql
        )
        source_group.add_argument("--landing", help=LANDING_HELP)
        source_group.add_argument("--built", help="the output folder of a rebuild")
    for command in (run, rebuild, ingest, stream, sql, query):
        parsers[command].add_argument(
            "--output", required=True, help="the folder to write to"
        )
    for command in (stream, query):
        parsers[command].add_argument("--landing", required=True, help=LANDING_HELP)
    for command in (sql, query):
        parsers[command].add_argument("--format", choices=EXPORT_OPTIONS, default="csv")
    for command in (rebuild, ingest):
        parsers[command].add_argument(
            "--no-line-breaks",
            dest="line_breaks",
            action="store_false",
            help="no CSV cell holds a line break, so large files can be split among tasks",
        )

    parsers[run].add_argument("year", type=int)
    parsers[run].add_argument(
        "--schedule", help="Parquet path; without it every rate is 100"
    )
    parsers[run].add_argument(
        "--sector-map", help="JSON path, or the name of a landed map"
    )
    parsers[run].add_argument(
        "--exempt-intermediates", action=argparse.BooleanOptionalAction, default=True
    )
    for name in RAW_FILES:
        parsers[rebuild].add_argument(f"--{name.replace('_', '-')}", required=True)
    parsers[ingest].add_argument("kind", choices=INGEST_FUNCTIONS)
    parsers[ingest].add_argument("source", help="a CSV file or a folder of them")
    parsers[stream].add_argument("kind", choices=STREAMS)
    parsers[stream].add_argument(
        "arrivals", help="the folder in which Parquet files arrive"
    )
    parsers[stream].add_argument(
        "--every", help="such as '5 minutes'; else stop when caught up"
    )
    parsers[sql].add_argument("file")
    parsers[sql].add_argument(
        "--as-text", action="store_true", help="export all cells as text"
    )
    parsers[query].add_argument("name", choices=sorted(QUERIES), metavar="name")
    parsers[query].formatter_class = argparse.RawDescriptionHelpFormatter
    parsers[query].epilog = "\n".join(
        f"{name}\n    {QUERIES[name].__doc__.splitlines()[0]}"
        for name in sorted(QUERIES)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On ``SectorflowError``, print it to stderr and return exit status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("sectorflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with expiring_steps(spark):
            print(args.command(spark, args))
    except SectorflowError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
