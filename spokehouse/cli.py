"""Load and query a warehouse."""

from __future__ import annotations

import argparse
import datetime
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spokehouse import serving
from spokehouse.analytics import overview
from spokehouse.operators.lexicon import Lexicon
from spokehouse.operators.routing import HOME_COMPANY, FileRules
from spokehouse.plans.lake_facts import load_staged_summaries
from spokehouse.plans.phases import PhaseFailed, run_phases
from spokehouse.plans.publishing import publish_warehouse
from spokehouse.plans.raw_zone import land_files
from spokehouse.plans.refresh import (
    analyse_landed_files,
    rebuild_warehouse,
    refresh_lake,
)
from spokehouse.plans.sales_star import refresh_sales_star
from spokehouse.plans.setup import create_warehouse, reset_warehouse
from spokehouse.plans.staging import snapshot_source
from spokehouse.session import build_session
from spokehouse.sources.database import Database
from spokehouse.sources.decoders import plain_pdf_text
from spokehouse.sources.order_system import TABLE_NAMES, OrderSystem, Source
from spokehouse.sources.parquet import ParquetSource
from spokehouse.streaming.batches import read_inbox
from spokehouse.streaming.files import stream_files, stream_reports
from spokehouse.streaming.posts import stream_sentiment
from spokehouse.streaming.readings import stream_current_climate, stream_daily_means
from spokehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_DATABASE_HELP = "a JSON file that describes the database"
_PARSE_DATE = datetime.date.fromisoformat
_HOME_COMPANY_OPTION = {"--home-company": {"default": HOME_COMPANY}}

# Maps each report name to its query function and the CLI options passed to it as arguments.
_REPORTS: dict[str, tuple[Callable[..., DataFrame], dict[str, dict]]] = {
    "sales": (serving.sales_by_product, {"--year": {"type": int}}),
    "temperatures": (serving.temperature_history, {}),
    "latest-temperatures": (serving.latest_temperatures, {}),
    "zone": (serving.zone_climate, {"zone_name": {}, "day": {"type": _PARSE_DATE}}),
    "words": (serving.word_frequencies, {}),
    "word-cloud": (serving.word_cloud, {}),
    "sentiment": (serving.sentiment_totals, {"--category": {}}),
    "revenues": (serving.revenues, {"--exclude": {"nargs": "*"}}),
    "competitors": (serving.competitor_trend, _HOME_COMPANY_OPTION),
    "companies": (serving.company_choices, {}),
    "selected": (serving.selected_revenues, {"--companies": {"nargs": "*"}}),
    "company": (serving.company_figures, {"company": {}}),
    "charts": (serving.chart_data, _HOME_COMPANY_OPTION),
    "totals": (overview.control_totals, {}),
    "keys": (overview.key_violations, {}),
    "rejects": (overview.reject_counts, {}),
    "sql": (
        serving.sql,
        {"query": {}, "--parameters": {"type": json.loads, "metavar": "JSON"}},
    ),
}

_STREAMS = {
    "files": stream_files,
    "reports": stream_reports,
    "daily-means": stream_daily_means,
    "current-climate": stream_current_climate,
    "sentiment": stream_sentiment,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        return args.run(Warehouse(spark, args.warehouse), args) or 0
    except PhaseFailed as exc:
        log.error("%s", exc)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokehouse", description=__doc__)
    parser.add_argument("warehouse", help="the warehouse's root folder")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        command_parser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    add_command("setup", _setup)
    add_command("reset", _reset)
    add_command("snapshot", _snapshot, _build_order_options())
    add_command("refresh-sales", _refresh_sales, _build_sales_options())
    add_command("land", _land, _build_drop_folder_options(), _build_reading_options())
    add_command("analyse", _analyse, _build_analysis_options())
    add_command("load", _load)
    add_command(
        "refresh-files",
        _refresh_files,
        _build_drop_folder_options(),
        _build_analysis_options(),
    )
    add_command(
        "rebuild",
        _rebuild,
        _build_sales_options(),
        _build_drop_folder_options(),
        _build_analysis_options(),
    )
    add_command("superseded", _superseded)

    target_group = add_command("publish", _publish).add_mutually_exclusive_group(
        required=True
    )
    target_group.add_argument(
        "--folder", help="a folder for one plain Parquet table per name"
    )
    target_group.add_argument("--database", type=Path, help=_DATABASE_HELP)

    stream_parser = add_command("stream", _stream, _build_reading_options())
    stream_parser.add_argument("what", choices=_STREAMS)
    stream_parser.add_argument(
        "folder", help="the drop folder, or an inbox of Parquet files"
    )
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    report_subparsers = add_command("show", _show).add_subparsers(
        dest="report", required=True, metavar="report"
    )
    for name, (report_fn, options) in _REPORTS.items():
        report_parser = report_subparsers.add_parser(name, help=report_fn.__doc__)
        parameter_names = [
            report_parser.add_argument(flag, **kwargs).dest
            for flag, kwargs in options.items()
        ]
        report_parser.set_defaults(answer=report_fn, parameter_names=parameter_names)
        report_parser.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )
        report_parser.add_argument(
            "--output", help="write all rows to this new Parquet folder instead"
        )
    return parser


def _build_order_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="a folder with the order tables as <name>.parquet"
    )
    source_group.add_argument(
        "--export", help="a folder with the order system's own tables as Parquet"
    )
    source_group.add_argument("--database", type=Path, help=_DATABASE_HELP)
    return parser


def _build_sales_options() -> argparse.ArgumentParser:
    parser = _build_order_options()
    parser.add_argument(
        "--one-vendor", action="store_true", help="store each order line once"
    )
    return parser


def _build_reading_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--lexicon", help="a Parquet table of word, polarity and intensity"
    )
    parser.add_argument("--home-company", default=HOME_COMPANY)
    parser.add_argument(
        "--plain-pdf", action="store_true", help="also read plain PDF reports"
    )
    return parser


def _build_drop_folder_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--drop", required=True, help="the folder that files are dropped into"
    )
    return parser


def _build_analysis_options() -> argparse.ArgumentParser:
    parser = _build_reading_options()
    parser.add_argument("--run-date", type=_PARSE_DATE, default=datetime.date.today())
    return parser


def _build_source(spark: SparkSession, args: Arguments) -> Source:
    if args.tables:
        return ParquetSource(spark, args.tables)
    if args.export:
        return OrderSystem(
            ParquetSource(spark, args.export), {name: name for name in TABLE_NAMES}
        )
    db_config = json.loads(args.database.read_text())
    table_names = db_config.pop("table_names", None)
    return OrderSystem(Database(spark, **db_config), table_names)


def _load_lexicon(spark: SparkSession, args: Arguments) -> Lexicon:
    return (
        Lexicon(spark.read.parquet(args.lexicon))
        if args.lexicon
        else Lexicon.starter(spark)
    )


def _build_file_rules(args: Arguments) -> FileRules:
    return FileRules(
        args.home_company, pdf_decoder=plain_pdf_text if args.plain_pdf else None
    )


def _setup(warehouse: Warehouse, _: Arguments) -> None:
    """Create any missing tables."""
    create_warehouse(warehouse)


def _reset(warehouse: Warehouse, _: Arguments) -> None:
    """Truncate the tables."""
    reset_warehouse(warehouse)


def _snapshot(warehouse: Warehouse, args: Arguments) -> int:
    """Snapshot the order database into both staging layers."""
    results = snapshot_source(warehouse, _build_source(warehouse.spark, args))
    return int(any(result.failure for result in results))


def _refresh_sales(warehouse: Warehouse, args: Arguments) -> None:
    """Load the sales star schema from the order database."""
    refresh_sales_star(warehouse, _build_source(warehouse.spark, args), args.one_vendor)


def _run_phase(
    warehouse: Warehouse, name: str, phase_fn: Callable, *phase_args: object
) -> None:
    run_phases(warehouse.spark, {name: lambda: phase_fn(warehouse, *phase_args)})


def _land(warehouse: Warehouse, args: Arguments) -> None:
    """Ingest files from the drop folder into the raw zone."""
    _run_phase(warehouse, "land", land_files, args.drop, _build_file_rules(args))


def _analyse(warehouse: Warehouse, args: Arguments) -> None:
    """Stage the temperature, sentiment and financial summaries of the landed files."""
    lexicon = _load_lexicon(warehouse.spark, args)
    _run_phase(
        warehouse,
        "analyse",
        analyse_landed_files,
        lexicon,
        args.run_date,
        _build_file_rules(args),
    )


def _load(warehouse: Warehouse, _: Arguments) -> None:
    """Load the staged summaries into their fact tables."""
    _run_phase(warehouse, "load", load_staged_summaries)


def _publish(warehouse: Warehouse, args: Arguments) -> None:
    """Overwrite the star schema and summaries in a SQL database or folder for downstream tools."""
    target = args.folder or Database(
        warehouse.spark, **json.loads(args.database.read_text())
    )
    publish_warehouse(warehouse, target)


def _refresh_files(warehouse: Warehouse, args: Arguments) -> None:
    """Load the temperature, sentiment and financial fact tables from the drop folder."""
    refresh_lake(
        warehouse,
        args.drop,
        _load_lexicon(warehouse.spark, args),
        args.run_date,
        _build_file_rules(args),
    )


def _rebuild(warehouse: Warehouse, args: Arguments) -> None:
    """Truncate the tables and run a full load."""
    source = _build_source(warehouse.spark, args)
    lexicon = _load_lexicon(warehouse.spark, args)
    rebuild_warehouse(
        warehouse,
        source,
        args.drop,
        lexicon,
        args.run_date,
        _build_file_rules(args),
        args.one_vendor,
    )


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Ingest data that has arrived since the stream last ran."""
    spark = warehouse.spark
    start = _STREAMS[args.what]
    if start in (stream_files, stream_reports):
        inputs = [args.folder, _build_file_rules(args)]
    elif start is stream_sentiment:
        inputs = [
            read_inbox(spark, args.folder, "social_posts"),
            _load_lexicon(spark, args),
        ]
    else:
        inputs = [read_inbox(spark, args.folder, "sensor_readings")]
    start(warehouse, *inputs, interval=args.every).awaitTermination()


def _superseded(warehouse: Warehouse, _: Arguments) -> None:
    """Print the files and folders no longer referenced by any table."""
    for path in warehouse.superseded():
        print(path)


def _show(warehouse: Warehouse, args: Arguments) -> None:
    """Run a report against the stored star schema."""
    report_df = args.answer(
        warehouse, **{name: getattr(args, name) for name in args.parameter_names}
    )
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(args.rows, truncate=False)
