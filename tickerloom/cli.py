"""Command-line interface. See `python -m tickerloom --help`."""

import argparse
import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from tickerloom.jobs.folders import FOLDER_READERS, run_folder, run_folder_watchlists
from tickerloom.jobs.loading import load_folder
from tickerloom.jobs.market import run_market
from tickerloom.jobs.records import read_file_account
from tickerloom.jobs.watchlists import run_watchlists
from tickerloom.operators.cleaning import clean_bars
from tickerloom.operators.selection import DEFAULT_PERIOD, PERIOD_MONTHS
from tickerloom.plans.catalog import all_queries
from tickerloom.session import build_session
from tickerloom.sinks.clean_store import CleanStore
from tickerloom.sinks.day_archive import DayArchive
from tickerloom.sources.bar_tables import FORMATS, read_bars
from tickerloom.sources.exports import register_exports
from tickerloom.sources.landed import read_table, table_path
from tickerloom.streaming import feed, provider
from tickerloom.streaming.base import read_stream

FULL_HISTORY_PERIOD = "all"
STORED_TABLE_CLASSES = {"archive": DayArchive, "store": CleanStore}
STREAM_JOBS = {
    "messages": feed.MessageLoader,
    "signals": feed.SignalBoard,
    "alerts": feed.WatchlistAlerts,
    "indicators": provider.EnrichedBars,
    "quality": provider.HourlyQuality,
    "deliveries": provider.DeliveryMonitor,
    "failures": provider.FailureBursts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is given."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:26}{query.__doc__.splitlines()[0]}"
                for name, query in all_queries().items()
            )
        )
        return
    logging.basicConfig()
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    options.run(spark or build_session(options.master), options)


def _run_market_command(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.format in STORED_TABLE_CLASSES:
        source = STORED_TABLE_CLASSES[options.format](spark, options.source)
    else:
        reader = partial(
            read_bars,
            spark,
            options.source,
            options.format,
            options.zone,
            options.day_first,
        )
        source = reader if options.format else options.source
    run_market(spark, source, options.output_dir, *_get_selection(options)).show()


def _folder(spark: SparkSession, options: argparse.Namespace) -> None:
    run_folder(
        spark,
        options.input_dir,
        options.format,
        options.output_dir,
        *_get_selection(options),
    ).show()


def _get_selection(options: argparse.Namespace) -> tuple:
    return (
        options.tickers,
        None if options.period == FULL_HISTORY_PERIOD else options.period,
        options.as_of,
    )


def _run_watchlists_command(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.files:
        watchlists = read_table(spark, options.data_dir, "watchlists")
        run_folder_watchlists(
            spark, options.files, options.format, watchlists, options.output_dir
        ).show()
    else:
        run_watchlists(
            spark, options.data_dir, options.output_dir, options.sheets
        ).show()


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    load_folder(
        spark, options.input_dir, options.output_dir, options.zone, options.day_first
    )
    read_file_account(spark, options.output_dir).groupBy(
        "status", "reason"
    ).count().show()


def _run_archive_command(spark: SparkSession, options: argparse.Namespace) -> None:
    DayArchive(spark, options.output_dir).append(
        read_table(spark, options.data_dir, "price_bars")
    )


def _run_store_command(spark: SparkSession, options: argparse.Namespace) -> None:
    bars = clean_bars(read_table(spark, options.data_dir, "price_bars"))
    CleanStore(spark, options.output_dir).write(bars, options.buckets)


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    result = all_queries()[options.name](spark, options.data_dir)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows)


def _run_sql_command(spark: SparkSession, options: argparse.Namespace) -> None:
    register_exports(spark, options.output_dir, options.watchlist)
    spark.sql(options.statement).show(options.rows, truncate=False)


def _run_stream_command(spark: SparkSession, options: argparse.Namespace) -> None:
    static_tables = (
        {"watchlists": read_table(spark, options.data_dir, "watchlists")}
        if options.job == "alerts"
        else {}
    )
    job = STREAM_JOBS[options.job](spark, options.output_dir, **static_tables)
    streams = (
        read_stream(spark, table_path(options.data_dir, name), name, options.max_files)
        for name in job.sources
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(*streams, **trigger).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Jobs and queries on daily price bars."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(run=handler)
        return command_parser

    market = add_command(
        "market",
        _run_market_command,
        "the daily run over the market or one list of tickers",
    )
    market.add_argument(
        "source", help="a data folder, or with --format any table of bars"
    )
    market.add_argument("output_dir")
    market.add_argument("--format", choices=[*FORMATS, *STORED_TABLE_CLASSES])
    market.add_argument(
        "--zone",
        default="UTC",
        help="with --format: the zone of times without an offset",
    )

    folder = add_command(
        "folder",
        _folder,
        "the run over a folder of downloads, of feed messages or of mixed files",
    )
    folder.add_argument("input_dir")
    folder.add_argument("output_dir")
    for subparser, default_period in (
        (market, DEFAULT_PERIOD),
        (folder, FULL_HISTORY_PERIOD),
    ):
        subparser.add_argument("--tickers", nargs="+", help="default: all")
        subparser.add_argument(
            "--period",
            default=default_period,
            choices=[*PERIOD_MONTHS, FULL_HISTORY_PERIOD],
        )
        subparser.add_argument(
            "--as-of",
            type=dt.date.fromisoformat,
            help="default: the latest day with a bar",
        )

    watchlists = add_command(
        "watchlists", _run_watchlists_command, "the run for every watchlist"
    )
    archive = add_command(
        "archive",
        _run_archive_command,
        "add landed rows to an archive with a partition per day",
    )
    store = add_command(
        "store",
        _run_store_command,
        "clean the landed rows once, into a new table that is bucketed by ticker",
    )
    for subparser in (watchlists, archive, store):
        subparser.add_argument("data_dir")
        subparser.add_argument("output_dir")
    store.add_argument(
        "--buckets", type=int, help="about one per gigabyte; default: one per task"
    )
    watchlists.add_argument(
        "--sheets",
        action="store_true",
        help="prices and correlations as one CSV per list",
    )
    watchlists.add_argument(
        "--files",
        metavar="FOLDER",
        help="take the bars from these files; implies --sheets",
    )
    for subparser in (folder, watchlists):
        subparser.add_argument(
            "--format", default="csv", choices=FOLDER_READERS, help="of the files"
        )

    load = add_command(
        "load", _load, "load a folder of mixed files into a new table of clean bars"
    )
    load.add_argument("input_dir")
    load.add_argument("output_dir")
    load.add_argument(
        "--zone", default="UTC", help="the zone of times without an offset"
    )
    for subparser in (market, load):
        help_text = "whether 01/02/2024 is in February where its file does not show it; default: set such rows aside"
        subparser.add_argument(
            "--day-first", action=argparse.BooleanOptionalAction, help=help_text
        )

    add_command("list", None, "the names and purposes of all queries")
    query = add_command("query", _run_query_command, "one query by name")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--save", metavar="PATH", help="write the whole result there as Parquet"
    )

    sql = add_command(
        "sql", _run_sql_command, "a SQL statement over the CSV exports of a run"
    )
    sql.add_argument("output_dir")
    sql.add_argument("statement")
    sql.add_argument(
        "--watchlist", type=int, metavar="ID", help="only that list's tables"
    )
    for subparser in (query, sql):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )

    stream = add_command(
        "stream",
        _run_stream_command,
        "a streaming job on the files that land in a data folder's tables",
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("data_dir")
    stream.add_argument("output_dir")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; default: catch up and stop",
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )
    return parser
