"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import configparser
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundflow import schemas
from fundflow.analytics.movers import DEFAULT_TOP_N
from fundflow.jobs import (
    bootstrap,
    catalog,
    daily,
    download,
    ingest,
    master,
    reporting,
    staged,
    store,
)
from fundflow.plans.registry import get_named_queries
from fundflow.session import build_session
from fundflow.sources import landing, listings
from fundflow.sources.database import Database
from fundflow.sources.dataset import read_tables
from fundflow.sources.tables import create_empty_df
from fundflow.sources.warehouse import Warehouse
from fundflow.sources.web import Fetcher, HttpFetcher, RecordedFetcher
from fundflow.streaming import holdings as holdings_streams
from fundflow.streaming import landing as landing_streams

Arguments = argparse.Namespace

# Streams that read from a Parquet directory: name -> (start function, input schema).
_TABLE_STREAMS = {
    "movers": (holdings_streams.start_movers, schemas.HOLDINGS),
    "alerts": (holdings_streams.start_alerts, schemas.HOLDINGS),
    "portfolios": (holdings_streams.start_portfolios, schemas.STAGED_HOLDINGS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result or write it as Parquet."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    if args.command == "query":
        result_df = get_named_queries()[args.name](spark, args.data)
    else:
        result_df = args.run(Warehouse(spark, args.warehouse, args.base), args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="fundflow", description="Load fund holdings and track their changes."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print otherwise",
        )
        return subparser

    def add_job(
        name: str, handler: Callable[[Warehouse, Arguments], DataFrame | None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler.__doc__)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the tables"
        )
        subparser.add_argument(
            "--base", help="data folder that the tables start from; it is never written"
        )
        subparser.set_defaults(run=handler)
        return subparser

    query_parser = add_command(
        "query", "Run a named query on a data folder, which stays as it is."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    for subparser in (query_parser, add_job("create-store", _create_store)):
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet"
        )

    subparser = add_job("import-database", _import_database)
    subparser.add_argument(
        "--settings",
        required=True,
        help="INI file with url, user and password under [jdbc]",
    )

    master_parser = add_job("load-master", _load_master)
    catalog_parser = add_job("build-catalog", _build_catalog)
    bootstrap_parser = add_job("bootstrap", _bootstrap)
    for subparser in (master_parser, bootstrap_parser):
        subparser.add_argument(
            "sources",
            nargs="+",
            type=_parse_source,
            metavar="KIND=LOCATION",
            help="broker, exchange or fund; best first",
        )
        subparser.add_argument(
            "--repair-symbols",
            action="store_true",
            help="restore lost symbols from stored names",
        )
    for subparser in (catalog_parser, bootstrap_parser):
        subparser.add_argument(
            "--paths", required=True, help="text with one product path per line"
        )
        subparser.add_argument(
            "--pages", help="Parquet table of captured pages; default: fetch them"
        )
        subparser.add_argument(
            "--host", required=True, help="scheme and host that the paths are on"
        )

    add_job("update-names", _update_names).add_argument(
        "--listings", required=True, help="exchange listings"
    )

    download_parser = add_job("download", _download)
    daily_load_parser = add_job("daily-load", _daily_load)
    for subparser in (download_parser, daily_load_parser):
        subparser.add_argument(
            "--date",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
        subparser.add_argument(
            "--responses",
            help="Parquet table of recorded responses to use instead of the web",
        )
    daily_load_parser.add_argument(
        "--retry",
        action="store_true",
        help="request the failed funds of a finished date again",
    )

    ingest_parser = add_job("ingest", _ingest)
    restate_parser = add_job("restate", _restate)
    watch_parser = add_job("watch", _watch)
    for subparser in (ingest_parser, restate_parser, watch_parser):
        subparser.add_argument(
            "--landing", required=True, help="folder of dt=<load date>/<etf_id>.csv"
        )
    for subparser in (ingest_parser, restate_parser):
        subparser.add_argument(
            "--dates",
            nargs="+",
            type=date.fromisoformat,
            help="default: all load dates",
        )
    for subparser in (ingest_parser, restate_parser, watch_parser, daily_load_parser):
        subparser.add_argument(
            "--ignore-list", help="CSV of the funds that are not to be loaded"
        )
    watch_parser.add_argument(
        "--payloads",
        action="store_true",
        help="also keep each new content in new_payloads",
    )

    follow_parser = add_job("follow", _follow)
    follow_parser.add_argument("stream", choices=list(_TABLE_STREAMS))
    follow_parser.add_argument(
        "--feed",
        required=True,
        help="Parquet folder of holdings, or staged ones for portfolios",
    )
    for subparser in (watch_parser, follow_parser):
        subparser.add_argument(
            "--interval", help='such as "5 minutes"; default: stop when caught up'
        )

    subparser = add_job("apply-staged", _apply_staged)
    subparser.add_argument(
        "--staged", required=True, help="Parquet table of staged holdings"
    )
    subparser.add_argument(
        "--overwrite", action="store_true", help="let staged rows replace stored ones"
    )

    for subparser in (
        daily_load_parser,
        watch_parser,
        add_job("refresh-movers", _refresh_movers),
    ):
        subparser.add_argument(
            "--places", type=int, default=DEFAULT_TOP_N, help="ranks to keep per fund"
        )

    add_job("compact", _compact)
    add_job("list-funds", _list_funds)
    add_job("report", _report).add_argument("symbol", help="the fund's symbol")
    return parser


def _create_store(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Populate the security master, holdings history and URL catalog from a data directory."""
    store.create_store(
        warehouse,
        *read_tables(warehouse.spark, args.data, "stocks", "etf_holdings", "etf_urls"),
    )
    return store.describe_store(warehouse)


def _import_database(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Import the security master and holdings history from a SQL database."""
    config = configparser.ConfigParser(interpolation=None)
    with open(args.settings, encoding="utf-8") as config_file:
        config.read_file(config_file)
    jdbc_options = dict(config["jdbc"])
    store.import_database(warehouse, Database(jdbc_options.pop("url"), jdbc_options))
    return store.control_totals(warehouse.holdings.read(), warehouse.stocks.read())


def _load_master(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Add securities to the security master. The first source to list a symbol takes precedence."""
    sources = listings.read_sources(warehouse.spark, dict(args.sources))
    if args.repair_symbols:
        sources = master.with_repaired_symbols(sources, warehouse.stocks.read())
    return master.build_master(warehouse, sources).groupBy("source").count()


def _update_names(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Update security names and insert new securities from exchange listings."""
    listings_df = listings.read_exchange_listings(warehouse.spark, args.listings)
    return master.update_names(warehouse, listings_df).groupBy("action").count()


def _build_catalog(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Extract download links from product pages and add them to the URL catalog."""
    return (
        catalog.build_catalog(
            warehouse, *_fetch_product_pages(warehouse, args), args.host
        )
        .groupBy("origin")
        .count()
    )


def _bootstrap(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Extend the security master from listings, then the URL catalog from product pages."""
    sources = listings.read_sources(warehouse.spark, dict(args.sources))
    securities_df = bootstrap.bootstrap(
        warehouse,
        sources,
        *_fetch_product_pages(warehouse, args),
        args.host,
        args.repair_symbols,
    )
    return securities_df.groupBy("source", "origin").count()


def _download(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Download the holdings file for every fund in the catalog."""
    downloads_df = download.download_files(
        warehouse, _build_fetcher(warehouse.spark, args), args.date
    )
    return downloads_df.groupBy("outcome", "status").count()


def _daily_load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Download and ingest holdings for one date, then refresh the top movers."""
    spark = warehouse.spark
    load_fn = daily.retry_day if args.retry else daily.load_day
    load_fn(
        warehouse,
        _build_fetcher(spark, args),
        _read_ignored_funds(spark, args),
        args.date,
        args.places,
    )
    return daily.fund_outcomes(warehouse, args.date).groupBy("outcome").count()


def _ingest(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Append holdings files from the landing zone to the holdings history."""
    files_df = landing.read_landing(warehouse, args.landing, args.dates)
    return (
        ingest.ingest_files(
            warehouse, files_df, _read_ignored_funds(warehouse.spark, args)
        )
        .outcomes.groupBy("outcome")
        .count()
    )


def _restate(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Replace stored snapshots with the latest valid files in the landing zone."""
    files_df = landing.read_landing(warehouse, args.landing, args.dates)
    return (
        ingest.restate_from_files(
            warehouse, files_df, _read_ignored_funds(warehouse.spark, args)
        )
        .groupBy("action")
        .count()
    )


def _watch(warehouse: Warehouse, args: Arguments) -> None:
    """Ingest holdings files as they arrive and update the top movers, hourly counts and download runs."""
    files_df = landing.stream_landing(warehouse, args.landing)
    ignored_funds_df = _read_ignored_funds(warehouse.spark, args)
    queries = [
        holdings_streams.start_load_and_refresh(
            warehouse, files_df, ignored_funds_df, args.places, args.interval
        ),
        landing_streams.start_monitor(warehouse, files_df, args.interval),
        landing_streams.start_runs(warehouse, files_df, interval=args.interval),
    ]
    if args.payloads:
        queries.append(
            landing_streams.start_distinct_payloads(warehouse, files_df, args.interval)
        )
    if args.interval:
        queries.append(
            landing_streams.start_capture(warehouse, args.landing, args.interval)
        )
    _await_all(queries)


def _follow(warehouse: Warehouse, args: Arguments) -> None:
    """Stream holdings from a Parquet directory to update the top movers, position alerts or current portfolios."""
    start, schema = _TABLE_STREAMS[args.stream]
    _await_all(
        [
            start(
                warehouse,
                landing.stream_table(warehouse.spark, args.feed, schema),
                interval=args.interval,
            )
        ]
    )


def _apply_staged(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Apply staged batches of corrections or backfills to the holdings history."""
    staged_df = warehouse.spark.read.schema(schemas.STAGED_HOLDINGS).parquet(
        args.staged
    )
    if args.overwrite:
        return (
            staged.upsert_batches(warehouse, staged_df).groupBy("dt", "action").count()
        )
    return staged.append_batches(warehouse, staged_df).groupBy("dt").count()


def _refresh_movers(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Compute and store each fund's top movers."""
    reporting.refresh_movers(warehouse, args.places)
    return reporting.read_stored_movers(warehouse)


def _compact(warehouse: Warehouse, _: Arguments) -> None:
    """Compact every table, including stream state, and print the superseded directories that can be deleted."""
    for table in warehouse.tables():
        table.compact()
        for directory in table.superseded():
            print(directory)


def _list_funds(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """List the funds that have stored movers."""
    return reporting.list_funds_with_movers(warehouse)


def _report(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Write one fund's movers as a labelled CSV report."""
    return reporting.write_fund_report(warehouse, args.symbol).read()


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate, polling each in turn so any failure is raised promptly."""
    while not all([query.awaitTermination(1) for query in queries]):
        pass


def _fetch_product_pages(
    warehouse: Warehouse, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    paths_df = listings.read_product_paths(warehouse.spark, args.paths)
    if args.pages:
        return paths_df, warehouse.spark.read.schema(schemas.PRODUCT_PAGES).parquet(
            args.pages
        )
    return paths_df, catalog.capture_pages(
        warehouse, paths_df, HttpFetcher(), args.host
    )


def _parse_source(text: str) -> tuple[str, str]:
    kind, _, location = text.partition("=")
    if kind not in master.REQUIRED_COLUMNS or not location:
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(master.REQUIRED_COLUMNS)}, then =LOCATION"
        )
    return kind, location


def _build_fetcher(spark: SparkSession, args: Arguments) -> Fetcher:
    if args.responses:
        return RecordedFetcher(
            spark.read.schema(schemas.DOWNLOAD_RESPONSES).parquet(args.responses)
        )
    return HttpFetcher()


def _read_ignored_funds(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.ignore_list:
        return listings.read_ignore_list(spark, args.ignore_list)
    return create_empty_df(spark, schemas.IGNORED_FUNDS)
