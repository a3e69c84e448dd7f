"""Queries that run the load jobs for the holdings history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundflow.jobs import daily, download, ingest, reporting, staged, store
from fundflow.sources.dataset import read_table, read_tables, table_path
from fundflow.sources.landing import read_landing
from fundflow.sources.listings import read_ignore_list
from fundflow.sources.warehouse import Warehouse
from fundflow.sources.web import RecordedFetcher

LOAD_DATE = date(2025, 2, 14)


def create_holdings_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored tables into a new warehouse, enforcing constraints, and summarize its contents."""
    warehouse = Warehouse.sandbox(spark)
    store.create_store(
        warehouse, *read_tables(spark, data_dir, "stocks", "etf_holdings", "etf_urls")
    )
    return store.describe_store(warehouse)


def download_holdings_files(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Fetch each catalogued fund's URL from the recorded responses and summarize the downloads."""
    fetcher = RecordedFetcher(read_table(spark, data_dir, "download_responses"))
    return download.describe_downloads(
        download.download_files(Warehouse.sandbox(spark, data_dir), fetcher, load_date)
    )


def parse_holdings_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of all readable landed files as text."""
    warehouse = Warehouse.sandbox(spark)
    return ingest.read_lines(warehouse, _read_landed_files(warehouse, data_dir))


def ingest_daily_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files and return the holdings added to the history."""
    return _run_ingest(spark, data_dir).added.drop("file_id")


def holdings_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion outcome of each landed file, accounting for every line."""
    return _run_ingest(spark, data_dir).outcomes.drop("file_name", "fetched_at")


def restate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each snapshot from its latest valid file and return the changed holdings."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    return ingest.restate_from_files(
        warehouse,
        _read_landed_files(warehouse, data_dir),
        _read_ignored_funds(spark, data_dir),
    )


def append_staged_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged batches, skipping existing keys, and return the inserted holdings."""
    return staged.append_batches(
        Warehouse.sandbox(spark, data_dir),
        read_table(spark, data_dir, "staged_holdings"),
    )


def upsert_staged_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches and return the history for the affected dates."""
    return staged.upsert_batches(
        Warehouse.sandbox(spark, data_dir),
        read_table(spark, data_dir, "staged_holdings"),
    )


def run_daily_load(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Run the full daily download and load, and return the top movers."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    fetcher = RecordedFetcher(read_table(spark, data_dir, "download_responses"))
    daily.load_day(warehouse, fetcher, _read_ignored_funds(spark, data_dir), load_date)
    return reporting.read_stored_movers(warehouse)


def _run_ingest(spark: SparkSession, data_dir: str) -> ingest.IngestResult:
    warehouse = Warehouse.sandbox(spark, data_dir)
    return ingest.ingest_files(
        warehouse,
        _read_landed_files(warehouse, data_dir),
        _read_ignored_funds(spark, data_dir),
    )


def _read_landed_files(warehouse: Warehouse, data_dir: str) -> DataFrame:
    return read_landing(warehouse, table_path(data_dir, "holdings_files"))


def _read_ignored_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ignore_list(spark, table_path(data_dir, "ignored_funds"))
