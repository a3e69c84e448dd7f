"""Queries that replay a table through a streaming job, restarting it after each batch, and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundflow.jobs.reporting import read_daily_movers
from fundflow.schemas import HOLDING_KEY
from fundflow.sources.dataset import read_history, read_table, read_tables
from fundflow.sources.warehouse import Warehouse
from fundflow.streaming import holdings, landing
from fundflow.streaming.runner import replay


def stream_ingest_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files as a stream and return the inserted holdings with their source file ids."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    files, ignored = read_tables(spark, data_dir, "holdings_files", "ignored_funds")
    replay(files, "file_id", partial(holdings.start_ingest, warehouse, ignored=ignored))
    return (
        warehouse.traced_holdings.read()
        .filter("file_id IS NOT NULL")
        .drop("holding_id")
    )


def stream_load_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files as a stream and return daily top movers from the existing history's last date onward."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    files, ignored = read_tables(spark, data_dir, "holdings_files", "ignored_funds")
    replay(
        files,
        "file_id",
        partial(holdings.start_load_and_refresh, warehouse, ignored=ignored),
    )
    return read_daily_movers(warehouse)


def stream_refresh_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history from an empty state, refreshing the top movers after each load, and return the result."""
    warehouse = Warehouse.sandbox(spark)
    warehouse.stocks.append(read_table(spark, data_dir, "stocks"))
    history = read_history(spark, data_dir).select(*holdings.RECENT_HOLDINGS.names)
    replay(history, "holding_id", partial(holdings.start_movers, warehouse))
    return warehouse.movers.read()


def stream_position_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history and return alerts for share counts that change by 20% or more."""
    warehouse = Warehouse.sandbox(spark)
    share_counts = read_history(spark, data_dir).select(*HOLDING_KEY, "num_shares")
    replay(share_counts, "dt", partial(holdings.start_alerts, warehouse))
    return holdings.alerts_table(warehouse).read()


def stream_current_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all staged batches and return each fund's latest portfolio."""
    warehouse = Warehouse.sandbox(spark)
    replay(
        read_table(spark, data_dir, "staged_holdings"),
        "row_id",
        partial(holdings.start_portfolios, warehouse),
    )
    return holdings.portfolios_table(warehouse).read()


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed files, bytes, empty downloads and late files per hour."""
    warehouse = Warehouse.sandbox(spark)
    replay(
        read_table(spark, data_dir, "holdings_files"),
        "file_id",
        partial(landing.start_monitor, warehouse),
    )
    return landing.hourly_counts_table(warehouse).read()


def stream_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the landed files into download runs separated by inactivity gaps."""
    warehouse = Warehouse.sandbox(spark)
    replay(
        read_table(spark, data_dir, "holdings_files"),
        "file_id",
        partial(landing.start_runs, warehouse),
    )
    return landing.runs_table(warehouse).read()


def stream_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloads deduplicated by file name and content."""
    warehouse = Warehouse.sandbox(spark)
    files = read_table(spark, data_dir, "holdings_files")
    replay(files, "file_id", partial(landing.start_distinct_payloads, warehouse))
    return landing.payloads_table(warehouse).read().drop("content")
