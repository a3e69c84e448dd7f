"""Daily pipeline: download, ingest, mark the load finished and refresh the top movers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.analytics.movers import DEFAULT_TOP_N
from fundflow.jobs.download import download_files, get_landed_files
from fundflow.jobs.ingest import ingest_files
from fundflow.jobs.reporting import refresh_movers
from fundflow.operators.joins import broadcast_if_small
from fundflow.schemas import BIGINT, DATE, INT, TEXT, columns
from fundflow.session import materialize
from fundflow.sources.tables import Table
from fundflow.sources.warehouse import Warehouse
from fundflow.sources.web import Fetcher

FUND_OUTCOMES = columns(etf_id=BIGINT, dt=DATE, status=INT, outcome=TEXT)


def load_day(
    warehouse: Warehouse,
    fetch: Fetcher,
    ignored: DataFrame,
    load_date: date,
    places: int = DEFAULT_TOP_N,
) -> None:
    """Load one date and refresh the movers.

    Movers compare the two latest dates in the history, so a partially loaded date would omit the
    pending funds. They are therefore refreshed only after the load is marked finished.
    Every stage is idempotent, so rerunning after a failure at any point produces the same state.
    """
    if not warehouse.is_finished(load_date):
        _load_downloads(
            warehouse, download_files(warehouse, fetch, load_date), ignored, load_date
        )
    refresh_movers(warehouse, places)


def retry_day(
    warehouse: Warehouse,
    fetch: Fetcher,
    ignored: DataFrame,
    load_date: date,
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Retry the funds that have no accepted file for a date, even if the load is marked finished.

    Accepted funds are not downloaded again and get no new rows. Rerunning after a failure produces the
    same state. Returns each fund's outcome, holding count and mover count before and after the retry.
    """
    before = materialize(_build_summary(warehouse, load_date)).toDF(
        "etf_id", "first_outcome", "first_added", "first_movers"
    )
    accepted = fund_outcomes(warehouse, load_date).filter("outcome = 'accepted'")
    _load_downloads(
        warehouse,
        download_files(warehouse, fetch, load_date, keep=accepted),
        ignored,
        load_date,
        accepted,
    )
    refresh_movers(warehouse, places)
    joined = (
        _build_summary(warehouse, load_date)
        .join(before, "etf_id", "left")
        .fillna(0)
        .withColumn("dt", F.lit(load_date))
    )
    return joined.selectExpr(
        "etf_id",
        "dt",
        "first_outcome",
        "outcome AS final_outcome",
        "first_added",
        "n_holdings - first_added AS retry_added",
        "first_movers",
        "n_movers AS final_movers",
    )


def fund_outcomes(warehouse: Warehouse, load_date: date) -> DataFrame:
    """Return each catalog fund's ingest outcome for a date, or its download outcome if no file landed."""
    return _outcomes_table(warehouse).read([load_date])


def _build_summary(warehouse: Warehouse, load_date: date) -> DataFrame:
    summary = fund_outcomes(warehouse, load_date).select("etf_id", "outcome")
    loaded = warehouse.traced_holdings.read([load_date]).filter("file_id IS NOT NULL")
    for count_col, df in {
        "n_holdings": loaded,
        "n_movers": warehouse.movers.read(),
    }.items():
        summary = summary.join(
            df.groupBy("etf_id").agg(F.count("*").alias(count_col)), "etf_id", "left"
        )
    return summary


def _load_downloads(
    warehouse: Warehouse,
    downloads: DataFrame,
    ignored: DataFrame,
    load_date: date,
    accepted: DataFrame | None = None,
) -> None:
    if accepted is not None:
        downloads = downloads.join(
            broadcast_if_small(accepted.select("etf_id")), "etf_id", "left_anti"
        )
    outcomes = _resolve_outcomes(
        downloads,
        ingest_files(warehouse, get_landed_files(downloads), ignored).outcomes,
    )
    _outcomes_table(warehouse).replace_partitions(
        outcomes if accepted is None else outcomes.unionByName(accepted)
    )
    warehouse.mark_finished(load_date)


def _outcomes_table(warehouse: Warehouse) -> Table:
    return warehouse.table("fund_outcomes", FUND_OUTCOMES, partition="dt")


def _resolve_outcomes(downloads: DataFrame, file_outcomes: DataFrame) -> DataFrame:
    ingest_outcomes = file_outcomes.selectExpr(
        "file_id AS etf_id", "outcome AS file_outcome"
    )
    return downloads.join(ingest_outcomes, "etf_id", "left").select(
        "etf_id", "dt", "status", F.coalesce("file_outcome", "outcome").alias("outcome")
    )
