"""Precompute the top movers once per load and serve lookups from the stored table."""

from collections.abc import Collection
from datetime import date
from itertools import pairwise
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.analytics.movers import (
    DEFAULT_TOP_N,
    sort_for_display,
    compute_movers_history,
    get_top_movers,
)
from fundflow.analytics.snapshots import with_names
from fundflow.operators.ordering import number_rows
from fundflow.schemas import MOVERS
from fundflow.session import materialize
from fundflow.sources.tables import LOSSLESS_CSV_OPTIONS, Table
from fundflow.sources.warehouse import Warehouse

# Report columns mapped to their CSV headers, in output order.
REPORT_HEADINGS = {
    "etf_symbol": "ETF Symbol",
    "etf_name": "ETF Name",
    "stock_symbol": "Stock Symbol",
    "stock_name": "Stock Name",
    "change_in_shares": "Change in Shares",
    "change_in_market_value_usd": "Change in Market Value (USD)",
    "date_of_change": "Date Of Change",
}


def refresh_movers(warehouse: Warehouse, places: int = DEFAULT_TOP_N) -> None:
    """Compute and store the top movers, reading only the two latest date partitions of the history."""
    dates = tuple([None, None, *warehouse.holdings.dates()][-2:])
    store_movers(
        warehouse,
        get_top_movers(
            warehouse.holdings.read(dates), warehouse.stocks.read(), places, dates
        ),
    )


def refresh_daily_movers(
    warehouse: Warehouse,
    changed_dates: Collection[date] = (),
    places: int = DEFAULT_TOP_N,
) -> None:
    """Incrementally refresh the daily movers for ``changed_dates`` and store the latest day's as the top movers.

    The table starts at the latest history date as of its first refresh. A date's holdings affect its own
    movers and the next date's, so only those dates and their predecessors are read.
    """
    dates = warehouse.holdings.dates()
    daily_table = _daily_table(warehouse)
    start_date = date.fromisoformat(
        warehouse.fix_setting("daily_movers_since", max(dates, default=date.min))
    )
    fresh_dates = set(daily_table.dates()).difference(changed_dates)
    date_pairs = [
        (prev_dt, dt) for prev_dt, dt in pairwise([None, *dates]) if dt >= start_date
    ]
    if stale := {
        dt: prev_dt
        for prev_dt, dt in date_pairs
        if prev_dt in changed_dates or dt not in fresh_dates
    }:
        ranked = compute_movers_history(
            warehouse.holdings.read({*stale, *stale.values()}), places
        )
        enriched = with_names(
            ranked.filter(F.col("dt").isin(list(stale))),
            warehouse.stocks.read(),
            "etf",
            "stock",
        )
        daily_table.replace_partitions(enriched, also=stale)
    store_movers(warehouse, daily_table.read(dates[-1:]))


def read_daily_movers(warehouse: Warehouse) -> DataFrame:
    """Read the movers written by ``refresh_daily_movers``, flagging the latest history date as ``is_current``."""
    return (
        _daily_table(warehouse)
        .read()
        .withColumn("is_current", F.col("dt").isin(warehouse.holdings.dates()[-1:]))
    )


def store_movers(warehouse: Warehouse, movers: DataFrame) -> None:
    """Overwrite the stored top movers. If the write fails, the previous version remains readable.

    Rows are sorted by fund symbol, so a single-fund lookup can skip most files.
    """
    warehouse.movers.replace(sort_for_display(materialize(movers)))


def read_stored_movers(warehouse: Warehouse) -> DataFrame:
    """Read the movers from the last refresh, sorted by fund and then by largest change."""
    return sort_for_display(warehouse.movers.read())


def list_funds_with_movers(warehouse: Warehouse) -> DataFrame:
    """Return the symbols of funds that have movers, numbered in sorted order for a dropdown."""
    symbols = warehouse.movers.read().filter("etf IS NOT NULL").select("etf").distinct()
    return number_rows(symbols, ["etf"], "sort_order")


def read_fund_movers(warehouse: Warehouse, symbol: str) -> DataFrame:
    """Read one fund's stored movers by exact symbol match, using the report's column names."""
    return sort_for_display(
        warehouse.movers.read().filter(F.col("etf") == symbol)
    ).selectExpr(
        "etf AS etf_symbol",
        "etf_name",
        "stock AS stock_symbol",
        "stock_name",
        "shares_change AS change_in_shares",
        "market_val_change AS change_in_market_value_usd",
        "dt AS date_of_change",
        "stock_id",
    )


def write_fund_report(
    warehouse: Warehouse, symbol: str, **header_overrides: str
) -> Table:
    """Write one fund's movers under ``reports/`` as CSV with a header row.

    No currency conversion is applied, so override the ``change_in_market_value_usd`` header for funds
    that are not valued in USD.
    """
    aliased_cols = [
        F.col(name).alias(header)
        for name, header in (REPORT_HEADINGS | header_overrides).items()
    ]
    movers = read_fund_movers(warehouse, symbol).select(*aliased_cols)
    report = warehouse.table(
        f"reports/fund-{quote(symbol, safe='')}",
        movers.schema,
        file_format="csv",
        options={**LOSSLESS_CSV_OPTIONS, "header": "true"},
    )
    report.replace(movers)
    return report


def _daily_table(warehouse: Warehouse) -> Table:
    return warehouse.table("daily_movers", MOVERS, partition="dt")
