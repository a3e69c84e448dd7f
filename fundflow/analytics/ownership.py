"""Fund ownership and trading activity per security."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.analytics.snapshots import (
    build_fund_calendar,
    get_latest_snapshots,
    build_load_calendar,
    net_change,
    build_position_transitions,
)
from fundflow.functions.numbers import safe_divide
from fundflow.schemas import AMOUNT_TOTAL, HOLDING_KEY, SNAPSHOT_KEY


def summarize_ownership(holdings: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return each security's holder count, total stake, largest holder and popularity rank on the latest date."""
    latest_holdings = get_latest_snapshots(holdings)
    long_shares = F.when(F.col("num_shares") > 0, F.col("num_shares"))
    holder_sort_key = F.when(
        F.col("num_shares") > 0, F.struct(-F.col("num_shares"), "etf_id")
    )
    totals = latest_holdings.groupBy("stock_id").agg(
        F.count("*").alias("n_funds"),
        F.sum("num_shares").alias("num_shares"),
        F.sum("market_value").alias("market_value"),
        F.min(holder_sort_key)["etf_id"].alias("top_etf_id"),
        safe_divide(F.max(long_shares), F.sum(long_shares)).alias("top_share"),
    )
    # n rows yield fewer than sqrt(2n) distinct holder counts, few enough to rank in one task and broadcast.
    n_ranked_higher = F.sum("count").over(Window.orderBy(F.desc("n_funds"))) - F.col(
        "count"
    )
    ranks = (
        totals.groupBy("n_funds")
        .count()
        .select("n_funds", (n_ranked_higher + 1).alias("popularity_rank"))
    )
    return (
        totals.join(F.broadcast(ranks), "n_funds")
        .join(stocks.selectExpr("id AS stock_id", "symbol"), "stock_id", "left")
        .select("stock_id", "symbol", *totals.columns[1:], "popularity_rank")
    )


def compute_net_buying(holdings: DataFrame) -> DataFrame:
    """Compute the shares bought and sold across all funds, per security and load date.

    Only funds present on both consecutive load dates are included, so a missing file is not mistaken for a sale.
    """
    load_calendar = build_load_calendar(holdings).toDF(
        "dt", "previous_load", "next_load"
    )
    consecutive_calendar = (
        build_fund_calendar(holdings)
        .join(F.broadcast(load_calendar), "dt")
        .selectExpr(
            *SNAPSHOT_KEY,
            "IF(previous_dt = previous_load, previous_dt, NULL) AS previous_dt",
            "IF(next_dt = next_load, next_dt, NULL) AS next_dt",
        )
    )
    transitions = build_position_transitions(
        holdings, consecutive_calendar, ["num_shares"]
    ).withColumn("change", net_change("num_shares"))
    return (
        transitions.filter("previous_dt IS NOT NULL AND change != 0")
        .groupBy("stock_id", "dt")
        .agg(
            F.expr("count_if(change > 0) AS n_buyers"),
            F.expr("count_if(change < 0) AS n_sellers"),
            F.expr("sum(greatest(change, 0))")
            .cast(AMOUNT_TOTAL)
            .alias("shares_bought"),
            F.expr("sum(greatest(-change, 0))").cast(AMOUNT_TOTAL).alias("shares_sold"),
            F.sum("change").cast(AMOUNT_TOTAL).alias("net_shares"),
        )
    )


def find_inactive_holdings(
    holdings: DataFrame, stocks: DataFrame, assets: DataFrame
) -> DataFrame:
    """Find holdings on the latest date in securities whose last status in the decoded broker feed is ``inactive``."""
    latest_statuses = (
        assets.filter("symbol IS NOT NULL AND status IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.max("row_id").alias("feed_row_id"),
            F.expr("max_by(status = 'inactive', row_id) AS is_inactive"),
        )
    )
    inactive_stocks = latest_statuses.filter("is_inactive").join(
        stocks.selectExpr("symbol", "id AS stock_id"), "symbol"
    )
    return (
        get_latest_snapshots(holdings)
        .join(inactive_stocks, "stock_id")
        .select(*HOLDING_KEY, "symbol", "feed_row_id", "weight", "market_value")
    )
