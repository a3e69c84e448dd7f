"""Fund trading activity and returns between consecutive snapshots.

Results are not split-adjusted unless a function states otherwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.analytics import snapshots
from fundflow.analytics.prices import is_plausible_move
from fundflow.functions.numbers import safe_divide, sum_or_zero
from fundflow.operators.joins import join_summary
from fundflow.operators.ordering import exact_medians
from fundflow.schemas import (
    AMOUNT_PRODUCT,
    AMOUNT_TOTAL,
    HOLDING_KEY,
    POSITION_KEY,
    SNAPSHOT_KEY,
)
from fundflow.session import materialize

INDEX_START = 100


def compute_monthly_turnover(holdings: DataFrame) -> DataFrame:
    """Compute each fund's monthly purchases, sales and turnover (the lesser of the two over average fund value).

    Trades are valued at the current snapshot's price, or at the previous price if the position was closed.
    """
    price = F.expr("IF(is_held, average_price, previous_average_price)")
    trade_value = F.when(
        F.col("previous_dt").isNotNull() & (price > 0),
        snapshots.net_change("num_shares") * price,
    )
    # Snapshot totals do not depend on comparing positions, so aggregate them before the shuffle.
    calendar = materialize(
        snapshots.build_fund_calendar(holdings, value=sum_or_zero("market_value"))
    )
    month = F.trunc("dt", "month").alias("month_start")
    avg_values = calendar.groupBy("etf_id", month).agg(
        safe_divide(F.sum("value"), F.count("*")).alias("average_value")
    )
    monthly_trades = (
        _build_transitions(holdings, calendar.drop("value"))
        .withColumn("trade", trade_value)
        .groupBy("etf_id", month)
        .agg(
            _sum_if("trade", "trade > 0").cast(AMOUNT_PRODUCT).alias("bought"),
            _sum_if("-trade", "trade < 0").cast(AMOUNT_PRODUCT).alias("sold"),
        )
    )
    turnover = F.when(
        F.col("average_value") > 0,
        safe_divide(F.least("bought", "sold"), "average_value"),
    )
    return monthly_trades.join(avg_values, ["etf_id", "month_start"]).withColumn(
        "turnover", turnover
    )


def compute_value_attribution(holdings: DataFrame) -> DataFrame:
    """Attribute each change in fund value to opened positions, closed positions, price moves and trades.

    ``residual`` is the unexplained remainder, caused by nulls or inconsistent values.
    """
    price_effect = "previous_num_shares * (average_price - previous_average_price)"
    trade_effect = "(num_shares - previous_num_shares) * average_price"
    effects = (
        _build_transitions(holdings, snapshots.build_fund_calendar(holdings))
        .filter("previous_dt IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY, "previous_dt")
        .agg(
            (sum_or_zero("market_value") - sum_or_zero("previous_market_value"))
            .cast(AMOUNT_TOTAL)
            .alias("value_change"),
            _sum_if("market_value", "NOT was_held").alias("opened_value"),
            _sum_if("previous_market_value", "NOT is_held").alias("closed_value"),
            _sum_if(price_effect, "num_shares IS NOT NULL").alias("price_effect"),
            _sum_if(trade_effect, "previous_average_price IS NOT NULL").alias(
                "trade_effect"
            ),
        )
    )
    residual = F.expr(
        "value_change - opened_value + closed_value - price_effect - trade_effect"
    )
    return effects.withColumn("residual", residual.cast(AMOUNT_PRODUCT))


def flow_adjusted_trades(holdings: DataFrame, min_positions: int = 3) -> DataFrame:
    """Compute the latest share changes, adjusted for fund inflows and outflows.

    A flow scales all positions proportionally, so it is estimated as the fund's median share count ratio.
    An ``active_ratio`` of 1 indicates no active trading.
    """
    previous_date, latest_date = snapshots.get_latest_dates(holdings)
    longs = holdings.filter("num_shares > 0").select(*HOLDING_KEY, "num_shares")
    previous = snapshots.filter_by_date(longs, previous_date).selectExpr(
        *POSITION_KEY, "num_shares AS previous_num_shares"
    )
    matched_positions = materialize(
        snapshots.filter_by_date(longs, latest_date)
        .join(previous, POSITION_KEY)
        .withColumn("share_ratio", safe_divide("num_shares", "previous_num_shares"))
    )
    flow_factors = (
        exact_medians(matched_positions, ["etf_id"], "share_ratio")
        .filter(F.col("n_values") >= min_positions)
        .selectExpr("etf_id", "median AS flow_factor")
    )
    return join_summary(matched_positions, flow_factors, ["etf_id"]).selectExpr(
        *HOLDING_KEY,
        "num_shares",
        "share_ratio",
        "flow_factor",
        "previous_num_shares * flow_factor AS expected_shares",
        "share_ratio / flow_factor AS active_ratio",
    )


def compute_performance(holdings: DataFrame) -> DataFrame:
    """Compute each fund's compounded price return index and its ratio to the running peak.

    Each period's growth values the previous share counts at both prices, which excludes flows and
    trades. Positions with an implausible price move, such as a split, are excluded from that period.
    """
    measures = ["num_shares", "average_price"]
    with_previous = snapshots.with_previous_position(
        holdings, snapshots.build_fund_calendar(holdings), measures
    )
    is_priced_long = F.expr(
        "previous_num_shares > 0 AND previous_average_price > 0 AND average_price > 0"
    )
    end_value = _sum_if("previous_num_shares * average_price", "counts")
    start_value = _sum_if("previous_num_shares * previous_average_price", "counts")
    period_growth = (
        with_previous.withColumn(
            "counts",
            is_priced_long
            & is_plausible_move("average_price", "previous_average_price"),
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count_if("counts").alias("n_positions"),
            F.coalesce(safe_divide(end_value, start_value), F.lit(1.0)).alias("growth"),
        )
    )
    running_window = Window.partitionBy("etf_id").orderBy("dt")
    index_levels = period_growth.withColumn(
        "index_level", INDEX_START * F.product("growth").over(running_window)
    )
    return index_levels.withColumn(
        "peak_ratio",
        safe_divide("index_level", F.max("index_level").over(running_window)),
    )


def _build_transitions(holdings: DataFrame, calendar: DataFrame) -> DataFrame:
    measures = ["num_shares", "market_value", "average_price"]
    return snapshots.build_position_transitions(
        holdings, calendar, measures, by_fund=True
    )


def _sum_if(value: str, condition: str) -> Column:
    return sum_or_zero(F.when(F.expr(condition), F.expr(value)))
