"""Portfolio composition metrics for each fund."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.analytics.snapshots import (
    get_current_portfolios,
    join_snapshots,
    with_names,
)
from fundflow.functions.numbers import safe_divide, sum_or_zero
from fundflow.operators.joins import join_summary
from fundflow.operators.ordering import running_totals, top_n
from fundflow.schemas import AMOUNT_TOTAL, HOLDING_KEY, SNAPSHOT_KEY, WEIGHT_TOTAL

UNKNOWN = "unknown"


def with_stock_attributes(
    holdings: DataFrame, stocks: DataFrame, *attributes: str
) -> DataFrame:
    """Add string attributes from ``stocks``, using ``unknown`` if the security or the value is missing."""
    enriched = holdings.join(
        stocks.select(F.col("id").alias("stock_id"), *attributes), "stock_id", "left"
    )
    return enriched.fillna(UNKNOWN, list(attributes))


def get_top_holdings(
    holdings: DataFrame, stocks: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each fund's top current holdings by weight, with their cumulative weight."""
    weighted_holdings = get_current_portfolios(holdings).filter("weight IS NOT NULL")
    top_holdings = top_n(
        weighted_holdings,
        ["etf_id"],
        [F.desc("weight"), F.desc_nulls_last("market_value"), "stock_id"],
        limit,
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("etf_id").orderBy("place")
    )
    return with_names(
        top_holdings.withColumn("cumulative_weight", cumulative_weight),
        stocks,
        "etf",
        "stock",
    ).select(
        "etf_id",
        "place",
        "etf",
        "stock_id",
        "stock",
        "stock_name",
        "dt",
        "weight",
        "cumulative_weight",
        "market_value",
    )


def compute_concentration(holdings: DataFrame) -> DataFrame:
    """Compute concentration metrics for each snapshot from the market values of its long positions.

    ``hhi`` is the Herfindahl-Hirschman index (the sum of squared value shares). ``n_for_half`` is the
    minimum number of positions needed to reach half of the total value.
    """
    ranked = running_totals(
        _filter_long_positions(holdings),
        SNAPSHOT_KEY,
        [F.desc("market_value"), "stock_id"],
        {"count": F.lit(1), "value": F.col("market_value")},
    )
    fund_value = F.sum("market_value")
    return ranked.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("n_positions"),
        fund_value.alias("market_value"),
        safe_divide(F.max("market_value"), fund_value).alias("largest_share"),
        safe_divide(
            F.expr("sum(market_value) FILTER (WHERE running_count <= 10)"), fund_value
        ).alias("top_ten_share"),
        safe_divide(F.sum(F.pow("market_value", 2)), F.pow(fund_value, 2)).alias("hhi"),
        F.expr(
            "min(running_count) FILTER (WHERE 2 * running_value >= total_value) AS n_for_half"
        ),
    )


def compute_exposure_breakdown(holdings: DataFrame, stocks: DataFrame) -> DataFrame:
    """Aggregate each fund's current value by country and exchange, with subtotals for each and a fund total."""
    exposures = (
        with_stock_attributes(
            get_current_portfolios(holdings), stocks, "country", "exchange"
        )
        .groupingSets(
            [
                ("etf_id", "country", "exchange"),
                ("etf_id", "country"),
                ("etf_id", "exchange"),
                ("etf_id",),
            ],
            "etf_id",
            "country",
            "exchange",
        )
        .agg(
            F.expr(
                "array('country_exchange', 'country', 'exchange', 'fund')[grouping_id()] AS level"
            ),
            F.count("*").alias("n_positions"),
            sum_or_zero("market_value").cast(AMOUNT_TOTAL).alias("market_value"),
            sum_or_zero("weight").cast(WEIGHT_TOTAL).alias("weight"),
        )
    )
    fund_value = F.expr(
        "max(IF(level = 'fund', market_value, NULL)) OVER (PARTITION BY etf_id)"
    )
    return exposures.fillna("all", ["country", "exchange"]).select(
        "etf_id",
        "level",
        "country",
        "exchange",
        "n_positions",
        "market_value",
        "weight",
        safe_divide("market_value", fund_value).alias("value_share"),
    )


def compute_active_share(holdings: DataFrame) -> DataFrame:
    """Compute each snapshot's active share against the pooled long positions of all funds on its date.

    Fund and pool weights both sum to one, so half the sum of their absolute differences equals the sum
    of the fund's overweights. No rows are therefore needed for securities that the fund does not hold.
    """
    positions = _filter_long_positions(holdings)
    fund_totals = positions.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("market_value").alias("fund_value")
    )
    stock_totals = positions.groupBy("stock_id", "dt").agg(
        F.sum("market_value").alias("stock_value")
    )
    pool_totals = positions.groupBy("dt").agg(F.sum("market_value").alias("pool_value"))
    pool_shares = stock_totals.join(F.broadcast(pool_totals), "dt").select(
        "stock_id", "dt", safe_divide("stock_value", "pool_value").alias("pool_share")
    )
    joined = join_summary(
        join_snapshots(positions, fund_totals), pool_shares, ["stock_id", "dt"]
    )
    overweight = F.greatest(
        safe_divide("market_value", "fund_value") - F.col("pool_share"), F.lit(0.0)
    )
    return joined.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("n_positions"),
        F.least(F.sum(overweight), F.lit(1.0)).alias("active_share"),
        F.least(F.sum("pool_share"), F.lit(1.0)).alias("pool_coverage"),
    )


def _filter_long_positions(holdings: DataFrame) -> DataFrame:
    return holdings.filter("market_value > 0").select(*HOLDING_KEY, "market_value")
