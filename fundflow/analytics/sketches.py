"""Approximate aggregates using fixed-size sketches. Tasks build sketches locally, and only those are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.analytics.composition import with_stock_attributes
from fundflow.functions.dates import enclosing_periods
from fundflow.operators.joins import join_summary
from fundflow.session import materialize

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
HLL_BITS = 14

# Maps each sketch name to the expression whose distinct values it counts.
_DISTINCT_COUNT_EXPRS = {
    "funds": "etf_id",
    "stocks": "stock_id",
    "positions": "xxhash64(etf_id, stock_id)",
}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The quantile sketch uses doubles, which preserve amounts to the cent below this limit.
_EXACT_AMOUNT_LIMIT = 10**13


def build_daily_sketches(holdings: DataFrame) -> DataFrame:
    """Return one row per load date, with its row count and mergeable HyperLogLog sketches."""
    return holdings.groupBy("dt").agg(
        F.count("*").alias("n_rows"),
        *[
            F.hll_sketch_agg(F.expr(expr), HLL_BITS).alias(name)
            for name, expr in _DISTINCT_COUNT_EXPRS.items()
        ],
    )


def estimate_distinct_counts(
    sketches: DataFrame, frequencies: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Merge daily sketches to estimate distinct funds, securities and positions per period and over ``all`` dates."""
    all_time_period = F.expr(
        "struct('all' AS frequency, CAST(NULL AS date) AS period_start)"
    )
    merged = (
        sketches.select(
            "*",
            F.inline(
                F.concat(
                    enclosing_periods(F.col("dt"), frequencies),
                    F.array(all_time_period),
                )
            ),
        )
        .groupBy("frequency", "period_start")
        .agg(
            F.min("dt").alias("first_dt"),
            F.sum("n_rows").alias("n_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
                for name in _DISTINCT_COUNT_EXPRS
            ],
        )
    )
    return merged.withColumn(
        "period_start", F.coalesce("period_start", "first_dt")
    ).drop("first_dt")


def estimate_market_value_quantiles(
    holdings: DataFrame, stocks: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate market value quantiles per date and exchange.

    Each estimate is an actual value from its group, with a relative rank error of at most ``1 / accuracy``.
    """
    group_keys = ["dt", "exchange"]
    valued_holdings = with_stock_attributes(
        holdings.filter("market_value IS NOT NULL"), stocks, "exchange"
    )
    approx_quantiles = valued_holdings.groupBy(*group_keys).agg(
        F.count("*").alias("n_positions"),
        F.percentile_approx(
            F.col("market_value").cast("double"), list(QUANTILES.values()), accuracy
        ).alias("found"),
    )
    estimates = materialize(approx_quantiles)
    if estimates.filter(
        f"exists(found, value -> abs(value) >= {_EXACT_AMOUNT_LIMIT})"
    ).isEmpty():
        cast_exprs = [
            f"CAST(found[{index}] AS decimal(20, 2)) AS {name}"
            for index, name in enumerate(QUANTILES)
        ]
        return estimates.selectExpr(*group_keys, "n_positions", *cast_exprs)
    exact_amount_exprs = [
        F.expr(
            f"min(market_value) FILTER (WHERE CAST(market_value AS double) = found[{index}]) AS {name}"
        )
        for index, name in enumerate(QUANTILES)
    ]
    return (
        join_summary(valued_holdings, estimates, group_keys)
        .groupBy(*group_keys, "n_positions")
        .agg(*exact_amount_exprs)
    )


def find_most_held_securities(
    holdings: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find securities in at least a ``min_support`` fraction of a month's rows, with estimated row counts.

    The count error is at most ``min_support / 4`` of the rows. The threshold is lowered by that amount, so
    no frequent security is missed and none below half of ``min_support`` is returned.
    """
    max_error = min_support / 4
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of its row count.
    n_counters = round(3.5 / max_error)
    top_k = round(2 / min_support)
    monthly_top_items = holdings.groupBy(
        F.trunc("dt", "month").alias("month_start")
    ).agg(
        F.count("*").alias("month_rows"),
        F.expr(f"approx_top_k(stock_id, {top_k}, {n_counters}) AS top"),
    )
    counts = monthly_top_items.select(
        "month_start", F.inline("top").alias("stock_id", "n_rows"), "month_rows"
    )
    return counts.filter(
        F.col("n_rows") >= F.col("month_rows") * (min_support - max_error)
    )
