"""Detect snapshots that deviate from their fund's day-to-day baseline.

Each snapshot is summarized by signals of its state and its change since the previous snapshot. A fund's
baseline is the median and median absolute deviation (MAD) of each signal, which are robust to outliers.
High-turnover funds are therefore not flagged for routine activity, while stable funds get tighter limits.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.analytics.prices import is_plausible_move
from fundflow.analytics.snapshots import (
    build_fund_calendar,
    has_null_measure,
    build_position_transitions,
)
from fundflow.functions.numbers import safe_divide
from fundflow.operators.ordering import top_n
from fundflow.schemas import MEASURES, SNAPSHOT_KEY
from fundflow.session import materialize

# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826

# Rounding keeps cardinality low when computing the pooled quartiles, regardless of the number of funds.
_POOLED_DIGITS = 2


class Signal(NamedTuple):
    """A SQL aggregate over a snapshot's position transitions, its minimum spread, and the likely cause of a spike."""

    value: str
    min_spread: float
    suggests: str


# Ratios are smoothed by adding 5 to the denominator so that a single trade in a tiny fund is not flagged.
CHANGE_SIGNALS = {
    "positions_lost": Signal(
        "greatest(count_if(NOT is_held) - count_if(NOT was_held), 0) / (count_if(was_held) + 5)",
        0.03,
        "bad_file",
    ),
    "weight_shift": Signal(
        "abs(zeroifnull(sum(weight)) - zeroifnull(sum(previous_weight)))",
        0.05,
        "bad_file",
    ),
    "prices_frozen": Signal(
        "count_if(average_price = previous_average_price) / (count(*) + 5)",
        0.08,
        "bad_file",
    ),
    "prices_jumped": Signal(
        "count_if(price_jumped) / (count(*) + 5)", 0.04, "bad_file"
    ),
    "positions_opened": Signal(
        "count_if(NOT was_held) / (count_if(is_held) + 5)", 0.04, "strategy_change"
    ),
    # Inflows and outflows scale all share counts equally, leaving this standard deviation at zero.
    "reweighting": Signal(
        "zeroifnull(stddev_pop(log_share_ratio)) * count(*) / (count(*) + 5)",
        0.04,
        "strategy_change",
    ),
}
STATE_SIGNALS = {
    "measures_missing": Signal(
        "count_if(is_held AND is_incomplete) / (count_if(is_held) + 5)",
        0.025,
        "bad_file",
    ),
    "shares_negative": Signal(
        "count_if(num_shares < 0) / (count_if(is_held) + 5)", 0.025, "bad_file"
    ),
    "shares_zero": Signal(
        "count_if(num_shares = 0) / (count_if(is_held) + 5)", 0.025, "bad_file"
    ),
    "values_off": Signal(
        "count_if(is_misvalued) / (count_if(is_held) + 5)", 0.025, "bad_file"
    ),
}


def compute_snapshot_signals(holdings: DataFrame) -> DataFrame:
    """Compute the ``observed`` value per snapshot and signal. A fund's first snapshot has only state signals."""
    price_jumped = ~is_plausible_move("average_price", "previous_average_price")
    transitions = build_position_transitions(
        holdings, build_fund_calendar(holdings), list(MEASURES)
    ).withColumns(
        {
            "price_jumped": price_jumped,
            "is_incomplete": has_null_measure(),
            "is_misvalued": F.expr(
                "2 * abs(market_value - 1D * num_shares * average_price) > abs(market_value) + 2"
            ),
            "log_share_ratio": F.when(
                ~price_jumped, F.log(safe_divide("num_shares", "previous_num_shares"))
            ),
        }
    )
    signal_structs = [
        F.struct(
            F.lit(name).alias("signal"),
            F.lit(signal.suggests).alias("suggests"),
            F.lit(signal.min_spread).alias("min_spread"),
            F.round(F.expr(signal.value).cast("double"), 9).alias("observed"),
        )
        for name, signal in (CHANGE_SIGNALS | STATE_SIGNALS).items()
    ]
    aggregated = transitions.groupBy(*SNAPSHOT_KEY, "previous_dt").agg(
        F.array(*signal_structs).alias("readings")
    )
    signals = aggregated.select(
        *SNAPSHOT_KEY, "previous_dt", F.inline_outer("readings")
    )
    return signals.filter(
        F.col("previous_dt").isNotNull() | F.col("signal").isin(*STATE_SIGNALS)
    ).drop("previous_dt")


def detect_anomalous_snapshots(
    holdings: DataFrame, threshold: float = 6.0, min_history: int = 5
) -> DataFrame:
    """Return snapshots with a robust z-score of at least ``threshold``, each with its highest-scoring signal.

    Funds with fewer than ``min_history`` observations of a signal use the baseline pooled across all funds.
    """
    signals = materialize(compute_snapshot_signals(holdings))
    quartiles = F.percentile(
        F.round(F.least("observed", F.lit(10.0)), _POOLED_DIGITS), [0.25, 0.5, 0.75]
    )
    pooled = signals.groupBy("signal").agg(quartiles.alias("pooled"))
    history_window = Window.partitionBy("etf_id", "signal")
    has_short_history = F.count("*").over(history_window) < min_history
    baseline = F.when(has_short_history, F.expr("pooled[1]")).otherwise(
        F.median("observed").over(history_window)
    )
    with_baseline = signals.join(F.broadcast(pooled), "signal").withColumn(
        "usual", baseline
    )
    fund_mad = F.median(F.abs(F.col("observed") - F.col("usual"))).over(history_window)
    deviation = F.when(
        has_short_history, F.expr("(pooled[2] - pooled[0]) / 2")
    ).otherwise(fund_mad)
    spread = F.greatest(_MAD_TO_SIGMA * deviation, "min_spread")
    scored = with_baseline.withColumn(
        "score", (F.col("observed") - F.col("usual")) / spread
    )
    flagged = scored.filter(F.col("score") >= threshold)
    return top_n(flagged, SNAPSHOT_KEY, [F.desc("score"), "signal"], 1).select(
        *SNAPSHOT_KEY, "suggests", "signal", "observed", "usual", "score"
    )
