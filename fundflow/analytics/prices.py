"""Security prices derived from reported fund holdings.

Some funds quote in cents or in another currency, so the daily price is the median across all holders.
Null and non-positive prices are excluded throughout.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.analytics.snapshots import build_load_calendar, with_previous_position
from fundflow.functions.numbers import safe_divide
from fundflow.operators.joins import join_lookup
from fundflow.operators.ordering import exact_medians
from fundflow.schemas import HOLDING_KEY, MEDIAN_PRICE, POSITION_KEY
from fundflow.session import materialize

# A price move of more than this factor between snapshots is treated as a split or a misquote.
MAX_PRICE_FACTOR = Decimal("1.5")

# Common split ratios, as new shares per old share. The matching reverse splits are also checked.
SPLIT_FACTORS = (2, 3, 4, 5, 10)

# A fund with a stale file reports a split up to this many days late.
MAX_REPORTING_LAG = 7

# Allowed log deviation from a split ratio, to account for a few days of trades and price moves.
_SPLIT_TOLERANCE = 0.2

_PRICE_KEY = ["stock_id", "dt"]


def is_plausible_move(price_col: str, previous_price_col: str) -> Column:
    """Return whether neither price exceeds ``MAX_PRICE_FACTOR`` times the other."""
    return F.greatest(price_col, previous_price_col) <= F.least(
        price_col, previous_price_col
    ) * F.expr(str(MAX_PRICE_FACTOR))


def compute_daily_prices(holdings: DataFrame) -> DataFrame:
    """Compute the exact median ``price``, along with ``low``, ``high`` and ``n_funds``, per security and date.

    Only distinct prices are sorted, and there are few of those even for widely held securities.
    """
    return _compute_median_prices(holdings).select(
        *_PRICE_KEY,
        F.col("median").cast(MEDIAN_PRICE).alias("price"),
        "low",
        "high",
        F.col("n_values").alias("n_funds"),
    )


def compute_price_series(holdings: DataFrame) -> DataFrame:
    """Compute daily prices with the change from each security's previous available price."""
    prices = _with_previous_price(compute_daily_prices(holdings))
    return prices.withColumn("price_change", F.expr("price - previous_price")).drop(
        "previous_price"
    )


def compute_weekly_bars(holdings: DataFrame) -> DataFrame:
    """Aggregate daily prices into weekly OHLC bars per security. Weeks start on Monday."""
    return (
        compute_daily_prices(holdings)
        .groupBy("stock_id", F.trunc("dt", "week").alias("week_start"))
        .agg(
            F.min_by("price", "dt").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", "dt").alias("close_price"),
            F.count("*").alias("n_days"),
        )
    )


def compute_rolling_volatility(holdings: DataFrame, n_days: int = 10) -> DataFrame:
    """Compute the mean price and sample standard deviation of log returns over the last ``n_days`` observations."""
    stock_window = Window.partitionBy("stock_id").orderBy("dt")
    rolling_window = stock_window.rowsBetween(1 - n_days, Window.currentRow)
    returns = _with_previous_price(compute_daily_prices(holdings)).select(
        *_PRICE_KEY,
        F.col("price").cast("double"),
        F.log(_price_ratio()).alias("log_return"),
    )
    rolling_stats = returns.select(
        *_PRICE_KEY,
        F.avg("price").over(rolling_window).alias("moving_average"),
        F.stddev_samp("log_return").over(rolling_window).alias("volatility"),
        F.row_number().over(stock_window).alias("day_no"),
    )
    return rolling_stats.filter(F.col("day_no") > n_days).drop("day_no")


def find_price_outliers(
    holdings: DataFrame, tolerance: Decimal = Decimal("0.05"), min_funds: int = 3
) -> DataFrame:
    """Find holdings whose relative deviation from the median price exceeds ``tolerance``.

    Only medians based on at least ``min_funds`` holders are used.
    """
    max_deviation = F.col("price") * F.expr(str(tolerance))
    has_outliers = F.expr("greatest(high - price, price - low)") > max_deviation
    flagged_prices = compute_daily_prices(holdings).filter(
        (F.col("n_funds") >= min_funds) & has_outliers
    )
    candidates = join_lookup(
        holdings.filter("average_price > 0"),
        flagged_prices,
        _PRICE_KEY,
        salt_by="etf_id",
    )
    return candidates.filter(
        F.expr("abs(average_price - price)") > max_deviation
    ).select(
        *HOLDING_KEY,
        "average_price",
        F.col("price").alias("median_price"),
        "n_funds",
        safe_divide("average_price", "price").alias("price_ratio"),
    )


def detect_splits(
    holdings: DataFrame, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Find dates on which most holders' share counts and prices moved inversely by a common split ratio."""
    if tolerance * 9 >= 1:
        raise ValueError(
            "The tolerance must be below one ninth, or one holder could fit both 4:1 and 5:1"
        )
    priced_holdings = holdings.filter("num_shares > 0 AND average_price > 0")
    position_pairs = with_previous_position(
        priced_holdings, build_load_calendar(holdings), ["num_shares", "average_price"]
    ).filter("was_held")

    def build_ratio_check(
        measure: str, current_factor: int, previous_factor: int
    ) -> str:
        expected = f"previous_{measure} * {previous_factor}"
        return f"abs({measure} * {current_factor} - {expected}) <= {expected} * {tolerance}"

    ratios = [pair for factor in SPLIT_FACTORS for pair in ((factor, 1), (1, factor))]
    vote_clauses = " ".join(
        f"WHEN {build_ratio_check('num_shares', old, new)} AND {build_ratio_check('average_price', new, old)} THEN {index}"
        for index, (new, old) in enumerate(ratios)
    )
    # Nearly all share counts change too little to be a split, so skip the exact checks for them.
    is_small_change = (
        "double(num_shares) / double(previous_num_shares) BETWEEN 0.6D AND 1.6D"
    )
    vote_counts_sql = ", ".join(
        f"struct({new} AS new_shares, {old} AS old_shares, count_if(vote = {index}) AS n_supporting)"
        for index, (new, old) in enumerate(ratios)
    )
    return (
        position_pairs.withColumn(
            "vote", F.expr(f"CASE WHEN {is_small_change} THEN NULL {vote_clauses} END")
        )
        .groupBy(*_PRICE_KEY)
        .agg(
            F.count("*").alias("n_holders"),
            F.expr(f"IF(count(vote) > 0, array({vote_counts_sql}), NULL) AS tallies"),
        )
        .select("*", F.inline("tallies"))
        .filter("2 * n_supporting > n_holders")
        .select(*_PRICE_KEY, "new_shares", "old_shares", "n_holders", "n_supporting")
    )


def split_adjusted_prices(holdings: DataFrame) -> DataFrame:
    """Restate daily prices on the current share basis to remove discontinuities at splits.

    ``split_factor`` is the number of current shares per share held on that date. A split is applied on the
    date the price moves by its ratio, provided that around that date some holder's share count and price
    moved inversely by that ratio between two of its own rows. This allows for late reports and missed loads.

    When exactly half of the holders have reported a split, the median lies between the old and new prices.
    The lower of the two middle quotes is used instead, both on those dates and to measure price moves.
    """
    stock_window = Window.partitionBy("stock_id").orderBy("dt")
    prices = (
        _compute_median_prices(holdings)
        .join(_find_split_candidates(holdings), "stock_id", "left")
        .withColumns(
            {
                "previous_dt": F.lag("dt").over(stock_window),
                "fall": safe_divide(
                    F.lag("lower_middle").over(stock_window), "lower_middle"
                ),
            }
        )
    )
    matching_reports_sql = f"""filter(reports, report ->
        report.from_dt < dt + {MAX_REPORTING_LAG} AND report.to_dt > previous_dt - {MAX_REPORTING_LAG}
        AND abs(ln(fall / report.factor)) < {_SPLIT_TOLERANCE}D)"""
    closest_factor_sql = f"array_min(transform({matching_reports_sql}.factor, factor -> array(abs(ln(fall / factor)), factor)))[1]"
    later_dates_window = (
        Window.partitionBy("stock_id")
        .orderBy(F.desc("dt"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_factor = F.coalesce(
        F.product(F.expr(closest_factor_sql)).over(later_dates_window), F.lit(1.0)
    )
    return prices.withColumn("split_factor", split_factor).select(
        *_PRICE_KEY,
        F.col("median").cast(MEDIAN_PRICE).alias("price"),
        "split_factor",
        safe_divide(
            F.expr("IF(median > 1.25 * lower_middle, lower_middle, median)"),
            "split_factor",
        ).alias("adjusted_price"),
    )


def compute_market_betas(holdings: DataFrame, min_returns: int = 10) -> DataFrame:
    """Fit a least squares regression of each security's daily returns on the mean return of all securities.

    Only returns that span consecutive load dates and pass ``is_plausible_move`` are included.
    """
    price_pairs = _with_previous_price(compute_daily_prices(holdings)).join(
        F.broadcast(build_load_calendar(holdings)), ["dt", "previous_dt"], "left_semi"
    )
    returns = materialize(
        price_pairs.filter(is_plausible_move("price", "previous_price")).select(
            *_PRICE_KEY, (_price_ratio() - 1).alias("own")
        )
    )
    # A decimal mean is independent of summation order, so days with identical returns compare as equal.
    market_returns = returns.groupBy("dt").agg(
        F.expr("CAST(avg(CAST(own AS decimal(21, 20))) AS double) AS market")
    )
    regressions = (
        returns.join(F.broadcast(market_returns), "dt")
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("n_returns"),
            F.regr_slope("own", "market").alias("beta"),
            F.regr_intercept("own", "market").alias("alpha"),
            F.expr("IF(min(own) < max(own), regr_r2(own, market), NULL) AS r_squared"),
            F.expr("min(market) < max(market) AS market_moved"),
        )
    )
    return regressions.filter(
        F.col("market_moved") & (F.col("n_returns") >= min_returns)
    ).drop("market_moved")


def _compute_median_prices(holdings: DataFrame) -> DataFrame:
    return exact_medians(
        holdings.filter("average_price > 0"),
        _PRICE_KEY,
        "average_price",
        max_group_rows=None,
    )


def _find_split_candidates(holdings: DataFrame) -> DataFrame:
    """Collect, per security, the distinct date ranges in which a position's change matches a split ratio."""
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("dt")
    changes = holdings.filter("num_shares != 0 AND average_price > 0").select(
        "stock_id",
        F.lag("dt").over(position_window).alias("from_dt"),
        F.col("dt").alias("to_dt"),
        safe_divide("num_shares", F.lag("num_shares").over(position_window)).alias(
            "rise"
        ),
        safe_divide(
            F.lag("average_price").over(position_window), "average_price"
        ).alias("fall"),
    )
    factors = F.lit(
        [factor**power for factor in SPLIT_FACTORS for power in (1.0, -1.0)]
    )
    return (
        changes.filter("fall NOT BETWEEN 0.7D AND 1.5D")
        .withColumn("factor", F.explode(factors))
        .filter(
            f"abs(ln(rise / factor)) < {_SPLIT_TOLERANCE}D AND abs(ln(fall / factor)) < {_SPLIT_TOLERANCE}D"
        )
        .groupBy("stock_id")
        .agg(F.collect_set(F.struct("from_dt", "to_dt", "factor")).alias("reports"))
    )


def _with_previous_price(prices: DataFrame) -> DataFrame:
    stock_window = Window.partitionBy("stock_id").orderBy("dt")
    return prices.withColumns(
        {
            "previous_dt": F.lag("dt").over(stock_window),
            "previous_price": F.lag("price").over(stock_window),
        }
    )


def _price_ratio() -> Column:
    """Return the ratio of the price to the previous price.

    Prices are scaled to whole thousandths, which are exact as doubles, so equal ratios stay equal.
    """
    return safe_divide(F.col("price") * 1000, F.col("previous_price") * 1000)
