"""Test price and ownership queries against hand-computed results.

Holdings rows are ``(fund, stock, day, shares, weight, value, price)``.
"""

import math

from tests.worked import assert_table_equal

KEY_SCHEMA = "stock_id bigint, dt date"


def make_quotes(day_number, *prices, stock=1):
    """Build holdings rows for one security and day, with each price reported by a different fund."""
    return [
        (fund, stock, day_number, None, None, None, price)
        for fund, price in enumerate(prices)
    ]


def make_position_history(fund, stock, positions_by_day):
    return [
        (fund, stock, day_number, shares, None, None, price)
        for day_number, (shares, price) in positions_by_day.items()
    ]


def test_daily_price_is_exact_median_of_positive_quotes(data):
    data.holds(
        etf_holdings=[
            *make_quotes(1, 10, 10.01, 1, 900, None, 0, -5),
            *make_quotes(2, 0),
            *make_quotes(4, 7),
        ]
    )
    assert_table_equal(
        data.query("stock_price_series"),
        f"""{KEY_SCHEMA}, price decimal(21,3), low decimal(20,2), high decimal(20,2), n_funds bigint, previous_dt date,
        price_change decimal(22,3)""",
        (1, 1, 10.005, 1, 900, 4),
        (1, 4, 7, 7, 7, 1, 1, -3.005),
    )


def test_weekly_bars_aggregate_median_prices_from_monday_to_sunday(data):
    data.holds(
        etf_holdings=[
            *make_quotes(2, 5),
            *make_quotes(3, 8, 8, 99),
            *make_quotes(4, 2),
            *make_quotes(7, 3),
            *make_quotes(8, 6),
        ]
    )
    price_fields = ", ".join(
        f"{name}_price decimal(21,3)" for name in ("open", "high", "low", "close")
    )
    schema = f"stock_id bigint, week_start date, {price_fields}, n_days bigint"
    assert_table_equal(
        data.query("weekly_price_bars"),
        schema,
        (1, 1, 5, 8, 2, 3, 4),
        (1, 8, 6, 6, 6, 6, 1),
    )


def test_volatility_requires_ten_returns_and_uses_sample_stddev(data):
    alternating_quotes = [
        row for i in range(11) for row in make_quotes(3 * i, 1 + i % 2)
    ]
    data.holds(
        etf_holdings=alternating_quotes
        + [row for i in range(10) for row in make_quotes(i, 5, stock=2)]
    )
    schema = f"{KEY_SCHEMA}, moving_average double, volatility double"
    assert_table_equal(
        data.query("stock_rolling_volatility"),
        schema,
        (1, 30, 1.5, math.log(2) * math.sqrt(10 / 9)),
    )


def test_beta_uses_average_market_return_and_excludes_price_jumps(data):
    prices = [100 + 10 * (i % 2) for i in range(11)] + [151]
    data.holds(
        etf_holdings=[
            row
            for i, price in enumerate(prices)
            for row in make_quotes(i, price) + make_quotes(i, 7, stock=2)
        ]
    )
    schema = (
        "stock_id bigint, n_returns bigint, beta double, alpha double, r_squared double"
    )
    assert_table_equal(
        data.query("stock_market_beta"),
        schema,
        (1, 10, 2.0, 0.0, 1.0),
        (2, 11, 0.0, 0.0),
    )


def test_split_detection_requires_majority_of_holders_within_ten_percent(data):
    next_positions = {
        (1, 1): (220, 45),
        (2, 1): (180, 55),
        (3, 1): (221, 50),
        (4, 1): (0, 50),
    }
    next_positions |= {(1, 2): (10, 1000), (2, 2): (100, 100)}
    data.holds(
        etf_holdings=[
            row
            for key, position in next_positions.items()
            for row in make_position_history(*key, {1: (100, 100), 2: position})
        ]
    )
    schema = f"{KEY_SCHEMA}, new_shares int, old_shares int, n_holders bigint, n_supporting bigint"
    assert_table_equal(data.query("detect_stock_splits"), schema, (1, 2, 2, 1, 3, 2))


def test_adjusted_prices_are_continuous_when_split_is_reported_late_or_spans_missed_load(
    data,
):
    pre_split, post_split = (100, 40), (400, 10)
    staggered_rows = make_position_history(
        1, 1, {1: pre_split, 2: post_split, 3: post_split}
    ) + make_position_history(2, 1, {1: pre_split, 2: pre_split, 3: post_split})
    data.holds(
        etf_holdings=staggered_rows
        + make_position_history(3, 2, {1: post_split, 3: pre_split})
        + make_position_history(1, 3, {1: pre_split, 2: (100, 10)})
    )
    assert_table_equal(
        data.query("split_adjusted_prices"),
        f"{KEY_SCHEMA}, price decimal(21,3), split_factor double, adjusted_price double",
        *[(1, 1, 40, 4.0, 10.0), (1, 2, 25, 1.0, 10.0), (1, 3, 10, 1.0, 10.0)],
        *[(2, 1, 10, 0.25, 40.0), (2, 3, 40, 1.0, 40.0)],
        *[(3, 1, 40, 1.0, 40.0), (3, 2, 10, 1.0, 10.0)],
    )


def test_price_disagreement_requires_three_quotes_and_deviation_over_five_percent(data):
    data.holds(
        etf_holdings=[
            *make_quotes(1, 94.99, 100, 105, 0),
            *make_quotes(2, 1, 100, None),
        ]
    )
    schema = f"etf_id bigint, {KEY_SCHEMA}, average_price decimal(20,2), median_price decimal(21,3), n_funds bigint"
    assert_table_equal(
        data.query("price_disagreements"),
        f"{schema}, price_ratio double",
        (0, 1, 1, 94.99, 100, 3, 0.9499),
    )


def test_ownership_counts_short_and_null_positions_but_top_holder_must_be_long(data):
    rows = [
        (8, 1, 2, 30, 0, 3),
        (7, 1, 2, 30),
        (9, 1, 2, -10, 0, -1),
        (7, 2, 2),
        (7, 3, 2, 0),
        (7, 4, 1, 5),
    ]
    data.holds(etf_holdings=rows, stocks=[(1, "A", "a")])
    assert_table_equal(
        data.query("stock_ownership"),
        """stock_id bigint, symbol string, n_funds bigint, num_shares decimal(30,2), market_value decimal(30,2),
        top_etf_id bigint, top_share double, popularity_rank bigint""",
        (1, "A", 3, 50, 2, 7, 0.5, 1),
        (2, None, 1, None, None, None, None, 2),
        (3, None, 1, 0, None, None, None, 2),
    )


def test_net_buying_counts_closed_positions_as_sales_and_ignores_missing_snapshots(
    data,
):
    traded_rows = [(1, 1, 1, 5), (1, 1, 2, 8), (2, 1, 1, 4), (2, 2, 2, 0)]
    data.holds(etf_holdings=[*traded_rows, (3, 1, 1, 9), (4, 1, 1), (4, 1, 2, 9)])
    share_fields = ", ".join(
        f"{name} decimal(30,2)"
        for name in ("shares_bought", "shares_sold", "net_shares")
    )
    schema = f"{KEY_SCHEMA}, n_buyers bigint, n_sellers bigint, {share_fields}"
    assert_table_equal(data.query("stock_net_buying"), schema, (1, 2, 1, 1, 3, 4, -1))


def test_inactive_securities_use_latest_non_null_status_per_symbol(data):
    status_updates = [
        ("A", '"inactive"'),
        ("A", "null"),
        ("B", '"inactive"'),
        ("B", '"active"'),
        ("C", '"INACTIVE"'),
    ]
    data.holds(
        broker_assets=[
            (row_id, 0, '{"symbol":"%s","status":%s}' % update)
            for row_id, update in enumerate(status_updates)
        ],
        stocks=[(1, "A", "a"), (2, "B", "b"), (3, "C", "c")],
        etf_holdings=[(8, 1, 1), *[(9, stock, 2, 1, 0.5) for stock in (1, 2, 3, 4)]],
    )
    measure_fields = "weight decimal(12,6), market_value decimal(20,2)"
    schema = f"etf_id bigint, {KEY_SCHEMA}, symbol string, feed_row_id bigint, {measure_fields}"
    assert_table_equal(
        data.query("inactive_securities_held"), schema, (9, 1, 2, "A", 0, 0.5)
    )
