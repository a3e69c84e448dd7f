"""Tests for fund composition and trading analytics against hand-computed results.

Holdings rows are ``(fund, stock, day, shares, weight, value, price)``.
"""

from tests.support import day, collect_sorted_rows
from tests.worked import assert_table_equal

SNAPSHOT_SCHEMA = "etf_id bigint, dt date, n_positions bigint"

# Synthetic test data: rows with a null fund, date or security, a duplicate row, and a row with all-null measures.
INVALID_HOLDINGS = [
    *[
        (fund, 1, dt, 99, 0, 99, 1)
        for fund, dt in [(None, 1), (None, 2), (1, None), (2, None)]
    ],
    (1, None, 1, 10, 0, 20, 2),
    (1, None, 2, 8, 0, 24, 3),
    (1, 1, 1, 1, 0, 5, 5),
    *[(1, 1, 2, 2, 0, 10, 5)] * 2,
    (1, 2, 3),
]


def make_valued_holdings(fund, *market_values):
    return [
        (fund, stock, 1, None, None, value) for stock, value in enumerate(market_values)
    ]


def test_top_holdings_use_latest_date_per_fund_and_break_ties_by_value_then_id(data):
    tied_rows = [(1, 5, 2, 0, 0.3), (1, 7, 2, 0, 0.3, 1), (1, 6, 2, 0, 0.3, 1)]
    rows = [*tied_rows, (1, 8, 2, 0, -0.1), (1, 9, 2), (1, 9, 1, 0, 1)]
    data.holds(etf_holdings=[*rows, (2, 9, 3)], stocks=[(1, "F", "f"), (6, "S", "s")])
    assert_table_equal(
        data.query("top_holdings"),
        """etf_id bigint, place int, etf string, stock_id bigint, stock string, stock_name string, dt date,
        weight decimal(12,6), cumulative_weight decimal(22,6), market_value decimal(20,2)""",
        (1, 1, "F", 6, "S", "s", 2, 0.3, 0.3, 1),
        (1, 2, "F", 7, None, None, 2, 0.3, 0.6, 1),
        (1, 3, "F", 5, None, None, 2, 0.3, 0.9),
        (1, 4, "F", 8, None, None, 2, -0.1, 0.8),
    )


def test_concentration_uses_long_positions_and_inclusive_half_value_threshold(data):
    data.holds(
        etf_holdings=make_valued_holdings(1, 10, *[1] * 10, 0, -5, None)
        + make_valued_holdings(2, 0)
    )
    share_fields = "largest_share double, top_ten_share double, hhi double"
    schema = f"{SNAPSHOT_SCHEMA}, market_value decimal(30,2), {share_fields}, n_for_half bigint"
    assert_table_equal(
        data.query("fund_concentration"), schema, (1, 1, 11, 20, 0.5, 0.95, 0.275, 1)
    )


def test_exposure_levels_sum_to_fund_total_with_nulls_as_unknown(data):
    data.holds(
        etf_holdings=make_valued_holdings(1, 30, -10, None),
        stocks=[(0, "A", "a", None, "North"), (1, "B", "b")],
    )
    assert_table_equal(
        data.query("fund_exposure_breakdown"),
        """etf_id bigint, level string, country string, exchange string, n_positions bigint,
        market_value decimal(30,2), weight decimal(22,6), value_share double""",
        (1, "country_exchange", "North", "unknown", 1, 30, 0, 1.5),
        (1, "country_exchange", "unknown", "unknown", 2, -10, 0, -0.5),
        (1, "country", "North", "all", 1, 30, 0, 1.5),
        (1, "country", "unknown", "all", 2, -10, 0, -0.5),
        (1, "exchange", "all", "unknown", 3, 20, 0, 1.0),
        (1, "fund", "all", "all", 3, 20, 0, 1.0),
    )


def test_active_share_includes_securities_not_held_by_fund(data):
    data.holds(
        etf_holdings=make_valued_holdings(1, 20, -7) + make_valued_holdings(2, 20, 60)
    )
    schema = f"{SNAPSHOT_SCHEMA}, active_share double, pool_coverage double"
    assert_table_equal(
        data.query("fund_active_share"),
        schema,
        (1, 1, 1, 0.6, 0.4),
        (2, 1, 2, 0.15, 1.0),
    )


def test_turnover_values_closed_positions_at_previous_price_in_later_month(data):
    march_rows = [
        (1, 1, 29, 10, 0, None, 1),
        (1, 2, 29, 4, 0, None, 5),
        (1, 3, 29, None, 0, 0, 1),
        (1, 4, 29, 1, 0, 0, 1),
    ]
    april_rows = [
        (1, 1, 30, 25, 0, 200, 2),
        (1, 3, 30, 9, 0, None, 1),
        (1, 4, 30, 9, 0, 0, 0),
    ]
    data.holds(etf_holdings=march_rows + april_rows)
    assert_table_equal(
        data.query("fund_turnover"),
        """etf_id bigint, month_start date, bought decimal(38,4), sold decimal(38,4), average_value double,
        turnover double""",
        (1, -1, 0, 0, 0.0),
        (1, 30, 30, 20, 200.0, 0.1),
    )


def test_turnover_skips_null_snapshot_keys_and_treats_duplicate_as_bought_then_sold(
    data,
):
    data.holds(etf_holdings=INVALID_HOLDINGS)
    assert collect_sorted_rows(data.query("fund_turnover")) == [
        (1, day(-1), 15, 50, 23.0, 15 / 23)
    ]
    data.holds(etf_holdings=[])
    assert data.query("fund_turnover").isEmpty()


def test_attribution_reports_unexplained_value_change_as_residual(data):
    previous_rows = [
        (1, 1, 1, 10, 0, 20, 2),
        (1, 2, 1, 1, 0, 7, 7),
        (1, 4, 1, None, 0, None, 1),
    ]
    data.holds(
        etf_holdings=previous_rows
        + [(1, 1, 4, 15, 0, 45, 3), (1, 3, 4, 1, 0, 9, 9), (1, 4, 4, 1, 0, 1, 1)]
    )
    value_fields = ", ".join(
        f"{name} decimal(30,2)"
        for name in ("value_change", "opened_value", "closed_value")
    )
    effect_fields = ", ".join(
        f"{name} decimal(38,4)" for name in ("price_effect", "trade_effect", "residual")
    )
    schema = (
        f"etf_id bigint, dt date, previous_dt date, {value_fields}, {effect_fields}"
    )
    assert_table_equal(
        data.query("value_change_attribution"), schema, (1, 4, 1, 28, 9, 7, 10, 15, 1)
    )


def test_attribution_skips_null_snapshot_keys_and_treats_duplicate_as_opened(data):
    data.holds(etf_holdings=INVALID_HOLDINGS)
    assert collect_sorted_rows(data.query("value_change_attribution")) == [
        (1, day(2), day(1), 19, 10, 0, 10, -1, 0),
        (1, day(3), day(2), -44, 0, 44, 0, 0, 0),
    ]
    data.holds(etf_holdings=[])
    assert data.query("value_change_attribution").isEmpty()


def test_flow_factor_is_median_share_ratio_of_at_least_three_continuing_positions(data):
    shares_by_fund = {1: (10, 15, 25, 40, 0), 2: (10, 10, -1)}
    current_rows = [
        (fund, stock, 2, shares)
        for fund in shares_by_fund
        for stock, shares in enumerate(shares_by_fund[fund])
    ]
    data.holds(
        etf_holdings=current_rows
        + [(fund, stock, 1, 10) for fund, stock, *_ in current_rows]
    )
    assert_table_equal(
        data.query("flow_adjusted_trades"),
        """etf_id bigint, stock_id bigint, dt date, num_shares decimal(20,2), share_ratio double, flow_factor double,
        expected_shares double, active_ratio double""",
        *[
            (1, stock, 2, shares, shares / 10, 2.0, 20.0, shares / 20)
            for stock, shares in enumerate((10, 15, 25, 40))
        ],
    )


def test_performance_ignores_inflows_and_splits(data):
    shares_and_prices_by_day = {1: (10, 10, 40), 2: (99, 15, 20), 5: (1, 12, 0)}
    data.holds(
        etf_holdings=[
            (1, stock, n, row[0], 0, 0, row[stock])
            for n, row in shares_and_prices_by_day.items()
            for stock in (1, 2)
        ]
    )
    assert_table_equal(
        data.query("fund_performance"),
        f"{SNAPSHOT_SCHEMA}, growth double, index_level double, peak_ratio double",
        (1, 1, 0, 1.0, 100.0, 1.0),
        (1, 2, 1, 1.5, 150.0, 1.0),
        (1, 5, 1, 0.8, 120.0, 0.8),
    )
