"""Tests for the top movers ranking rules and report."""

import pytest

from fundflow.analytics.movers import sort_for_display, get_top_movers
from fundflow.jobs import reporting
from tests.support import day, holdings, collect_rows, stocks

NEW = None

# Fund symbol -> (share changes between the last two dates, expected changes in display order).
CASES = {
    "PLAIN": ([60, 50, 40, 30, 20, 10], [60, 50, 40, 30, 20]),
    "TIES": ([50, 40, 30, 20, 10, 10, 5], [50, 40, 30, 20, 10, 10]),
    "SOME/NEW": ([NEW, NEW, 40, 30, 20, 10], [40, 30, 20]),
    "ALLNEW": ([NEW, NEW, NEW, NEW, NEW, 99], []),
    "ZEROS": ([7, 0, 0, 0, 0, -900], [7]),
    "FEWZEROS": ([0, 0, 0, NEW, -1, -1, -2], [-1, -1]),
    "SIGNED": ([5, -1, -80], [-80, 5, -1]),
}


@pytest.fixture
def funds(spark):
    return stocks(spark, dict(enumerate(CASES)))


@pytest.fixture
def history(spark):
    rows = []
    for fund, (changes, _) in enumerate(CASES.values()):
        rows.append((fund, 999, 2, 5_000))
        for stock, change in enumerate(changes, 100):
            # A position absent on the previous date counts as new, even if it was held earlier.
            rows += [
                (fund, stock, 1 if change is NEW else 2, 1_000),
                (fund, stock, 9, 1_000 + (change or 0)),
            ]
    return holdings(spark, rows)


def collect_in_display_order(movers_df):
    return collect_rows(sort_for_display(movers_df), "etf", "shares_change")


def test_ranking_rules(history, funds):
    assert collect_in_display_order(get_top_movers(history, funds)) == [
        (fund, change) for fund in sorted(CASES) for change in CASES[fund][1]
    ]


def test_new_positions_do_not_take_top_ranks_with_nulls_last(history, funds):
    assert ("ALLNEW", 99) in collect_in_display_order(
        get_top_movers(history, funds, places=1, nulls_first=False)
    )


def test_comparison_dates_default_to_latest_two_across_all_funds(spark, funds):
    holdings_df = holdings(
        spark, [(0, 7, 1, 10), (0, 7, 2, 20), (1, 7, 1, 10), (1, 7, 3, 40)]
    )
    assert collect_in_display_order(get_top_movers(holdings_df, funds)) == []
    assert collect_in_display_order(
        get_top_movers(holdings_df, funds, dates=(day(1), day(3)))
    ) == [("TIES", 30)]


def test_single_date_has_no_movers(spark, funds):
    assert (
        collect_in_display_order(
            get_top_movers(holdings(spark, [(0, 7, 1, 10)]), funds)
        )
        == []
    )


def test_lookups_and_reports_read_stored_movers_table(warehouse, history, funds):
    reporting.store_movers(warehouse, get_top_movers(history, funds))

    expected_funds = ["FEWZEROS", "PLAIN", "SIGNED", "SOME/NEW", "TIES", "ZEROS"]
    assert collect_rows(reporting.list_funds_with_movers(warehouse)) == [
        (fund, n) for n, fund in enumerate(expected_funds, 1)
    ]
    assert reporting.read_fund_movers(warehouse, "signed").count() == 0
    for fund in ("SIGNED", "SOME/NEW"):
        report_df = reporting.write_fund_report(warehouse, fund).read()
        assert report_df.columns == list(reporting.REPORT_HEADINGS.values())
        assert collect_rows(report_df, "Change in Shares") == [
            (change,) for change in CASES[fund][1]
        ]
