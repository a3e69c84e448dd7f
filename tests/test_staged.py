"""Test appending and upserting staged batches into the holdings history."""

import pytest

from fundflow import schemas
from fundflow.jobs.staged import append_batches, upsert_batches
from tests.support import NOON, day, make_df, holdings, collect_sorted_rows, stocks


@pytest.fixture
def staged(spark, warehouse):
    warehouse.stocks.append(stocks(spark, {1: "FUND", 2: "A", 3: "B"}))
    warehouse.holdings.append(holdings(spark, [(1, 2, 1, 10), (1, 2, 2, 20)]))
    rows = [(1, 2, 11.0), (1, 3, 12.0), (2, 3, 13.0), (3, 3, 14.0), (3, 99, 15.0)]
    staged_rows = [
        (row_id, batch, NOON, 1, stock, day(1), shares)
        for row_id, (batch, stock, shares) in enumerate(rows)
    ]
    return make_df(spark, schemas.STAGED_HOLDINGS, staged_rows * 2)


def read_holdings_rows(warehouse):
    return collect_sorted_rows(
        warehouse.holdings.read(), "holding_id", "stock_id", "num_shares"
    )


def test_append_skips_existing_keys(warehouse, staged):
    assert append_batches(warehouse, staged).count() == 1
    assert append_batches(warehouse, staged).count() == 0
    assert read_holdings_rows(warehouse) == [(1, 2, 10), (2, 2, 20), (3, 3, 12)]
    reason = "batch has a row with unknown stock_id"
    assert collect_sorted_rows(
        warehouse.read("quarantine/staged_holdings"), "row_id", "reason"
    ) == [(3, reason), (4, reason)]


def test_upsert_updates_existing_rows_and_preserves_ids(warehouse, staged):
    assert collect_sorted_rows(
        upsert_batches(warehouse, staged), "stock_id", "action"
    ) == [(2, "updated"), (3, "inserted")]
    assert (
        collect_sorted_rows(upsert_batches(warehouse, staged), "action")
        == [("kept",)] * 2
    )
    assert read_holdings_rows(warehouse) == [(1, 2, 11), (2, 2, 20), (3, 3, 13)]
