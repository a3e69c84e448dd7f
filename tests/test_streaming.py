"""Test that streaming results are unaffected by late, duplicate or out-of-order rows, or by a crash and restart."""

import os
import time
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from fundflow import schemas
from fundflow.analytics.movers import get_top_movers
from fundflow.jobs.reporting import read_daily_movers
from fundflow.sources.landing import stream_landing
from fundflow.sources.tables import Table
from fundflow.streaming import holdings as holdings_streams
from fundflow.streaming import landing as landing_streams
from fundflow.streaming.runner import replay_batches
from tests.support import (
    HEADER,
    NOON,
    day,
    make_df,
    holdings,
    make_landed_files,
    collect_sorted_rows,
    settings,
    stocks,
    write_files,
)


def create_files_df(spark, *rows):
    """Build a DataFrame of holdings files for day 1 from ``(file_id, minutes after noon, content)`` tuples."""
    files = [
        (file_id, "1.csv", day(1), NOON + timedelta(minutes=minutes), content)
        for file_id, minutes, content in rows
    ]
    return make_df(spark, schemas.HOLDINGS_FILES, files)


@pytest.fixture
def crashing(monkeypatch):
    """Wrap a stream's start function so that every batch fails just after a given write and is then retried."""

    def inject_failure(start_query, method_name, table_name):
        original_write = getattr(Table, method_name)

        def write_then_fail(table, df):
            original_write(table, df)
            if table.path.endswith(table_name):
                raise InterruptedError("power cut")

        def crash_and_restart(stream_df):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(Table, method_name, write_then_fail)
                start_query(stream_df).awaitTermination()
            return start_query(stream_df)

        return crash_and_restart

    return inject_failure


def test_ingest_is_idempotent_on_batch_replay(spark, warehouse, crashing):
    warehouse.stocks.append(stocks(spark, {1: "FUND", 2: "A"}))
    start_query = partial(
        holdings_streams.start_ingest,
        warehouse,
        ignored=make_df(spark, schemas.IGNORED_FUNDS),
    )
    replay_batches(
        [make_landed_files(spark, [(7, "1.csv", 1, HEADER + "A,a,1,1,1,1")])],
        crashing(start_query, "append", "etf_holdings"),
    )
    assert collect_sorted_rows(
        warehouse.traced_holdings.read(), "holding_id", "stock_id", "file_id"
    ) == [(1, 2, 7)]
    assert collect_sorted_rows(warehouse.read("load_log"), "file_id", "n_added") == [
        (7, 1)
    ]


def test_late_rows_update_movers(spark, warehouse):
    batches = [
        [(1, 7, 1, 10), (1, 7, 3, 40), (2, 7, 1, 1), (2, 7, 3, 2)],
        [(1, 7, 2, 35), (1, 7, 3, 40)],
    ]
    replay_batches(
        [holdings(spark, batch) for batch in batches],
        partial(holdings_streams.start_movers, warehouse),
    )
    assert collect_sorted_rows(warehouse.movers.read(), "etf_id", "shares_change") == [
        (1, 5)
    ]


def test_movers_stream_compares_batches_with_stored_history(spark, warehouse):
    warehouse.holdings.append(holdings(spark, [(1, 7, 1, 10), (1, 7, 2, 30)]))
    replay_batches(
        [holdings(spark, [(1, 7, 2, 0), (1, 7, 3, 34)])],
        partial(holdings_streams.start_movers, warehouse),
    )
    assert collect_sorted_rows(warehouse.movers.read(), "dt", "shares_change") == [
        (day(3), 4)
    ]


def test_backdated_and_rewritten_files_update_movers_after_crash_before_refresh(
    spark, warehouse, crashing, tmp_path
):
    warehouse.stocks.append(stocks(spark, {1: "FUND", 2: "A"}))
    warehouse.holdings.append(
        holdings(spark, [(1, 2, 1, 10), (1, 2, 2, 20), (1, 2, 3, 40)])
    )
    start_query = partial(
        holdings_streams.start_load_and_refresh,
        warehouse,
        ignored=make_df(spark, schemas.IGNORED_FUNDS),
    )
    landing_dir = tmp_path / "landing"
    late_file = f"dt={day(4)}/1.csv"
    write_files(
        landing_dir,
        {
            late_file: "",
            f"dt={day(5)}/1.csv": HEADER + "A,a,70,1,1,1",
            f"dt={day(5)}/_notes": "x",
        },
    )
    start_query(stream_landing(warehouse, str(landing_dir))).awaitTermination()
    daily_movers = collect_sorted_rows(
        read_daily_movers(warehouse), "dt", "shares_change", "is_current"
    )
    assert daily_movers == [(day(3), 20, False), (day(5), 30, True)]
    assert collect_sorted_rows(warehouse.movers.read()) == collect_sorted_rows(
        get_top_movers(warehouse.holdings.read(), warehouse.stocks.read())
    )

    write_files(landing_dir, {late_file: HEADER + "A,a,70,1,1,1"})
    os.utime(
        landing_dir / late_file, (0, time.time() - timedelta(days=30).total_seconds())
    )
    files_df = stream_landing(warehouse, str(landing_dir))
    crashing(start_query, "append", "etf_holdings")(files_df).awaitTermination()
    assert collect_sorted_rows(read_daily_movers(warehouse), "dt", "shares_change") == [
        (day(3), 20),
        (day(4), 30),
    ]
    assert collect_sorted_rows(warehouse.movers.read()) == []
    outcomes = [
        outcome
        for (outcome,) in collect_sorted_rows(warehouse.read("load_log"), "outcome")
    ]
    assert outcomes == ["accepted", "accepted", "bad_name", "unreadable"]
    landing_streams.start_runs(
        warehouse, files_df, state_partitions=2
    ).awaitTermination()
    assert collect_sorted_rows(
        landing_streams.runs_table(warehouse).read().groupBy().sum("n_files", "n_empty")
    ) == [(4, 1)]
    assert {
        path.name
        for path in (tmp_path / "warehouse/streams/runs/state/0").glob("[0-9]*")
    } == {"0", "1"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_single_fund_batch_rewrites_one_bucket(spark, warehouse, tmp_path):
    batches = [
        [(fund, 0, NOON, fund, 7, day(1)) for fund in range(40)],
        [(99, 1, NOON, 3, 8, day(2))],
    ]
    start_query = partial(holdings_streams.start_portfolios, warehouse, n_buckets=4)
    replay_batches(
        [make_df(spark, schemas.STAGED_HOLDINGS, batch) for batch in batches],
        start_query,
    )
    output_dirs = sorted((tmp_path / "warehouse/current_portfolios").glob("0*"))
    assert [len(list(output_dir.glob("bucket=*"))) for output_dir in output_dirs] == [
        4,
        1,
    ]
    expected = [(fund, 8 if fund == 3 else 7) for fund in range(40)]
    assert (
        collect_sorted_rows(
            holdings_streams.portfolios_table(warehouse).read(), "etf_id", "stock_id"
        )
        == expected
    )


@pytest.mark.parametrize(
    "write",
    [("append", "position_alerts"), ("replace_partitions", "last_share_counts")],
)
def test_alerts_are_emitted_exactly_once_after_crash(spark, warehouse, crashing, write):
    batches = [
        [(1, 7, 1, 100), (1, 7, 2, 119), (1, 7, 3, 0)],
        [(1, 7, 4, None), (1, 7, 5, 5), (1, 7, 6, 4), (1, 8, 6, 9)],
    ]
    start_query = crashing(partial(holdings_streams.start_alerts, warehouse), *write)
    replay_batches([holdings(spark, batch) for batch in batches], start_query)
    alerts = collect_sorted_rows(
        holdings_streams.alerts_table(warehouse).read(),
        "previous_dt",
        "dt",
        "shares_change",
    )
    assert alerts == [(day(2), day(3), -119), (day(3), day(5), 5), (day(5), day(6), -1)]


def test_portfolios_are_independent_of_arrival_order(spark, warehouse):
    batches = [[(5, 7, 2), (1, 9, 1)], [(9, 9, 1), (4, 7, 2), (3, 8, 2), (5, 7, 2)]]
    staged_batches = [
        [(row_id, 0, NOON, 1, stock, day(dt)) for row_id, stock, dt in batch]
        for batch in batches
    ]
    start_query = partial(holdings_streams.start_portfolios, warehouse)
    replay_batches(
        [make_df(spark, schemas.STAGED_HOLDINGS, batch) for batch in staged_batches],
        start_query,
    )
    assert collect_sorted_rows(
        holdings_streams.portfolios_table(warehouse).read(), "stock_id", "row_id"
    ) == [(7, 5), (8, 3)]


def test_hourly_counts_use_utc_and_drop_late_duplicates(spark, warehouse):
    batches = [
        create_files_df(spark, (1, 720, "é"), (2, 719, None)),
        create_files_df(spark, (1, 720, "é"), (3, 660, "abc")),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        replay_batches(batches, partial(landing_streams.start_monitor, warehouse))
    assert collect_sorted_rows(
        landing_streams.hourly_counts_table(warehouse).read()
    ) == [
        (datetime(2025, 3, 3, 23), 2, 3, 1, 0),
        (datetime(2025, 3, 4, 0), 1, 2, 0, 1),
    ]


def test_stream_starts_with_empty_landing_directory(spark, warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    files_df = stream_landing(warehouse, str(tmp_path / "landing"))
    landing_streams.start_distinct_payloads(warehouse, files_df).awaitTermination()
    write_files(
        tmp_path / "landing", {f"dt={day(1)}/1.csv": "a", f"dt={day(2)}/1.csv": "b"}
    )
    capture_query = landing_streams.start_capture(
        warehouse, str(tmp_path / "landing"), "1 hour"
    )
    while not capture_query.lastProgress:
        capture_query.awaitTermination(1)
    capture_query.stop()
    landing_streams.start_distinct_payloads(warehouse, files_df).awaitTermination()
    assert collect_sorted_rows(
        landing_streams.payloads_table(warehouse).read(), "dt", "content"
    ) == [(day(1), "a"), (day(2), "b")]


def test_late_file_merges_two_runs(spark, warehouse):
    batches = [
        create_files_df(spark, (1, 1, "a"), (2, 21, "a"), (3, 31.01, "")),
        create_files_df(spark, (4, 11, "a"), (1, 1, "a")),
    ]
    replay_batches(batches, partial(landing_streams.start_runs, warehouse))
    assert collect_sorted_rows(
        landing_streams.runs_table(warehouse).read(), "n_files", "n_empty"
    ) == [(1, 1), (3, 0)]


def test_payloads_are_deduplicated_across_batches_and_restarts(
    spark, warehouse, crashing
):
    batches = [
        create_files_df(spark, (2, 0, "a"), (1, 0, "a"), (3, 0, "")),
        create_files_df(spark, (4, 0, "A"), (5, 0, "a")),
    ]
    replay_batches(
        batches,
        crashing(
            partial(landing_streams.start_distinct_payloads, warehouse),
            "append",
            "new_payloads",
        ),
    )
    assert collect_sorted_rows(
        landing_streams.payloads_table(warehouse).read(), "file_id", "content"
    ) == [(1, "a"), (4, "A")]
