"""Tests for file downloads and the end-to-end daily load. No test uses the network."""

import pytest

from fundflow import schemas
from fundflow.jobs import daily, reporting
from fundflow.jobs.download import download_files
from fundflow.sources.warehouse import Warehouse
from fundflow.sources.web import HttpFetcher, RecordedFetcher, http_get
from tests.support import HEADER, day, make_df, holdings, collect_sorted_rows, stocks


@pytest.fixture
def catalogued(spark, warehouse):
    warehouse.urls.append(
        make_df(
            spark, schemas.URLS, [(fund, f"url{fund}", "page") for fund in (1, 2, 3)]
        )
    )
    return warehouse


def make_fetcher(spark, *responses):
    return RecordedFetcher(
        make_df(spark, schemas.DOWNLOAD_RESPONSES, responses), max_redirects=1
    )


def test_http_fetcher_follows_redirects_retries_and_isolates_failures(spark):
    attempts = []

    def fake_get(url, timeout):
        attempts.append(url)
        if url == "http://x/down" or (
            url == "http://x/flaky" and attempts.count(url) < 3
        ):
            raise TimeoutError(timeout)
        redirects = {"http://x/a/moved": "../file", "http://x/loop": "/loop"}
        return (
            (302, redirects[url], b"")
            if url in redirects
            else (404, None, url.encode())
        )

    requests = [
        (n, f"http://x/{path}")
        for n, path in enumerate(["a/moved", "flaky", "down", "loop"])
    ]
    assert collect_sorted_rows(
        HttpFetcher(connections=2, get=fake_get)(
            make_df(spark, "request_id long, url string", requests)
        )
    ) == [
        (0, "landed", 404, b"http://x/file"),
        (1, "landed", 404, b"http://x/flaky"),
        (2, "no_response", None, None),
        (3, "too_many_redirects", None, None),
    ]


def test_http_get_rejects_local_file_urls():
    with pytest.raises(ValueError, match="Not a web address"):
        http_get(f"file://{__file__}", timeout=1)


def test_download_rerun_keeps_successes_and_retries_failures(spark, catalogued):
    download_files(
        catalogued,
        make_fetcher(spark, ("url1", 200, None, "first"), ("url2", 503, None, "busy")),
        day(1),
    )
    download_files(
        catalogued,
        make_fetcher(
            spark, ("url1", 200, None, "second"), ("url2", 200, None, "second")
        ),
        day(1),
    )
    assert collect_sorted_rows(catalogued.downloads.read(), "etf_id", "content") == [
        (1, b"first"),
        (2, b"second"),
        (3, None),
    ]


def test_daily_load_recovers_from_interruption_at_each_stage(
    spark, catalogued, monkeypatch
):
    catalogued.stocks.append(stocks(spark, {1: "F1", 2: "F2", 3: "F3", 10: "A"}))
    catalogued.holdings.append(holdings(spark, [(1, 10, 1, 100), (1, 10, 2, 101)]))
    reporting.refresh_movers(catalogued)
    fetcher = make_fetcher(
        spark,
        ("url1", 200, None, HEADER + "A,Acme,150,1,1,1"),
        ("url2", 404, None, "Not found"),
    )
    load_args = (catalogued, fetcher, make_df(spark, schemas.IGNORED_FUNDS), day(3))

    def interrupt(*_):
        raise InterruptedError

    for target, stage in [
        (daily, "ingest_files"),
        (Warehouse, "mark_finished"),
        (daily, "refresh_movers"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, stage, interrupt)
            daily.load_day(*load_args)
        assert collect_sorted_rows(catalogued.movers.read(), "dt", "shares_change") == [
            (day(2), 1)
        ]
        assert catalogued.is_finished(day(3)) == (stage == "refresh_movers")
    daily.load_day(*load_args)

    assert collect_sorted_rows(catalogued.movers.read(), "dt", "shares_change") == [
        (day(3), 49)
    ]
    assert catalogued.holdings.read().count() == 3
    expected_outcomes = [(1, "accepted"), (2, "unreadable"), (3, "no_response")]
    assert (
        collect_sorted_rows(
            daily.fund_outcomes(catalogued, day(3)), "etf_id", "outcome"
        )
        == expected_outcomes
    )


def test_retry_loads_failed_funds_for_finished_date_after_interruption(
    spark, catalogued, monkeypatch
):
    catalogued.stocks.append(
        stocks(spark, {1: "F1", 2: "F2", 3: "F3", 10: "A", 11: "B"})
    )
    catalogued.holdings.append(
        holdings(spark, [(fund, 10, 1, 100) for fund in (1, 2, 3)])
    )
    ignored_df = make_df(spark, schemas.IGNORED_FUNDS)
    single_row_csv = HEADER + "A,a,150,1,1,1\n"
    outage_fetcher = make_fetcher(
        spark,
        ("url1", 200, None, single_row_csv),
        ("url2", 503),
        ("url3", 200, None, "<html>Sorry</html>"),
    )
    daily.load_day(catalogued, outage_fetcher, ignored_df, day(2))
    recovered_fetcher = make_fetcher(
        spark,
        *[
            (f"url{fund}", 200, None, single_row_csv + "B,b,1,1,1,1")
            for fund in (1, 2, 3)
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(daily, "ingest_files", None)
        daily.retry_day(catalogued, recovered_fetcher, ignored_df, day(2))

    assert collect_sorted_rows(
        daily.retry_day(catalogued, recovered_fetcher, ignored_df, day(2))
    ) == [
        (1, day(2), "accepted", "accepted", 1, 0, 1, 1),
        (2, day(2), "unreadable", "accepted", 0, 2, 0, 1),
        (3, day(2), "unreadable", "accepted", 0, 2, 0, 1),
    ]
    assert collect_sorted_rows(catalogued.downloads.read(), "etf_id", "status") == [
        (1, 200),
        (2, 200),
        (3, 200),
    ]
