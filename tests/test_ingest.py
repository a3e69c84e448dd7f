"""Tests for ingesting files into the holdings history. The corrupted files are synthetic test data."""

import os
from decimal import Decimal

import pytest

from fundflow import schemas
from fundflow.jobs.ingest import ingest_files, restate_from_files
from fundflow.sources import folders, mounted
from fundflow.sources.landing import read_landing
from fundflow.sources.listings import read_ignore_list
from tests.support import (
    HEADER,
    day,
    make_df,
    holdings,
    make_landed_files,
    collect_sorted_rows,
    stocks,
    write_files,
)

MESSY_FILE = """\
Holdings as of,"Jan 2, 2024"
Ticker,Name,Shares,Weight (%),Market Value,Price
BBB,Earlier section,9,9,9,9

Ticker,Name,Sector,Market Value,Weight (%),Shares,Price
AAA,"Alpha, Inc",Tech,"10,000.00",10.00,"1,000.00",10.00
AAA,"Alpha, Inc",Tech,"5,125.00",5.13,500.00,10.25
NA,Northern Acme,Bank,"2,000.00",2.00,20.00,100.00
DDD,,Other,-50.00,-0.05,-5.00,10.00
USD,USD CASH,Cash,700.00,0.70,700.00,1.00
USD,CAD/USD,FX,3.00,0.00,3.00,-
CCC,CASHMERE,Retail,40.00,0.04,4.00,10.00
ZZZ,Unknown Ltd,Other,1.00,0.00,1.00,1.00
BBB,Beta Corp,Energy,30.00,0.03,3.00,
,No ticker,Other,1.00,0.00,1.00,1.00
Footer text
"""


@pytest.fixture(autouse=True)
def securities(spark, warehouse):
    symbols = dict(enumerate(["AAA", "BBB", "NA", "USD", "CCC", "DDD"], 1))
    warehouse.stocks.append(
        stocks(spark, symbols | {fund: f"F{fund}" for fund in range(101, 106)})
    )


@pytest.fixture
def none_ignored(spark):
    return make_df(spark, schemas.IGNORED_FUNDS)


def make_file_content(**shares_by_ticker):
    return HEADER + "".join(
        f"{ticker},name,{shares},1,1,1\n" for ticker, shares in shares_by_ticker.items()
    )


def test_logs_outcome_for_empty_hidden_old_and_overwritten_files(
    warehouse, tmp_path, none_ignored
):
    partition_dir = tmp_path / "landing" / f"dt={day(1)}"
    write_files(
        partition_dir,
        {
            "101.csv": "",
            "_102.csv": "x",
            ".103 [1].csv": "y",
            "104.csv._COPYING_": "",
            "1 %.csv": "z",
        },
    )
    os.utime(partition_dir / "101.csv", (0, 86_400))
    files_df = read_landing(warehouse, str(partition_dir.parent))
    assert collect_sorted_rows(files_df, "content") == [("",), ("x",), ("y",), ("z",)]
    ingest_files(warehouse, files_df, none_ignored)
    write_files(partition_dir, {"101.csv": make_file_content(AAA="1e3")})
    ingest_files(
        warehouse, read_landing(warehouse, str(partition_dir.parent)), none_ignored
    )
    assert collect_sorted_rows(warehouse.read("load_log"), "file_name", "outcome") == [
        (".103 [1].csv", "bad_name"),
        ("1 %.csv", "bad_name"),
        ("101.csv", "accepted"),
        ("101.csv", "unreadable"),
        ("_102.csv", "bad_name"),
    ]
    assert collect_sorted_rows(warehouse.holdings.read(), "num_shares") == [(1000,)]


def test_small_files_are_listed_on_executors_and_read_in_one_partition_per_core(
    spark, warehouse, tmp_path, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    contents = {f"{n}.csv": str(n) for n in range(70 * n_cores)}
    write_files(tmp_path / "landing" / f"dt={day(1)}", contents)
    monkeypatch.setattr(
        folders,
        "list_files",
        lambda *_: pytest.fail("The folder was listed outside the tasks"),
    )
    files_df = read_landing(warehouse, str(tmp_path / "landing"))
    assert collect_sorted_rows(files_df, "file_name", "content") == sorted(
        contents.items()
    )
    assert files_df.rdd.getNumPartitions() == n_cores


def test_mounted_and_hadoop_readers_return_same_files_and_ids(
    warehouse, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "land ing%20"
    contents = {
        "1.csv": "",
        "_2.csv": "x",
        ".3 [é].csv": "y" * 9,
        "4 %41.csv": "z",
        "5.csv": "abc",
    }
    for n in (1, 2):
        write_files(
            landing_dir / f"dt={day(n)}",
            {**contents, "6.csv._COPYING_": "", ".7.csv.crc": ""},
        )
    write_files(landing_dir / f"dt={day(1)}" / "nested", {"8.csv": "w"})
    (landing_dir / f"dt={day(3)}").mkdir()
    monkeypatch.setattr(mounted, "FILES_PER_BATCH", 2)
    monkeypatch.setattr(mounted, "BYTES_PER_BATCH", 2)
    mounted_rows = collect_sorted_rows(read_landing(warehouse, str(landing_dir)))
    monkeypatch.setattr(folders, "is_mounted", lambda *_: False)
    assert (
        collect_sorted_rows(read_landing(warehouse, str(landing_dir))) == mounted_rows
    )
    assert len(mounted_rows) == 2 * len(contents)


def test_file_modified_after_listing_is_deferred_to_next_listing(warehouse, tmp_path):
    partition_dir = tmp_path / "landing" / f"dt={day(1)}"
    write_files(partition_dir, {"1.csv": "kept", "2.csv": "old"})
    os.utime(partition_dir / "2.csv", (0, 86_400))
    files_df = read_landing(warehouse, str(partition_dir.parent))
    write_files(partition_dir, {"2.csv": "new"})
    assert collect_sorted_rows(files_df, "file_id", "content") == [(2, "kept")]
    assert collect_sorted_rows(
        read_landing(warehouse, str(partition_dir.parent)), "file_id", "content"
    ) == [(2, "kept"), (3, "new")]


def test_lots_are_summed_exactly_at_any_decimal_scale(spark, warehouse, none_ignored):
    above = "0.0025" + "0" * 40 + "1"
    below = "0.0024" + "9" * 41
    lots = [
        f"AAA,a,{above},1,{above},0.01\n",
        f"AAA,a,{below},1,{above},1e-60\n",
        "BBB,b,1,1,1,1",
    ]
    added_df = ingest_files(
        warehouse,
        make_landed_files(spark, [(1, "101.csv", 1, HEADER + "".join(lots))]),
        none_ignored,
    ).added
    assert collect_sorted_rows(added_df, "stock_id", *schemas.MEASURES) == [
        (1, 0, Decimal("0.02"), Decimal("0.01"), Decimal("0.01")),
        (2, 1, Decimal("0.01"), 1, 1),
    ]


def test_read_landing_allows_empty_directory_but_raises_if_missing(warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    assert read_landing(warehouse, str(tmp_path / "landing")).count() == 0
    with pytest.raises(FileNotFoundError):
        read_landing(warehouse, str(tmp_path / "mistyped"))


def test_ingest_completes_partial_append_and_is_idempotent(
    spark, warehouse, none_ignored
):
    warehouse.holdings.append(holdings(spark, [(101, 1, 1, 7)]))
    files_df = make_landed_files(
        spark,
        [
            (2, "101.csv", 1, make_file_content(BBB=2, CCC=2)),
            (1, "101.csv", 1, make_file_content(AAA=1, BBB=1)),
        ],
    )

    assert collect_sorted_rows(
        ingest_files(warehouse, files_df, none_ignored).added, "stock_id", "file_id"
    ) == [(2, 1), (5, 2)]
    assert ingest_files(warehouse, files_df, none_ignored).added.count() == 0

    stored_rows = collect_sorted_rows(
        warehouse.holdings.read(), "holding_id", "stock_id", "num_shares"
    )
    assert stored_rows == [(1, 1, 7), (2, 2, 1), (3, 5, 2)]
    assert collect_sorted_rows(warehouse.read("load_log"), "file_id", "n_added") == [
        (1, 1),
        (2, 1),
    ]


def test_restatement_replaces_only_snapshots_with_valid_file(
    spark, warehouse, none_ignored
):
    keys = [(101, 1, 1), (101, 2, 1), (101, 3, 1), (102, 1, 1), (101, 1, 2)]
    warehouse.holdings.append(holdings(spark, [(*key, 1, 0.01, 1, 1) for key in keys]))
    contents = [
        make_file_content(DDD=9),
        make_file_content(AAA=1, BBB=5, CCC=6),
        make_file_content(ZZZ=1),
        make_file_content(AAA="oops"),
    ]
    files_df = make_landed_files(
        spark,
        [(n, "101.csv", 1, text) for n, text in enumerate(contents)]
        + [(9, "102.csv", 1, "")],
    )

    changes = collect_sorted_rows(
        restate_from_files(warehouse, files_df, none_ignored),
        "stock_id",
        "action",
        "num_shares",
    )

    assert changes == [(2, "updated", 5), (3, "deleted", 1), (5, "inserted", 6)]
    assert restate_from_files(warehouse, files_df, none_ignored).count() == 0
    assert collect_sorted_rows(
        warehouse.holdings.read(), "holding_id", *schemas.HOLDING_KEY, "num_shares"
    ) == [
        (1, 101, 1, day(1), 1),
        (2, 101, 2, day(1), 5),
        (4, 102, 1, day(1), 1),
        (5, 101, 1, day(2), 1),
        (6, 101, 5, day(1), 6),
    ]
