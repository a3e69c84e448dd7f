"""Tests for building the security master. The corrupted payloads are synthetic test data."""

import pytest

from fundflow import schemas
from fundflow.jobs import master
from fundflow.sources.listings import read_ignore_list, read_sources
from tests.support import make_df, collect_sorted_rows, write_files


def listings(spark, *rows):
    """Build an exchange listings DataFrame from ``(batch_id, symbol, name)`` tuples."""
    return make_df(
        spark,
        schemas.EXCHANGE_LISTINGS,
        [(n, *row, None, n, "X") for n, row in enumerate(rows)],
    )


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.stocks.append(make_df(spark, schemas.STOCKS, [(1, "AAA", "Old")]))
    return warehouse


@pytest.fixture
def batch(spark):
    return listings(
        spark,
        (1, "AAA", "New"),
        (1, "B-A", "First"),
        (1, "B.A", "Second"),
        (1, "CCC", "Third"),
    )


@pytest.fixture
def locations(tmp_path):
    write_files(
        tmp_path,
        {
            "broker/feed.jsonl": '{"symbol":"BOTH","name":"From broker","exchange":"B","status":"active"}\n'
            '{"symbol":"GONE","name":null,"status":"inactive"}\n'
            '{"symbol":"CUT","name":"Cu',
            "exchange/a.csv": "Symbol,Name,Country,IPO Year,Exchange,Note\n"
            'NA,"Nörth, ""N"" ",,1900,X,n\nBOTH,From X,,,X,n\n',
            "exchange/b.csv": "Symbol,Name,Country,IPO Year,Exchange\nLOST,Fine,,,X\nBAD,,,,X\n",
            "fund/list.csv": "Ticker,Name,Inception Date\nFND.U,Fund,2011-10-20",
        },
    )
    return {source: str(tmp_path / source) for source in ("broker", "exchange", "fund")}


def test_extend_master_keeps_first_row_per_symbol_and_is_idempotent(stocked, batch):
    result = master.extend_master(stocked, {"exchange": batch})
    assert collect_sorted_rows(result.conflicts, "name", "winner_name") == [
        ("New", "Old"),
        ("Second", "First"),
    ]
    assert master.extend_master(stocked, {"exchange": batch}).added.count() == 0
    expected = [(1, "AAA", "Old"), (2, "B.A", "First"), (3, "CCC", "Third")]
    assert (
        collect_sorted_rows(stocked.stocks.read(), "id", "symbol", "name") == expected
    )


def test_update_names_preserves_ids(stocked, batch):
    master.update_names(stocked, batch)
    assert (
        collect_sorted_rows(master.update_names(stocked, batch), "action")
        == [("kept",)] * 3
    )
    expected = [
        (1, "AAA", "New", None),
        (2, "B.A", "Second", 1),
        (3, "CCC", "Third", 3),
    ]
    assert (
        collect_sorted_rows(stocked.stocks.read(), "id", "symbol", "name", "ipo_year")
        == expected
    )


def test_builds_initial_master_from_raw_files(spark, warehouse, locations):
    master.build_master(warehouse, read_sources(spark, locations))
    assert collect_sorted_rows(warehouse.stocks.read()) == [
        (1, "BOTH", "From broker", "B", None, None),
        (2, "NA", 'Nörth, "N" ', "X", None, 1900),
        (3, "FND.U", "Fund", None, None, 2011),
    ]
    reason = "batch has a row with missing name"
    assert collect_sorted_rows(
        warehouse.read("quarantine/listings"), "symbol", "reason"
    ) == [("BAD", reason), ("LOST", reason)]
    assert collect_sorted_rows(
        warehouse.read("quarantine/broker_payloads"), "payload"
    ) == [('{"symbol":"CUT","name":"Cu',)]
    assert collect_sorted_rows(
        warehouse.read("symbol_conflicts"), "name", "winner_source"
    ) == [("From X", "broker")]


def test_source_order_determines_precedence_for_duplicate_symbols(
    spark, warehouse, locations
):
    sources = read_sources(
        spark, {source: locations[source] for source in ("exchange", "broker")}
    )
    added_df = master.extend_master(warehouse, sources).added
    assert collect_sorted_rows(added_df, "id", "symbol", "source") == [
        (1, "NA", "exchange"),
        (2, "BOTH", "exchange"),
    ]


def test_resolves_listing_columns_by_name_and_quarantines_malformed_files(
    spark, warehouse, tmp_path
):
    header = "Symbol,Name,Country,IPO Year,Exchange\n"
    files = {
        "a.csv": '﻿Exchange,Note,ipo date,Name,Symbol,Country\r\nX,n,1999.0,"Able\nCorp",AB,North\r\n',
        "b.csv": "Symbol,Name,Exchange\nB,b,X",
        "c.csv": header + "C,c,,soon,X",
        "d.csv": header + "D,d, Inc,,1999,X",
        "e.csv": header + 'E,"e,,1999,X',
        "f.csv": header,
    }
    write_files(tmp_path / "listings", files)
    master.extend_master(
        warehouse, read_sources(spark, {"exchange": str(tmp_path / "listings")})
    )
    assert collect_sorted_rows(warehouse.stocks.read()) == [
        (1, "AB", "Able\nCorp", "X", "North", 1999)
    ]
    errors = ["no column for country", "unreadable ipo_year"]
    errors += ["more fields than the header", "a quote that is never closed"]
    expected_reasons = [
        (row_id, f"batch has a row with {error}")
        for row_id, error in enumerate(errors, 2)
    ]
    assert (
        collect_sorted_rows(warehouse.read("quarantine/listings"), "row_id", "reason")
        == expected_reasons
    )


def test_ignore_list_supports_quoted_symbols(spark, tmp_path):
    write_files(tmp_path, {"ignored.csv": 'etf_id,symbol\n1,"A,B"\n'})
    assert collect_sorted_rows(
        read_ignore_list(spark, str(tmp_path / "ignored.csv"))
    ) == [(1, "A,B")]


def test_decode_broker_feed_preserves_numeric_literals_and_rejects_trailing_content(
    spark,
):
    valid_payload = (
        r'{"name": "7 \" 8, ", "symbol": 1.50, "size": [-0], "exchange":1e3}'
    )
    malformed_payloads = [
        '{"symbol":"A"},{"_end":""}] junk',
        '{"symbol":01}',
        '{1:"A"}',
        "7",
    ]
    decoded_df = master.decode_broker_feed(
        make_df(
            spark,
            "payload string",
            [(payload,) for payload in (valid_payload, *malformed_payloads)],
        )
    )
    expected = [
        (False, "1.50", '7 " 8, ', "1e3"),
        *[(True, None, None, None)] * len(malformed_payloads),
    ]
    assert (
        collect_sorted_rows(decoded_df, "is_malformed", "symbol", "name", "exchange")
        == expected
    )


def test_batch_with_missing_symbol_loads_only_after_explicit_repair(spark, stocked):
    sources = {
        "exchange": listings(
            spark, (1, "", "Old"), (1, "B", "b"), (2, None, "Unknown"), (2, "C", "c")
        )
    }
    assert master.extend_master(stocked, sources).added.count() == 0
    repaired_sources = master.with_repaired_symbols(sources, stocked.stocks.read())
    assert collect_sorted_rows(
        master.extend_master(stocked, repaired_sources).added, "id", "symbol"
    ) == [(2, "B")]
