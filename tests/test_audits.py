"""Tests for input, file and history audits against hand-computed results. The invalid rows are synthetic."""

import math

from fundflow.functions.urls import PAGE_QUERY
from tests.support import NOON
from tests.worked import assert_table_equal

MASTER = [(1, "A", "Able"), (2, "B", "Twin"), (3, "C.U", "Twin")]


def test_repairs_symbol_only_when_name_matches_exactly_one_security(data):
    listings = [
        ("X-Y^", "Able"),
        ("", "Able"),
        (None, "Twin"),
        (None, "able"),
        (None, ""),
    ]
    data.holds(
        stocks=[*MASTER, (4, "D", "")],
        exchange_listings=[(n, 0, *row) for n, row in enumerate(listings)],
    )
    assert_table_equal(
        data.query("repair_listing_symbols"),
        "row_id bigint, batch_id bigint, symbol string, name string, state string",
        (0, 0, "X.Y.", "Able", "given"),
        (1, 0, "A", "Able", "repaired"),
        (2, 0, None, "Twin", "ambiguous"),
        (3, 0, None, "able", "missing"),
        (4, 0, None, None, "missing"),
    )


def test_classifies_all_product_path_outcomes(data):
    tickers = {"/odd": "ZZ", "/old": "A", "/first": "CU", "/second": "CU"}
    pages = {
        path: f'<a href="/f?fileName={ticker}_holdings">Download Holdings</a>'
        for path, ticker in tickers.items()
    }
    pages |= {"/gone": None, "/bare": "<p>Nothing</p>"}
    data.holds(
        stocks=MASTER,
        etf_urls=[(1, "u", "p")],
        product_paths=list(enumerate([*pages, "/first", None])),
        product_pages=[
            (n, f"http://h{path}{PAGE_QUERY}", NOON, html)
            for n, (path, html) in enumerate(pages.items())
        ],
    )
    assert_table_equal(
        data.query("product_path_outcomes", host="http://h"),
        "path string, outcome string, ticker string, etf_id bigint",
        ("/gone", "no_page"),
        ("/bare", "no_link"),
        ("/odd", "unresolved", "ZZ"),
        ("/old", "stored", "A", 1),
        ("/first", "added", "CU", 3),
        ("/second", "shadowed", "CU", 3),
    )
