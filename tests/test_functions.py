"""Tests for column expressions against hand-computed values and the Python standard library."""

import math
from datetime import date, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundflow.functions import dates, html, numbers, text, urls
from fundflow.schemas import AMOUNT, WEIGHT
from tests.support import make_df, collect_rows


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_parses_numbers_with_thousands_separators(spark):
    valid = {
        "1,250.50": Decimal("1250.5"),
        " -.5 ": Decimal("-0.5"),
        "+7.": 7,
        ",1,2": 12,
    }
    malformed = [
        "-",
        ".",
        "",
        "e3",
        "1e",
        "1e1.5",
        "1.2.3",
        "(4.0)",
        "1 000",
        "5\n",
        "\t5",
        "٥",
        "Infinity",
        None,
    ]
    assert_cases(spark, numbers.parse_grouped_number, valid | dict.fromkeys(malformed))
    assert_cases(spark, numbers.parse_number, {"1,25": None, "1.25": Decimal("1.25")})


def test_parses_scientific_notation(spark):
    valid = {
        "1e3": 1000,
        " -2.5E-4 ": Decimal("-0.00025"),
        "+.5e+1": 5,
        "1,0.e0": 10,
        "0e" + "9" * 30: 0,
    }
    assert_cases(
        spark,
        numbers.parse_grouped_number,
        valid | {"1e21": None, "1e" + "9" * 30: None},
    )
    assert_cases(
        spark,
        lambda value: numbers.round_to(numbers.parse_number(value), AMOUNT),
        {"7e-" + "9" * 30: 0},
    )


def test_rounding_near_ties_accounts_for_all_decimal_places(spark):
    zeros, nines = "0" * 30, "9" * 30
    cases = {
        f"0.005{zeros}": 0,
        f"0.005{zeros}1": Decimal("0.01"),
        f"-0.014{nines}": Decimal("-0.01"),
    }
    assert_cases(
        spark,
        lambda value: numbers.round_to(numbers.parse_number(value), AMOUNT),
        cases,
    )


def test_missing_value_markers_require_exact_match(spark):
    assert_cases(
        spark,
        numbers.is_missing,
        {None: True, "NA": True, "N/A": True, " NA": False, "na": False, "-": False},
    )


@pytest.mark.parametrize("target", [AMOUNT, WEIGHT])
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(
        st.floats() | st.floats(-1e18, 1e18) | st.floats(-1, 1),
        min_size=200,
        max_size=200,
    )
)
@example(
    values=[
        2.675,
        2.665,
        5e-7,
        5.000000000000001e-7,
        999999.9999995,
        1e18,
        2.82879384806159e17,
        -0.0,
        math.nan,
    ]
)
def test_double_to_decimal_rounds_shortest_repr_half_even(spark, target, values):
    def compute_expected(value):
        limit = 10 ** (target.precision - target.scale)
        if not abs(value) < limit:
            return None
        rounded = Decimal(repr(value)).quantize(
            Decimal(1).scaleb(-target.scale), ROUND_HALF_EVEN
        )
        return rounded if abs(rounded) < limit else None

    actual = evaluate(
        spark, lambda value: numbers.double_to_decimal(value, target), values, "double"
    )
    assert actual == [compute_expected(value) for value in values]


def test_normalizes_symbols_and_share_classes(spark):
    assert_cases(
        spark,
        text.normalize_symbol,
        {"AB-C": "AB.C", "AB^": "AB.", "a/b ": "a/b ", "NA": "NA"},
    )
    assert_cases(
        spark, text.dot_share_class, {"ABCU": "ABC.U", "U": ".U", "": "", "A\n": "A.\n"}
    )


def test_extracts_fund_id_from_file_name(spark):
    invalid = [
        "x.csv",
        ".csv",
        "-1.csv",
        " 1.csv",
        "1\n.csv",
        "١.csv",
        "9" * 19 + ".csv",
    ]
    assert_cases(
        spark,
        text.fund_id_from_file_name,
        {"42.csv": 42, "007.1.csv": 7, "5": 5} | dict.fromkeys(invalid),
    )


def test_detects_currency_names_by_pattern_only(spark):
    currency_names = [
        "USD CASH",
        "CASHMERE",
        "\tCASH EUR\N{NO-BREAK SPACE}",
        "CAD/USD",
        " A B/C D ",
    ]
    other_names = [
        "CASH COLLATERAL USD",
        "usd cash",
        "CASH",
        "CA/DUSD",
        "CAD/USDX",
        "",
        None,
    ]
    assert_cases(
        spark,
        text.is_currency_name,
        dict.fromkeys(currency_names, True) | dict.fromkeys(other_names, False),
    )


def test_name_normalization_case_folds_only_ascii_letters(spark):
    assert_cases(spark, text.comparable_name, {" Émile AG\t ": "Émile ag\t"})
    assert_cases(spark, text.reduced_name, {"Straße 9, Inc.": "STRAE9INC"})
    assert_cases(spark, text.character_grams, {"ABABAB": ["ABA", "BAB"], "AB": []})


def test_extracts_ticker_from_url(spark):
    cases = {
        "x?fileName=A&fileName=B_holdings_holdings": "B",
        "x?fileName=C": "C",
        "plain": "plain",
    }
    assert_cases(spark, urls.ticker_from_url, cases)


def test_url_resolution_follows_rfc_3986(spark):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "g..": "http://a/b/c/g..",
        "g/../h": "http://a/b/c/h",
        "g//h": "http://a/b/c/g//h",
        "g?y/../x#s/./t": "http://a/b/c/g?y/../x#s/./t",
        "https://x/y/../z": "https://x/z",
        None: None,
    }
    assert_cases(
        spark, lambda href: urls.absolute_url(F.lit("http://a/b/c/d;p?q"), href), cases
    )


def test_extract_first_link_skips_false_matches(spark):
    valid_link = '<a href="real">Get it</a>'
    false_matches = [
        '<!-- <a href="no">Get it</a> -->',
        "<SCRIPT>write('<a href=\"no\">Get it</a><!--')</script >",
        "<img alt='<a href=\"no\">Get it</a>'>",
        '<p title="<!--">',
        '<a href="no" title="Get it">other</a>',
        '<a data-href="no" title=" href=\'no\'">Get it</a>',
        '<abbr href="no">Get it</abbr>',
        '<a href="no">get it</a> Get it',
        '<a href="no"><img alt="> Get it"></a>',
        '<a href="no">unclosed, it\'s 1 < 2',
    ]
    assert_cases(
        spark,
        lambda page: html.extract_first_link(page, "Get it"),
        {prefix + valid_link: "real" for prefix in false_matches},
    )


def test_extract_first_link_handles_markup_variants(spark):
    cases = {
        "<A\nHREF = 'x?a=1&amp;b=2'>\n<b>Get</b>\n <i>it</i> now</A>": "x?a=1&b=2",
        "<a class=big href=plain>Get it</a><a href=second>Get it</a>": "plain",
        '<a href="">Get it</a>': "",
        "<p>"
        + "long text " * 50_000
        + '</p><a href="far">'
        + "<b>x</b>" * 20_000
        + "Get it</a>": "far",
        "<p>Get it</p>": None,
    }
    assert evaluate(
        spark, lambda page: html.extract_first_link(page, "Get it"), cases
    ) == list(cases.values())


def test_weekday_numbers_skip_weekends_before_and_after_epoch(spark):
    days = [date(1969, 12, 20) + timedelta(days=n) for n in range(30)]
    next_weekday = {
        day: day + timedelta(days=7 - day.weekday() if day.weekday() > 4 else 0)
        for day in days
    }
    assert_cases(
        spark,
        lambda day: dates.weekday_from_number(dates.weekday_number(day)),
        next_weekday,
        "date",
    )
    actual = evaluate(
        spark, dates.weekday_number, sorted(set(next_weekday.values())), "date"
    )
    assert actual == list(range(actual[0], actual[-1] + 1))


def test_rejects_unknown_frequency(spark):
    with pytest.raises(ValueError, match="fortnight"):
        dates.enclosing_periods(F.col("dt"), ["fortnight"])
