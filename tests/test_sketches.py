"""Test sketch estimates against exact results."""

import bisect
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundflow.analytics import sketches
from fundflow.plans import funds, securities
from tests.support import holdings, collect_sorted_rows, run_sql, stocks


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT frequency, coalesce(start, min(dt))::DATE, count(*),
                  count(DISTINCT etf_id), count(DISTINCT stock_id), count(DISTINCT (etf_id, stock_id))
           FROM (SELECT *, date_trunc(nullif(frequency, 'all'), dt) AS start
                 FROM etf_holdings, (VALUES ('all'), ('month'), ('week')) f(frequency))
           GROUP BY frequency, start ORDER BY 1, 2""",
    )
    estimated = collect_sorted_rows(
        securities.approx_distinct_holdings(spark, str(data_dir))
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_quantiles_are_input_values_within_rank_error_tolerance(spark, data_dir):
    groups = run_sql(
        data_dir,
        """SELECT dt, coalesce(exchange, 'unknown'), count(*), list(market_value ORDER BY market_value)
           FROM etf_holdings LEFT JOIN stocks ON id = stock_id
           WHERE market_value IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
    )
    estimated = collect_sorted_rows(
        securities.approx_position_quantiles(spark, str(data_dir))
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in groups]
    for row, (*_, n, values) in zip(estimated, groups):
        for quantile, estimate in zip(sketches.QUANTILES.values(), row[3:]):
            lower_rank = bisect.bisect_left(values, estimate)
            upper_rank = bisect.bisect_right(values, estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank / n <= quantile + 0.005
                and upper_rank / n >= quantile - 0.005
            )


def test_quantiles_preserve_decimal_precision_of_large_amounts(spark):
    amount = Decimal("123456789012345678.91")
    quantiles_df = sketches.estimate_market_value_quantiles(
        holdings(spark, [(1, 1, 1, 1, 1, amount)]), stocks(spark, {})
    )
    assert collect_sorted_rows(quantiles_df, "p50", "p99") == [(amount, amount)]


def test_finds_frequent_stocks_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "DATE '2025-03-03' AS dt",
        "IF(id % 3 = 0, floor(pow(500, id / 300000)), id + 1000) AS stock_id",
    )
    exact = dict(
        collect_sorted_rows(
            skewed_df.groupBy("stock_id").count().filter(F.col("count") >= 300)
        )
    )
    estimated = dict(
        collect_sorted_rows(
            sketches.find_most_held_securities(skewed_df), "stock_id", "n_rows"
        )
    )
    assert (
        {stock for stock, n in exact.items() if n >= 600}
        <= set(estimated)
        <= set(exact)
    )
    assert all(abs(n - exact[stock]) <= 300 for stock, n in estimated.items())


def test_approx_similar_funds_has_high_recall_and_no_false_positives(spark, data_dir):
    exact = run_sql(
        data_dir,
        """WITH sets AS (SELECT etf_id, list(DISTINCT stock_id) AS held FROM etf_holdings GROUP BY etf_id)
           SELECT a.etf_id, b.etf_id,
                  len(list_intersect(a.held, b.held)) / len(list_distinct(a.held || b.held)) AS similarity
           FROM sets a JOIN sets b ON a.etf_id < b.etf_id WHERE similarity >= 0.7""",
    )
    actual = collect_sorted_rows(funds.approx_similar_funds(spark, str(data_dir)))
    assert set(actual) <= set(exact)
    assert len(actual) == len(set(actual)) >= 0.95 * len(exact) > 0
