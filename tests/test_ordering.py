"""Tests for row numbering, running totals and medians, with and without splitting skewed groups."""

import statistics
from decimal import Decimal
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from fundflow.operators.ordering import exact_medians, number_rows, running_totals
from tests.support import make_df, collect_sorted_rows, settings

GROUP_SIZES = {"hot": 300, "warm": 41, "pair": 2, "single": 1}


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def groups():
    rng = Random(5)
    return {
        key: [Decimal(rng.randint(-9, 400)) / 4 for _ in range(size)]
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [
        (key, index, value)
        for key, values in groups.items()
        for index, value in enumerate(values)
    ]
    return make_df(spark, "key string, serial long, value decimal(20,2)", records)


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = Random(1).sample(range(10_000), 500)
    numbered_df = number_rows(
        make_df(spark, "value long", zip(values)), [F.desc("value")], "n", start=2**40
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df, "n", "value") == list(
        enumerate(sorted(values, reverse=True), 2**40)
    )


@pytest.mark.parametrize("max_group_rows", [None, 1_000, 20, 0])
def test_running_totals(rows, groups, max_group_rows):
    measures = {"n": F.lit(1), "value": F.col("value")}
    totals_df = running_totals(
        rows, ["key"], [F.desc("value"), "serial"], measures, max_group_rows
    )
    expected = [
        (key, row_number, running_total, len(values), sum(values))
        for key, values in sorted(groups.items())
        for row_number, running_total in enumerate(
            accumulate(sorted(values, reverse=True)), 1
        )
    ]
    assert (
        collect_sorted_rows(
            totals_df, "key", "running_n", "running_value", "total_n", "total_value"
        )
        == expected
    )


@pytest.mark.parametrize("max_group_rows", [None, 20])
def test_exact_medians(rows, groups, max_group_rows):
    agg_fns = (statistics.median, statistics.median_low, min, max, len)
    expected = [
        (key, *[agg_fn(values) for agg_fn in agg_fns])
        for key, values in sorted(groups.items())
    ]
    assert (
        collect_sorted_rows(exact_medians(rows, ["key"], "value", max_group_rows))
        == expected
    )
