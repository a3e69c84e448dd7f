"""Tests for resampling sources to target mixture weights."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from fundflow.llm import queries
from fundflow.llm.documents import read_documents
from fundflow.llm.mixing import assign_cyclic_weights, fit_mix, log_size
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    with_clashing_columns,
    extract_words,
)
from tests.support import make_df, collect_rows, collect_sorted_rows


def weights(spark, **by_source):
    return make_df(spark, "source string, weight double", by_source.items())


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_corpus(
        spark,
        [(0, "", None, source) for source in [None, "😀", "￿", "a", "B", "", "a"]],
    )
    assert dict(collect_rows(assign_cyclic_weights(docs, (5, 2, 1)))) == {
        "": 5,
        "B": 2,
        "a": 1,
        "￿": 5,
        "😀": 2,
        None: 1,
    }


def test_redistributes_shortfall_until_no_source_exceeds_cap(spark):
    counts = {"a": 1, "b": 30, "c": 69}
    rows = [
        (100 * ord(source) + n, "w " * 10, None, source)
        for source, count in counts.items()
        for n in range(count)
    ]
    plan = queries.fit_standard_mix(make_corpus(spark, rows)).plan()
    assert collect_sorted_rows(
        plan.groupBy("source", "source_size", "target").sum("taken")
    ) == [
        ("a", 10, 20.0, 20),
        ("b", 300, 600.0, 600),
        ("c", 690, 880.0, 880),
    ]


def test_shared_exponential_tilt_meets_targets_and_preserves_feature_means(spark):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            "w " * rng.randint(1, 90),
            "en" if rng.random() < (0.7, 0.3)[doc_id % 2] else "fr",
            "ab"[doc_id % 2],
        )
        for doc_id in range(600)
    ]
    features = [lambda doc, size: doc["lang"] == "en", log_size]
    mix = fit_mix(
        make_corpus(spark, rows),
        weights(spark, a=3, b=1),
        epochs=1,
        max_copies=2,
        traits=features,
    )
    size, rate, copies = np.array(
        collect_sorted_rows(mix.plan(), "doc_id", "size", "rate", "copies")
    )[:, 1:].T
    is_english, in_source_a = np.array(
        [(row[2] == "en", row[3] == "a") for row in rows]
    ).T

    assert rate.max() == 2 and np.abs(copies - rate).max() < 1
    assert (
        np.average(is_english, weights=size * (1 + 2 * in_source_a))
        > np.average(is_english, weights=size) + 0.08
    )
    assert np.average(is_english, weights=size * rate) == pytest.approx(
        np.average(is_english, weights=size), abs=0.02
    )
    multipliers = (
        np.log(rate) - mix.tilts[0] * is_english - mix.tilts[1] * np.log1p(size)
    )
    for in_source, share in [(in_source_a, 0.75), (~in_source_a, 0.25)]:
        assert (size * rate)[in_source].sum() == pytest.approx(
            share * size.sum(), rel=1e-5
        )
        assert (size * copies)[in_source].sum() == pytest.approx(
            share * size.sum(), abs=45
        )
        assert np.ptp(multipliers[in_source & (rate < 2)]) < 1e-9


def test_source_without_weight_is_not_sampled(spark):
    docs = make_corpus(spark, [(1, "w w", None, "a"), (2, "w w", None, "b")])
    plan = fit_mix(docs, weights(spark, a=1), epochs=5, max_copies=3, traits=()).plan()
    assert collect_sorted_rows(plan, "doc_id", "target", "copies") == [
        (1, 6.0, 3),
        (2, 0.0, 0),
    ]


def test_replicates_edge_case_rows_as_planned_and_preserves_columns(spark):
    docs = with_clashing_columns(make_corpus(spark, make_edge_case_rows()))
    mix = queries.fit_standard_mix(docs)
    plan = collect_rows(mix.plan(), "doc_id", "size", "copies")
    mixed_rows = collect_rows(mix.apply(docs))
    assert len(plan) == len(make_edge_case_rows()) and set(mixed_rows) <= set(
        collect_rows(docs)
    )
    assert all(copies <= 2 * bool(size) for _, size, copies in plan)
    expected_counts = Counter(
        (doc_id, size) for doc_id, size, copies in plan for _ in range(copies)
    )
    assert (
        Counter((row[0], len(extract_words(row[1]))) for row in mixed_rows)
        == expected_counts
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = queries.fit_standard_mix(make_corpus(spark, rows))
    assert [row[:5] for row in collect_sorted_rows(mix.plan())] == [
        (row[0], 0, 0, 0, 0) for row in rows
    ]
    assert collect_rows(mix.apply(make_corpus(spark, rows))) == []


def test_sample_corpus_meets_targets_regardless_of_partitioning(spark, sample_dir):
    plan = queries.source_mix(spark, str(sample_dir)).toPandas()
    source_stats = plan.groupby("source").agg(
        {"size": "max", "taken": "sum", "target": "first"}
    )
    assert math.isclose(source_stats["target"].sum(), 1.5 * plan["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()
    assert (plan["taken"] <= 2 * plan["size"]).all()
    repartitioned_plan = queries.fit_standard_mix(
        read_documents(spark, str(sample_dir)).repartition(7)
    ).plan()
    assert collect_sorted_rows(repartitioned_plan, "doc_id", "taken") == sorted(
        zip(plan["doc_id"], plan["taken"])
    )
