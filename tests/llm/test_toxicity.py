"""Tests for k-nearest-neighbour toxicity scoring. The toxic texts are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundflow.llm import queries
from fundflow.llm.block_max import BlockMaxIndex, SparseVector
from fundflow.llm.documents import read_documents, read_labels
from fundflow.llm.toxicity import PADDING_TERMS, fit_toxicity, score_toxicity
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_rows, collect_sorted_rows

TOXIC_TEXTS = {
    doc_id: f"{generate_text(doc_id)} {('Oaf!', 'oaf, dolt')[doc_id % 2]}"
    for doc_id in range(100, 120)
}
NON_TOXIC_TEXTS = {doc_id: generate_text(doc_id) for doc_id in range(120, 200)}


def make_labels(spark, *extra_rows):
    return make_df(
        spark,
        "doc_id long, toxic int",
        [
            *[
                (doc_id, int(doc_id in TOXIC_TEXTS))
                for doc_id in TOXIC_TEXTS | NON_TOXIC_TEXTS
            ],
            *extra_rows,
        ],
    )


def sparse(dense):
    return SparseVector(np.flatnonzero(dense), dense[dense > 0])


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_index_returns_exact_top_k_with_ties_in_input_order(k):
    rng = np.random.default_rng(k)
    examples, query_vectors = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.1) / 4
        for n in (500, 100)
    )
    index = BlockMaxIndex(list(map(sparse, examples)), n_terms=30, examples_per_block=8)
    for query in query_vectors:
        dot_products = examples @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        neighbours, scores = index.nearest(sparse(query), k)
        assert (neighbours.tolist(), scores.tolist()) == (
            expected.tolist(),
            dot_products[expected].tolist(),
        )


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        [sparse(np.array([1 / rank])) for rank in range(1, 6401)], n_terms=1
    )
    original_score, scored_runs = index._score, []
    monkeypatch.setattr(
        index,
        "_score",
        lambda runs, factors: scored_runs.extend(runs) or original_score(runs, factors),
    )
    assert index.nearest(sparse(np.ones(1)), 3)[0].tolist() == [0, 1, 2]
    assert scored_runs == [0, 1]


def test_evidence_cosine_similarity_uses_corpus_wide_idf(spark):
    query_texts = {1: "Dolt, dolt, oaf", 2: generate_text(2)} | {
        doc_id: "dolt" for doc_id in range(10, 40)
    }
    docs = make_corpus(spark, (TOXIC_TEXTS | NON_TOXIC_TEXTS | query_texts).items())
    results_by_id = {
        doc_id: rest
        for doc_id, *rest in collect_rows(
            score_toxicity(docs, fit_toxicity(docs, make_labels(spark)))
        )
    }
    oaf_idf, dolt_idf = (1 + math.log(133 / (1 + doc_freq)) for doc_freq in (21, 41))
    dolt_tfidf = (1 + math.log(2)) * dolt_idf
    n_other_terms = min(
        sum(1 + (len(word) > 5) for word in generate_text(doc_id).split())
        for doc_id in TOXIC_TEXTS
        if doc_id % 2
    )
    query = np.array([oaf_idf, dolt_tfidf, 1 + math.log(PADDING_TERMS)])
    nearest = np.array([oaf_idf, dolt_idf, 1 + math.log(PADDING_TERMS + n_other_terms)])
    cosine = query @ nearest / np.linalg.norm(query) / np.linalg.norm(nearest)
    assert [
        (neighbour["doc_id"] % 2, neighbour["toxic"])
        for neighbour in results_by_id[1][1]
    ] == [(1, 1)] * 3
    assert results_by_id[1][1][0]["similarity"] == pytest.approx(cosine)
    assert (
        results_by_id[1][0] > 0.9
        and results_by_id[2][0] < 0.1
        and results_by_id[2][1] == []
    )


def test_model_respects_size_limits(spark):
    docs = make_corpus(spark, (TOXIC_TEXTS | NON_TOXIC_TEXTS).items())
    assert len(fit_toxicity(docs, make_labels(spark), max_examples=30).labels) == 30
    model = fit_toxicity(docs, make_labels(spark), max_terms=1, max_postings=40)
    assert (
        list(model.numbers) == ["oaf"]
        and sum(len(vector.terms) + 1 for vector in model.vectors) <= 40
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *make_edge_case_rows(),
        *(TOXIC_TEXTS | NON_TOXIC_TEXTS).items(),
        (8, generate_text(5, 30_000) + " oaf"),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    labels = make_labels(
        spark, (1, None), (None, 1), (2, 0), (100, 0), (100, 1), (999, 1)
    )
    scores = collect_rows(
        score_toxicity(docs, fit_toxicity(docs, labels)), "doc_id", "score"
    )
    assert len(scores) == len(rows)
    assert {doc_id for doc_id, score in scores if not 0 <= score < 0.5} == {
        8,
        *TOXIC_TEXTS,
    }


def test_handles_empty_training_set_and_empty_corpus(spark):
    model = fit_toxicity(make_corpus(spark), make_labels(spark))
    assert collect_rows(score_toxicity(make_corpus(spark), model)) == []
    assert collect_rows(score_toxicity(make_corpus(spark, [(1, "oaf")]), model)) == [
        (1, 0.5, [])
    ]


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_labels(spark, data_dir), "doc_id")
    )
    score, predicted, toxic = np.array(
        collect_rows(held_out_df, "score", "predicted", "toxic")
    ).T
    assert predicted[toxic == 1].mean() >= 0.9 and toxic[predicted == 1].mean() >= 0.9
    assert (
        score.mean() == pytest.approx(toxic.mean(), abs=0.02)
        and ((score - toxic) ** 2).mean() < 0.02
    )


def test_held_out_labels_and_metadata_columns_do_not_affect_scores(
    spark, sample_dir, tmp_path
):
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    read_labels(spark, str(sample_dir)).withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = read_documents(spark, str(sample_dir)).select("doc_id", "text")
    text_only_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        queries.toxicity_scores(spark, str(data_dir)).drop("evidence")
        for data_dir in (sample_dir, tmp_path)
    )
    assert collect_sorted_rows(before) == collect_sorted_rows(after)
