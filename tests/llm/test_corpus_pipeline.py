"""End-to-end tests for the corpus pipeline. The email address and low-quality text are synthetic."""

from collections import Counter

import corpus_pipeline
from fundflow.llm.unigram import Vocabulary, decode_documents
from tests.llm.support import (
    make_corpus,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    injected_rows = [
        (20, generate_text(20).replace(" ", "### ")),
        (21, replace_words(generate_text(1), 0)),
        (22, generate_text(22) + " jo.81@example.com"),
    ]
    docs = input_docs = with_clashing_columns(
        make_corpus(
            spark,
            [*make_edge_case_rows(), *[(*row, "en", "a") for row in injected_rows]],
        )
    )
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        previous_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(doc_id for (doc_id,) in collect_rows(docs, "doc_id"))

    assert id_counts["quality_rules"] == Counter(
        [1, 1, 5, 7, 7, None, -(2**63), 21, 22]
    )
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == id_counts["quality_rules"] - Counter([1, 21])
    )
    assert (
        id_counts["tokens"]
        == id_counts["source_mix"]
        == id_counts["personal_data"] + id_counts["personal_data"] - Counter([5])
    )
    decoded = sorted(collect_rows(decode_documents(docs, Vocabulary.load()), "decoded"))
    assert decoded == sorted(collect_rows(previous_docs, "text"))
    assert [
        text.endswith("jo.81@example.com") for (text,) in decoded if "@" in text
    ] == [False, False]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, collect_rows(result)) == (
        ["doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens"],
        [],
    )
