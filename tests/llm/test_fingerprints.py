"""Tests for document fingerprints based on closed syncmers."""

from base64 import b64decode

import numpy as np
import pytest

from fundflow.llm import arrays
from fundflow.llm.fingerprints import SyncmerConfig, fingerprint_documents, likeness
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_rows, collect_sorted_rows

SYNCMERS = SyncmerConfig()


def decode_anchor_positions(fingerprint):
    return np.cumsum(list(b64decode(fingerprint)[4::5])).tolist()


def compare_fingerprints(spark, pairs, compare_fn):
    pairs_df = make_df(spark, "one string, other string", pairs)
    return [
        value
        for (value,) in collect_rows(
            pairs_df.select(compare_fn(*map(SYNCMERS.fingerprint, pairs_df.columns)))
        )
    ]


def test_anchors_match_closed_syncmer_positions(spark):
    def is_closed_syncmer(kmer):
        smer_hashes = (
            arrays.SpanHasher(np.array(list(map(ord, kmer)), np.uint32))
            .sliding(SYNCMERS.s)
            .astype(np.uint32)
        )
        return smer_hashes.min() in (smer_hashes[0], smer_hashes[-1])

    texts = [
        generate_text(1),
        "é😀" + generate_text(2),
        "ab" * 40,
        generate_text(3)[: SYNCMERS.k],
    ]
    result = fingerprint_documents(make_corpus(spark, enumerate(texts)).coalesce(1))
    for text, fingerprint in collect_rows(result, "text", "fingerprint"):
        positions = [
            start
            for start in range(len(text) - SYNCMERS.k + 1)
            if is_closed_syncmer(text[start : start + SYNCMERS.k])
        ]
        assert decode_anchor_positions(fingerprint) == (positions or [0])
        assert np.diff(positions, prepend=0).max(initial=0) <= SYNCMERS.k - SYNCMERS.s


def test_similarity_estimates_fraction_of_text_shared_in_order(spark):
    text_a, text_b, text_c = (generate_text(seed, 300) for seed in range(3))
    pairs = [
        (text_a, text_a),
        (text_a, "x" + text_a),
        (text_a + text_b, text_a + text_c),
        (text_a + text_b, text_b + text_a),
        (text_a, text_b),
    ]
    assert compare_fingerprints(spark, pairs, likeness) == pytest.approx(
        [1, 1, 0.5, 0.5, 0], abs=0.04
    )


def test_similarity_of_short_empty_and_periodic_texts(spark):
    pairs = [
        (None, ""),
        ("", "a"),
        ("hi", "hi"),
        ("hi", "ho"),
        ("a" * 50_023, "a" * 150_023),
    ]
    pairs += [
        (generate_text(seed)[:25], generate_text(-seed - 100)[:25])
        for seed in range(10)
    ]
    assert compare_fingerprints(spark, pairs, likeness) == [1, 0, 1, 0, 0.5, *[0] * 10]


def test_locates_shared_passage_in_both_texts(spark):
    passage = generate_text(1)
    pairs = [
        ("😀" * 100 + passage + "!" * 50, generate_text(2)[:37] + passage),
        (passage, None),
    ]
    [span], null_text_spans = compare_fingerprints(spark, pairs, SYNCMERS.shared_spans)
    tolerance = SYNCMERS.k - SYNCMERS.s
    assert (
        span["start"] - span["other_start"] == 100 - 37
        and 100 <= span["start"] <= 100 + tolerance
    )
    assert (
        len(passage) - 2 * tolerance <= span["length"] <= len(passage)
        and null_text_spans == []
    )


def test_preserves_edge_case_rows_and_fingerprints_deterministically(spark):
    docs = with_clashing_columns(make_corpus(spark, make_edge_case_rows()))
    result = fingerprint_documents(docs.withColumn("fingerprint", docs.lang))
    assert collect_sorted_rows(result.drop("fingerprint")) == collect_sorted_rows(docs)
    combined_df = result.unionByName(fingerprint_documents(docs.coalesce(1)))
    pairs = {
        (text or "", fingerprint)
        for text, fingerprint in collect_rows(combined_df, "text", "fingerprint")
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
        and ("", "") in pairs
    )
    assert collect_rows(fingerprint_documents(make_corpus(spark))) == []
