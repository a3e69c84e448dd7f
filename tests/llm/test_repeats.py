"""Tests for word- and byte-level substring deduplication, checked against a brute-force index of all windows."""

import random
from hashlib import sha256
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundflow.llm import arrays, queries
from fundflow.llm.documents import read_documents
from fundflow.llm.lempel_ziv import ReferenceBlock, remove_repeated_words
from fundflow.llm.suffix_arrays import remove_repeated_bytes, build_suffix_arrays
from tests.llm.support import (
    make_corpus,
    sort_in_corpus_order,
    make_edge_case_rows,
    generate_text,
    mark_duplicate_units,
    mask_to_spans,
    with_clashing_columns,
    extract_words,
)
from tests.support import get_executed_plan, collect_rows, collect_sorted_rows


def expected_cuts(rows, window, by_words):
    texts = [
        (doc_id, tuple(extract_words(text)) if by_words else text.encode())
        for doc_id, text in sort_in_corpus_order(rows)
    ]
    join_units = " ".join if by_words else bytes
    return [
        (
            doc_id,
            len(units),
            sum(duplicate_mask),
            mask_to_spans(duplicate_mask),
            join_units(
                compress(units, [not is_duplicate for is_duplicate in duplicate_mask])
            ),
        )
        for (doc_id, units), duplicate_mask in zip(
            texts, mark_duplicate_units(texts, window, within_documents=by_words)
        )
    ]


def assert_cut_as_expected(docs, rows, window, by_words, **options):
    if by_words:
        deduplicated_rows = collect_rows(remove_repeated_words(docs, window, **options))
        actual = [
            (*row, " ".join(extract_words(text))) for *row, text in deduplicated_rows
        ]
    else:
        actual = collect_rows(remove_repeated_bytes(docs, window, **options))
    assert sorted(actual, key=repr) == sorted(
        expected_cuts(rows, window, by_words), key=repr
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("\0ab\xff", max_size=40).map(lambda text: text.encode("latin-1")),
        max_size=5,
    )
)
def test_suffix_arrays_match_naive_suffix_sort(texts):
    offsets = arrays.offsets([len(text) for text in texts])
    suffixes = [
        (offset, text[pos:], offset + pos)
        for text, offset in zip(texts, offsets)
        for pos in range(len(text))
    ]
    expected = [start for _, _, start in sorted(suffixes)]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_finds_window_across_factor_boundary():
    block = ReferenceBlock()
    block.add(b"a b c".split())
    block.add(b"b c d e".split())
    words = b"a b c d e f".split()
    assert block.factor(words) == [0, 3, 5, 6]
    assert block.held_windows(words, 4) == [False, True, False]


def test_matches_do_not_cross_passage_boundaries():
    block = ReferenceBlock()
    block.add(b"a b".split())
    block.add(b"c d".split())
    assert block.held_windows(b"a b c d".split(), 2) == [True, False, True]


def test_preserves_first_occurrence_and_whitespace(spark):
    docs = make_corpus(spark, [(2, "x\na  b\tc\ny a b"), (1, "a b c z a b c")])
    assert collect_sorted_rows(
        remove_repeated_words(docs, window=3), "doc_id", "n_removed", "text"
    ) == [
        (1, 3, "a b c z "),
        (2, 3, "x\n\ny a b"),
    ]


def test_removes_only_bytes_repeated_from_earlier_documents(spark):
    docs = make_corpus(
        spark, [(1, "abcd-abcd"), (2, "abc"), (3, "d+abcd+é"), (4, "abcd"), (5, "cd+è")]
    )
    assert collect_sorted_rows(
        remove_repeated_bytes(docs, window=4), "doc_id", "kept"
    ) == [
        (1, b"abcd-abcd"),
        (2, b"abc"),
        (3, "d++é".encode()),
        (4, b""),
        (5, "è".encode()[1:]),
    ]


@pytest.mark.parametrize("max_shard_passages", [3, 1024])
@pytest.mark.parametrize("by_words, window", [(True, 7), (False, 16)])
def test_frequent_random_repeats_match_brute_force(
    spark, by_words, window, max_shard_passages
):
    rng = random.Random(window)
    rows = [
        (index * 7 % 151, " ".join(rng.choices(["a", "b", "éa"], k=rng.randrange(60))))
        for index in range(150)
    ]
    assert_cut_as_expected(
        make_corpus(spark, rows),
        rows,
        window,
        by_words,
        max_shard_passages=max_shard_passages,
    )


@pytest.mark.parametrize("by_words, window", [(True, 20), (False, 50)])
def test_edge_case_rows_and_skewed_passages_match_brute_force(spark, by_words, window):
    rows = make_edge_case_rows() + [
        (8, "x" * 9000),
        (9, "ha " * 3000),
        (10, "ha " * 50),
    ]
    rows += [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id % 9)} {generate_text(0, 30)} {generate_text(-doc_id, doc_id % 5)}",
        )
        for doc_id in range(100, 1600)
    ]
    assert_cut_as_expected(
        with_clashing_columns(make_corpus(spark, rows)), rows, window, by_words
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_handles_empty_corpus_and_null_text(spark, remove):
    assert collect_rows(remove(make_corpus(spark))) == []
    assert [
        row[:4] for row in collect_rows(remove(make_corpus(spark, [(None, None)])))
    ] == [(None, 0, 0, [])]


def test_scans_documents_once(spark, sample_dir):
    assert (
        get_executed_plan(
            remove_repeated_bytes(read_documents(spark, str(sample_dir)))
        ).count("FileScan")
        == 1
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = collect_rows(read_documents(spark, str(sample_dir)))
    assert collect_sorted_rows(
        queries.repeated_words(spark, str(sample_dir)).drop("spans")
    ) == [
        (*counts, sha256(retained_text.encode()).hexdigest())
        for *counts, _, retained_text in expected_cuts(rows, 20, by_words=True)
    ]
    assert collect_sorted_rows(
        queries.repeated_bytes(spark, str(sample_dir)).drop("spans")
    ) == [
        (*counts, len(spans), sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in expected_cuts(rows, 50, False)
    ]
