"""Near-duplicate groups, against comparing all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundflow.llm import arrays, near_duplicates, queries, sketches
from fundflow.llm.documents import read_documents
from fundflow.llm.near_duplicates import (
    Nearness,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    make_corpus,
    replace_words,
    expected_near_duplicate_clusters,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sorted_rows


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \n\v\x1c", max_size=30), max_size=5), st.integers(1, 4))
def test_hashed_shingles_are_as_many_as_the_real_ones(texts, width):
    _, bounds = sketches.hash_shingles(pa.array(texts, pa.string()), width)
    assert np.diff(bounds).tolist() == [
        len(sketches.shingles(text.encode(), width)) for text in texts
    ]


def test_even_one_element_fills_every_bin():
    bins = sketches.compute_sketches(
        np.arange(50, dtype=np.uint64), np.arange(51), n_bins=64
    )
    assert len(np.unique(bins)) == bins.size


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_estimate_similarity_no_worse_than_independent_hashes(size):
    n_pairs, n_bins = 300, 128
    starts = (np.arange(n_pairs)[:, None] * 10 * size + [0, size // 3]).ravel()
    sizes = np.full(len(starts), size)
    bins = sketches.compute_sketches(
        arrays.mix64(arrays.concat_ranges(starts, sizes).view(np.uint64)),
        arrays.offsets(sizes),
        n_bins,
    )
    estimates = (bins[::2] == bins[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() <= 1.1 * np.sqrt(0.25 / n_bins)


@pytest.mark.parametrize("scale", [1, 10])
def test_pairs_just_at_the_threshold_always_share_a_band(scale):
    nearness, n_pairs = Nearness(min_percent=85), 5000
    starts = (np.arange(n_pairs)[:, None] * 1000 + [0, 3 * scale]).ravel()
    sizes = np.full(len(starts), 37 * scale)
    elements = arrays.mix64(arrays.concat_ranges(starts, sizes).view(np.uint64))
    bins = sketches.compute_sketches(
        elements, arrays.offsets(sizes), nearness.n_bands * nearness.rows_per_band
    )
    keys = sketches.compute_band_keys(bins, nearness.rows_per_band)
    agreeing = (keys[::2] == keys[1::2]).sum(axis=1)
    assert agreeing.min() > 0 and agreeing.mean() == pytest.approx(
        nearness.n_bands * 0.85**6, rel=0.03
    )


def test_the_threshold_is_exact_and_links_form_chains(spark):
    words = generate_text(1, 40).split()
    lengths = {9: 22, 5: 19, 7: 25, 3: 16}
    texts = {key: " ".join(words[:length]) for key, length in lengths.items()}
    texts |= {
        10: "Hi  THERE",
        11: "hi\nthere",
        12: "hi",
        13: "É",
        14: "é",
        15: "",
        16: "",
        17: None,
    }
    assert collect_sorted_rows(
        group_near_duplicates(make_corpus(spark, texts.items()), Nearness(3, 85))
    ) == [
        (3, 14, 3, True),
        (5, 17, 5, True),
        (7, 23, 5, False),
        (9, 20, 5, False),
        (10, 1, 10, True),
        (11, 1, 10, False),
        *[(key, 1, key, True) for key in (12, 13, 14)],
        *[(key, 0, key, True) for key in (15, 16, 17)],
    ]


def test_a_crowd_around_the_threshold_matches_brute_force(spark):
    draws = random.Random(1)
    texts = {
        key: replace_words(
            generate_text(key % 2, 60), *draws.sample(range(60), draws.randint(2, 4))
        )
        for key in range(400)
    }
    texts |= {key: generate_text(2) for key in range(400, 600)}
    expected = expected_near_duplicate_clusters(texts, width=3, percent=85)
    assert 50 < len({component for _, _, component, _ in expected}) < 390
    assert (
        collect_sorted_rows(
            group_near_duplicates(make_corpus(spark, texts.items()), Nearness(3, 85))
        )
        == expected
    )


def test_neither_a_large_family_nor_the_pages_of_a_template_meet_in_all_pairs(
    spark, monkeypatch
):
    def counted(function, sizes, measure):
        def call(*arguments):
            result = function(*arguments)
            sizes.append(measure(arguments[0], result).count())
            return result

        monkeypatch.setattr(near_duplicates, function.__name__, call)

    counted(near_duplicates._confirm, n_compared := [], lambda pairs, links: pairs)
    counted(near_duplicates.salted_join, n_met := [], lambda hosts, meetings: meetings)
    family = [
        (key, f"{replace_words(generate_text(1, 200), key % 200)} {key}")
        for key in range(1000)
    ]
    pages = [
        (key, f"{generate_text(2, 170)} {generate_text(key, 30)}")
        for key in range(1000, 1500)
    ]
    assert (
        collect_sorted_rows(
            drop_near_duplicates(make_corpus(spark, family + pages)), "doc_id", "text"
        )
        == family[:1] + pages
    )
    assert sum(n_compared) < 10 * len(family + pages) and n_met == [0]


def test_odd_rows(spark):
    rows = make_edge_case_rows()
    docs = with_clashing_columns(
        make_corpus(
            spark,
            [
                *rows,
                (None, replace_words(generate_text(1), 0)),
                (9, replace_words(generate_text(5, 30_000), 7)),
            ],
        )
    )
    kept = drop_near_duplicates(docs)
    assert (kept.columns, collect_sorted_rows(kept)) == (
        docs.columns,
        collect_sorted_rows(with_clashing_columns(make_corpus(spark, rows[1:]))),
    )
    groups = collect_sorted_rows(
        group_near_duplicates(docs), "kept", "doc_id", "component_id"
    )
    assert (len(groups), groups[:3]) == (
        len(rows) + 2,
        [(False, None, 1), (False, 9, 5), (True, None, None)],
    )


def test_an_empty_table(spark):
    assert (
        collect_rows(group_near_duplicates(make_corpus(spark)))
        == collect_rows(drop_near_duplicates(make_corpus(spark)))
        == []
    )


def test_the_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = dict(collect_rows(read_documents(spark, str(sample_dir)), "doc_id", "text"))
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, str(sample_dir))
    ) == expected_near_duplicate_clusters(texts, 3, 85)
