"""Test set similarity and frequent itemsets against brute-force results."""

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from fundflow.operators import similarity
from fundflow.operators.itemsets import frequent_itemsets
from fundflow.operators.joins import salted_join
from fundflow.operators.similarity import Jaccard, Overlap
from fundflow.session import materialize
from tests.support import (
    assert_same_rows,
    expected_components,
    make_df,
    collect_sorted_rows,
)

JACCARD_70 = Jaccard(Decimal("0.7"))


@pytest.fixture(scope="module")
def sets():
    """Token sets by ID, with near and exact duplicates, overlapping windows, one large set and a high-frequency token."""
    rng = Random(4)
    templates = [rng.sample(range(1, 60), size) for size in (1, 3, 7, 10, 20)]
    variants = [
        {
            0,
            *[token for token in rng.choice(templates) if rng.random() < 0.85],
            *rng.sample(range(60), i % 2),
        }
        for i in range(70)
    ]
    chain = [set(range(100 + 3 * i, 117 + 3 * i)) for i in range(12)]
    token_sets = [*variants, *chain, set(range(200)), {500}]
    return dict(zip(rng.sample(range(-5, 200), len(token_sets)), token_sets))


def members(spark, sets):
    return make_df(
        spark,
        "id long, token long, weight int",
        [(key, t, 1) for key, tokens in sets.items() for t in tokens],
    )


def jaccard_similarity(set_a, set_b):
    return Fraction(len(set_a & set_b), len(set_a | set_b))


def get_similar_pairs(sets, threshold):
    scored_pairs = [
        (a, b, jaccard_similarity(sets[a], sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    return [(a, b, float(score)) for a, b, score in scored_pairs if score >= threshold]


def test_salted_join_returns_each_pair_once(spark):
    left_df = make_df(
        spark, "key long, n long, a long", [(i % 2, 10, i) for i in range(20)]
    )
    right_df = make_df(
        spark, "key long, n long, b long", [(key, 10, key) for key in (0, 0, 1, 2)]
    )
    joined_df = salted_join(left_df, right_df, "key", key_rows="n", rows_per_block=3)
    assert collect_sorted_rows(joined_df, "a", "b") == collect_sorted_rows(
        left_df.join(right_df, "key"), "a", "b"
    )


@pytest.mark.parametrize("minimum", [Decimal("0.3"), Decimal("0.7")])
def test_jaccard_pairs_match_brute_force(spark, sets, minimum):
    pairs_df = similarity.find_similar_pairs(members(spark, sets), Jaccard(minimum))
    assert_same_rows(
        collect_sorted_rows(pairs_df, "id_a", "id_b", "jaccard"),
        get_similar_pairs(sets, minimum),
    )


def test_weighted_overlap_pairs_match_brute_force(spark, sets):
    weights = {
        key: {t: Decimal(1 + (t * (key % 3)) % 7) / 40 for t in tokens}
        for key, tokens in sets.items()
    }
    rows = [
        (key, token, weight)
        for key, token_weights in weights.items()
        for token, weight in token_weights.items()
    ]
    overlaps = [
        (
            a,
            b,
            sum(
                min(weights[a][token], weights[b][token]) for token in sets[a] & sets[b]
            ),
        )
        for a, b in combinations(sorted(sets), 2)
    ]
    weighted_df = make_df(spark, "id long, token long, weight decimal(12,6)", rows)
    pairs_df = similarity.find_similar_pairs(weighted_df, Overlap(Decimal("0.5")))
    assert collect_sorted_rows(pairs_df, "id_a", "id_b", "common") == [
        pair for pair in overlaps if pair[2] >= Decimal("0.5")
    ]


def test_minhash_lsh_has_high_recall_and_no_false_positives(spark, sets):
    pairs_df = similarity.find_similar_pairs_lsh(
        members(spark, sets), JACCARD_70, bands=22, band_width=4
    )
    actual = set(collect_sorted_rows(pairs_df, "id_a", "id_b"))
    expected = {pair[:2] for pair in get_similar_pairs(sets, Decimal("0.7"))}
    assert {pair[:2] for pair in get_similar_pairs(sets, 1)} <= actual <= expected
    assert len(actual) >= 0.95 * len(expected)


def test_similar_groups_are_connected_components(spark, sets):
    component_ids = expected_components(
        pair[:2] for pair in get_similar_pairs(sets, Decimal("0.7"))
    )
    groups_df = similarity.find_similar_groups(members(spark, sets), JACCARD_70)
    assert collect_sorted_rows(groups_df) == [
        (key, component_ids.get(key, key)) for key in sorted(sets)
    ]


def test_best_matches(spark, sets):
    probes = {key: tokens | {900 + key} for key, tokens in sets.items() if key % 2} | {
        1_000: {500},
        1_001: {500},
    }
    reference_sets = {key: tokens for key, tokens in sets.items() if key % 3}
    best_matches = {
        probe: max(
            (jaccard_similarity(tokens, reference_sets[key]), -key)
            for key in reference_sets
        )
        for probe, tokens in probes.items()
    }
    expected = [
        (probe, -key, float(score))
        for probe, (score, key) in best_matches.items()
        if score >= Decimal("0.7")
    ]
    matches_df = similarity.find_best_matches(
        members(spark, probes), members(spark, reference_sets), JACCARD_70
    )
    assert_same_rows(collect_sorted_rows(matches_df), expected)


def test_deduplicate_sets_does_not_broadcast_exploded_tokens(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(similarity, "materialize", explain_and_materialize)
    spark.range(20).write.parquet(str(tmp_path / "ids"))
    ids_df = spark.read.parquet(str(tmp_path / "ids"))
    deduplicated = similarity.deduplicate_sets(
        ids_df.selectExpr("id", "explode(sequence(id, 99)) AS token", "1 AS weight")
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert deduplicated.members.count() == sum(range(81, 101))


def test_best_matches_prune_candidates_among_near_duplicates(spark, monkeypatch):
    original_measure = similarity._measure
    scored_pairs = set()

    def spy_measure(pairs_df, *args):
        scored_pairs.update(collect_sorted_rows(pairs_df, "id_a", "id_b"))
        return original_measure(pairs_df, *args)

    monkeypatch.setattr(similarity, "_measure", spy_measure)
    reference_sets = {key: {*range(20), 100 + key} for key in range(60)}
    probes = {key: tokens | {900} for key, tokens in reference_sets.items()} | {
        60: set(range(20))
    }
    matches_df = similarity.find_best_matches(
        members(spark, probes), members(spark, reference_sets), JACCARD_70
    )
    assert_same_rows(
        collect_sorted_rows(matches_df),
        [*[(key, key, 21 / 22) for key in reference_sets], (60, 0, 20 / 21)],
    )
    assert len(scored_pairs) < 5 * len(probes)


def test_best_matches_among_dense_sets_with_ties_and_scores_at_threshold(spark):
    rng = Random(7)
    reference_sets, probes = (
        {key: set(rng.sample(range(15), rng.randint(5, 11))) for key in range(n)}
        for n in (90, 200)
    )
    best_matches = {
        probe: max(
            (jaccard_similarity(tokens, reference_sets[key]), -key)
            for key in reference_sets
        )
        for probe, tokens in probes.items()
    }
    expected = [
        (probe, -key, float(score))
        for probe, (score, key) in best_matches.items()
        if score >= Decimal("0.7")
    ]
    assert 0.7 in {score for _, _, score in expected}
    matches_df = similarity.find_best_matches(
        members(spark, probes), members(spark, reference_sets), JACCARD_70
    )
    assert_same_rows(collect_sorted_rows(matches_df), expected)


@pytest.mark.parametrize(("min_count", "max_size"), [(5, 3), (12, 4)])
def test_frequent_itemsets(spark, sets, min_count, max_size):
    token_counts = Counter(token for tokens in sets.values() for token in tokens)
    baskets = [
        sorted(token for token in tokens if token_counts[token] >= min_count)
        for tokens in sets.values()
    ]
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, max_size + 1)
        for itemset in combinations(basket, size)
    )
    itemsets_df = frequent_itemsets(
        members(spark, sets).toDF("basket", "item", "weight"), min_count, max_size
    )
    assert sorted(
        (tuple(sorted(items)), n)
        for items, n in collect_sorted_rows(itemsets_df, "items.item", "n_baskets")
    ) == sorted((items, n) for items, n in itemset_counts.items() if n >= min_count)
