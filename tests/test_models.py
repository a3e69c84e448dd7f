"""Tests for the models: holdout accuracy, absence of data leakage, and degenerate inputs."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from fundflow import schemas
from fundflow.analytics.peers import build_holding_sets
from fundflow.analytics.snapshots import get_latest_dates
from fundflow.models import anomalies, clusters, recommendations
from fundflow.operators.similarity import minhash_buckets
from fundflow.sources.warehouse import Warehouse
from tests.support import day, make_df, holdings, collect_sorted_rows, stocks


@pytest.fixture
def large(spark, tmp_path, data_root):
    return Warehouse(spark, str(tmp_path), base=str(data_root / "sf0.1"))


def roc_auc(labelled_scores):
    positives = np.array([score for label, score in labelled_scores if label])[:, None]
    negatives = np.array([score for label, score in labelled_scores if not label])
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def test_clusters_are_compact_and_independent_of_partitioning(large):
    holdings_df = large.holdings.read()
    result = collect_sorted_rows(clusters.cluster_funds(large, holdings_df))

    country_shares = (
        clusters.compute_country_shares(holdings_df, large.stocks.read())
        .fillna("?")
        .toPandas()
    )
    profiles = country_shares.pivot(
        index="etf_id", columns="country", values="share"
    ).fillna(0)
    funds, labels, distances = map(np.array, zip(*result))
    centroids = profiles.groupby(labels).mean()
    centroid_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    )

    assert list(funds) == list(profiles.index)
    assert (
        list(centroids.index)
        == [funds[labels == label].min() for label in centroids.index]
        and len(centroids) == 6
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles.values - centroids.loc[labels].values, axis=1), abs=1e-6
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-6) >= 0.95
    assert (distances**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()
    assert large.read("cluster_profiles").count() == centroids.size
    assert (
        collect_sorted_rows(clusters.cluster_funds(large, holdings_df.repartition(5)))
        == result
    )


def test_equal_profiles_share_a_cluster(spark, warehouse):
    warehouse.stocks.append(
        make_df(spark, schemas.STOCKS, [(10, "A", "a", None, "North"), (11, "B", "b")])
    )
    positions = [
        (1, 10, 1),
        (1, 11, 2),
        (2, 10, 0.07),
        (2, 99, 0.14),
        (3, 10, 5),
        (4, 10, -5),
    ]
    holdings_df = holdings(
        spark, [(fund, stock, 1, 1, 1, value) for fund, stock, value in positions]
    )
    assert collect_sorted_rows(clusters.cluster_funds(warehouse, holdings_df)) == [
        (1, 1, 0.0),
        (2, 1, 0.0),
        (3, 3, 0.0),
    ]


def test_recommends_all_candidates_when_below_limit(spark, warehouse):
    holdings_df = holdings(
        spark, [(1, 10, 1), (1, 2, 1), (2, 11, 1), (3, 11, 1), (3, 12, 2), (4, 10, 2)]
    )
    recommendations_by_fund = defaultdict(list)
    for fund, _, stock, _ in collect_sorted_rows(
        recommendations.recommend(warehouse, holdings_df, day(1))
    ):
        recommendations_by_fund[fund].append(stock)
    assert recommendations_by_fund == {1: [11], 2: [10], 3: [2, 10]}


def test_score_is_mean_fraction_of_peers_holding_stock_for_any_bucket_size(
    spark, warehouse
):
    portfolios = {fund: {*range(100, 130), 200 + min(fund, 8)} for fund in range(20)}
    holdings_df = holdings(
        spark,
        [
            (fund, stock, 1)
            for fund, stock_ids in portfolios.items()
            for stock in stock_ids
        ],
    )
    funds_by_bucket = defaultdict(set)
    for fund, _, bucket in collect_sorted_rows(
        minhash_buckets(
            build_holding_sets(holdings_df), recommendations.GROUPS_PER_FUND, 2
        )
    ):
        funds_by_bucket[bucket].add(fund)
    recommendation_rows = collect_sorted_rows(
        recommendations.recommend(warehouse, holdings_df, day(1))
    )
    assert len(recommendation_rows) == 20 * 8
    for fund, _, stock, score in recommendation_rows:
        peer_sets = [
            members - {fund}
            for members in funds_by_bucket.values()
            if fund in members and len(members) > 1
        ]
        peer_fractions = [
            np.mean([stock in portfolios[peer] for peer in peers])
            for peers in peer_sets
        ]
        assert (
            0
            < score
            == pytest.approx(sum(peer_fractions) / recommendations.GROUPS_PER_FUND)
        )


@pytest.mark.parametrize("n_days", [1, 2, 12])
def test_flags_invalid_snapshots_regardless_of_history_length(spark, n_days):
    valid_measures = (100, 0.1, 1000, 10)
    invalid_measures = {
        1: (100, 0.1, 10**6, 10),
        2: (None, 0.1),
        3: (0, 0.1, 0, 10),
        4: (-100, 0.1, 1000, 10),
    }
    rows = [
        (
            fund,
            stock,
            dt,
            *(
                invalid_measures.get(fund, valid_measures)
                if dt == n_days
                else valid_measures
            ),
        )
        for fund in range(1, 8)
        for dt in range(1, (n_days if fund in invalid_measures else 12) + 1)
        for stock in range(10)
    ]
    assert collect_sorted_rows(
        anomalies.detect_anomalous_snapshots(holdings(spark, rows)),
        "etf_id",
        "dt",
        "signal",
    ) == [
        (fund, day(n_days), signal)
        for fund, signal in enumerate(
            ["values_off", "measures_missing", "shares_zero", "shares_negative"], 1
        )
    ]


def test_flags_injected_anomalies_but_not_recurring_patterns_or_inflows(spark):
    def make_snapshot(fund, dt):
        rng = Random(dt - 1 if (fund, dt) == (3, 12) else dt)
        stock_ids = range(30)
        if (fund, dt) == (1, 12):
            stock_ids = range(8)
        if (fund == 2 and dt >= 7) or (fund == 4 and dt % 2):
            stock_ids = range(15, 45)
        shares = 300 if fund == 5 and dt >= 7 else 100
        return [
            (fund, stock, dt, shares, 0.03, None, rng.randint(9_500, 10_500) / 100)
            for stock in stock_ids
        ]

    rows = [
        row
        for fund in range(1, 6)
        for dt in range(1, 13)
        for row in make_snapshot(fund, dt)
    ]
    anomalies_df = anomalies.detect_anomalous_snapshots(
        holdings(spark, [*rows, (6, 1, 1), (6, 2, 2)])
    )
    assert collect_sorted_rows(anomalies_df, "etf_id", "dt", "suggests", "signal") == [
        (1, day(12), "bad_file", "positions_lost"),
        (2, day(7), "strategy_change", "positions_opened"),
        (3, day(12), "bad_file", "prices_frozen"),
    ]
