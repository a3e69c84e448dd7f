"""Fund similarity and securities that are frequently held together."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.analytics.snapshots import get_latest_snapshots
from fundflow.operators import similarity
from fundflow.operators.itemsets import frequent_itemsets
from fundflow.operators.joins import join_summary
from fundflow.schemas import WEIGHT_TOTAL
from fundflow.session import materialize

NEAR_DUPLICATE_THRESHOLD = Decimal("0.7")


def build_holding_sets(holdings: DataFrame) -> DataFrame:
    """Build each fund's set of securities in the schema expected by the similarity operators."""
    return materialize(
        holdings.selectExpr(
            "etf_id AS id", "stock_id AS token", "1 AS weight"
        ).distinct()
    )


def find_overlapping_funds(
    holdings: DataFrame, min_overlap: Decimal = Decimal("0.6")
) -> DataFrame:
    """Find all fund pairs with a weight overlap of at least ``min_overlap`` on the latest date."""
    weighted_sets = (
        get_latest_snapshots(holdings)
        .filter("weight > 0")
        .selectExpr("etf_id AS id", "stock_id AS token", "weight")
    )
    return similarity.find_similar_pairs(
        weighted_sets, similarity.Overlap(min_overlap)
    ).select(
        F.col("id_a").alias("etf_id_a"),
        F.col("id_b").alias("etf_id_b"),
        "n_common",
        F.col("common").cast(WEIGHT_TOTAL).alias("overlap"),
    )


def cluster_similar_funds(
    holdings: DataFrame, min_jaccard: Decimal = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Transitively cluster near-duplicate funds on the latest date, such as funds tracking the same index."""
    clusters = similarity.find_similar_groups(
        build_holding_sets(get_latest_snapshots(holdings)),
        similarity.Jaccard(min_jaccard),
    )
    members = clusters.toDF("etf_id", "family_id")
    cluster_sizes = members.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return join_summary(members, cluster_sizes, ["family_id"]).select(
        "etf_id", "family_id", "family_size"
    )


def find_substitute_funds(
    holdings: DataFrame,
    min_jaccard: Decimal = NEAR_DUPLICATE_THRESHOLD,
    n_bands: int = 22,
    rows_per_band: int = 4,
) -> DataFrame:
    """Find pairs of funds that have held nearly the same securities over the full history.

    The default MinHash LSH settings give 99.7% recall at a Jaccard similarity of 0.7, and higher recall
    above it. The similarity of each returned pair is exact.
    """
    pairs = similarity.find_similar_pairs_lsh(
        build_holding_sets(holdings),
        similarity.Jaccard(min_jaccard),
        n_bands,
        rows_per_band,
    )
    return pairs.selectExpr(
        "id_a AS etf_id_a", "id_b AS etf_id_b", "jaccard AS similarity"
    )


def find_frequent_holding_sets(
    holdings: DataFrame,
    min_support: Decimal = Decimal("0.01"),
    min_funds: int = 4,
    max_size: int = 3,
) -> DataFrame:
    """Find frequent itemsets of securities on the latest date.

    Each set must meet both ``min_support`` (a fraction of all funds) and ``min_funds`` (a count).
    ``lift`` is the ratio of its observed support to the support expected under independence.
    """
    baskets = build_holding_sets(get_latest_snapshots(holdings)).selectExpr(
        "id AS basket", "token AS item"
    )
    n_funds = baskets.select("basket").distinct().count()
    itemsets = frequent_itemsets(
        baskets, max(min_funds, math.ceil(min_support * n_funds)), max_size
    )
    expected_support = F.aggregate(
        "items.n_baskets", F.lit(1.0), lambda acc, count: acc * count / n_funds
    )
    return itemsets.select(
        F.array_join(F.sort_array("items.item"), ",").alias("stock_ids"),
        F.size("items").alias("set_size"),
        F.col("n_baskets").alias("n_funds"),
        (F.col("n_baskets") / n_funds / expected_support).alias("lift"),
    )
