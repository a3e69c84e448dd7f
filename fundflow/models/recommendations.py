"""Recommend securities a fund is likely to add, based on the holdings of similar funds.

To avoid pairwise comparisons, MinHash assigns each fund to several small buckets of funds with
overlapping portfolios, and each bucket votes for its members' holdings (Das et al., "Google News
Personalization: Scalable Online Collaborative Filtering", 2007). Identical portfolios are
deduplicated before scoring, and large buckets are salted across tasks.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.analytics.peers import build_holding_sets
from fundflow.operators.joins import skew_join, join_lookup, join_summary
from fundflow.operators.merge import union_all
from fundflow.operators.ordering import number_rows, top_n
from fundflow.operators.similarity import deduplicate_sets, minhash_buckets
from fundflow.schemas import POSITION_KEY
from fundflow.session import materialize
from fundflow.sources.warehouse import Warehouse

GROUPS_PER_FUND = 12

# Votes are fixed-point integers with this scale, so their sum does not depend on aggregation order.
_VOTE_SCALE = 1_000_000_000
_RANKS_PER_ROW = 10_000


def recommend(
    warehouse: Warehouse, holdings: DataFrame, cutoff: date, k: int = 10
) -> DataFrame:
    """Return each fund's top ``k`` securities among those it had never held as of ``cutoff``.

    The score is the mean fraction of a fund's peers that hold the security. Popularity breaks ties and
    is the fallback for funds without peers. The number of recommendations bought after the cutoff is
    published as ``recommendation_quality``, alongside the same metric for a popularity-only baseline.
    """
    holding_sets = build_holding_sets(holdings.filter(F.col("dt") <= cutoff))
    positions = holding_sets.selectExpr("id AS etf_id", "token AS stock_id")
    holder_counts = positions.groupBy("stock_id").agg(F.count("*").alias("n_funds"))
    popularity = number_rows(
        holder_counts, [F.desc("n_funds"), "stock_id"], "popularity_rank"
    ).drop("n_funds")
    baseline = materialize(_get_popular_candidates(positions, popularity, k))

    representative_map, distinct_sets = deduplicate_sets(holding_sets)
    votes = join_lookup(
        _compute_peer_votes(representative_map, distinct_sets),
        popularity,
        ["stock_id"],
        salt_by="etf_id",
    )
    # Keep one extra candidate: a fund may be held by its peers but cannot be recommended to itself.
    votes = top_n(votes, ["etf_id"], [F.desc("votes"), "popularity_rank"], k + 1).drop(
        "place"
    )
    funds = representative_map.selectExpr("id AS etf_id", "representative")
    votes = join_summary(
        funds, votes.withColumnRenamed("etf_id", "representative"), ["representative"]
    )
    candidates = (
        union_all([votes.filter("etf_id != stock_id"), baseline])
        .groupBy(*POSITION_KEY, "popularity_rank")
        .agg(
            (F.zeroifnull(F.max("votes")) / (GROUPS_PER_FUND * _VOTE_SCALE)).alias(
                "score"
            )
        )
    )
    recommendations = top_n(
        candidates, ["etf_id"], [F.desc("score"), "popularity_rank"], k
    )
    recommendations = materialize(
        recommendations.select("etf_id", "place", "stock_id", "score")
    )
    holdout = holdings.filter(F.col("dt") > cutoff)
    warehouse.publish(
        "recommendation_quality",
        _count_hits({"peers": recommendations, "popularity": baseline}, holdout),
    )
    return recommendations


def _compute_peer_votes(
    representative_map: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Sum bucket ``votes`` for each security a representative does not hold. Duplicate portfolios count as members."""
    positions = distinct_sets.selectExpr("id AS etf_id", "token AS stock_id")
    copy_counts = representative_map.groupBy(
        F.col("representative").alias("etf_id")
    ).agg(F.count("*").alias("n_copies"))
    buckets = minhash_buckets(distinct_sets, GROUPS_PER_FUND, band_width=2).selectExpr(
        "id AS etf_id", "bucket"
    )
    members = materialize(buckets.join(copy_counts, "etf_id"))
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(F.expr("IF(count(*) > 1, sum(n_copies), NULL) AS n_members"))
        .dropna()
    )
    members = materialize(join_summary(members, bucket_sizes, ["bucket"]))
    bucket_votes = (
        positions.join(members, "etf_id")
        .groupBy("bucket", "n_members", "stock_id")
        .agg(F.sum("n_copies").alias("n_holders"))
        .filter("n_holders < n_members")
        .selectExpr(
            "bucket",
            "stock_id",
            f"n_holders * {_VOTE_SCALE} div (n_members - 1) AS vote",
        )
    )
    fund_votes = skew_join(members.select("etf_id", "bucket"), bucket_votes, ["bucket"])
    vote_totals = fund_votes.groupBy(*POSITION_KEY).agg(F.sum("vote").alias("votes"))
    return materialize(vote_totals.join(positions, POSITION_KEY, "left_anti"))


def _get_popular_candidates(
    positions: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return each fund's ``k`` most popular candidates. With ``n`` holdings, they rank in the top ``n + 1 + k``."""
    max_ranks = positions.groupBy("etf_id").agg((F.count("*") + 1 + k).alias("last"))
    rank_ranges = max_ranks.selectExpr(
        "*", f"explode(sequence(1, last, {_RANKS_PER_ROW})) AS first"
    )
    rank_expr = f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, last))) AS popularity_rank"
    candidates = join_lookup(
        rank_ranges.selectExpr("etf_id", rank_expr),
        popularity,
        ["popularity_rank"],
        salt_by="etf_id",
    )
    return top_n(
        _exclude_held(candidates, positions), ["etf_id"], ["popularity_rank"], k
    ).drop("place")


def _exclude_held(candidates: DataFrame, positions: DataFrame) -> DataFrame:
    return candidates.filter("etf_id != stock_id").join(
        positions, POSITION_KEY, "left_anti"
    )


def _count_hits(predictions: dict[str, DataFrame], holdout: DataFrame) -> DataFrame:
    actuals = holdout.selectExpr(*POSITION_KEY, "true AS is_hit").distinct()
    labelled = union_all(
        df.select(F.lit(method).alias("method"), *POSITION_KEY)
        for method, df in predictions.items()
    )
    return (
        labelled.join(actuals, POSITION_KEY, "left")
        .groupBy("method")
        .agg(F.count("*").alias("n_picks"), F.count("is_hit").alias("n_hits"))
    )
