"""Fund-of-funds exposure and graph analysis of the holdings network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.analytics.snapshots import get_current_portfolios, get_latest_snapshots
from fundflow.operators import graph
from fundflow.operators.joins import skew_join, join_summary
from fundflow.session import materialize


def compute_look_through_exposure(
    holdings: DataFrame, max_depth: int = 10
) -> DataFrame:
    """Compute the exposure of each fund of funds to its underlying securities.

    Weights are multiplied along each path of at most ``max_depth`` current long holdings, then summed
    across paths. Only fund-to-fund edges are traversed; securities are joined once at the end.
    """
    edges = get_current_portfolios(holdings).filter("weight > 0")
    edges = materialize(
        edges.selectExpr(
            "etf_id AS src", "stock_id AS dst", "CAST(weight AS double) AS weight"
        )
    )
    funds = edges.selectExpr("src AS dst").distinct()
    fund_edges = materialize(join_summary(edges, funds, ["dst"], "left_semi"))
    security_edges = join_summary(edges, funds, ["dst"], "left_anti")
    return (
        skew_join(
            materialize(graph.weighted_walks(fund_edges, max_depth - 1)),
            security_edges.selectExpr(
                "src AS dst", "dst AS stock_id", "weight AS last_weight"
            ),
            ["dst"],
        )
        .groupBy(F.col("src").alias("etf_id"), "stock_id")
        .agg(
            F.expr("sum(weight * last_weight) AS exposure"),
            F.expr("min(depth) + 1 AS min_depth"),
        )
    )


def find_nested_funds(holdings: DataFrame) -> DataFrame:
    """Find the funds that each fund currently holds, directly or indirectly, and flag cycles."""
    funds = holdings.selectExpr("etf_id AS stock_id").distinct()
    held_funds = join_summary(
        get_current_portfolios(holdings), funds, ["stock_id"], "left_semi"
    )
    paths = graph.shortest_paths(
        held_funds.selectExpr("etf_id AS src", "stock_id AS dst")
    )
    reverse_paths = paths.selectExpr("dst AS src", "src AS dst", "true AS in_cycle")
    return paths.join(reverse_paths, ["src", "dst"], "left").selectExpr(
        "src AS etf_id",
        "dst AS inner_etf_id",
        "depth",
        "in_cycle IS NOT NULL AS in_cycle",
    )


def compute_centrality(
    holdings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for funds and securities, using the latest long holdings as value-weighted edges."""
    edges = (
        get_latest_snapshots(holdings)
        .filter("market_value > 0 AND etf_id != stock_id")
        .selectExpr("etf_id AS src", "stock_id AS dst", "market_value AS weight")
    )
    funds = edges.selectExpr("src AS node", "true AS is_fund").distinct()
    return join_summary(
        graph.page_rank(edges, iterations, damping), funds, ["node"], "left"
    ).selectExpr("node AS id", "is_fund IS NOT NULL AS is_fund", "score")
