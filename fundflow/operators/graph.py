"""Graph algorithms on a table of ``(src, dst)`` edges.

Each iteration is a join and an aggregation with a map-side combine, so a node's neighbours are never
collected in one task. Iterations are materialized to keep query plans short and recovery cheap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.numbers import safe_divide
from fundflow.operators.joins import skew_join, join_summary
from fundflow.operators.merge import union_all
from fundflow.session import materialize, get_shuffle_partitions

# Nodes with a higher degree than this have their edges salted into multiple blocks.
EDGES_PER_BLOCK = 10_000

_EDGES_PER_TASK = 1_000_000
_PASSES_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, labelling each component by its minimum node and omitting that node's row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so even a long chain converges in a logarithmic number of iterations.
    """
    links = materialize(
        edges.filter("src != dst")
        .selectExpr("greatest(src, dst) AS node", "least(src, dst) AS parent")
        .distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.withColumnRenamed("parent", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's own minimum parent, if it has one."""
    min_parents = links.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    joined = join_summary(links, min_parents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's minimum parent."""
    min_parents = links.groupBy("node").agg(F.min("parent").alias("least"))
    joined = join_summary(links, min_parents, ["node"])
    return joined.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    nodes = endpoints.groupBy("id").agg(
        F.expr("any(is_child) AND count(*) > 1 AS is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, depth)`` for all pairs connected by a path of one or more edges, including cycles.

    Runs a breadth-first search from all nodes at once. At greater depths it reuses known paths to advance
    by a quarter of the current depth at a time, so a long path does not need one iteration per edge.
    """
    paths = new_paths = materialize(
        edges.select("src", "dst").distinct().withColumn("depth", F.lit(1))
    )
    current_depth = 1
    while not (frontier := new_paths.filter(F.col("depth") == current_depth)).isEmpty():
        stride = max(1, current_depth // 4)
        extensions = paths.filter(F.col("depth") <= stride).toDF("via", "dst", "extra")
        new_paths = materialize(
            skew_join(frontier.selectExpr("src", "dst AS via"), extensions, ["via"])
            .groupBy("src", "dst")
            .agg((F.min("extra") + current_depth).alias("depth"))
            .join(paths, ["src", "dst"], "left_anti")
        )
        paths = paths.unionByName(new_paths)
        current_depth += stride
    return paths


def weighted_walks(edges: DataFrame, max_steps: int) -> DataFrame:
    """Return ``(src, dst, weight, depth)`` aggregated over walks of 0 to ``max_steps`` edges from each ``src``.

    ``weight`` sums the product of the edge weights along each walk, and ``depth`` is the length of
    the shortest walk. Walks are aggregated by endpoint at every step, so cost does not depend on their number.
    """
    next_hops = edges.selectExpr("src AS via", "dst", "weight AS step_weight")
    levels = [
        edges.select("src")
        .distinct()
        .selectExpr("src", "src AS dst", "1D AS weight", "0 AS depth")
    ]
    for depth in range(1, max_steps + 1):
        level = materialize(
            skew_join(levels[-1].withColumnRenamed("dst", "via"), next_hops, ["via"])
            .groupBy("src", "dst")
            .agg(
                F.expr("sum(weight * step_weight) AS weight"),
                F.lit(depth).alias("depth"),
            )
        )
        if level.isEmpty():
            break
        levels.append(level)
    return (
        union_all(levels)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"), F.min("depth").alias("depth"))
    )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Return PageRank ``(node, score)`` after a fixed number of iterations on undirected, positively weighted edges.

    Scores start uniform and sum to one. Edges are partitioned once, with salting for high-degree
    nodes, so each iteration only shuffles scores.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbour)", "weight"
    )
    degrees = symmetric_edges.groupBy("node").agg(
        F.sum("weight").alias("strength"), F.count("*").alias("degree")
    )
    nodes = materialize(
        degrees.withColumn("n_blocks", F.ceil(F.col("degree") / edges_per_block))
    )
    n_nodes, n_edges, has_hubs = nodes.selectExpr(
        "greatest(count(*), 1)", "zeroifnull(sum(degree))", "any(n_blocks > 1)"
    ).first()
    # Without hubs, the next iteration's join reuses the aggregation's partitioning, which avoids a shuffle.
    join_keys = ["node", "block"] if has_hubs else ["node"]
    block = F.expr("pmod(hash(neighbour), n_blocks) AS block")
    transitions = materialize(
        symmetric_edges.join(nodes, "node")
        .select(
            "node", "neighbour", safe_divide("weight", "strength").alias("share"), block
        )
        .join(nodes.selectExpr("node AS neighbour", "n_blocks"), "neighbour")
    )
    spark = edges.sparkSession
    n_partitions = min(
        max(n_edges // _EDGES_PER_TASK, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )
    cached_transitions = transitions.repartition(n_partitions, *join_keys).persist()
    next_score = (1 - damping) / n_nodes + damping * F.expr("sum(score * share)")
    scores = nodes.select("node", "n_blocks", F.lit(1 / n_nodes).alias("score"))
    try:
        for iteration in range(1, iterations + 1):
            replicated_scores = scores.selectExpr(
                "node", "score", "explode_outer(sequence(0, n_blocks - 1)) AS block"
            )
            contributions = cached_transitions.join(
                replicated_scores.hint("shuffle_hash"), join_keys
            )
            scores = (
                contributions.groupBy("neighbour")
                .agg(F.max("n_blocks"), next_score)
                .toDF("node", "n_blocks", "score")
            )
            if iteration % _PASSES_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        cached_transitions.unpersist()
    return scores.drop("n_blocks")
