"""Level-wise frequent itemset mining (Apriori) with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few large, near-identical baskets make it produce
exponentially many itemsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.operators.joins import skew_join, join_summary, salted_join
from fundflow.operators.merge import union_all
from fundflow.operators.similarity import deduplicate_sets
from fundflow.session import materialize


def frequent_itemsets(df: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Return the itemsets of 2 to ``max_size`` items that occur in at least ``min_count`` baskets.

    ``df`` must contain distinct ``(basket, item)`` pairs. The result has ``n_baskets`` and ``items``, an
    array of structs holding each ``item`` and its individual ``n_baskets``.
    """
    basket_items = _build_frequent_baskets(df, min_count)
    candidates = _generate_candidate_pairs(basket_items, min_count)
    occurrences = basket_items.selectExpr("basket", "copies", "item AS item_1")
    levels = []
    for size in range(2, max_size + 1):
        *prefix_columns, last_column = item_columns = _item_columns(size)
        occurrences = skew_join(occurrences, candidates, prefix_columns).join(
            basket_items.selectExpr("basket", f"item AS {last_column}"),
            ["basket", last_column],
            "left_semi",
        )
        if size < max_size:
            occurrences = materialize(occurrences)
        support_counts = occurrences.groupBy(*item_columns).agg(
            F.sum("copies").alias("n_baskets")
        )
        frequent = materialize(support_counts.filter(F.col("n_baskets") >= min_count))
        levels.append(
            frequent.select(F.array(*item_columns).alias("items"), "n_baskets")
        )
        if size < max_size:
            candidates = _extend_itemsets(frequent.select(*item_columns))
    return union_all(levels)


def _item_columns(size: int) -> list[str]:
    return [f"item_{i}" for i in range(1, size + 1)]


def _build_frequent_baskets(df: DataFrame, min_count: int) -> DataFrame:
    """Return ``(basket, width, copies, item)`` for frequent items, deduplicating identical baskets.

    Items sort by support count, so the search for an itemset only covers its rarest item's baskets.
    """
    frequent_items = (
        df.groupBy("item")
        .agg(F.count("*").alias("n_baskets"))
        .filter(F.col("n_baskets") >= min_count)
    )
    filtered = join_summary(df, frequent_items, ["item"])
    basket_sets = filtered.selectExpr(
        "basket AS id", "struct(n_baskets, item) AS token", "1 AS weight"
    )
    representative_map, distinct_sets = deduplicate_sets(basket_sets)
    copy_counts = representative_map.groupBy(F.col("representative").alias("id")).agg(
        F.count("*").alias("copies")
    )
    return materialize(
        join_summary(distinct_sets, copy_counts, ["id"]).selectExpr(
            "id AS basket", "size AS width", "copies", "token AS item"
        )
    )


def _generate_candidate_pairs(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Generate candidate frequent pairs without enumerating the pairs in the largest baskets.

    If ``n`` baskets are excluded, a frequent pair still occurs at least ``min_count - n`` times in the rest.
    The excluded baskets are later checked against these candidates only.
    """
    baskets = basket_items.select("basket", "width", "copies").distinct()
    # Safe to collect: there are fewer than sqrt(2 * row count) distinct widths.
    histogram = sorted(
        baskets.groupBy("width").agg(F.sum("copies")).collect(), reverse=True
    )
    n_excluded, max_width = 0, 0
    for width, n_baskets in histogram:
        if n_excluded + n_baskets > min_count // 2:
            max_width = width
            break
        n_excluded += n_baskets
    small_baskets = basket_items.filter(F.col("width") <= max_width)
    left = small_baskets.selectExpr("basket", "width", "copies", "item AS item_1")
    right = small_baskets.selectExpr("basket", "width", "item AS item_2")
    return (
        salted_join(left, right, "basket", key_rows="width")
        .filter("item_1 < item_2")
        .groupBy("item_1", "item_2")
        .agg(F.sum("copies").alias("n_narrow"))
        .filter(F.col("n_narrow") >= min_count - n_excluded)
        .drop("n_narrow")
    )


def _extend_itemsets(frequent: DataFrame) -> DataFrame:
    """Generate candidate itemsets one item larger, pruning those with an infrequent subset."""
    item_columns = _item_columns(len(frequent.columns) + 1)
    *prefix_columns, _, new_column = item_columns
    candidates = skew_join(
        frequent, frequent.toDF(*prefix_columns, new_column), prefix_columns
    ).filter(f"{item_columns[-2]} < {new_column}")
    for omitted_column in prefix_columns:
        subset = [name for name in item_columns if name != omitted_column]
        candidates = candidates.join(frequent.toDF(*subset), subset, "left_semi")
    return candidates
