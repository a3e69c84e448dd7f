"""Deduplication and upserts for keyed tables, which plain Parquet does not support.

Spark rows are unordered, so "first" and "last" are always defined by explicit ordering columns.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *[
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        ]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, using partial aggregation before the shuffle."""
    return _pick_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``."""
    return _pick_per_key(df, keys, order_by, F.max_by)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*")


def get_rows_to_insert(
    source: DataFrame, target: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first ``source`` row for each key that is not already in ``target``."""
    return first_per_key(source, keys, order_by).join(
        target.select(*keys), list(keys), "left_anti"
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    if_not_offered: str = "kept",
) -> DataFrame:
    """Merge ``source``, which must have at most one row per key, into ``target``.

    Matched rows take the source values of the ``update`` columns, including nulls, and keep their
    other values. The result has the columns of both sides and an ``action``: ``inserted``,
    ``updated``, ``kept``, or the value of ``if_not_offered`` for keys found only in the target.
    """
    common_columns = (set(target.columns) & set(source.columns)) - set(keys)

    def build_merge_expr(name: str) -> str:
        if name in update:
            return f"IF(_offered, new.{name}, old.{name}) AS {name}"
        return (
            f"IF(_stored, old.{name}, new.{name}) AS {name}"
            if name in common_columns
            else name
        )

    is_unchanged = " AND ".join(f"old.{name} <=> new.{name}" for name in update)
    action_expr = f"""CASE
        WHEN _stored IS NULL THEN 'inserted'
        WHEN _offered IS NULL THEN '{if_not_offered}'
        WHEN {is_unchanged} THEN 'kept'
        ELSE 'updated'
    END AS action"""
    old = target.selectExpr("*", "true AS _stored").alias("old")
    new = source.selectExpr("*", "true AS _offered").alias("new")
    output_columns = dict.fromkeys([*target.columns, *source.columns])
    return old.join(new, list(keys), "full").selectExpr(
        *map(build_merge_expr, output_columns), action_expr
    )
