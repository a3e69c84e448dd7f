"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.session import materialize, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20

# Keys with more rows than this are considered hot and are split across tasks.
MAX_GROUP_ROWS = 100_000

# Hot key threshold for many-to-many joins, where each row can have a large fan-out.
ROWS_PER_BLOCK = 500

# Salt blocks retained after a join are about 1 MB each, so every task gets many and the load stays balanced.
KEPT_BLOCK_ROWS = 10_000

# Only this many of the largest keys are split into retained blocks. The rest are too small to cause skew.
MAX_SPLIT_KEYS = 100_000

# Upper bound on the size of a fixed-width value, including high-precision decimals.
_BYTES_PER_VALUE = 24


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary that was aggregated by the join keys.

    By default, Spark reuses the summary's partitioning for the join, which prevents adaptive query
    execution (AQE) from splitting a hot key across tasks. Rebalancing the summary re-enables the
    split. The summary can still be broadcast if it is small enough.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    keep_blocks: bool = False,
) -> DataFrame:
    """Join a very large table to a lookup derived from it. ``how`` must be an inner or left join type.

    Spark estimates an aggregate to be as large as its input, so it would shuffle the table before it
    knows the actual size. This function measures the lookup first and broadcasts it if it is small.
    Otherwise, hot keys are salted by the ``salt_by`` column and their lookup rows are replicated per salt.

    Use ``keep_blocks`` when the next step would shuffle anyway. The lookup is then never broadcast, and the
    result stays partitioned by the keys and a ``_block`` column, so a window over both can reuse the partitioning.
    """
    lookup, keys = materialize(lookup), list(keys)
    if keep_blocks:
        salted, replicated = _salt_hot_keys(
            df, lookup, keys, salt_by, KEPT_BLOCK_ROWS, MAX_SPLIT_KEYS
        )
        # A sort-merge join would sort the rows twice in one task: for the join, then for the window.
        return salted.repartition(*keys, "_block").join(
            replicated.hint("shuffle_hash"), [*keys, "_block"], how
        )
    if _fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)

    # The number of keys larger than an average partition cannot exceed the partition count.
    salted, replicated = _salt_hot_keys(
        df,
        lookup,
        keys,
        salt_by,
        MAX_GROUP_ROWS,
        get_shuffle_partitions(df.sparkSession),
    )
    return salted.join(replicated, [*keys, "_block"], how).drop("_block")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    key_rows: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread them across tasks.

    Both sides must have the ``key_rows`` column, an upper bound on the key's left-side row count. Left rows
    are salted into blocks and right rows are replicated to each block. AQE cannot handle this case,
    because it detects skew by input size and here it is the output that is large.
    """
    n_blocks = F.ceil(F.col(key_rows) / rows_per_block)
    salted = repartition_by_keys(
        _add_salt(left, n_blocks, left.columns).drop(key_rows), key, "_block"
    )
    return salted.join(
        _replicate_for_salts(right, n_blocks).drop(key_rows), [key, "_block"]
    ).drop("_block")


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join like ``salted_join`` without precomputed key counts. Counting the keys adds a scan of ``left``."""
    keys = list(keys)
    hot_keys = materialize(
        left.groupBy(*keys)
        .agg(F.count("*").alias("_n_rows"))
        .filter(F.col("_n_rows") > ROWS_PER_BLOCK)
    )
    if hot_keys.isEmpty():
        return left.join(right, keys)
    hot_keys = F.broadcast(hot_keys) if _fits_broadcast(hot_keys) else hot_keys
    n_blocks = F.ceil(F.coalesce("_n_rows", F.lit(1)) / ROWS_PER_BLOCK)
    salted = repartition_by_keys(
        _add_salt(left.join(hot_keys, keys, "left"), n_blocks, left.columns).drop(
            "_n_rows"
        ),
        *keys,
        "_block",
    )
    return salted.join(
        _replicate_for_salts(right.join(hot_keys, keys, "left"), n_blocks).drop(
            "_n_rows"
        ),
        [*keys, "_block"],
    ).drop("_block")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a table and mark it for broadcast if it is within the size limit."""
    lookup = materialize(lookup)
    return F.broadcast(lookup) if _fits_broadcast(lookup) else lookup


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the session's full shuffle partition count, regardless of data size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _fits_broadcast(lookup: DataFrame) -> bool:
    if lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    variable_width_exprs = [
        name for name, dtype in lookup.dtypes if dtype in ("string", "binary")
    ]
    variable_width_exprs += [
        f"to_json({name})" for name, dtype in lookup.dtypes if dtype.endswith(">")
    ]
    size_exprs = [f"zeroifnull(octet_length({expr}))" for expr in variable_width_exprs]
    row_bytes = " + ".join([str(_BYTES_PER_VALUE * len(lookup.columns)), *size_exprs])
    return (
        lookup.selectExpr(f"zeroifnull(sum({row_bytes}))").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def _salt_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_by: str,
    rows_per_block: int,
    limit: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_block`` salt to both sides of a join. ``limit`` caps the broadcast hot keys and the blocks per key."""
    hot_keys = (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > rows_per_block)
        .orderBy(F.desc("count"))
        .limit(limit)
    )
    n_blocks_expr = f"least(ceil(count / {rows_per_block}), {limit}) AS _n_blocks"
    hot_keys = F.broadcast(materialize(hot_keys.selectExpr(*keys, n_blocks_expr)))
    n_blocks = F.expr("coalesce(_n_blocks, 1)")
    salted = _add_salt(df.join(hot_keys, keys, "left"), n_blocks, [salt_by]).drop(
        "_n_blocks"
    )
    replicated = _replicate_for_salts(
        lookup.join(hot_keys, keys, "left"), n_blocks
    ).drop("_n_blocks")
    return salted, replicated


def _add_salt(
    df: DataFrame, n_blocks: Column, hash_columns: Sequence[str]
) -> DataFrame:
    """Assign each row a ``_block`` salt. A hash, unlike a random number, is deterministic across task retries."""
    return df.withColumn("_block", F.pmod(F.xxhash64(*hash_columns), n_blocks))


def _replicate_for_salts(df: DataFrame, n_blocks: Column) -> DataFrame:
    return df.withColumn("_block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
