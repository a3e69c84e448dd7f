"""Ranks, row numbers, running totals and medians that avoid sorting a skewed group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.operators.joins import MAX_GROUP_ROWS, broadcast_if_small
from fundflow.session import materialize

Order = Sequence[Column | str]


def top_n(df: DataFrame, keys: Sequence[str], order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the ``place`` column.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most
    ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def number_rows(
    df: DataFrame, order_by: Order, output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers, ordered by ``order_by``, as ``output_column``.

    Each task sorts and counts one range partition, and only per-partition statistics are collected. The
    partitions are materialized, so the row numbers are stable across repeated reads.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    stats_rows = (
        partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    stats = {partition_id: (min_id, size) for partition_id, min_id, size in stats_rows}
    min_ids, sizes = zip(
        *[
            stats.get(partition_id, (0, 0))
            for partition_id in range(max(stats, default=0) + 1)
        ]
    )
    offsets = [
        first_number - min_id
        for first_number, min_id in zip(accumulate(sizes, initial=start), min_ids)
    ]
    offset = F.lit(offsets).cast("array<long>")[F.col("_range")]
    return partitioned.withColumn(output_column, F.col("_serial") + offset).drop(
        "_range", "_serial"
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    amounts: Mapping[str, Column],
    max_group_rows: int | None = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for each amount.

    Keys and amounts must not be null. Groups larger than ``max_group_rows`` are range-partitioned across tasks.
    Detecting them adds a scan of ``df``. To skip it, pass ``None`` if all groups are known to be small, or 0 to
    range-partition every group.
    """
    if max_group_rows is None:
        return _totals_in_window(df, keys, order_by, amounts)
    if max_group_rows == 0:
        return _totals_by_range(df, keys, order_by, amounts)
    hot_keys = (
        df.groupBy(*keys).count().filter(F.col("count") > max_group_rows).select(*keys)
    )
    if hot_keys.isEmpty():
        return _totals_in_window(df, keys, order_by, amounts)
    hot_keys = broadcast_if_small(hot_keys)
    small_group_totals = _totals_in_window(
        df.join(hot_keys, list(keys), "left_anti"), keys, order_by, amounts
    )
    hot_group_totals = _totals_by_range(
        df.join(hot_keys, list(keys), "left_semi"), keys, order_by, amounts
    )
    return small_group_totals.unionByName(hot_group_totals)


def _totals_in_window(
    df: DataFrame, keys: Sequence[str], order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            f"running_{name}": F.sum(amount).over(running_window)
            for name, amount in amounts.items()
        }
        | {
            f"total_{name}": F.sum(amount).over(full_window)
            for name, amount in amounts.items()
        }
    )


def _totals_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Compute each group's running totals per range partition, then add the sums of its preceding partitions."""
    range_keys = [*keys, "_range"]
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_sums = partitioned.groupBy(*range_keys).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets = _totals_in_window(
        partition_sums, keys, ["_range"], {name: F.col(name) for name in amounts}
    ).select(
        *range_keys,
        *[
            (F.col(f"running_{name}") - F.col(name)).alias(f"_before_{name}")
            for name in amounts
        ],
        *[F.col(f"total_{name}").alias(f"_whole_{name}") for name in amounts],
    )
    local_totals = _totals_in_window(partitioned, range_keys, order_by, amounts)
    dtypes = dict(local_totals.dtypes)
    global_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.col(f"_before_{name}")
        for name in amounts
    }
    global_totals |= {f"total_{name}": F.col(f"_whole_{name}") for name in amounts}
    return local_totals.join(offsets, range_keys).select(
        *df.columns,
        *[expr.cast(dtypes[name]).alias(name) for name, expr in global_totals.items()],
    )


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    max_group_rows: int | None = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return ``median``, ``lower_middle``, ``low``, ``high`` and ``n_values`` per group for a non-null column.

    Value frequencies are counted before the shuffle, and the median is derived from the cumulative counts.
    The built-in ``median`` would hold each group's values in memory and return a double.
    """
    histogram = df.groupBy(*keys, value_column).agg(F.count("*").alias("n"))
    cumulative_counts = running_totals(
        histogram, keys, [value_column], {"n": F.col("n")}, max_group_rows
    )
    lower_middle = F.min(
        F.when(F.expr("2 * running_n >= total_n"), F.col(value_column))
    )
    upper_middle = F.min(F.when(F.expr("2 * running_n > total_n"), F.col(value_column)))
    return cumulative_counts.groupBy(*keys).agg(
        ((lower_middle + upper_middle) / 2).alias("median"),
        lower_middle.alias("lower_middle"),
        F.min(value_column).alias("low"),
        F.max(value_column).alias("high"),
        F.sum("n").alias("n_values"),
    )
