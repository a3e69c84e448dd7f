"""Not-null, unique key and foreign key checks, run before rows are written.

The ``flag_*`` checks can be chained. Each records a violation in the ``defect`` column unless an
earlier check has already set it, so a row with a null ``defect`` has passed every check.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.operators.joins import broadcast_if_small, join_summary
from fundflow.operators.merge import union_all
from fundflow.session import materialize


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows with their rejection ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def missing_columns(required_columns: Sequence[str]) -> Column:
    """Return an array column listing the required columns that are null in each row."""
    return F.array_compact(
        F.array(*[F.when(F.col(name).isNull(), name) for name in required_columns])
    )


def flag_missing(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Flag rows in which a required column is null."""
    return _flag_defects(
        df,
        *[F.when(F.col(name).isNull(), f"missing {name}") for name in required_columns],
    )


def flag_unknown_ids(
    df: DataFrame, id_columns: Sequence[str], known_ids: DataFrame
) -> DataFrame:
    """Flag rows with a non-null ID that is not in ``known_ids``, which must be a single column of unique IDs."""
    for name in id_columns:
        joined = df.join(
            known_ids.toDF(name).withColumn("_known", F.lit(True)), name, "left"
        )
        is_unknown = F.col(name).isNotNull() & F.col("_known").isNull()
        df = _flag_defects(joined, F.when(is_unknown, f"unknown {name}")).drop("_known")
    return df


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Flag rows that duplicate the key of an unflagged row that sorts earlier by ``order_by``.

    Rows with identical key and ordering values are deduplicated to one. Unique keys are only counted
    and skip the remaining work.
    """
    df = _flag_defects(df, F.lit(None).cast("string"))
    duplicate_keys = broadcast_if_small(
        df.groupBy(*keys).count().filter("count > 1").drop("count")
    )
    if duplicate_keys.isEmpty():
        return df
    duplicates = df.join(duplicate_keys, list(keys), "left_semi").dropDuplicates(
        list({*keys, *order_by})
    )
    first_valid = (
        duplicates.filter("defect IS NULL")
        .groupBy(*keys)
        .agg(F.min(F.struct(*order_by)).alias("_first"))
    )
    is_later = F.struct(*order_by) > F.col("_first")
    flagged = _flag_defects(
        join_summary(duplicates, first_valid, keys, "left"),
        F.when(is_later, f"repeated {', '.join(keys)}"),
    )
    return union_all(
        [df.join(duplicate_keys, list(keys), "left_anti"), flagged.drop("_first")]
    )


def _flag_defects(df: DataFrame, *defects: Column) -> DataFrame:
    existing_defects = [F.col("defect")] if "defect" in df.columns else []
    return df.withColumn("defect", F.coalesce(*existing_defects, *defects))


def validate_rows(flagged: DataFrame) -> ValidationResult:
    """Reject rows that have a defect and accept the rest."""
    return _split_valid_rejected(flagged.withColumnRenamed("defect", "reason"))


def validate_batches(flagged: DataFrame, batch_keys: Sequence[str]) -> ValidationResult:
    """Reject an entire batch if any of its rows is flagged. Other batches are unaffected."""
    reason = F.concat(F.lit("batch has a row with "), F.min("defect")).alias("reason")
    failed_batches = (
        flagged.filter("defect IS NOT NULL").groupBy(*batch_keys).agg(reason)
    )
    return _split_valid_rejected(
        materialize(
            join_summary(flagged.drop("defect"), failed_batches, batch_keys, "left")
        )
    )


def _split_valid_rejected(df: DataFrame) -> ValidationResult:
    return ValidationResult(
        df.filter("reason IS NULL").drop("reason"), df.filter("reason IS NOT NULL")
    )
