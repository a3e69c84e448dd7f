"""Rule-based document quality filtering using precomputed metrics and a failure bitmask.

The metrics table holds each document's metrics and one bit per failed rule. Persist it to evaluate new
policies or run ablations without rescanning the text. Only built-in Spark expressions are used.
"""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.documents import (
    WORD_PATTERN,
    bind_once,
    unwrap_struct,
    wrap_in_struct,
    or_empty,
    split_words,
)

# Failure condition for each rule. Order determines the bit position, so append new rules at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
    "short_lines": "n_words < 4 * n_lines",
}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Reject a document that fails any ``fatal`` rule, or more than ``max_minor`` of the ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    max_minor: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        n_minor = F.bit_count(failures.bitwiseAND(rule_mask(self.minor)))
        return (failures.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_minor <= self.max_minor
        )


BASE_POLICY = Policy(1, fatal=("few_words", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "shouting", "few_letters"),
    minor=("odd_word_length", "repeated_lines", "short_lines"),
    max_minor=1,
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and the ``failures`` bitmask for each input row.

    A null or empty text has all-zero metrics and fails ``few_words``. Rows are evaluated independently, so
    null ids and duplicate rows pass through. Other columns are ignored, and empty input returns no rows.
    """
    return _evaluate_rules(docs.select("doc_id", _compute_measurements("text")))


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Evaluate the policy and add the ``kept`` and ``policy_version`` columns."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy_version": F.lit(policy.version),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns. No shuffle is required."""
    metrics = _evaluate_rules(
        wrap_in_struct(docs).select("doc", _compute_measurements("doc.text"))
    )
    return unwrap_struct(apply_policy(metrics, policy).filter("kept"))


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Compute the effect of removing each rule from the policy, omitting rules with no failures.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` and ``words_regained`` count the documents
    and words that would pass without it. ``always_with`` lists the other rules that all failing documents also fail.
    """
    rules = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.lit(rule_mask([name])).alias("bit"))
            for name in RULES
        ]
    )
    failures, bit = F.col("failures"), F.col("bit")
    other_failures = failures.bitwiseXOR(bit)
    is_regained = policy.keeps(other_failures) & ~policy.keeps(failures)
    totals = (
        _count_failure_patterns(metrics)
        .select("*", F.inline(rules))
        .filter(failures.bitwiseAND(bit) != 0)
        .groupBy("rule")
        .agg(
            F.sum("n_documents").alias("n_failed"),
            F.sum(F.when(is_regained, F.col("n_documents")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(F.when(is_regained, F.col("n_words")).otherwise(0)).alias(
                "words_regained"
            ),
            F.bit_and(other_failures).alias("always_with"),
        )
    )
    cooccurring_rules = F.filter(
        rules, lambda rule: F.col("always_with").bitwiseAND(rule["bit"]) != 0
    )
    return totals.withColumn("always_with", cooccurring_rules["rule"])


def compare_policies(metrics: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Return ``n_documents`` and ``n_words`` grouped by the two policies' results, ``kept_before`` and ``kept_after``."""
    group_cols = [
        old.keeps(F.col("failures")).alias("kept_before"),
        new.keeps(F.col("failures")).alias("kept_after"),
    ]
    totals = [F.sum(name).alias(name) for name in ("n_documents", "n_words")]
    return _count_failure_patterns(metrics).groupBy(*group_cols).agg(*totals)


def _count_failure_patterns(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("failures").agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _evaluate_rules(metrics: DataFrame) -> DataFrame:
    failure_bits = [
        F.shiftleft(F.expr(condition).cast("long"), bit)
        for bit, condition in enumerate(RULES.values())
    ]
    return metrics.withColumn("failures", reduce(operator.add, failure_bits))


def _compute_measurements(text_col: str) -> Column:
    """Return all metric columns as a generator expression, so downstream filters cannot make Spark recompute them."""
    text = or_empty(text_col)

    def build_metrics_struct(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(tokens) > 3, _count_repeated_words(tokens)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return F.inline(
        F.zip_with(
            F.array(split_words(text)), F.array(non_blank_lines), build_metrics_struct
        )
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by trigrams that occur more than once. Sorting makes duplicate trigrams adjacent."""

    def trigram_with_position(pos: Column) -> Column:
        return F.concat_ws(
            " ", tokens[pos], tokens[pos + 1], tokens[pos + 2], pos.cast("string")
        )

    def find_duplicates(entries: Column) -> Column:
        def filter_adjacent_matches(trigrams: Column) -> Column:
            return F.filter(
                entries,
                lambda _, i: trigrams[i].isin(
                    F.get(trigrams, i - 1), F.get(trigrams, i + 1)
                ),
            )

        return bind_once(
            F.transform(entries, lambda entry: F.substring_index(entry, " ", 3)),
            filter_adjacent_matches,
        )

    sorted_entries = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(tokens) - 3), trigram_with_position)
    )
    duplicates = bind_once(sorted_entries, find_duplicates)
    positions = F.transform(
        duplicates, lambda entry: F.substring_index(entry, " ", -1).cast("int")
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(positions, lambda pos: F.array(pos, pos + 1, pos + 2))
            )
        )
    )
