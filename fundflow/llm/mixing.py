"""Mix sources to target weights by entropy balancing: Hainmueller, "Entropy Balancing for Causal Effects" (2012).

Entropy balancing picks the document sampling rates closest to uniform that meet each source's target word
count. They have the form ``min(max_copies, exp(multiplier[source] + tilts . traits))``, where ``traits`` are
covariates whose word-weighted means should match the corpus and ``tilts`` are their coefficients. Newton's method
minimizes the convex dual to fit the multipliers and coefficients, and the rates are rounded to copy counts.

The number of sources is unbounded. Per-source data stays in Spark, and only global aggregates reach the driver.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.documents import unwrap_struct, wrap_in_struct, split_words
from fundflow.operators.joins import join_lookup, join_summary
from fundflow.operators.ordering import number_rows, running_totals
from fundflow.session import materialize

# A covariate computed from a document struct and its word count. Null values are treated as 0.
Trait = Callable[[Column, Column], Column]

# L2 penalty on the coefficients. It relaxes covariate balance where that conflicts with the source targets.
_RIDGE = 0.01
_TOLERANCE = 1e-6
_ROUNDING = 1e-9
_MAX_PASSES = 200

# Approximates an infinite multiplier for a source that is either sampled at full capacity or excluded.
_EXTREME = 1e6


def log_size(doc: Column, size: Column) -> Column:
    """Return ``log(1 + size)``, the covariate that matches document length in the mix to the corpus."""
    return F.log1p(size)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    numbered = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place", start=0
    )
    return numbered.select(
        "source",
        F.lit(list(map(float, weights)))[F.col("place") % len(weights)].alias("weight"),
    )


@dataclass(frozen=True)
class Mix:
    """A fitted data mixture. ``sized`` has one row per document and ``sources`` has one row per source."""

    sized: DataFrame
    sources: DataFrame
    traits: Sequence[Trait]
    means: Sequence[float]
    tilts: Sequence[float]
    max_copies: int

    def plan(self) -> DataFrame:
        """Return the per-document sampling plan.

        Includes ``size``, the source's size and ``target``, ``rate``, ``copies`` and sampled word count (``taken``).
        """
        return self._with_copies(self.sized).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "rate",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample the fitted documents, returning one row per copy with columns unchanged."""
        with_copies = self._with_copies(_measure(docs, self.traits))
        return unwrap_struct(
            with_copies.withColumn(
                "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
            )
        )

    def centred_traits(self) -> list[Column]:
        """Return each covariate minus its word-weighted corpus mean."""
        return [F.col("traits")[index] - mean for index, mean in enumerate(self.means)]

    def with_rates(self, df: DataFrame) -> DataFrame:
        """Add the uncapped ``log_rate`` and capped ``rate``. Each row must include its source's ``multiplier``."""
        log_rate = sum(
            (
                coef * covariate
                for coef, covariate in zip(self.tilts, self.centred_traits())
            ),
            F.col("multiplier"),
        )
        rate = F.least(F.exp("log_rate"), F.lit(float(self.max_copies)))
        return df.withColumn("log_rate", log_rate).withColumn("rate", rate)

    def _with_copies(self, doc_stats: DataFrame) -> DataFrame:
        doc_rates = self.with_rates(
            join_lookup(doc_stats, self.sources, ["stratum"], salt_by="doc_id")
        )
        is_rounded_up = F.coalesce(
            _sampling_priority() <= F.col("cutoff"), F.lit(False)
        )
        copies = F.when(
            F.col("size") > 0, F.floor("rate") + is_rounded_up.cast("int")
        ).otherwise(0)
        return doc_rates.withColumn("copies", copies.cast("int"))


def fit_mix(
    docs: DataFrame,
    weights: DataFrame,
    epochs: float,
    max_copies: int,
    traits: Sequence[Trait] = (log_size,),
) -> Mix:
    """Allocate ``epochs`` times the corpus word count across sources by ``weights``, a ``(source, weight)`` table.

    Each document is sampled at most ``max_copies`` times, and any source's shortfall is redistributed to the
    others. Each source ends within half a document of its target, and results are deterministic.

    Null is treated as a regular source. Sources without a weight and null or empty texts are excluded.
    Rows with the same id, source and text are rounded together as one document. Other columns are
    ignored unless a covariate reads them, and empty input returns an empty mix.
    """
    doc_stats = materialize(_measure(docs, traits).drop("doc"))
    cells = materialize(
        doc_stats.groupBy("stratum", "traits").agg(F.sum("size").alias("n_words"))
    )
    sums = [
        F.sum(F.col("n_words") * F.col("traits")[index]) for index in range(len(traits))
    ]
    n_words, *covariate_sums = (
        value or 0 for value in cells.agg(F.sum("n_words"), *sums).first()
    )

    weights = weights.groupBy(_stratum(F.col("source"))).agg(
        F.sum("weight").alias("weight")
    )
    sources = (
        cells.groupBy("stratum")
        .agg(F.sum("n_words").alias("source_size"))
        .join(weights, "stratum", "left")
    )
    sources = _set_targets(
        materialize(sources.fillna({"weight": 0})), epochs * n_words, max_copies
    )
    initial_multiplier = (
        F.when(F.col("target") <= 0, -_EXTREME)
        .when(F.col("target") >= max_copies * F.col("source_size"), _EXTREME)
        .otherwise(F.log(F.col("target") / F.col("source_size")))
    )
    means = [total / max(n_words, 1) for total in covariate_sums]
    mix = Mix(
        doc_stats,
        sources.withColumn("multiplier", initial_multiplier),
        traits,
        means,
        [0.0] * len(traits),
        max_copies,
    )
    return _set_cutoffs(
        _solve_dual(mix, cells, epochs * n_words) if epochs * n_words else mix
    )


def _stratum(source: Column) -> Column:
    """Encode the source as a non-null join key."""
    return F.concat_ws(":", F.lit(""), source.cast("string")).alias("stratum")


def _measure(docs: DataFrame, traits: Sequence[Trait]) -> DataFrame:
    doc, size = F.col("doc"), F.col("size")
    values = [
        F.coalesce(trait(doc, size).cast("double"), F.lit(0.0)) for trait in traits
    ]
    # Use a hash instead of a random number so sampling is deterministic across runs and task retries.
    draw = (
        F.shiftrightunsigned(F.xxhash64("doc.doc_id", "doc.text"), 12) + 0.5
    ) / 2.0**52
    with_size = wrap_in_struct(docs).select(
        "doc",
        F.explode(F.array(F.size(split_words("doc.text")).cast("long"))).alias("size"),
    )
    return with_size.select(
        "*",
        "doc.doc_id",
        "doc.source",
        _stratum(doc["source"]),
        F.array(*values).cast("array<double>").alias("traits"),
        draw.alias("draw"),
    )


def _set_targets(sources: DataFrame, word_budget: float, max_copies: int) -> DataFrame:
    """Set source targets by water-filling: raise the words per unit weight until uncapped sources fill the budget."""
    capacity = max_copies * F.col("source_size")
    level = 0.0
    while True:
        is_capped = capacity <= level * F.col("weight")
        sums = [
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ]
        capped_words, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    return sources.select(
        "stratum",
        "source_size",
        F.least(capacity, level * F.col("weight")).alias("target"),
    )


@dataclass(frozen=True)
class _NewtonState:
    """An iterate of the dual problem and its Newton step."""

    mix: Mix
    dual: float
    error: float
    tilt_step: np.ndarray

    def advance(self, step_size: float) -> Mix:
        """Return the mix after a Newton step scaled by ``step_size``. Multiplier steps derive from ``tilt_step``."""
        residual = sum(
            (
                F.col(f"cross_{i}") * step
                for i, step in enumerate(self.tilt_step.tolist())
            ),
            F.col("excess"),
        )
        multiplier = F.col("multiplier") - step_size * residual / F.col("curvature")
        sources = self.mix.sources.select(
            "stratum", "source_size", "target", multiplier.alias("multiplier")
        )
        return replace(
            self.mix,
            sources=sources,
            tilts=(self.mix.tilts + step_size * self.tilt_step).tolist(),
        )


def _solve_dual(mix: Mix, cells: DataFrame, word_budget: float) -> Mix:
    """Minimize the dual using Newton's method with backtracking line search."""
    current = _evaluate_dual(mix, cells, word_budget)
    step_size = 1.0
    for _ in range(_MAX_PASSES):
        if current.error <= _TOLERANCE:
            return current.advance(0.0)
        trial = _evaluate_dual(current.advance(step_size), cells, word_budget)
        is_lower = trial.dual <= current.dual + _ROUNDING * word_budget
        current, step_size = (trial, 1.0) if is_lower else (current, step_size / 2)
    raise ValueError(
        f"The mix is still off by {current.error:.2g} after {_MAX_PASSES} passes. Scale the traits down"
    )


def _evaluate_dual(mix: Mix, cells: DataFrame, word_budget: float) -> _NewtonState:
    """Compute the dual objective, gradient and Hessian in one pass over ``cells``.

    Each document has one source, so the multiplier block of the Hessian is diagonal. Eliminating it
    per source (the Schur complement) leaves a system with one equation per covariate.
    """
    covariates = mix.centred_traits()
    indices = range(len(mix.traits))
    expected_words = F.col("n_words") * F.col("rate")
    log_cap_ratio = F.col("log_rate") - math.log(mix.max_copies)
    uncapped_words = F.when(log_cap_ratio < 0, expected_words).otherwise(0.0)
    sums = (
        mix.with_rates(join_summary(cells, mix.sources, ["stratum"]))
        .groupBy(*mix.sources.columns)
        .agg(
            F.sum(expected_words * (1 + F.greatest(log_cap_ratio, F.lit(0.0)))).alias(
                "potential"
            ),
            (F.sum(expected_words) - F.col("target")).alias("excess"),
            F.sum(uncapped_words).alias("curvature"),
            *[
                F.sum(expected_words * covariates[i]).alias(f"drift_{i}")
                for i in indices
            ],
            *[
                F.sum(uncapped_words * covariates[i]).alias(f"cross_{i}")
                for i in indices
            ],
            *[
                F.sum(uncapped_words * covariates[i] * covariates[j]).alias(
                    f"inner_{i}_{j}"
                )
                for i in indices
                for j in indices
            ],
        )
    )
    # Capped documents add no curvature. This lower bound limits the step to 1 for a fully capped source.
    sums = materialize(
        sums.withColumn("curvature", F.expr("greatest(curvature, abs(excess), 1e-9)"))
    )
    hessian_exprs = [
        f"sum(inner_{i}_{j} - cross_{i} * cross_{j} / curvature)"
        for i in indices
        for j in indices
    ]
    dual, error, drift, correction, hessian = sums.selectExpr(
        "sum(potential - multiplier * target)",
        "max(abs(excess) / greatest(target, 1))",
        f"array({', '.join(f'sum(drift_{i})' for i in indices)})",
        f"array({', '.join(f'sum(cross_{i} * excess / curvature)' for i in indices)})",
        f"array({', '.join(hessian_exprs)})",
    ).first()

    coefs = np.array(mix.tilts)
    ridge = _RIDGE * word_budget
    gradient = np.array(drift) + ridge * coefs
    hessian = np.reshape(hessian, (len(coefs), len(coefs))) + ridge * np.eye(len(coefs))
    return _NewtonState(
        replace(mix, sources=sums),
        dual=dual + ridge * (coefs @ coefs) / 2,
        error=max(error, np.abs(gradient).max(initial=0) / word_budget),
        tilt_step=np.linalg.solve(hessian, np.array(correction) - gradient),
    )


def _sampling_priority() -> Column:
    """Return the Pareto sampling sort key. Rates with a larger fractional part tend to be rounded up first.

    The key is null for integer rates, which are never rounded up.
    """
    fraction = F.col("rate") - F.floor("rate")
    return F.try_divide(F.col("draw") * (1 - fraction), (1 - F.col("draw")) * fraction)


def _set_cutoffs(mix: Mix) -> Mix:
    """Set each source's priority cutoff for rounding up so its sampled word count is closest to its target."""
    doc_rates = mix.with_rates(
        join_lookup(mix.sized, mix.sources, ["stratum"], salt_by="doc_id")
    )
    candidates = doc_rates.groupBy(
        "stratum", "target", _sampling_priority().alias("priority")
    ).agg(
        F.sum("size").alias("extra"),
        F.sum(F.col("size") * F.floor("rate")).alias("whole"),
    )
    sum_columns = {"extra": F.col("extra"), "whole": F.col("whole")}
    candidates = running_totals(
        materialize(candidates),
        ["stratum"],
        [F.asc_nulls_last("priority")],
        sum_columns,
        max_group_rows=0,
    )
    rounded_up = candidates.filter("total_whole + running_extra - extra / 2 <= target")
    cutoffs = rounded_up.groupBy("stratum").agg(F.max("priority").alias("cutoff"))
    return replace(mix, sources=mix.sources.join(cutoffs, "stratum", "left"))
