"""Toxicity scoring with k-nearest neighbors and exact TF-IDF cosine similarity.

A few abusive words are diluted in the vector of a long text, so only terms associated with toxic labels
get their own dimension. All other terms share one, relative to which an isolated toxic word has less
weight than sustained abuse. Neighbor votes are weighted by similarity and calibrated to a probability
by a logistic regression fitted on the training examples' leave-one-out votes.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm import arrays
from fundflow.llm.block_max import BlockMaxIndex, SparseVector
from fundflow.llm.documents import select_id_and_text, text_digest
from fundflow.session import materialize

# A term is a word or its prefix of this length, which serves as a stem for matching inflected forms.
STEM_LENGTH = 5

# Added to each text's out-of-vocabulary count so that a very short insult is still similar to longer examples.
PADDING_TERMS = 100

# Feature selection thresholds: a term must multiply the odds of toxicity by at least this ratio, and its
# G statistic must be significant at p = 0.0001.
_MIN_ODDS_RATIO = 20
_MIN_G_STATISTIC = 15.14

# Longer runs of word characters are split into several words, which bounds term length.
_WORD_PATTERN = re.compile(r"\w{1,64}")
_EVIDENCE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "toxic": pa.int32(), "similarity": pa.float64()}
)
_N_EVIDENCE = 3


class ToxicityModel:
    """A k-NN classifier holding the indexed examples, IDF weights and logistic calibration coefficients."""

    def __init__(
        self, terms: Sequence[str], idf: np.ndarray, examples: pa.Table, k: int
    ):
        self.numbers = _build_term_index(terms)
        self._idf = idf
        self._k = k
        vectors = [
            self.vector(np.array(counts, np.int64))
            for counts in examples["counts"].to_pylist()
        ]
        min_term_ids = [vector.terms.min(initial=len(terms)) for vector in vectors]
        order = np.argsort(min_term_ids, kind="stable")
        self.vectors = [vectors[i] for i in order]
        self.doc_ids = examples["doc_id"].to_numpy()[order]
        self.labels = examples["toxic"].to_numpy()[order]
        self._index = BlockMaxIndex(self.vectors, len(idf))
        votes = [self._votes_of_others(i) for i in range(len(order))]
        self._curve = _fit_logistic(np.reshape(votes, (-1, 2)), self.labels)

    def vector(self, counts: np.ndarray) -> SparseVector:
        """Build an L2-normalized TF-IDF vector from (term id, count) pairs, using sublinear term frequency."""
        term_ids, counts = counts.reshape(-1, 2).T
        weights = (1 + np.log(counts)) * self._idf[term_ids]
        return SparseVector(term_ids, weights / np.sqrt(weights @ weights))

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Return the text's toxicity score and the id, label and similarity of its nearest neighbors."""
        neighbors, similarities = self._index.nearest(
            self.vector(term_counts(text, self.numbers)), self._k
        )
        evidence = list(
            zip(
                self.doc_ids[neighbors].tolist(),
                self.labels[neighbors].tolist(),
                similarities.tolist(),
            )
        )
        return _sigmoid(self._votes(neighbors, similarities) @ self._curve), evidence

    def _votes(self, neighbors: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        """Return a bias term and the toxic vote share, weighted by squared cosine and smoothed by one clean vote."""
        weights = similarities**2
        return np.array([1.0, weights @ self.labels[neighbors] / (weights.sum() + 1)])

    def _votes_of_others(self, example_index: int) -> np.ndarray:
        neighbors, similarities = self._index.nearest(
            self.vectors[example_index], self._k + 1
        )
        other_indices = np.flatnonzero(neighbors != example_index)[: self._k]
        return self._votes(neighbors[other_indices], similarities[other_indices])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 30_000,
    max_terms: int = 5_000,
    max_postings: int = 1_000_000,
) -> ToxicityModel:
    """Fit a model on ``labels``, a ``(doc_id, toxic)`` table. Document frequencies are computed over all ``docs``.

    Training examples are a hash-based sample of at most ``max_examples`` labeled ids, truncated so their
    vectors total at most ``max_postings`` entries. With ``max_terms``, this bounds the broadcast model's size.

    Null labels and ids are ignored. Identical texts are deduplicated into one example, toxic if any copy is.
    """
    examples = materialize(_sample_examples(docs, labels, max_examples))
    terms = _select_toxic_terms(examples, max_terms)
    term_index = _build_term_index(terms)

    def count_terms(chunk: pa.RecordBatch) -> dict:
        counts = [
            term_counts(text, term_index).ravel() for text in chunk["text"].to_pylist()
        ]
        other_columns = {
            name: chunk[name] for name in chunk.column_names if name != "text"
        }
        return other_columns | {"counts": pa.array(counts, pa.list_(pa.int64()))}

    counts_df = arrays.map_chunks(
        examples,
        count_terms,
        "digest binary, doc_id long, toxic int, counts array<long>",
    )
    n_postings = F.sum(F.size("counts") / 2 + 1).over(Window.orderBy("digest"))
    train_df = counts_df.withColumn("n_postings", n_postings).filter(
        F.col("n_postings") <= max_postings
    )
    return ToxicityModel(
        terms, _compute_idf(docs, term_index), train_df.toArrow().sort_by("digest"), k
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the nearest neighbors as ``evidence`` for each input row.

    The score depends only on the text. Text with no vocabulary terms, including null or empty text, has
    no evidence and gets the fitted baseline score (0.5 if there are no training examples). Other columns
    are ignored, no shuffle is needed, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        scores, neighbor_lists = zip(
            *map(broadcast_model.value.judge, chunk["text"].to_pylist())
        )
        evidence = pa.array(
            [neighbors[:_N_EVIDENCE] for neighbors in neighbor_lists],
            pa.list_(_EVIDENCE_TYPE),
        )
        return {
            "doc_id": chunk["doc_id"],
            "score": np.array(scores),
            "evidence": evidence,
        }

    schema = "doc_id long, score double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>"
    return arrays.map_chunks(select_id_and_text(docs), score_chunk, schema)


def term_counts(text: str, term_index: Mapping[str, int]) -> np.ndarray:
    """Return (term id, count) rows for the text's vocabulary terms and, if any, a padded out-of-vocabulary row."""
    terms = _extract_terms(text)
    rows = sorted(
        (term_index[term], count)
        for term, count in Counter(filter(term_index.__contains__, terms)).items()
    )
    if rows:
        rows.append(
            (
                len(term_index),
                PADDING_TERMS + len(terms) - sum(count for _, count in rows),
            )
        )
    return np.array(rows, np.int64).reshape(-1, 2)


def _extract_terms(text: str) -> list[str]:
    words = _WORD_PATTERN.findall(text.lower())
    return words + [word[:STEM_LENGTH] for word in words if len(word) > STEM_LENGTH]


def _build_term_index(terms: Sequence[str]) -> dict[str, int]:
    return {term: term_id for term_id, term in enumerate(terms)}


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    sample = labels_by_doc.agg(
        F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic")
    )
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = (
        select_id_and_text(docs)
        .join(F.broadcast(sample), "doc_id")
        .groupBy(text_digest("text").alias("digest"), "text")
    )
    return texts.agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most strongly associated with toxic labels, using the G-test."""

    def count_docs_per_term(chunk: pa.RecordBatch) -> dict:
        doc_freqs = [Counter(), Counter()]
        for text, toxic in zip(chunk["text"].to_pylist(), chunk["toxic"].to_pylist()):
            doc_freqs[toxic].update(set(_extract_terms(text)))
        terms = list(doc_freqs[0].keys() | doc_freqs[1].keys())
        n_clean, n_toxic = (
            pa.array([counts.get(term, 0) for term in terms], pa.int64())
            for counts in doc_freqs
        )
        return {
            "term": pa.array(terms, pa.string()),
            "n_clean": n_clean,
            "n_toxic": n_toxic,
        }

    n_examples, n_toxic = examples.selectExpr(
        "count(*)", "zeroifnull(sum(toxic))"
    ).first()
    if not 0 < n_toxic < n_examples:
        return []
    toxic_rate = n_toxic / n_examples
    n_with_term = "(n_toxic + n_clean)"
    n_without_term = f"({n_examples} - n_toxic - n_clean)"
    cells = {
        "n_toxic": f"{toxic_rate}D * {n_with_term}",
        "n_clean": f"{1 - toxic_rate}D * {n_with_term}",
        f"({n_toxic} - n_toxic)": f"{toxic_rate}D * {n_without_term}",
        f"({n_examples - n_toxic} - n_clean)": f"{1 - toxic_rate}D * {n_without_term}",
    }
    g_statistic = " + ".join(
        f"IF({observed} > 0, 2 * {observed} * ln({observed} / ({expected})), 0)"
        for observed, expected in cells.items()
    )
    top_terms = (
        arrays.map_chunks(
            examples, count_docs_per_term, "term string, n_clean long, n_toxic long"
        )
        .groupBy("term")
        .agg(F.sum("n_clean").alias("n_clean"), F.sum("n_toxic").alias("n_toxic"))
        .withColumn("association", F.expr(g_statistic))
        .filter(
            f"association >= {_MIN_G_STATISTIC} AND n_toxic * {1 - toxic_rate}D >= {_MIN_ODDS_RATIO * toxic_rate}D * n_clean"
        )
        .orderBy(F.desc("association"), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _compute_idf(docs: DataFrame, term_index: Mapping[str, int]) -> np.ndarray:
    def count_docs_per_term(chunk: pa.RecordBatch) -> dict:
        term_ids = [
            term_counts(text, term_index)[:, 0] for text in chunk["text"].to_pylist()
        ]
        return dict(
            zip(
                ("term", "n_holders"),
                np.unique(np.concatenate(term_ids), return_counts=True),
            )
        )

    partial_counts = arrays.map_chunks(
        select_id_and_text(docs), count_docs_per_term, "term long, n_holders long"
    )
    doc_freqs = np.zeros(len(term_index) + 1)
    for term_id, count in partial_counts.groupBy("term").sum("n_holders").collect():
        doc_freqs[term_id] = count
    # The out-of-vocabulary dimension is treated as present in every document, so it gets the minimum IDF.
    return np.append(1 + np.log((1 + docs.count()) / (1 + doc_freqs[:-1])), 1.0)


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression by Newton's method. A small L2 penalty keeps coefficients finite on separable data."""
    coefficients = np.zeros(features.shape[1])
    penalty = 0.1
    for _ in range(25):
        scores = _sigmoid(features @ coefficients)
        hessian = (features.T * scores * (1 - scores)) @ features + penalty * np.eye(
            len(coefficients)
        )
        coefficients -= np.linalg.solve(
            hessian, features.T @ (scores - labels) + penalty * coefficients
        )
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
