"""Entry points that run each corpus operator with production settings, given a SparkSession and a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm import mixing, quality
from fundflow.llm.documents import (
    select_id_and_text,
    read_documents,
    read_labels,
    split_words,
)
from fundflow.llm.lempel_ziv import remove_repeated_words
from fundflow.llm.licenses import scan_licenses
from fundflow.llm.near_duplicates import Nearness, group_near_duplicates
from fundflow.llm.suffix_arrays import remove_repeated_bytes
from fundflow.llm.surrogates import replace_personal_data
from fundflow.llm.toxicity import fit_toxicity, score_toxicity
from fundflow.llm.unigram import Vocabulary, encode_documents

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.fundflow.surrogate.secret"


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the configured pseudonymization key. If unset, warn and fall back to a non-secret key for trial runs."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key.encode()
    logging.getLogger(__name__).warning(
        "Set %s, or surrogates can be traced back", SURROGATE_KEY_SETTING
    )
    return b"trial run"


def fit_standard_mix(docs: DataFrame) -> mixing.Mix:
    """Fit a 1.5-epoch data mix with source weights cycling through 5, 2, 1 and at most two copies per document."""
    return mixing.fit_mix(
        docs, mixing.assign_cyclic_weights(docs, (5, 2, 1)), epochs=1.5, max_copies=2
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and report whether its token ids decode back to the original text."""
    encoded = encode_documents(
        select_id_and_text(read_documents(spark, data_dir)),
        Vocabulary.load(model_path),
        verify=True,
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trips")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and results under the base and current policies."""
    metrics = quality.apply_policy(
        quality.compute_quality_metrics(read_documents(spark, data_dir))
    )
    metrics = metrics.withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(F.col("failures"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics.select(*leading_cols, *metrics.drop(*leading_cols).columns)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus with PII replaced by surrogate values."""
    return replace_personal_data(
        read_documents(spark, data_dir), get_surrogate_key(spark)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in the standard mix."""
    return fit_standard_mix(read_documents(spark, data_dir)).plan()


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, returning each document's removed spans and a digest of the remaining words."""
    digest = F.sha2(F.array_join(split_words("text"), " "), 256).alias("kept_sha256")
    deduplicated = remove_repeated_words(read_documents(spark, data_dir), window=20)
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "spans")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at an 85% Jaccard similarity threshold on three-word shingles."""
    return group_near_duplicates(
        read_documents(spark, data_dir), Nearness(shingle_words=3, min_percent=85)
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte windows seen in earlier documents, returning the removed spans and a digest of the remainder."""
    return remove_repeated_bytes(read_documents(spark, data_dir), window=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of the ids for evaluation."""
    held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_labels(spark, data_dir).filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )
