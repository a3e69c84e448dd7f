"""Pseudonymize personal data (PII) with keyed surrogates that are consistent across a corpus.

Every mention of an entity maps to the same surrogate. Candidates are derived from the secret key and
checked globally for collisions with real values and other entities' surrogates. The few entities that
collide are retried, and only their attempt numbers are joined back to the documents that mention them.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm import arrays
from fundflow.llm.documents import (
    unwrap_struct,
    select_id_and_text,
    join_by_text,
    text_digest,
)
from fundflow.llm.entities import find_mentions
from fundflow.llm.lookalikes import format_surrogate, is_listed_name, generate_surrogate
from fundflow.operators.joins import join_summary
from fundflow.operators.merge import union_all
from fundflow.session import materialize


def replace_personal_data(
    docs: DataFrame, key: bytes, count_as: str | None = "n_replaced"
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and store the replacement count in the ``count_as`` column.

    Covers email and IP addresses, phone, card, bank account and social security numbers, secrets, and
    names that start with a title or a listed given name. Initials and name particles are preserved.
    ``n_chars``, if present, is recomputed when the text changes.

    Text without PII, including null or empty text, is unchanged. Identical texts produce identical results
    regardless of id. Other columns pass through, except that an existing ``count_as`` column is
    overwritten. Empty input returns no rows.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")

    @F.arrow_udf("struct<text: string, n_replaced: long>")
    def pseudonymize(texts: pa.Array, retry_lists: pa.Array) -> pa.Array:
        results = [
            _replace_mentions(text.as_py() or "", key, retries.as_py() or [])
            for text, retries in zip(texts, retry_lists)
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "n_replaced": pa.int64()})
        )

    mentions = materialize(_detect_entities_by_text(docs))
    retried_entities = _resolve_collisions(
        materialize(mentions.select("kind", "value").distinct()), key
    )
    retries_by_digest = join_summary(
        mentions, retried_entities, ["kind", "value"]
    ).groupBy("digest")
    df = join_by_text(
        docs,
        retries_by_digest.agg(
            F.collect_set(F.struct("kind", "value", "attempt")).alias("retries")
        ),
    )
    updates = {"text": "coalesce(new.text, doc.text)"} | (
        {count_as: "new.n_replaced"} if count_as else {}
    )
    if "n_chars" in docs.columns:
        updates["n_chars"] = "coalesce(length(new.text), doc.n_chars)"
    df = df.withColumn("new", pseudonymize("doc.text", "retries"))
    return unwrap_struct(
        df.withColumns({name: F.expr(expr) for name, expr in updates.items()}), *updates
    )


def _detect_entities_by_text(docs: DataFrame) -> DataFrame:
    def detect_entities(chunk: pa.RecordBatch) -> dict:
        entities = {
            (digest, mention.kind, mention.value)
            for digest, text in zip(
                chunk["digest"].to_pylist(), chunk["text"].to_pylist()
            )
            for mention in find_mentions(text)
            if not is_listed_name(mention.value)
        }
        rows = pa.array(
            list(entities),
            pa.struct(
                {"digest": pa.binary(), "kind": pa.string(), "value": pa.string()}
            ),
        )
        return dict(zip(rows.type.names, rows.flatten()))

    texts = select_id_and_text(docs).select(text_digest("text").alias("digest"), "text")
    return arrays.map_chunks(
        texts, detect_entities, "digest binary, kind string, value string"
    )


def _resolve_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Return ``(kind, value, attempt)`` for entities whose first candidate surrogate was rejected."""
    return (
        union_all(list(_iter_rejected_candidates(entities, key)))
        .groupBy("kind", "value")
        .agg(F.count("*").alias("attempt"))
    )


def _iter_rejected_candidates(entities: DataFrame, key: bytes) -> Iterator[DataFrame]:
    """Yield each round's rejected entities. Real values and earlier rounds take priority, then the smallest entity."""

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        inputs = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array(
            [generate_surrogate(key, *entity) for entity in inputs], pa.string()
        )

    pending = entities
    reserved = entities.selectExpr("value AS surrogate")
    for attempt in count():
        candidates = materialize(
            pending.withColumn(
                "surrogate", generate_candidates("kind", "value", F.lit(attempt))
            )
        )
        mappings = candidates.selectExpr("surrogate", "struct(kind, value) AS entity")
        collisions = (
            mappings.unionByName(reserved, allowMissingColumns=True)
            .groupBy("surrogate")
            .agg(
                F.expr("IF(every(entity IS NOT NULL), min(entity), NULL) AS winner"),
                F.count("*").alias("n_claims"),
            )
            .filter("n_claims > 1")
        )
        pending = materialize(
            mappings.join(collisions, "surrogate")
            .filter("NOT entity <=> winner")
            .select("entity.*")
        )
        yield pending
        if pending.isEmpty():
            return
        reserved = reserved.union(candidates.select("surrogate"))


def _replace_mentions(
    text: str, key: bytes, retries: list[dict]
) -> tuple[str | None, int]:
    """Return the pseudonymized text (None if there are no mentions) and the mention count."""
    attempts = {(retry["kind"], retry["value"]): retry["attempt"] for retry in retries}
    mentions = find_mentions(text)
    parts = []
    prev_end = 0
    for start, end, kind, value in mentions:
        surrogate = generate_surrogate(key, kind, value, attempts.get((kind, value), 0))
        parts += text[prev_end:start], format_surrogate(
            text[start:end], kind, surrogate
        )
        prev_end = end
    return "".join([*parts, text[prev_end:]]) if mentions else None, len(mentions)
