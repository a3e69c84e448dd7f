"""Near-duplicate detection using locality-sensitive hashing (LSH) and exact Jaccard verification.

Identical texts collapse into one graph node. Nodes whose sketches match in a band share an LSH bucket.
Each is compared only with its bucket's centre node, so the cost stays linear even for very large clusters.
A bucket that still spans multiple components may contain undiscovered edges. Prefix filtering finds all
remaining edges among its nodes, without capping bucket sizes or running an all-pairs comparison.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm import arrays, sketches
from fundflow.llm.documents import (
    unwrap_struct,
    select_id_and_text,
    join_by_text,
    text_digest,
)
from fundflow.operators.graph import connected_components
from fundflow.operators.joins import join_lookup, join_summary, salted_join
from fundflow.session import materialize

_HOSTS_PER_TASK = 100


@dataclass(frozen=True)
class Nearness:
    """Shingling and LSH settings. Near-duplicates have a Jaccard similarity of at least ``min_percent`` percent.

    The number of bands is chosen so that a pair exactly at the threshold is missed with probability
    at most ``miss_rate``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    rows_per_band: int = 6
    miss_rate: float = 1e-6

    @property
    def n_bands(self) -> int:
        """The number of LSH bands. Each text is assigned to one bucket per band."""
        return sketches.required_band_count(
            self.min_percent / 100, self.rows_per_band, self.miss_rate
        )


def group_near_duplicates(
    docs: DataFrame, nearness: Nearness = Nearness()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the minimum id in the connected component, and that document is marked ``kept``.
    Null or empty texts never match. Null ids sort last, and duplicate rows get identical results. Other
    columns are ignored, and empty input returns no rows.
    """
    doc_digests = select_id_and_text(docs).select(
        "doc_id", text_digest("text").alias("digest")
    )
    clustered = join_summary(
        doc_digests, _cluster_distinct_texts(docs, nearness), ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "zeroifnull(n_shingles) AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
    )
    return clustered.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(docs: DataFrame, nearness: Nearness = Nearness()) -> DataFrame:
    """Keep the row with the minimum id in each cluster, preserving all its columns.

    Exactly one row per cluster is kept, even with duplicate rows or ids. Rows without words are always kept.
    """
    duplicate_texts = _cluster_distinct_texts(docs, nearness).filter(
        "n_rows > 1 OR NOT is_chosen"
    )
    joined = join_by_text(
        docs, duplicate_texts.select("digest", "component_id", "is_chosen")
    )
    representatives = joined.filter(
        "is_chosen AND doc.doc_id <=> component_id"
    ).dropDuplicates(["digest"])
    return unwrap_struct(
        joined.filter("is_chosen IS NULL").unionByName(representatives)
    )


def _cluster_distinct_texts(docs: DataFrame, nearness: Nearness) -> DataFrame:
    """Cluster the distinct texts that contain at least one word.

    Return ``digest``, ``n_rows``, ``n_shingles``, ``component_id`` and ``is_chosen`` for each text.
    """
    docs = select_id_and_text(docs).withColumn("digest", text_digest("text"))
    nodes = materialize(_build_node_sketches(docs, nearness))
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(join_summary(node_buckets, bucket_sizes, ["bucket"]))
    candidates = nodes.select("node", "digest").join(
        members.select("node").distinct(), "node"
    )
    texts = join_lookup(docs, candidates, ["digest"], salt_by="doc_id").select(
        "node", "text"
    )
    texts = materialize(texts.dropDuplicates(["node"]))

    components = connected_components(
        _confirm(_pair_with_bucket_centres(members), texts, nearness)
    )
    unresolved = materialize(_find_unresolved_nodes(members, components))
    if not unresolved.isEmpty():
        new_edges = _confirm(
            _find_prefix_candidates(texts.join(unresolved, "node"), nearness),
            texts,
            nearness,
        )
        components = connected_components(new_edges.union(components))

    nodes = _with_component(nodes, components)
    representatives = nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id"),
        F.expr("min(struct(least_id IS NULL, least_id, digest)).digest AS chosen"),
    )
    return join_summary(nodes, representatives, ["component"]).selectExpr(
        "digest", "n_rows", "n_shingles", "component_id", "digest = chosen AS is_chosen"
    )


def _build_node_sketches(docs: DataFrame, nearness: Nearness) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        hashes, offsets = sketches.hash_shingles(batch["text"], nearness.shingle_words)
        signatures = sketches.compute_sketches(
            hashes, offsets, nearness.n_bands * nearness.rows_per_band
        )
        band_keys = sketches.compute_band_keys(signatures, nearness.rows_per_band)
        buckets = arrays.to_list_array(
            band_keys.ravel(), np.arange(len(offsets)) * nearness.n_bands
        )
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "n_shingles": np.diff(offsets),
            "buckets": buckets,
        }

    return (
        arrays.map_chunks(
            docs,
            sketch_batch,
            "doc_id long, digest binary, n_shingles long, buckets array<long>",
        )
        .filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("least_id"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each node with its bucket's centre: the node with the most LSH collisions overall, often the original."""
    collisions = members.groupBy("node").agg(F.sum("size").alias("n_mates"))
    centres = (
        members.join(collisions, "node")
        .groupBy("bucket")
        .agg(F.expr("max(struct(n_mates, node)).node AS other"))
    )
    return (
        join_summary(members, centres, ["bucket"])
        .filter("node != other")
        .select("node", "other")
        .distinct()
    )


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for buckets that span multiple components and still have unverified pairs."""
    members = _with_component(members.filter("size > 2"), components)
    bucket_flags = members.groupBy("bucket").agg(
        F.expr("min(component) < max(component) AS is_split")
    )
    return (
        join_summary(members, bucket_flags.filter("is_split"), ["bucket"])
        .select("node", "component")
        .distinct()
    )


def _find_prefix_candidates(texts: DataFrame, nearness: Nearness) -> DataFrame:
    """Generate cross-component candidate pairs using prefix filtering.

    With shingles sorted by ascending document frequency, ``n_left`` at the first shared shingle is an
    upper bound on the overlap. A matching pair must therefore share a shingle that is in both prefixes
    (the rarest shingles of each text) and in roughly the first half of the smaller text's prefix. This
    prunes pairs that share only template boilerplate.
    """

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        hashes, offsets = sketches.hash_shingles(batch["text"], nearness.shingle_words)
        columns = {
            "n_shingles": np.diff(offsets),
            "shingles": arrays.to_list_array(hashes.view(np.int64), offsets),
        }
        return {"node": batch["node"], "component": batch["component"], **columns}

    percent = nearness.min_percent
    shingle_sets = arrays.map_chunks(
        texts,
        shingle_batch,
        "node long, component long, n_shingles long, shingles array<long>",
    )
    postings = shingle_sets.select(
        "node", "component", "n_shingles", F.explode("shingles").alias("shingle")
    )
    doc_freqs = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    n_left = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("n_holders"), "shingle")
    )
    ranked = (
        join_summary(postings, doc_freqs, ["shingle"])
        .withColumn("n_left", n_left.cast("long"))
        .drop("n_holders")
    )
    is_early = F.expr(f"{100 + percent} * n_left >= {2 * percent} * n_shingles")
    prefixes = materialize(
        ranked.filter(f"100 * n_left >= {percent} * n_shingles").withColumn(
            "is_early", is_early
        )
    )

    # Skip pairs within a shingle's largest component, and pairs where the shingle is late in both prefixes.
    shingle_stats = (
        prefixes.groupBy("shingle", "component")
        .agg(F.count("*").alias("n"), F.count_if("is_early").alias("n_early"))
        .groupBy("shingle")
        .agg(
            *map(
                F.expr,
                [
                    "max(struct(n, component)) AS largest",
                    "sum(n) AS n",
                    "sum(n_early) AS n_early",
                ],
            )
        )
        .filter("largest.n < n AND n_early > 0")
    )
    prefixes = join_summary(prefixes, shingle_stats, ["shingle"])
    full_prefix_key = "xxhash64(shingle, 0)"
    early_prefix_key = "xxhash64(shingle, 1)"
    join_keys = f"IF(is_early, array({full_prefix_key}, {early_prefix_key}), array({full_prefix_key}))"
    prefix_index = prefixes.selectExpr(
        "*", f"explode({join_keys}) AS venue"
    ).withColumn("n_hosts", F.expr(f"IF(venue = {full_prefix_key}, n, n_early)"))
    probes = prefixes.filter("component != largest.component").selectExpr(
        f"IF(is_early, {full_prefix_key}, {early_prefix_key}) AS venue",
        "IF(is_early, n, n_early) AS n_hosts",
        "struct(node, component, n_shingles, n_left) AS rival",
    )
    return (
        salted_join(prefix_index, probes, "venue", "n_hosts", _HOSTS_PER_TASK)
        .filter("component = largest.component OR component < rival.component")
        .filter(
            f"{100 + percent} * least(n_left, rival.n_left) >= {percent} * (n_shingles + rival.n_shingles)"
        )
        .selectExpr("node", "rival.node AS other")
        .distinct()
    )


def _confirm(pairs: DataFrame, texts: DataFrame, nearness: Nearness) -> DataFrame:
    """Return edges ``(src, dst)`` for candidate pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batch(batch: pa.RecordBatch) -> dict:
        get_shingles = lru_cache(maxsize=4)(sketches.shingles)
        is_match = []
        for text_pair in zip(
            batch["text"].to_pylist(), batch["other_text"].to_pylist()
        ):
            left, right = (
                get_shingles(text, nearness.shingle_words) for text in text_pair
            )
            n_shared = len(left & right)
            is_match.append(
                100 * n_shared
                >= nearness.min_percent * (len(left) + len(right) - n_shared)
            )
        return {
            "src": batch["node"].filter(is_match),
            "dst": batch["other"].filter(is_match),
        }

    texts = texts.withColumn("text", F.col("text").cast("binary"))
    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("other", "other_text"), "other"
    )
    return arrays.map_chunks(text_pairs, verify_batch, "src long, dst long")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
