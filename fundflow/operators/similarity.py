"""Set similarity joins that avoid an all-pairs comparison.

A set consists of the ``(id, token, weight)`` rows that share an id; unweighted sets use weight 1. Sets
are never collected into arrays, so their size is not limited. The overlap of two sets, ``common``, is
the sum of the smaller weight over their shared tokens.

Three optimizations reduce the work without losing any pairs:

* Identical sets are first deduplicated to one representative.
* Sets are joined only on their rarest tokens. This is prefix filtering (Bayardo et al., "Scaling Up
  All Pairs Similarity Search", 2007): a token found in nearly every set generates no candidates.
* Joins are salted, so a token shared by many prefixes is spread across tasks.
"""

from dataclasses import dataclass
from decimal import Decimal
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.operators.graph import connected_components
from fundflow.operators.joins import (
    broadcast_if_small,
    skew_join,
    join_summary,
    salted_join,
    repartition_by_keys,
)
from fundflow.operators.merge import first_per_key, last_per_key
from fundflow.operators.ordering import running_totals
from fundflow.session import materialize

# Number of 64-bit words in the parity bitmap that prunes candidates in the best-match search.
_PARITY_WORDS = 4

# That search filters out nearly all joined rows, so salt blocks can be large, which limits probe replication.
_BUCKET_ROWS_PER_BLOCK = 5_000


@dataclass(frozen=True)
class Jaccard:
    """Unweighted sets are similar if their intersection is at least ``minimum`` of their union."""

    minimum: Decimal

    # Upper bound on the overlap: each differing parity bit implies a token found in only one of the sets.
    most_in_common: ClassVar[str] = (
        "least(remaining_a, remaining_b, (size_a + size_b - bit_count(parity_a ^ parity_b)) div 2)"
    )

    def holds(self, overlap: str, size_a: str, size_b: str) -> Column:
        """Build the threshold predicate from three SQL expressions, using exact integer arithmetic."""
        numerator, denominator = self.minimum.as_integer_ratio()
        return F.expr(
            f"{overlap} * {numerator + denominator} >= ({size_a} + {size_b}) * {numerator}"
        )

    def in_prefix(self) -> Column:
        """Return whether a token has enough ``remaining`` weight to be the rarest shared by two similar sets."""
        return self.holds("remaining", "size", "remaining")

    def shortlist(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates unchanged, since all of them need verification."""
        return candidates


@dataclass(frozen=True)
class Overlap:
    """Weighted sets are similar if their overlap is at least ``minimum``.

    Prefixes are extended by ``margin``, a fraction of that minimum. The prefixes of similar sets must then
    overlap by more than the margin, which prunes pairs that share only a token or two by chance.
    """

    minimum: Decimal
    margin: Decimal = Decimal("0.2")

    most_in_common: ClassVar[str] = "least(size_a, size_b)"

    def holds(self, overlap: str, size_a: str, size_b: str) -> Column:
        """Build the threshold predicate from the ``overlap`` SQL expression. The sizes are ignored."""
        return F.expr(f"{overlap} >= {self.minimum}")

    def in_prefix(self) -> Column:
        """Return whether a token has enough ``remaining`` weight to be in the extended prefix."""
        return F.expr(f"remaining >= {self.minimum * (1 - self.margin)}")

    def shortlist(self, candidates: DataFrame) -> DataFrame:
        """Keep pairs whose prefix overlap plus the largest possible suffix weight reaches the minimum."""
        pairs = candidates.groupBy("id_a", "id_b", "n_tokens_a", "n_tokens_b")
        prefix_overlaps = pairs.agg(
            F.sum(F.least("weight_a", "weight_b")).alias("shared")
        )
        return prefix_overlaps.filter(f"shared > {self.minimum * self.margin}")


Criterion = Jaccard | Overlap


class DeduplicatedSets(NamedTuple):
    """Each set's ``(id, representative, n_tokens, size)``, and the token rows of the representatives."""

    copies: DataFrame
    members: DataFrame


def deduplicate_sets(members: DataFrame) -> DeduplicatedSets:
    """Deduplicate sets by an order-independent 128-bit digest, keeping the lowest id as the representative.

    Both joins use a sort-merge hint. Spark estimates the size of exploded tokens from the compressed
    source column, and would otherwise broadcast them all.
    """
    summaries = members.groupBy("id").agg(
        F.count("*").alias("n_tokens"),
        F.sum("weight").alias("size"),
        F.expr("bit_xor(shiftleft(1L, hash(token) & 63)) AS parity"),
        F.expr(
            "array(bit_xor(xxhash64(1, token, weight)), bit_xor(xxhash64(2, token, weight))) AS digest"
        ),
    )
    min_ids = summaries.groupBy("digest").agg(F.min("id").alias("representative"))
    id_mapping = materialize(
        join_summary(summaries.hint("merge"), min_ids, ["digest"]).drop("digest")
    )
    representatives = id_mapping.filter("id = representative").select(
        "id", "n_tokens", "size", "parity"
    )
    return DeduplicatedSets(
        id_mapping.drop("parity"),
        materialize(members.join(representatives.hint("merge"), "id")),
    )


def find_similar_pairs(members: DataFrame, criterion: Criterion) -> DataFrame:
    """Return every similar pair as ``(id_a, id_b, n_common, common, jaccard)``, with ``id_a < id_b``."""
    id_mapping, deduped = deduplicate_sets(members)
    prefixes = _build_prefixes(deduped, deduped, criterion)
    candidates = criterion.shortlist(
        _generate_candidate_pairs(prefixes, prefixes, criterion).filter("id_a < id_b")
    )
    return _with_copies(
        _verify_candidates(candidates, deduped, criterion), id_mapping, criterion
    )


def find_similar_pairs_lsh(
    members: DataFrame, criterion: Jaccard, bands: int, band_width: int
) -> DataFrame:
    """Approximate ``find_similar_pairs`` by comparing only sets that match on a MinHash band.

    This can miss pairs, though never pairs of identical sets. In return, it does not rely on rare tokens.
    """
    id_mapping, deduped = deduplicate_sets(members)
    buckets = materialize(
        minhash_buckets(deduped, bands, band_width).toDF("id", "n_tokens", "token")
    )
    shared_buckets = join_summary(
        buckets, _count_token_frequencies(buckets).filter("frequency > 1"), ["token"]
    )
    candidates = _join_on_token(shared_buckets, shared_buckets).filter("id_a < id_b")
    return _with_copies(
        _verify_candidates(candidates, deduped, criterion), id_mapping, criterion
    )


def find_best_matches(
    probes: DataFrame, members: DataFrame, criterion: Jaccard
) -> DataFrame:
    """Return each probe's most similar set as ``(probe, id, jaccard)``, omitting probes with no match.

    Ties go to the lower id. Each probe first scores one initial candidate (``lead``): the set with the highest
    upper bound under its rarest token. That score becomes the threshold (``bar``) for the full search, which
    scores only sets that could beat it. The result is exact without enumerating all similar pairs.
    """
    reference_sets = deduplicate_sets(members).members
    id_mapping, probe_sets = deduplicate_sets(probes)
    index, buckets = _build_prefix_index(
        _with_wide_parity(
            _build_prefixes(reference_sets, reference_sets, criterion), reference_sets
        )
    )
    probe_prefixes = _add_side_suffix(
        _with_wide_parity(
            _build_prefixes(probe_sets, reference_sets, criterion), probe_sets
        ),
        "b",
    )
    min_threshold = F.lit(float(criterion.minimum))

    rarest_tokens = last_per_key(probe_prefixes, ["id_b"], ["remaining_b"]).withColumn(
        "bar", min_threshold
    )
    seed_candidates = _probe_prefix_index(index, buckets, rarest_tokens).selectExpr(
        "id_a", "id_b", "1 - ceiling AS distance"
    )
    seed_matches = materialize(
        _measure(
            first_per_key(seed_candidates, ["id_b"], ["distance", "id_a"]),
            reference_sets,
            probe_sets,
            criterion,
        )
    )

    seeded_probes = probe_prefixes.join(
        seed_matches.selectExpr("id_b", "id_a AS lead", "jaccard AS bar"),
        "id_b",
        "left",
    )
    candidates = _probe_prefix_index(
        index,
        buckets,
        seeded_probes.withColumn("bar", F.coalesce("bar", min_threshold)),
    )
    other_matches = _measure(
        candidates.filter("lead IS NULL OR id_a < lead OR ceiling > bar"),
        reference_sets,
        probe_sets,
        criterion,
    )
    matches = seed_matches.unionByName(other_matches).withColumn(
        "distance", 1 - F.col("jaccard")
    )
    best_matches = first_per_key(
        matches, ["id_b"], ["distance", "id_a"]
    ).withColumnRenamed("id_b", "representative")
    return join_summary(id_mapping, best_matches, ["representative"]).selectExpr(
        "id AS probe", "id_a AS id", "jaccard"
    )


def find_similar_groups(members: DataFrame, criterion: Criterion) -> DataFrame:
    """Return ``(id, group)`` for every set, where groups are connected components of the similarity graph.

    Each group is labelled with its lowest id. To avoid enumerating all pairs, each set is first compared with
    one pivot per prefix token, which merges near-duplicates into initial clusters (``core``). Only sets in
    different clusters are then compared, so no edge that affects connectivity is missed.
    """
    id_mapping, deduped = deduplicate_sets(members)
    prefixes = _build_prefixes(deduped, deduped, criterion)
    pivots = first_per_key(
        prefixes.withColumn("lot", F.xxhash64("id", "token")), ["token"], ["lot"]
    )
    pivot_edges = _verify_candidates(
        _generate_candidate_pairs(prefixes, pivots, criterion).filter("id_a != id_b"),
        deduped,
        criterion,
    )
    clusters = connected_components(
        pivot_edges.selectExpr("id_a AS src", "id_b AS dst")
    )

    labelled = materialize(_add_component_label(prefixes, "id", clusters, "core"))
    set_cluster_pairs = _join_on_token(
        labelled, labelled.select("token", "frequency", "core").distinct()
    )
    candidates = skew_join(
        _add_side_suffix(labelled, "b"),
        set_cluster_pairs.filter("core_a < core_b"),
        ["token", "core_b"],
    ).filter(criterion.holds(criterion.most_in_common, "size_a", "size_b"))
    cross_cluster_edges = _verify_candidates(candidates, deduped, criterion)
    groups = connected_components(
        _add_component_label(
            _add_component_label(cross_cluster_edges, "id_a", clusters, "src"),
            "id_b",
            clusters,
            "dst",
        )
    )
    return _add_component_label(
        _add_component_label(id_mapping, "representative", clusters, "core"),
        "core",
        groups,
        "group",
    ).select("id", "group")


def minhash_buckets(members: DataFrame, bands: int, band_width: int) -> DataFrame:
    """Return LSH buckets as ``(id, size, bucket)``, one row per unweighted set and band.

    Two sets with Jaccard similarity ``s`` share a given band's bucket with probability ``s ** band_width``.
    """

    def build_bucket_sql(band: int) -> str:
        min_hashes = ", ".join(
            f"min(xxhash64({band}, {hash_index}, token))"
            for hash_index in range(band_width)
        )
        return f"xxhash64({min_hashes})"

    buckets = F.expr(f"array({', '.join(map(build_bucket_sql, range(bands)))})")
    signatures = members.groupBy("id").agg(
        F.count("*").alias("size"), buckets.alias("buckets")
    )
    return signatures.select("id", "size", F.explode_outer("buckets").alias("bucket"))


def _count_token_frequencies(members: DataFrame) -> DataFrame:
    return members.groupBy("token").agg(F.count("*").alias("frequency"))


def _build_prefixes(
    members: DataFrame, corpus: DataFrame, criterion: Criterion
) -> DataFrame:
    """Return each set's prefix: enough of its rarest tokens in ``corpus`` that similar sets must share one.

    ``remaining`` is the total weight of a token and all more frequent tokens in its set. For the rarest
    token that two sets share, it is an upper bound on their overlap.
    """
    with_frequency = materialize(
        join_summary(members, _count_token_frequencies(corpus), ["token"], "left")
    )
    frequency_desc = [F.desc_nulls_last("frequency"), F.desc("token")]
    ranked = running_totals(
        with_frequency, ["id"], frequency_desc, {"weight": F.col("weight")}
    )
    tokens = ranked.drop("total_weight").withColumnRenamed(
        "running_weight", "remaining"
    )
    return materialize(tokens.filter(criterion.in_prefix()).filter("frequency > 0"))


def _with_wide_parity(prefixes: DataFrame, members: DataFrame) -> DataFrame:
    """Add each set's multi-word parity bitmap to its prefixes. The extra bits reduce hash collisions."""
    word_index = f"pmod(shiftright(hash(token), 6), {_PARITY_WORDS})"
    bit_mask = "shiftleft(1L, hash(token) & 63)"
    words = [
        F.expr(f"bit_xor(IF({word_index} = {n}, {bit_mask}, 0L)) AS parity{n}")
        for n in range(_PARITY_WORDS)
    ]
    parities = members.groupBy("id").agg(*words)
    return materialize(
        join_summary(
            prefixes.select("id", "token", "size", "remaining"), parities, ["id"]
        )
    )


def _build_prefix_index(prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bucket prefixes by token and set size (``shelf``). Return the index as side ``a`` and the bucket counts."""
    bucketed = _add_side_suffix(prefixes, "a").withColumn(
        "shelf", F.xxhash64("token", "size_a")
    )
    keys = ["shelf", "token", "size_a"]
    buckets = broadcast_if_small(
        bucketed.groupBy(*keys).agg(F.count("*").alias("n_shelved"))
    )
    return bucketed.join(buckets, keys).drop("token"), buckets


def _probe_prefix_index(
    index: DataFrame, buckets: DataFrame, probes: DataFrame
) -> DataFrame:
    """Return candidates whose Jaccard upper bound (``ceiling``) reaches the probe's threshold (``bar``).

    Buckets are pruned by set size first, so a higher threshold yields fewer candidates.
    """
    # The epsilon prevents a floating-point error from raising the required overlap by one token.
    min_overlap = F.expr("ceil((size_a + size_b) * bar / (1 + bar) - 1e-6)")
    probe_buckets = (
        probes.join(buckets, "token")
        .withColumns(
            {
                "needed": min_overlap,
                "slack": F.expr("size_a + size_b") - 2 * min_overlap,
            }
        )
        .filter("needed <= least(size_a, remaining_b)")
    )
    candidates = salted_join(
        index,
        probe_buckets.drop("token", "size_a"),
        "shelf",
        "n_shelved",
        _BUCKET_ROWS_PER_BLOCK,
    )
    hamming_distance = " + ".join(
        f"bit_count(parity{n}_a ^ parity{n}_b)" for n in range(_PARITY_WORDS)
    )
    max_overlap = f"least(remaining_a, remaining_b, (size_a + size_b - ({hamming_distance})) div 2)"
    max_jaccard = F.expr(
        f"CAST({max_overlap} AS double) / (size_a + size_b - {max_overlap})"
    )
    return candidates.filter(
        f"{hamming_distance} <= slack AND remaining_a >= needed"
    ).withColumn("ceiling", max_jaccard)


def _generate_candidate_pairs(
    left: DataFrame, right: DataFrame, criterion: Criterion
) -> DataFrame:
    """Join two prefix tables into pairs that could be similar, with one row per shared token."""
    return _join_on_token(left, right).filter(
        criterion.holds(criterion.most_in_common, "size_a", "size_b")
    )


def _join_on_token(left: DataFrame, right: DataFrame) -> DataFrame:
    return salted_join(
        _add_side_suffix(left, "a"),
        _add_side_suffix(right, "b"),
        "token",
        key_rows="frequency",
    )


def _add_side_suffix(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(
        *[
            name if name in ("token", "frequency") else f"{name}_{side}"
            for name in df.columns
        ]
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, criterion: Criterion
) -> DataFrame:
    """Verify each self-join candidate pair once, using the set with fewer tokens as side ``a``."""
    is_ordered = "n_tokens_a < n_tokens_b OR (n_tokens_a = n_tokens_b AND id_a < id_b)"
    pairs = candidates.selectExpr(
        f"IF({is_ordered}, id_a, id_b) AS id_a", f"IF({is_ordered}, id_b, id_a) AS id_b"
    )
    return _measure(pairs, members, members, criterion)


def _measure(
    pairs: DataFrame, left: DataFrame, right: DataFrame, criterion: Criterion
) -> DataFrame:
    """Score pairs by looking up the tokens of set ``a`` in set ``b``, and keep those that meet the criterion."""
    lookups = (
        repartition_by_keys(pairs.select("id_a", "id_b"), "id_a", "id_b")
        .distinct()
        .join(_add_side_suffix(left, "a"), "id_a")
    )
    overlaps = (
        lookups.join(_add_side_suffix(right, "b"), ["id_b", "token"])
        .groupBy("id_a", "id_b", "size_a", "size_b")
        .agg(
            F.count("*").alias("n_common"),
            F.sum(F.least("weight_a", "weight_b")).alias("common"),
        )
    )
    return overlaps.filter(criterion.holds("common", "size_a", "size_b")).selectExpr(
        "id_a",
        "id_b",
        "n_common",
        "common",
        "CAST(common AS double) / (size_a + size_b - common) AS jaccard",
    )


def _with_copies(
    pairs: DataFrame, id_mapping: DataFrame, criterion: Criterion
) -> DataFrame:
    """Expand pairs of representatives to the original set ids, and add pairs of identical sets."""
    groups = id_mapping.groupBy("representative", "n_tokens", "size").agg(
        F.count("*").alias("n_copies")
    )
    self_pairs = groups.filter(
        criterion.holds("size", "size", "size") & (F.col("n_copies") > 1)
    ).selectExpr(
        "representative AS id_a",
        "representative AS id_b",
        "n_tokens AS n_common",
        "size AS common",
        "1D AS jaccard",
    )
    counts = groups.selectExpr("representative AS id_b", "n_copies")
    left_expanded = pairs.unionByName(self_pairs).join(
        id_mapping.selectExpr("representative AS id_a", "id AS a"), "id_a"
    )
    right_ids = id_mapping.selectExpr("representative AS id_b", "id AS b")
    expanded = salted_join(
        join_summary(right_ids, counts, ["id_b"]),
        join_summary(left_expanded, counts, ["id_b"]),
        "id_b",
        key_rows="n_copies",
    )
    return expanded.filter("id_a != id_b OR a < b").selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", "n_common", "common", "jaccard"
    )


def _add_component_label(
    df: DataFrame, node: str, components: DataFrame, name: str
) -> DataFrame:
    """Add the component id of column ``node`` as column ``name``, defaulting to the node's own id."""
    return df.join(components.toDF(node, name), node, "left").withColumn(
        name, F.coalesce(name, node)
    )
