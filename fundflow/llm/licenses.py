"""Detect license notices: retrieve candidate templates with MinHash LSH, then verify by shingle containment.

Templates and documents are split into sliding windows with a one-word stride. A notice that retains most of a
template's wording has a window similar to a template window, so the two share an LSH band with high
probability. Only built-in Spark expressions are used, and only the candidate templates are shuffled.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.documents import (
    bind_once,
    select_id_and_text,
    join_by_text,
    text_digest,
)
from fundflow.llm.license_templates import TEMPLATES, LicenseTemplate
from fundflow.llm.sketches import required_band_count

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8

# If edits change 20% of a template's shingles, some window still retains 5 of 8, a Jaccard similarity
# of 5/11. The false negative rate is 1 in 10,000 for such a window and zero for an unchanged one.
ROWS_PER_BAND = 2
N_BANDS = required_band_count(5 / 11, ROWS_PER_BAND, miss_rate=1e-4)

# A template has at most one window per two characters, so this bounds the size of the broadcast band index.
MAX_TEMPLATE_CHARS = 200_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_percent: int = 80,
) -> DataFrame:
    """Return each row's ``doc_id``, best match (``license``, ``category``, ``containment``) and all ``licenses``.

    A template matches if the document contains at least ``min_percent`` of its shingles, ignoring case and
    punctuation. Matches are ranked by highest containment, then most shingles, then template order.

    If nothing matches, as with null or empty text, ``licenses`` is empty and the best-match columns are null.
    Identical texts get identical results regardless of id. Other columns are ignored, and empty input returns no rows.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Templates may have {MAX_TEMPLATE_CHARS} characters in all. Use each license's key passages"
        )
    docs, library = select_id_and_text(docs), _build_template_library(
        docs.sparkSession, templates
    )
    entries = library.drop("tokens", "width")
    lookup = _struct_array_literal(
        [entry.asDict() for entry in entries.collect()], entries.schema.simpleString()
    )

    def verify_candidates(shingles: Column) -> Column:
        def match_template(template_id: Column) -> Column:
            template_shingles = lookup[template_id]["shingles"]
            n_shared = F.size(F.array_intersect(shingles, template_shingles))
            sort_keys = [
                (n_shared / F.size(template_shingles)).alias("containment"),
                F.size(template_shingles),
                -template_id,
            ]
            match = F.struct(
                *sort_keys,
                *[
                    lookup[template_id][name].alias(name)
                    for name in ("license", "category")
                ],
            )
            return F.when(
                100 * n_shared >= min_percent * F.size(template_shingles), match
            )

        return F.sort_array(
            F.array_compact(F.transform("retrieved", match_template)), asc=False
        )

    matches = F.when(
        F.col("retrieved").isNotNull(),
        bind_once(bind_once(_tokenize("doc.text"), _build_shingles), verify_candidates),
    )
    verified = join_by_text(docs, _find_candidate_templates(docs, library)).select(
        "doc.doc_id", matches.alias("matches")
    )
    return verified.select(
        "doc_id",
        *[
            F.get("matches", 0)[name].alias(name)
            for name in ("license", "category", "containment")
        ],
        F.coalesce(F.array_distinct("matches.license"), F.array()).alias("licenses"),
    )


def _build_template_library(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Tokenize and shingle the templates in order. One shorter than a window uses its own length as ``width``."""
    records = [template._asdict() for template in templates]
    template_array = _struct_array_literal(
        records, "struct<license: string, category: string, text: string>"
    )
    numbered = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("number", "template")
    )
    tokens = _tokenize("template.text")
    valid_tokens = F.when(F.size(tokens) >= SHINGLE_WORDS, tokens).otherwise(
        F.raise_error("A template has too few words")
    )
    return (
        numbered.select(
            "number",
            "template.license",
            "template.category",
            valid_tokens.alias("tokens"),
        )
        .withColumn("shingles", F.array_distinct(_build_shingles(F.col("tokens"))))
        .withColumn(
            "width",
            F.least(F.size("tokens"), F.lit(WINDOW_SHINGLES + SHINGLE_WORDS - 1)),
        )
    )


def _find_candidate_templates(docs: DataFrame, library: DataFrame) -> DataFrame:
    """For each text ``digest``, return the ids of templates that share an LSH band with any of its windows."""
    template_starts = _explode_window_starts(library)
    index = (
        template_starts.filter("start + width <= size(tokens)")
        .select(_explode_lsh_bands(), "number")
        .distinct()
    )
    # Only sketch windows that start with a template shingle: advancing a window to its first one loses no matches.
    start_shingles = template_starts.select("opening", "width").distinct()
    texts = docs.select(
        text_digest("text").alias("digest"),
        F.explode(F.array(_tokenize("text"))).alias("tokens"),
    )
    bands = (
        _explode_window_starts(texts)
        .join(F.broadcast(start_shingles), "opening")
        .select("digest", _explode_lsh_bands())
    )
    return (
        bands.join(F.broadcast(index), "band")
        .groupBy("digest")
        .agg(F.collect_set("number").alias("retrieved"))
    )


def _explode_window_starts(df: DataFrame) -> DataFrame:
    tokens = F.col("tokens")
    last_start = F.size("tokens") - SHINGLE_WORDS
    starts = df.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    return starts.withColumn(
        "opening",
        F.xxhash64(*[tokens[F.col("start") + i] for i in range(SHINGLE_WORDS)]),
    )


def _explode_lsh_bands() -> Column:
    """Explode the MinHash signature of the window at ``start`` into one row per ``band``."""

    def compute_bands(hashes: Column) -> Column:
        def compute_minhash(seed: Column) -> Column:
            return F.array_min(
                F.transform(hashes, lambda shingle: F.xxhash64(shingle, seed))
            )

        def hash_band(band_id: Column) -> Column:
            return F.xxhash64(
                band_id,
                *[
                    compute_minhash(band_id * ROWS_PER_BAND + row)
                    for row in range(ROWS_PER_BAND)
                ],
            )

        return F.transform(F.sequence(F.lit(0), F.lit(N_BANDS - 1)), hash_band)

    shingles = bind_once(
        F.slice("tokens", F.col("start") + 1, F.col("width")), _build_shingles
    )
    return F.explode(
        bind_once(
            F.transform(shingles, lambda shingle: F.xxhash64(shingle)), compute_bands
        )
    ).alias("band")


def _tokenize(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(tokens: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(tokens) - SHINGLE_WORDS + 1)
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(tokens, start, SHINGLE_WORDS))
    )


def _struct_array_literal(records: list[dict], struct_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(records)), f"array<{struct_type}>")
