"""Small test corpora and pure-Python reference implementations of the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.documents import DOCUMENTS, WORD_PATTERN
from tests.support import expected_components, make_df

# Names of the intermediate columns that the operators use internally.
INTERNAL_COLUMN_NAMES = """doc digest salt block to size count node bucket component stratum traits draw rate copies copy target
    failures kept n_words tokens start new retries retrieved matches toxic term score _block _n_blocks""".split()


def make_corpus(spark: SparkSession, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Build a corpus from ``(doc_id, text, lang, source, n_chars)`` rows, padding short rows with nulls."""
    return make_df(spark, DOCUMENTS, rows)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("mine") for name in [*INTERNAL_COLUMN_NAMES, "odd. name"]}
    )


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate random words. Word trigrams are very unlikely to repeat within a text or across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate id."""
    return [
        (1, generate_text(1), "en", "a", 1),
        (1, generate_text(1), "en", "a", 1),
        (2, None, None, None, None),
        (3, "", "en", "b", 0),
        (4, " \t\r\n\v\f", "en", "", 6),
        (5, generate_text(5, 30_000), "en", None, None),
        (6, "x" * 20_000, None, "b", None),
        (7, generate_text(7), "fr", "a", 2),
        (7, "é😀 ▁ \0 " + generate_text(8), "fr", "é", 3),
        (None, generate_text(7) + " " + generate_text(9), "de", "a", 4),
        (-(2**63), generate_text(10), "en", "a", 5),
    ]


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def sort_in_corpus_order(rows: Iterable[Sequence]) -> list[tuple[int | None, str]]:
    pairs = [(row[0], row[1] or "") for row in rows]
    return sorted(pairs, key=lambda pair: (pair[0] is None, pair[0], pair[1].encode()))


def mark_duplicate_units(
    docs: Sequence[tuple[object, Sequence]], window: int, within_documents: bool
) -> list[list[bool]]:
    """Flag units covered by a previously seen window, given ``(doc_id, units)`` pairs in corpus order."""
    first_seen, masks = {}, []
    for doc_index, (doc_id, units) in enumerate(docs):
        mask = [False] * len(units)
        for start in range(len(units) - window + 1):
            occurrence = (doc_index, start) if within_documents else doc_id
            if (
                first_seen.setdefault(units[start : start + window], occurrence)
                != occurrence
            ):
                mask[start : start + window] = [True] * window
        masks.append(mask)
    return masks


def mask_to_spans(mask: Sequence[bool]) -> list[dict]:
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def expected_near_duplicate_clusters(
    texts: dict[int, str | None], width: int, percent: int
) -> list[tuple]:
    """Compute ``(doc_id, n_shingles, component_id, kept)`` rows using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = extract_words(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        shingles[doc_id] = {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if 0 < percent * max(len(left), len(right)) <= 100 * min(len(left), len(right))
        and (100 + percent) * len(left & right) >= percent * (len(left) + len(right))
    ]
    components = {doc_id: doc_id for doc_id in texts} | expected_components(edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in texts
    )
