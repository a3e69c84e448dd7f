"""Corpus readers and column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators.joins import join_lookup
from fundflow.sources.dataset import table_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus from a data directory, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual labels from a data directory: ``doc_id``, ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words. Null text yields an empty array."""
    return F.regexp_extract_all(or_empty(text), F.lit(WORD_PATTERN), 0)


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit content hash. Unlike an id, it is never null and in practice identifies a single text."""
    return F.unhex(F.substring(F.sha2(or_empty(text), 256), 1, 32))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), func)[0]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns that every operator needs, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), or_empty("text").alias("text"))


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct so that intermediate columns cannot collide with the caller's."""
    return docs.select(F.struct("*").alias("doc"))


def unwrap_struct(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo :func:`wrap_in_struct` and add ``extra_cols``, overwriting any columns with the same name."""
    doc = F.col("doc")
    for name in extra_cols:
        doc = doc.withField(name, F.col(name))
    return df.select(doc.alias("doc")).select("doc.*")


def join_by_text(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Wrap documents in a struct and left-join a lookup unique on ``digest``, handling skew from duplicate texts."""
    wrapped = wrap_in_struct(docs).select(
        "doc",
        text_digest("doc.text").alias("digest"),
        F.col("doc.doc_id").alias("salt"),
    )
    return join_lookup(wrapped, lookup, ["digest"], salt_by="salt", how="left").drop(
        "salt"
    )
