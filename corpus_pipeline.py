"""Build a mixed, tokenized training corpus from raw documents using the ``fundflow.llm`` operators.

Each stage takes a session, the previous stage's output, and the data directory. Every stage processes texts
without truncation, passes extra columns through regardless of name, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fundflow.llm.documents import read_documents
from fundflow.llm.near_duplicates import Nearness, drop_near_duplicates
from fundflow.llm.quality import filter_by_policy
from fundflow.llm.queries import fit_standard_mix, get_surrogate_key
from fundflow.llm.surrogates import replace_personal_data
from fundflow.llm.unigram import Vocabulary, encode_documents
from fundflow.session import build_session, new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text.

    Only the text is checked, so duplicate rows and rows with nulls in other columns are kept if it passes.
    """
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Duplicate rows collapse to one, and null ids sort last. Null and empty texts are kept without clustering.
    """
    return drop_near_duplicates(docs, Nearness(shingle_words=5, min_percent=80))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with surrogates. All rows are kept, and null or empty texts are unchanged."""
    return replace_personal_data(docs, get_surrogate_key(spark), count_as=None)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the target source weights. Copies keep their id.

    Null is treated as a separate source. Null and empty texts are dropped, and duplicate rows are sampled
    the same number of times.
    """
    return fit_standard_mix(docs).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with ``token_ids`` and ``n_tokens``. The ids decode to the original text.

    All rows are kept, including duplicates. A null or empty text produces no tokens.
    """
    return encode_documents(docs, Vocabulary.load()).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", pseudonymize),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory.

    Each stage's output is written as Parquet to the shared directory and read back, so losing an executor
    never recomputes an earlier stage. Extra columns pass through, and empty input returns no rows.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a mixed, tokenized training corpus."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder to write the tokens to, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
