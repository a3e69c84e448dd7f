"""Readers for a data directory of stored tables and captured inputs, each saved as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from fundflow.schemas import DATASET_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(DATASET_TABLES[name]).parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdings history from a data directory."""
    return read_table(spark, data_dir, "etf_holdings")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
