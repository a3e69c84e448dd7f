"""Helpers for running a named query on a small dataset and comparing it with a hand-computed result."""

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from fundflow.plans.registry import get_named_queries
from fundflow.schemas import DATASET_TABLES
from tests.support import make_arrow_table, assert_same_rows, day, collect_rows


@dataclass(frozen=True)
class DataFolderBuilder:
    """Write test tables to a data folder as Parquet and run named queries against them.

    Dates may be given as day numbers, and ``holding_id`` is generated for holdings rows.
    """

    spark: SparkSession
    path: Path

    def holds(self, **tables: Sequence[Sequence]) -> None:
        for name, rows in tables.items():
            rows = (
                [(holding_id, *row) for holding_id, row in enumerate(rows)]
                if name == "etf_holdings"
                else rows
            )
            pq.write_table(
                _build_typed_table(DATASET_TABLES[name], rows),
                self.path / f"{name}.parquet",
            )

    def query(self, name: str, **parameters) -> DataFrame:
        return get_named_queries()[name](self.spark, str(self.path), **parameters)


def assert_table_equal(
    actual_df: DataFrame, expected_ddl: str, *expected_rows: Sequence
) -> None:
    """Assert that the DataFrame has exactly the expected columns, types and rows. Short rows are padded with nulls."""
    schema = StructType.fromDDL(expected_ddl)
    assert actual_df.schema.simpleString() == schema.simpleString()
    assert_same_rows(
        collect_rows(actual_df),
        zip(*_build_typed_table(schema, expected_rows).to_pydict().values()),
    )


def _build_typed_table(schema: StructType, rows: Sequence[Sequence]):
    def coerce_value(value, field):
        return (
            day(value)
            if isinstance(value, int) and field.dataType == DateType()
            else value
        )

    return make_arrow_table(
        schema, [list(map(coerce_value, row, schema)) for row in rows]
    )
