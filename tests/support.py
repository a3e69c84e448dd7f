"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from fundflow import schemas

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)
HEADER = "Ticker,Name,Shares,Weight (%),Market Value,Price\n"


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 3 March 2025."""
    return date(2025, 3, 2) + timedelta(days=number)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls and casting numbers in decimal columns to Decimal."""

    def get_value(row: Sequence, index: int):
        value = row[index] if index < len(row) else None
        is_decimal = isinstance(schema[index].dataType, DecimalType)
        return Decimal(str(value)) if is_decimal and value is not None else value

    rows = list(rows)
    return pa.table(
        [[get_value(row, index) for row in rows] for index in range(len(schema))],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def holdings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build holdings from ``(etf_id, stock_id, day number, num_shares, weight, market_value, average_price)`` rows."""
    rows_with_ids = [
        (row_id, etf_id, stock_id, day(day_number), *rest)
        for row_id, (etf_id, stock_id, day_number, *rest) in enumerate(rows, 1)
    ]
    return make_df(spark, schemas.HOLDINGS, rows_with_ids)


def stocks(spark: SparkSession, symbols: Mapping[int, str]) -> DataFrame:
    return make_df(
        spark,
        schemas.STOCKS,
        [(stock_id, symbol, f"{symbol} name") for stock_id, symbol in symbols.items()],
    )


def make_landed_files(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of holdings files from ``(file_id, file_name, day number, content)`` rows."""
    return make_df(
        spark,
        schemas.HOLDINGS_FILES,
        [
            (file_id, name, day(day_number), NOON, content)
            for file_id, name, day_number, content in rows
        ],
    )


def write_files(folder: Path, texts: Mapping[str, str]) -> None:
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")


def expected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return _sort_rows(collect_rows(df, *columns))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: Path, statement: str) -> list[tuple]:
    return _to_tuples(_query_duckdb(data_dir, statement))


def assert_matches_sql(df: DataFrame, data_dir: Path, statement: str) -> None:
    expected = _query_duckdb(data_dir, statement)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert_same_rows(collect_rows(df), _to_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _query_duckdb(data_dir: Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _to_tuples(table: pa.Table) -> list[tuple]:
    normalized_columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return list(zip(*[column.to_pylist() for column in normalized_columns]))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple):
        non_float_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _is_same_value(ours, theirs) -> bool:
    if isinstance(ours, float) and theirs is not None:
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
