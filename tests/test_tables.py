"""Test table appends, overwrites and the atomicity of failed writes."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fundflow.schemas import BIGINT, DATE, TEXT, columns
from fundflow.sources.tables import LOSSLESS_CSV_OPTIONS, PUBLISHED_MARKER, Table
from tests.support import day, get_executed_plan, make_df, collect_sorted_rows

SCHEMA = columns(dt=DATE, value=BIGINT)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark, SCHEMA, [(day(day_number), value) for day_number, value in pairs]
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    base_path = str(tmp_path / "base.parquet")
    rows((1, 10), (2, 20)).write.parquet(base_path)
    return Table(
        spark, str(tmp_path / "a table"), SCHEMA, partition="dt", base=base_path
    )


def values(df):
    return [value for (value,) in collect_sorted_rows(df, "value")]


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.holdings.read().count() == 0
    assert warehouse.holdings.read().schema == warehouse.holdings.schema


def test_appends_and_partition_overwrites_apply_without_modifying_base(
    spark, table, rows
):
    table.append(rows((2, 21), (3, 30)))
    table.replace_partitions(rows((2, 22)))
    table.append(rows((2, 23)))
    table.replace_partitions(rows((3, 31)))
    table.replace_partitions(rows())
    assert values(table.read()) == [10, 22, 23, 31]
    assert values(spark.read.parquet(table.base)) == [10, 20]


def test_overwrite_from_same_table_preserves_reader_snapshot(table, rows):
    original_df = table.read()
    table.replace(original_df.withColumn("value", F.col("value") + 1))
    assert values(table.read()) == [11, 21]
    table.replace(rows())
    assert values(table.read()) == []
    assert values(original_df) == [10, 20]


@pytest.mark.parametrize(
    "write", [Table.replace, Table.replace_partitions, Table.append]
)
def test_failed_write_leaves_table_unchanged_and_writable(table, rows, write):
    failing_df = table.read().withColumn(
        "value", F.expr("IF(value = 20, raise_error('disk full'), 0)")
    )
    with pytest.raises(Exception, match="disk full"):
        write(table, failing_df)
    assert values(table.read()) == [10, 20]
    table.append(rows((1, 11)))
    assert values(table.read()) == [10, 11, 20]


def test_unpublished_overwrite_is_not_visible(table, rows):
    rows((1, 99)).write.partitionBy("dt").parquet(f"{table.path}/00001-whole")
    assert values(table.read()) == [10, 20]


def test_dates_include_base_and_later_writes(table, rows):
    table.append(rows((5, 1)))
    table.replace_partitions(rows((2, 1), (3, 1)))
    assert table.dates() == [day(1), day(2), day(3), day(5)]


def test_next_id_reflects_current_rows_despite_stale_hints(table, rows):
    assert table.next_id("value") == 21
    table.append(rows((1, 70)))
    assert table.next_id("value") == 71
    table.replace(rows((1, -8)))
    assert table.next_id("value") == -7
    table.replace(rows())
    assert table.next_id("value") == 1


def test_compaction_consolidates_rows_into_one_directory(table, rows):
    table.append(rows((3, 30)))
    table.replace_partitions(rows((1, 11)))
    table.compact()
    assert values(table.read()) == [11, 20, 30]
    assert (len(table.locations()), len(table.superseded())) == (1, 2)


def test_date_read_uses_single_scan_after_many_partition_overwrites(spark, tmp_path):
    for version in range(1, 251):
        (
            partition_dir := tmp_path
            / f"{version:05}-parts"
            / f"dt={day(version % 240)}"
        ).mkdir(parents=True)
        pq.write_table(pa.table({"value": [version]}), partition_dir / "rows.parquet")
        (partition_dir.parent / PUBLISHED_MARKER).touch()
    table = Table(spark, str(tmp_path), SCHEMA, partition="dt")
    for partition_df in (
        table.read([day(7)]),
        table.read().filter(F.col("dt") == day(7)),
    ):
        assert (
            values(partition_df) == [247]
            and get_executed_plan(partition_df).count("FileScan") == 1
        )
    assert len(table.read([day(7)]).inputFiles()) == 1 and len(table.superseded()) == 10


def test_empty_overwrite_clears_specified_partition(table, rows):
    table.replace_partitions(rows(), also=[day(2)])
    assert values(table.read()) == [10] and values(table.read([day(2)])) == []


def test_all_warehouse_tables_can_be_compacted(warehouse, rows):
    date_table, bucket_table = (
        warehouse.table(name, SCHEMA, partition=name) for name in ("dt", "value")
    )
    for i in (1, 2):
        warehouse.quarantine("rows", rows((i, i)))
        date_table.replace_partitions(rows((i, i)))
        bucket_table.replace_partitions(rows((i, i)))
    for table in warehouse.tables():
        table.compact()
    for table in (date_table, bucket_table, warehouse.table("quarantine/rows", SCHEMA)):
        assert collect_sorted_rows(table.read()) == [(day(1), 1), (day(2), 2)]
        assert [location.rpartition("-")[2] for location in table.locations()] == [
            "whole"
        ]


def test_csv_round_trip_preserves_whitespace_and_special_characters(spark, warehouse):
    schema = columns(a=TEXT, b=TEXT)
    text_rows = [(" padded ", 'a "quote", a comma'), ("#two\nlines", "back\\slash é")]
    table = warehouse.table(
        "texts", schema, file_format="csv", options=LOSSLESS_CSV_OPTIONS
    )
    table.replace(make_df(spark, schema, text_rows))
    assert collect_sorted_rows(table.read()) == text_rows


def test_log_does_not_duplicate_rows_on_rerun(warehouse, rows):
    warehouse.record("log", rows((1, 1), (1, None)))
    warehouse.record("log", rows((1, 1), (1, None), (2, 2)))
    assert values(warehouse.read("log")) == [None, 1, 2]


def test_reading_missing_report_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError, match="load_log"):
        warehouse.read("load_log")
