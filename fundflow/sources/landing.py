"""Readers for landed holdings files, one row per delivery.

A landing folder is laid out as ``dt=<load date>/<etf_id>.csv``. A delivery is identified by path and
modification time, so an overwritten file is a new delivery. Spark's file listing skips empty files
and names that start with ``_`` or ``.``, and its streaming file source also skips old and overwritten
files, so this module does its own listing. Mounted folders are listed and read on the executors. On any
other file system the driver lists files through Hadoop, and Spark only reads the contents.

A location ending in ``.parquet`` is read as a table of previously captured files with ids already assigned.
"""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundflow.operators.joins import broadcast_if_small
from fundflow.operators.merge import union_all
from fundflow.operators.ordering import number_rows
from fundflow.schemas import BIGINT, HOLDINGS_FILES, TEXT, TIMESTAMP, columns
from fundflow.session import materialize, new_scratch_path
from fundflow.sources import folders, mounted
from fundflow.sources.listings import is_captured
from fundflow.sources.warehouse import Warehouse

DELIVERIES = columns(file_id=BIGINT, fetched_at=TIMESTAMP, path=TEXT)

# Suffix that Hadoop adds to a file while it is being uploaded.
_UPLOAD_SUFFIX = "._COPYING_"

_ARRIVAL_ORDER = ["fetched_at", "path"]
_FILE_LISTING_TYPE = pa.struct(
    {"path": pa.string(), "length": pa.int64(), "fetched_at": pa.timestamp("ms", "UTC")}
)
_RAW_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_landing(
    warehouse: Warehouse, location: str, load_dates: Sequence[date] | None = None
) -> DataFrame:
    """Read all landed files, or only those for ``load_dates``. Other date partitions are pruned before listing."""
    if is_captured(location):
        files = warehouse.spark.read.schema(HOLDINGS_FILES).parquet(location)
        return (
            files
            if load_dates is None
            else files.filter(F.col("dt").isin(list(load_dates)))
        )
    return _with_content(
        _register_deliveries(warehouse, location, load_dates), location
    )


def capture_landing(warehouse: Warehouse, location: str) -> str:
    """Append a folder's new deliveries to the warehouse's captured files table and return the table's path."""
    if is_captured(location):
        return location
    captured_path = warehouse.path("landed_files.parquet")
    folders.create_folder(warehouse.spark, captured_path)
    new_deliveries = materialize(
        _register_deliveries(warehouse, location).join(
            read_landing(warehouse, captured_path), "file_id", "left_anti"
        )
    )
    if not new_deliveries.isEmpty():
        _with_content(new_deliveries, location).write.mode("append").parquet(
            captured_path
        )
    return captured_path


def stream_landing(warehouse: Warehouse, location: str) -> DataFrame:
    """Stream the files landed so far, followed by any that later ``capture_landing`` calls append."""
    return stream_table(
        warehouse.spark, capture_landing(warehouse, location), HOLDINGS_FILES
    )


def stream_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Stream an append-only Parquet folder, including files that arrive with old modification times."""
    return (
        spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(location)
    )


def _register_deliveries(
    warehouse: Warehouse, location: str, load_dates: Sequence[date] | None = None
) -> DataFrame:
    """List deliveries, registering new ones in arrival order with a ``file_id`` that is stable across runs."""
    spark = warehouse.spark
    if not folders.exists(spark, location):
        raise FileNotFoundError(f"There is no landing folder at {location}")
    patterns = (
        ["dt=*"]
        if load_dates is None
        else {f"dt={load_date}" for load_date in load_dates}
    )
    partition_paths = [
        folder
        for pattern in patterns
        for folder in folders.find(spark, location, pattern)
    ]
    list_files = (
        mounted.list_files
        if folders.is_mounted(spark, location)
        else _list_through_hadoop
    )
    files = list_files(spark, partition_paths).filter(
        ~F.col("path").endswith(_UPLOAD_SUFFIX)
    )
    registry = warehouse.table("deliveries", DELIVERIES)
    # Force a sort-merge join: paths compress so well that Spark would broadcast a registry of millions of files.
    if not (
        new_files := files.join(
            registry.read().hint("merge"), _ARRIVAL_ORDER, "left_anti"
        )
    ).isEmpty():
        registry.append(
            number_rows(
                new_files, _ARRIVAL_ORDER, "file_id", registry.next_id("file_id")
            )
        )
    return materialize(files.join(registry.read().hint("merge"), _ARRIVAL_ORDER))


def _with_content(deliveries: DataFrame, location: str) -> DataFrame:
    """Read the content of each delivery under ``location`` and return rows in the ``HOLDINGS_FILES`` schema."""
    read_files = (
        mounted.read_files
        if folders.is_mounted(deliveries.sparkSession, location)
        else _read_through_hadoop
    )
    return read_files(deliveries).selectExpr(
        "file_id",
        "substring_index(path, '/', -1) AS file_name",
        "to_date(regexp_extract(path, '.*/dt=([^/]+)/')) AS dt",
        "fetched_at",
        "coalesce(string(content), '') AS content",
    )


def _list_through_hadoop(spark: SparkSession, dated: Sequence[str]) -> DataFrame:
    listings = [
        pa.array(folders.list_files(spark, folder), _FILE_LISTING_TYPE)
        for folder in dated
    ]
    return spark.createDataFrame(
        pa.Table.from_struct_array(
            pa.concat_arrays([pa.array([], _FILE_LISTING_TYPE), *listings])
        )
    )


def _read_through_hadoop(deliveries: DataFrame) -> DataFrame:
    """Read the listed files. Spark skips hidden files, so those few are read from copies in the scratch folder."""
    spark = deliveries.sparkSession
    is_hidden = F.col("path").rlike("/[_.][^/]*\\z")
    visible_files, hidden_files = (
        deliveries.filter("length > 0").filter(condition)
        for condition in (~is_hidden, is_hidden)
    )

    folder_mtimes = visible_files.groupBy(
        F.regexp_replace("path", "/[^/]*\\z", "")
    ).agg(F.min(F.unix_millis("fetched_at")))
    min_mtime_by_folder = dict(folder_mtimes.collect())
    is_recent = F.col("modificationTime") >= F.timestamp_millis(
        F.lit(min(min_mtime_by_folder.values(), default=0))
    )
    raw_df = spark.read.load(
        list(min_mtime_by_folder), "binaryFile", _RAW_FILES_SCHEMA
    ).filter(is_recent)
    raw_df = raw_df.selectExpr("path", "modificationTime AS fetched_at", "content")
    dfs = [
        raw_df.join(broadcast_if_small(visible_files), _ARRIVAL_ORDER),
        deliveries.filter("length = 0"),
    ]

    if files_to_copy := hidden_files.select("path", "file_id").collect():
        scratch_path = new_scratch_path(spark, "hidden-files")
        for path, file_id in files_to_copy:
            folders.copy(spark, path, f"{scratch_path}/{file_id}")
        raw_df = spark.read.load(scratch_path, "binaryFile", _RAW_FILES_SCHEMA)
        raw_df = raw_df.selectExpr(
            "bigint(substring_index(path, '/', -1)) AS file_id", "content"
        )
        dfs.append(raw_df.join(hidden_files, "file_id"))
    return union_all(dfs)
