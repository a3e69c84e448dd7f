"""List and read files in mounted folders on the executors, so the driver never holds per-file metadata.

Paths use Hadoop's format: ``file:`` followed by the unescaped path. The task functions are
nested so that they are serialized by value and executors do not need this package installed.
"""

import os
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.session import materialize

FILES_PER_BATCH = 10_000
BYTES_PER_BATCH = 4 * 2**20
BYTES_PER_TASK = 64 * 2**20

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST = 4_096

_SCHEME = "file:"


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List each file's ``path``, ``length`` and modification time (``fetched_at``), using one task per folder.

    Empty and hidden files are included. Checksum files are excluded, as in Hadoop's own listing.
    """

    def scan_folder(folder: str) -> Iterator[dict]:
        with os.scandir(folder.removeprefix(_SCHEME)) as entries:
            for entry in entries:
                if entry.is_file() and not (
                    entry.name.startswith(".") and entry.name.endswith(".crc")
                ):
                    try:
                        status = entry.stat()
                    except FileNotFoundError:
                        # An in-progress upload finished and was renamed after it was listed.
                        continue
                    mtime_ms = status.st_mtime_ns // 10**6
                    yield {
                        "path": f"{folder}/{entry.name}",
                        "length": status.st_size,
                        "millis": mtime_ms,
                    }

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for batch in batches
            for index in batch["id"].to_pylist()
            for file in scan_folder(folders[index])
        )
        while file_batch := list(islice(files, FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(file_batch)

    folder_indices = spark.range(len(folders), numPartitions=max(len(folders), 1))
    files = folder_indices.mapInArrow(
        list_folders, "path string, length long, millis long"
    )
    return materialize(
        files.selectExpr("path", "length", "timestamp_millis(millis) AS fetched_at")
    )


def read_files(listed: DataFrame) -> DataFrame:
    """Add a binary ``content`` column to the output of ``list_files``, preserving the other columns.

    ``listed`` is evaluated twice. Files modified since they were listed are dropped because their metadata is stale.
    """

    def read_if_unmodified(path: str, mtime_ms: int) -> bytes | None:
        with open(path.removeprefix(_SCHEME), "rb") as file:
            content = file.read()
            return (
                content
                if os.fstat(file.fileno()).st_mtime_ns // 10**6 == mtime_ms
                else None
            )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, n_bytes = [], 0
            for end, content in enumerate(
                map(
                    read_if_unmodified,
                    batch["path"].to_pylist(),
                    batch["_millis"].to_pylist(),
                ),
                1,
            ):
                contents.append(content)
                n_bytes += len(content or b"")
                if n_bytes >= BYTES_PER_BATCH or end == batch.num_rows:
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    cost_bytes = listed.selectExpr(f"zeroifnull(sum(length + {_OPEN_COST}))").first()[0]
    n_tasks = max(
        listed.sparkSession.sparkContext.defaultParallelism,
        cost_bytes // BYTES_PER_TASK,
    )
    repartitioned_df = listed.repartition(n_tasks, "path").withColumn(
        "_millis", F.unix_millis("fetched_at")
    )
    schema = repartitioned_df.withColumn("content", F.lit(None).cast("binary")).schema
    return (
        repartitioned_df.mapInArrow(read_batches, schema)
        .filter("content IS NOT NULL")
        .drop("_millis")
    )
