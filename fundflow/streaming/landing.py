"""Streaming jobs that monitor holdings files arriving in the landing folder.

Each file is counted once no matter how late it or a duplicate arrives, so there is no watermark.
State grows by one id per file and never includes file content.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fundflow.operators.joins import broadcast_if_small
from fundflow.operators.merge import get_rows_to_insert
from fundflow.schemas import BIGINT, DATE, HOLDINGS_FILES, TEXT, TIMESTAMP, columns
from fundflow.sources.landing import capture_landing
from fundflow.sources.tables import Table
from fundflow.sources.warehouse import Warehouse
from fundflow.streaming.runner import STATE_PARTITIONS, start_aggregation, start_stream

HOURLY_COUNTS = columns(
    hour_start=TIMESTAMP, n_files=BIGINT, n_bytes=BIGINT, n_empty=BIGINT, n_late=BIGINT
)
RUNS = columns(
    dt=DATE, started_at=TIMESTAMP, ended_at=TIMESTAMP, n_files=BIGINT, n_empty=BIGINT
)
PAYLOADS = StructType([*HOLDINGS_FILES, *columns(n_bytes=BIGINT, sha256=TEXT)])

_MICROSECOND = timedelta(microseconds=1)


def hourly_counts_table(warehouse: Warehouse) -> Table:
    """Return the table of hourly counts written by ``start_monitor``."""
    return warehouse.table("landing_hours", HOURLY_COUNTS)


def runs_table(warehouse: Warehouse) -> Table:
    """Return the table of download runs written by ``start_runs``."""
    return warehouse.table("download_runs", RUNS)


def payloads_table(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated files and their content, written by ``start_distinct_payloads``."""
    return warehouse.table("new_payloads", PAYLOADS)


def start_capture(warehouse: Warehouse, location: str, interval: str) -> StreamingQuery:
    """Poll a landing folder every ``interval`` and capture new files for downstream streaming jobs."""
    ticks = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_stream(
        warehouse,
        "capture",
        ticks,
        lambda _: capture_landing(warehouse, location),
        interval,
    )


def start_monitor(
    warehouse: Warehouse,
    files: DataFrame,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Count files, bytes, empty files and late files (fetched after their load date) per UTC hour."""
    fetch_day = F.floor(
        F.unix_seconds("fetched_at") / timedelta(days=1).total_seconds()
    )
    counts = (
        _deduplicate_arrivals(files)
        .groupBy(_window_start(timedelta(hours=1)).alias("hour_start"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_bytes").alias("n_bytes"),
            F.expr("count_if(n_bytes = 0) AS n_empty"),
            F.count_if(fetch_day > F.unix_date("dt")).alias("n_late"),
        )
    )
    write_counts = hourly_counts_table(warehouse).replace
    return start_aggregation(
        warehouse, "monitor", counts, write_counts, interval, state_partitions
    )


def start_runs(
    warehouse: Warehouse,
    files: DataFrame,
    quiet: timedelta = timedelta(minutes=10),
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Sessionize each load date's files into runs separated by inactivity gaps longer than ``quiet``.

    A session window would send all files for a date to one task. Instead, files are pre-aggregated in
    tumbling windows of length ``quiet``, which cannot span two runs, and the windows are merged into runs.
    """
    window_counts = (
        _deduplicate_arrivals(files)
        .groupBy("dt", _window_start(quiet).alias("slot"))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("n_files"),
            F.expr("count_if(n_bytes = 0) AS n_empty"),
        )
    )

    def sessionize(batch: DataFrame) -> None:
        date_window = Window.partitionBy("dt").orderBy("slot")
        gap_micros = F.unix_micros("started_at") - F.unix_micros(
            F.lag("ended_at").over(date_window)
        )
        flagged = batch.withColumn("starts_run", gap_micros > quiet // _MICROSECOND)
        runs = flagged.withColumn(
            "run", F.count_if("starts_run").over(date_window)
        ).groupBy("dt", "run")
        runs_table(warehouse).replace(
            runs.agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_files").alias("n_files"),
                F.sum("n_empty").alias("n_empty"),
            )
        )

    return start_aggregation(
        warehouse, "runs", window_counts, sessionize, interval, state_partitions
    )


def start_distinct_payloads(
    warehouse: Warehouse, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate files by name and content hash, keeping the first delivery. Empty files are dropped.

    The payloads table doubles as the deduplication state, and only its keys are read back.
    Rows are selected by hash first, so only the content of new payloads is shuffled.
    """
    payloads = payloads_table(warehouse)

    def append_new_payloads(batch: DataFrame) -> None:
        hashed = batch.filter("content != ''").withColumns(
            {"n_bytes": F.octet_length("content"), "sha256": F.sha2("content", 256)}
        )
        keys = ["file_name", "sha256"]
        new_ids = get_rows_to_insert(
            hashed.select(*keys, "file_id"), payloads.read(), keys, ["file_id"]
        ).select("file_id")
        payloads.append(
            hashed.join(broadcast_if_small(new_ids), "file_id").dropDuplicates(
                ["file_id"]
            )
        )

    return start_stream(warehouse, "payloads", files, append_new_payloads, interval)


def _deduplicate_arrivals(files: DataFrame) -> DataFrame:
    metadata = files.selectExpr(
        "file_id", "dt", "fetched_at", "zeroifnull(octet_length(content)) AS n_bytes"
    )
    return metadata.dropDuplicates(["file_id"])


def _window_start(duration: timedelta) -> Column:
    """Floor ``fetched_at`` to a multiple of ``duration`` in UTC, regardless of the session time zone."""
    micros = F.unix_micros("fetched_at")
    return F.timestamp_micros(micros - F.pmod(micros, duration // _MICROSECOND))
