"""Helpers for starting streaming queries and backfilling them from tables."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundflow.session import SHUFFLE_SETTING, new_scratch_path
from fundflow.sources.landing import stream_table
from fundflow.sources.warehouse import Warehouse

REPLAY_BATCHES = 3
STATE_PARTITIONS = 8

StreamStarter = Callable[[DataFrame], StreamingQuery]

# RocksDB keeps state on disk so it can exceed the heap. Changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handle_batch: Callable[[DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch of ``stream`` to ``handle_batch``, checkpointing under ``streams/<name>``.

    With a trigger ``interval`` such as ``"5 minutes"``, the query keeps running. Without one, it stops after
    processing the available data. An interrupted batch is replayed, so handlers must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(lambda batch, _: handle_batch(batch))
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"streams/{name}"))
        .trigger(**trigger)
        .start()
    )


def start_aggregation(
    warehouse: Warehouse,
    name: str,
    aggregated: DataFrame,
    handle_batch: Callable[[DataFrame], object],
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start a streaming aggregation in complete mode, passing the full result to the handler after every batch.

    ``state_partitions`` cannot change after the first start, so allow one per hundred million expected
    keys. The query runs in a separate Spark session, leaving the caller's configuration unchanged.
    """
    spark = aggregated.sparkSession
    view = f"{name}_{uuid.uuid4().hex}"
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in (
        inherited_conf | _STATE_STORE_SETTINGS | {SHUFFLE_SETTING: state_partitions}
    ).items():
        session.conf.set(key, value)
    aggregated.createGlobalTempView(view)
    try:
        return start_stream(
            warehouse,
            name,
            session.table(f"global_temp.{view}"),
            handle_batch,
            interval,
            "complete",
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def replay(
    df: DataFrame,
    order_col: str,
    start_query: StreamStarter,
    n_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job from ``df`` in batches of ascending ``order_col``, which must not contain nulls."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = (
        sorted(
            set(df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0] or [])
        )
        if quantiles
        else []
    )
    batches = []
    for bound in bounds:
        batches.append(df.filter(F.col(order_col) <= bound))
        df = df.filter(F.col(order_col) > bound)
    replay_batches([*batches, df], start_query)


def replay_batches(batches: Iterable[DataFrame], start_query: StreamStarter) -> None:
    """Append the batches to one new scratch folder, running the query on it to completion after each write."""
    source_path = None
    for batch in batches:
        source_path = source_path or new_scratch_path(batch.sparkSession, "feed")
        batch.write.mode("append").parquet(source_path)
        start_query(
            stream_table(batch.sparkSession, source_path, batch.schema)
        ).awaitTermination()
