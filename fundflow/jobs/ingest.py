"""Load landed holdings files into the history."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.jobs.cleaning import FILE_COLUMNS, CleanedFiles, clean_files
from fundflow.jobs.history import append_holdings, apply_changes
from fundflow.operators.joins import broadcast_if_small
from fundflow.operators.merge import upsert
from fundflow.schemas import HOLDING_KEY, MEASURES, POSITION_KEY, SNAPSHOT_KEY
from fundflow.session import materialize, ensure_min_parallelism
from fundflow.sources.holdings_files import split_files, ticker_lines
from fundflow.sources.tables import collect_load_dates
from fundflow.sources.warehouse import Warehouse


class IngestResult(NamedTuple):
    """The inserted holdings with their ``file_id``, the outcome of each file, and the files' load dates."""

    added: DataFrame
    outcomes: DataFrame
    dates: list[date]


def read_lines(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the text lines of all readable files and quarantine the unreadable files."""
    records = materialize(split_files(ensure_min_parallelism(files)))
    _quarantine_files(warehouse, records.withColumnRenamed("problem", "reason"))
    return ticker_lines(records)


def ingest_files(
    warehouse: Warehouse, files: DataFrame, ignored: DataFrame
) -> IngestResult:
    """Append positions to the history, accepting or rejecting each file as a whole, and log each outcome.

    Existing positions take precedence, followed by the earliest delivered file. The load is therefore
    idempotent, and a rerun after a failure inserts only the missing rows.
    """
    cleaned = _clean_and_quarantine(warehouse, files, ignored)
    history = warehouse.traced_holdings
    dates = collect_load_dates(cleaned.outcomes)
    inserted = append_holdings(
        history, cleaned.positions, dates, "file_id", id_order=["dt", *POSITION_KEY]
    )

    # Count from the history so that each file's total includes rows inserted by an interrupted run.
    lineage_key = ["file_id", *SNAPSHOT_KEY]
    counts = history.read(dates).groupBy(*lineage_key).count()
    outcomes = (
        cleaned.outcomes.join(counts, lineage_key, "left")
        .withColumn(
            "n_added", F.expr("IF(outcome = 'accepted', zeroifnull(count), NULL)")
        )
        .drop("count", "reason")
    )
    warehouse.record("load_log", outcomes, within=F.col("dt").isin(dates))
    warehouse.record(
        "unmatched_tickers", cleaned.unmatched, within=F.col("dt").isin(dates)
    )
    return IngestResult(
        inserted.select(*HOLDING_KEY, *MEASURES, "file_id"), outcomes, dates
    )


def restate_from_files(
    warehouse: Warehouse, files: DataFrame, ignored: DataFrame
) -> DataFrame:
    """Replace each fund's daily snapshot with its latest file that yields at least one position.

    Returns the positions that were ``inserted``, ``updated`` or ``deleted``. Deleted rows carry their
    previous measures. Snapshots without a valid file are left unchanged.
    """
    cleaned = _clean_and_quarantine(warehouse, files, ignored)
    valid_files = cleaned.outcomes.filter("n_kept > 0")
    latest_files = broadcast_if_small(
        valid_files.groupBy(*SNAPSHOT_KEY).agg(F.max("file_id").alias("file_id"))
    )
    history = warehouse.traced_holdings
    existing = history.read(collect_load_dates(valid_files)).join(
        latest_files, SNAPSHOT_KEY, "left_semi"
    )
    restated = cleaned.positions.join(latest_files, "file_id", "left_semi")
    merged = upsert(
        existing, restated, HOLDING_KEY, update=list(MEASURES), if_not_offered="deleted"
    )
    # For lineage, tag each changed row with the id of the file that changed it.
    changes = materialize(
        merged.filter("action != 'kept'")
        .drop("file_id")
        .join(latest_files, SNAPSHOT_KEY)
    )
    apply_changes(history, changes)
    return changes.select(*HOLDING_KEY, "action", *MEASURES)


def _clean_and_quarantine(
    warehouse: Warehouse, files: DataFrame, ignored: DataFrame
) -> CleanedFiles:
    cleaned = clean_files(files, warehouse.stocks.read(), ignored)
    _quarantine_files(warehouse, cleaned.outcomes)
    return cleaned


def _quarantine_files(warehouse: Warehouse, validated: DataFrame) -> None:
    """Record rejected files in the quarantine table. Their raw content is not moved."""
    warehouse.quarantine(
        "holdings_files",
        validated.filter("reason IS NOT NULL").select(*FILE_COLUMNS, "reason"),
    )
