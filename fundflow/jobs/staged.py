"""Apply batches of cleaned holdings, such as corrections and backfills, to the history.

A single row with a missing key or an unknown id causes its entire batch to be rejected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.numbers import double_to_decimal
from fundflow.jobs.history import append_holdings, apply_changes
from fundflow.operators.constraints import (
    flag_missing,
    flag_unknown_ids,
    validate_batches,
)
from fundflow.operators.merge import last_per_key, upsert
from fundflow.schemas import (
    HOLDING_KEY,
    HOLDINGS,
    MEASURES,
    POSITION_KEY,
    STAGED_HOLDINGS,
)
from fundflow.session import materialize
from fundflow.sources.tables import collect_load_dates
from fundflow.sources.warehouse import Warehouse


def append_batches(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Insert the first row for each key not yet in the history, and return the inserted rows."""
    accepted = _validate_and_quarantine(warehouse, staged)
    inserted = append_holdings(
        warehouse.holdings,
        accepted,
        collect_load_dates(accepted),
        "row_id",
        id_order=["row_id"],
    )
    return inserted.select(*HOLDINGS.names)


def upsert_batches(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert positions using the last row for each key. Nulls overwrite existing values.

    Returns all rows for the affected dates, each with its ``action``.
    """
    accepted = _validate_and_quarantine(warehouse, staged)
    history = warehouse.traced_holdings
    latest = last_per_key(accepted, HOLDING_KEY, ["row_id"]).drop("row_id")
    merged = materialize(
        upsert(
            history.read(collect_load_dates(accepted)),
            latest,
            HOLDING_KEY,
            list(MEASURES),
        )
    )
    apply_changes(history, merged.filter("action != 'kept'"))
    return merged.select(*HOLDING_KEY, *MEASURES, "action")


def _validate_and_quarantine(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Quarantine batches that violate a constraint and cast the rest to the history's column types."""
    flagged = flag_unknown_ids(
        flag_missing(staged, HOLDING_KEY),
        POSITION_KEY,
        warehouse.stocks.read().select("id"),
    )
    accepted, rejected = validate_batches(flagged, ["batch_id"])
    warehouse.quarantine(
        "staged_holdings", rejected.select(*STAGED_HOLDINGS.names, "reason").distinct()
    )
    measures = [
        double_to_decimal(F.col(name), data_type).alias(name)
        for name, data_type in MEASURES.items()
    ]
    return accepted.select("row_id", *HOLDING_KEY, *measures)
