"""Write operations on the holdings history: append new keys and merge corrections.

Both read and write only the affected date partitions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from fundflow.operators.merge import get_rows_to_insert, union_all
from fundflow.operators.ordering import number_rows
from fundflow.schemas import HOLDING_KEY
from fundflow.session import materialize
from fundflow.sources.tables import Table, collect_load_dates


def append_holdings(
    history: Table,
    incoming: DataFrame,
    dates: Sequence[date],
    precedence_col: str,
    id_order: Sequence[str],
) -> DataFrame:
    """Append incoming rows whose keys are not yet in the history, and return the inserted rows.

    ``dates`` must cover all incoming dates. Duplicate keys resolve to the row with the lowest ``precedence_col``.
    Holding ids are assigned in ``id_order``. Rerunning completes an interrupted append.
    """
    new_rows = materialize(
        get_rows_to_insert(incoming, history.read(dates), HOLDING_KEY, [precedence_col])
    )
    inserted = number_rows(
        new_rows, id_order, "holding_id", history.next_id("holding_id")
    )
    history.append(inserted)
    return inserted


def apply_changes(history: Table, changes: DataFrame) -> None:
    """Atomically apply the rows whose ``action`` is ``inserted``, ``updated`` or ``deleted``."""
    unchanged = history.read(collect_load_dates(changes)).join(
        changes, HOLDING_KEY, "left_anti"
    )
    new_rows = changes.filter("action = 'inserted'")
    inserted = number_rows(
        new_rows, HOLDING_KEY, "holding_id", history.next_id("holding_id")
    )
    history.replace_partitions(
        union_all([unchanged, changes.filter("action = 'updated'"), inserted])
    )
