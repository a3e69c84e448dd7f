"""Streaming jobs that maintain the holdings history, top movers, alerts and current portfolios.

State is per position and as large as a daily load, so it is stored in regular tables, where it can be
joined in the JVM and inspected. These tables are partitioned by date or by fund hash bucket, and each
micro-batch reads and writes only the affected partitions.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fundflow import schemas
from fundflow.analytics.movers import DEFAULT_TOP_N, get_top_movers
from fundflow.analytics.snapshots import get_current_portfolios
from fundflow.functions.numbers import nan_to_null
from fundflow.jobs.ingest import ingest_files
from fundflow.jobs.reporting import refresh_daily_movers, store_movers
from fundflow.operators.merge import get_rows_to_insert, last_per_key, union_all
from fundflow.schemas import (
    AMOUNT,
    AMOUNT_CHANGE,
    BIGINT,
    DATE,
    DOUBLE,
    HOLDING_KEY,
    MEASURES,
    POSITION_KEY,
)
from fundflow.session import materialize
from fundflow.sources.tables import Table, collect_load_dates
from fundflow.sources.warehouse import Warehouse
from fundflow.streaming.runner import start_stream

# A stream's bucket count is pinned on its first start.
STATE_BUCKETS = 16

_KEY_TYPES = {"etf_id": BIGINT, "stock_id": BIGINT, "dt": DATE}

RECENT_HOLDINGS = schemas.columns(
    holding_id=BIGINT, **_KEY_TYPES, num_shares=AMOUNT, market_value=AMOUNT
)
SHARE_COUNTS = schemas.columns(**_KEY_TYPES, num_shares=AMOUNT)
ALERTS = schemas.columns(
    **_KEY_TYPES,
    previous_dt=DATE,
    previous_shares=AMOUNT,
    num_shares=AMOUNT,
    shares_change=AMOUNT_CHANGE,
)
PORTFOLIOS = schemas.columns(
    **_KEY_TYPES, row_id=BIGINT, **dict.fromkeys(MEASURES, DOUBLE)
)


def alerts_table(warehouse: Warehouse) -> Table:
    """Return the table of alerts written by ``start_alerts``."""
    return warehouse.table("position_alerts", ALERTS, partition="dt")


def portfolios_table(warehouse: Warehouse) -> Table:
    """Return the table of each fund's latest portfolio, maintained by ``start_portfolios``."""
    return warehouse.table("current_portfolios", PORTFOLIOS, partition="bucket")


def start_ingest(
    warehouse: Warehouse,
    files: DataFrame,
    ignored: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest holdings files as they arrive, using the same rules as the batch load.

    The only state is the keys in the history, so there is no watermark: a late file goes to its own date partition.
    """
    return start_stream(
        warehouse,
        "ingest",
        files,
        lambda batch: ingest_files(warehouse, batch, ignored),
        interval,
    )


def start_load_and_refresh(
    warehouse: Warehouse,
    files: DataFrame,
    ignored: DataFrame,
    places: int = DEFAULT_TOP_N,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest files like ``start_ingest``, and refresh the daily and current top movers after every append.

    The dates to refresh come from the batch's files rather than its inserted rows. If the job stops
    between the two steps, the replayed batch inserts nothing but still refreshes those dates.
    """

    def process_batch(batch: DataFrame) -> None:
        refresh_daily_movers(
            warehouse, ingest_files(warehouse, batch, ignored).dates, places
        )

    refresh_daily_movers(warehouse, places=places)
    return start_stream(warehouse, "load_and_refresh", files, process_batch, interval)


def start_movers(
    warehouse: Warehouse,
    loads: DataFrame,
    places: int = DEFAULT_TOP_N,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh the stored top movers after each holdings load. Loads may arrive out of order.

    The stored history is included and takes precedence over streamed rows with the same key. Streamed rows
    are saved only for the two latest dates, since older ones can no longer affect the result.
    """
    recent = warehouse.table("recent_holdings", RECENT_HOLDINGS, partition="dt")

    def refresh_movers(batch: DataFrame) -> None:
        dates = tuple(
            [
                None,
                None,
                *sorted(
                    {
                        *warehouse.holdings.dates(),
                        *recent.dates(),
                        *collect_load_dates(batch),
                    }
                ),
            ][-2:]
        )
        incoming = batch.select(*RECENT_HOLDINGS.names).filter(F.col("dt").isin(*dates))
        recent.append(
            get_rows_to_insert(
                incoming, recent.read(dates), HOLDING_KEY, ["holding_id"]
            )
        )
        stored = warehouse.holdings.read(dates)
        combined = union_all(
            [stored, recent.read(dates).join(stored, HOLDING_KEY, "left_anti")]
        )
        store_movers(
            warehouse, get_top_movers(combined, warehouse.stocks.read(), places, dates)
        )

    return start_stream(warehouse, "movers", loads, refresh_movers, interval)


def start_alerts(
    warehouse: Warehouse,
    holdings: DataFrame,
    threshold: Decimal = Decimal("0.2"),
    interval: str | None = None,
    n_buckets: int = STATE_BUCKETS,
) -> StreamingQuery:
    """Emit an alert when a share count changes by at least ``threshold`` relative to its last known value.

    Holdings must arrive in date order. Alerts are written before the state is updated, so a failure
    between the two writes loses no alerts. Alerts that are already stored are not emitted again.
    """
    alerts = alerts_table(warehouse)
    state = _BucketedFundState(warehouse, "last_share_counts", SHARE_COUNTS, n_buckets)
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("dt")
    is_alert = f"shares_change != 0 AND abs(shares_change) >= abs(previous_shares) * {threshold}"

    def emit_alerts(batch: DataFrame) -> None:
        counts = state.touched_by(batch).union(
            batch.filter("num_shares IS NOT NULL").select(*SHARE_COUNTS.names)
        )
        changes = counts.withColumns(
            {
                "previous_dt": F.lag("dt").over(position_window),
                "previous_shares": F.lag("num_shares").over(position_window),
                "is_last": F.lead("dt").over(position_window).isNull(),
            }
        ).withColumn("shares_change", F.expr("num_shares - previous_shares"))
        latest_or_flagged = materialize(changes.filter(f"is_last OR ({is_alert})"))
        flagged = latest_or_flagged.filter(is_alert)
        alerts.append(
            flagged.join(
                alerts.read(collect_load_dates(flagged)), HOLDING_KEY, "left_anti"
            ).hint("rebalance", "dt")
        )
        state.replace_buckets(latest_or_flagged.filter("is_last"))

    return start_stream(warehouse, "alerts", holdings, emit_alerts, interval)


def start_portfolios(
    warehouse: Warehouse,
    staged: DataFrame,
    interval: str | None = None,
    n_buckets: int = STATE_BUCKETS,
) -> StreamingQuery:
    """Maintain each fund's latest portfolio from staged rows that may be late, duplicated or out of order.

    Rows are selected by latest date, then highest ``row_id``, so the result is independent of arrival order.
    """
    state = _BucketedFundState(warehouse, "current_portfolios", PORTFOLIOS, n_buckets)

    def merge_batch(batch: DataFrame) -> None:
        measures = [nan_to_null(F.col(name)).alias(name) for name in MEASURES]
        updates = batch.dropna(subset=HOLDING_KEY).select(
            *HOLDING_KEY, "row_id", *measures
        )
        combined = state.touched_by(updates).unionByName(updates)
        state.replace_buckets(
            last_per_key(get_current_portfolios(combined), POSITION_KEY, ["row_id"])
        )

    return start_stream(warehouse, "portfolios", staged, merge_batch, interval)


class _BucketedFundState:
    """A state table partitioned into buckets by a hash of ``etf_id``."""

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, n_buckets: int
    ):
        n_buckets = int(warehouse.fix_setting(f"{name}_buckets", n_buckets))
        self._bucket = F.pmod(F.hash("etf_id"), F.lit(n_buckets))
        self._table = warehouse.table(
            name, StructType([*schema]).add("bucket", "integer"), partition="bucket"
        )

    def touched_by(self, batch: DataFrame) -> DataFrame:
        buckets = [
            bucket for (bucket,) in batch.select(self._bucket).distinct().collect()
        ]
        return self._table.read(buckets).drop("bucket")

    def replace_buckets(self, df: DataFrame) -> None:
        self._table.replace_partitions(df.withColumn("bucket", self._bucket))
