"""Position changes and top movers between snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.analytics import snapshots
from fundflow.operators.ordering import top_n
from fundflow.schemas import HOLDING_KEY, MOVERS, POSITION_KEY, SNAPSHOT_KEY

DEFAULT_TOP_N = 5

# Maps each compared measure to the name of its change column.
CHANGE_COLUMNS = {"num_shares": "shares_change", "market_value": "market_val_change"}

DatePair = tuple[date | None, date | None]


def compute_position_changes(
    holdings: DataFrame, dates: DatePair | None = None
) -> DataFrame:
    """Return each position on the later of two dates, with its changes since the earlier date.

    Defaults to the two latest dates in the table. New positions have null changes, and closed
    positions are omitted.
    """
    previous_date, current_date = dates or snapshots.get_latest_dates(holdings)
    previous_positions = snapshots.filter_by_date(holdings, previous_date).selectExpr(
        *POSITION_KEY,
        *[f"{measure} AS previous_{measure}" for measure in CHANGE_COLUMNS],
    )
    return _compute_deltas(
        snapshots.filter_by_date(holdings, current_date).join(
            previous_positions, POSITION_KEY, "left"
        )
    )


def get_holding_changes(
    holdings: DataFrame, stocks: DataFrame, dates: DatePair | None = None
) -> DataFrame:
    """Return ``compute_position_changes`` with names, sorted by fund, then from largest sale to largest purchase."""
    named_changes = snapshots.with_names(
        compute_position_changes(holdings, dates), stocks, "etf", "stock"
    )
    return named_changes.select(*MOVERS.names).orderBy(
        F.asc_nulls_last("etf"),
        F.asc_nulls_last("shares_change"),
        F.desc_nulls_first("market_val_change"),
        *POSITION_KEY,
    )


def get_top_movers(
    holdings: DataFrame,
    stocks: DataFrame,
    places: int = DEFAULT_TOP_N,
    dates: DatePair | None = None,
    nulls_first: bool = True,
) -> DataFrame:
    """Return each fund's top share changes between two dates, with names. See ``rank_changes`` for the rules."""
    ranked = rank_changes(
        compute_position_changes(holdings, dates), places, nulls_first
    )
    return snapshots.with_names(ranked, stocks, "etf", "stock").select(*MOVERS.names)


def rank_changes(
    changes: DataFrame, places: int = DEFAULT_TOP_N, nulls_first: bool = True
) -> DataFrame:
    """Rank changes within each snapshot and keep those with a ``change_rank`` of at most ``places``.

    Ranking is by signed share change, and ties share a rank. Null and zero changes are dropped only
    after ranking. As a result, unchanged positions outrank every sale, and new positions (null
    change) take the top ranks unless ``nulls_first`` is false.
    """
    change_order = (
        F.desc_nulls_first("shares_change")
        if nulls_first
        else F.desc_nulls_last("shares_change")
    )
    # Each task emits only its local top ranks, but includes all ties. Null and zero changes produce many
    # ties, so break those by stock_id. Other ranks are unaffected, and these rows are dropped anyway.
    tie_breaker = F.expr("IF(shares_change != 0, NULL, stock_id)")
    rank = F.rank().over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy(change_order, tie_breaker)
    )
    return (
        changes.select(
            *HOLDING_KEY, rank.alias("change_rank"), *CHANGE_COLUMNS.values()
        )
        .filter(F.col("change_rank") <= places)
        .filter("shares_change != 0")
    )


def sort_for_display(movers: DataFrame) -> DataFrame:
    """Sort movers by fund symbol, then by descending absolute share change."""
    return movers.orderBy(
        F.asc_nulls_last("etf"), F.abs("shares_change").desc(), *POSITION_KEY
    )


def compute_movers_history(
    holdings: DataFrame, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compute the top movers as of every load date."""
    position_pairs = snapshots.with_previous_position(
        holdings, snapshots.build_load_calendar(holdings), list(CHANGE_COLUMNS)
    )
    return rank_changes(_compute_deltas(position_pairs), places)


def get_largest_changes(
    holdings: DataFrame, start: date, end: date, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each fund's largest share changes between its first and last snapshot from ``start`` to ``end``.

    Unlike ``get_top_movers``, this ranks by absolute change and includes opened and closed positions.
    """
    holdings_in_range = holdings.filter(F.col("dt").between(start, end))
    date_ranges = holdings_in_range.groupBy("etf_id").agg(
        F.min("dt").alias("from_dt"), F.max("dt").alias("to_dt")
    )
    boundary_dates = date_ranges.filter("from_dt < to_dt").withColumn(
        "dt", F.explode(F.array("from_dt", "to_dt"))
    )
    boundary_holdings = snapshots.join_snapshots(holdings_in_range, boundary_dates)
    changes = boundary_holdings.groupBy(*POSITION_KEY, "from_dt", "to_dt").agg(
        *[
            F.expr(
                f"IF(count({measure}) = count(*), sum(IF(dt = to_dt, {measure}, -{measure})), NULL)"
            )
            .cast(MOVERS[change_col].dataType)
            .alias(change_col)
            for measure, change_col in CHANGE_COLUMNS.items()
        ]
    )
    abs_change_order = [F.abs("shares_change").desc(), "stock_id"]
    return top_n(
        changes.filter("shares_change != 0"), ["etf_id"], abs_change_order, places
    ).select(
        "etf_id", "place", "stock_id", "from_dt", "to_dt", *CHANGE_COLUMNS.values()
    )


def _compute_deltas(position_pairs: DataFrame) -> DataFrame:
    return position_pairs.selectExpr(
        *HOLDING_KEY,
        *[
            f"{measure} - previous_{measure} AS {change_col}"
            for measure, change_col in CHANGE_COLUMNS.items()
        ],
    )
