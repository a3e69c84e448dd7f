"""Snapshot selection and comparison helpers, used by nearly all other analytics.

A snapshot is all rows of one fund on one load date. A calendar defines which snapshots are consecutive,
either across the whole table (``build_load_calendar``) or per fund (``build_fund_calendar``).

Windows in this module cover one position or one fund's dates, so each window partition has at most one
row per load date regardless of fund size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundflow.operators.joins import join_lookup
from fundflow.schemas import HOLDING_KEY, MEASURES, POSITION_KEY, SNAPSHOT_KEY


def has_null_measure() -> Column:
    """Return whether any of a holding's four measures is null."""
    return F.expr(" OR ".join(f"{measure} IS NULL" for measure in MEASURES))


def with_names(df: DataFrame, stocks: DataFrame, *prefixes: str) -> DataFrame:
    """Add the symbol and name of ``<prefix>_id`` as ``<prefix>`` and ``<prefix>_name``; null if unknown."""
    for prefix in prefixes:
        name_lookup = stocks.selectExpr(
            f"id AS {prefix}_id", f"symbol AS {prefix}", f"name AS {prefix}_name"
        )
        df = df.join(name_lookup, f"{prefix}_id", "left")
    return df


def join_snapshots(
    holdings: DataFrame,
    snapshot_lookup: DataFrame,
    how: str = "inner",
    by_fund: bool = False,
) -> DataFrame:
    """Join holdings to a narrow table keyed by snapshot, avoiding skew from large funds.

    With ``by_fund``, an inner join leaves the rows partitioned by ``etf_id`` and a ``_block`` column. A small
    fund forms one block, and a large fund is split into several, with each position in a single block.
    """
    if not by_fund or how != "inner":
        return join_lookup(
            holdings, snapshot_lookup, SNAPSHOT_KEY, salt_by="stock_id", how=how
        )

    # Spark partitions a join by all of its keys, so the date cannot be a join key. Look it up in a map instead.
    fund_lookup = (
        snapshot_lookup.filter("dt IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.collect_list(
                F.struct(*snapshot_lookup.drop(*SNAPSHOT_KEY).columns)
            ).alias("matches")
        )
        .groupBy("etf_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("dt", "matches"))).alias(
                "matches_by_date"
            )
        )
    )
    joined = join_lookup(
        holdings, fund_lookup, ["etf_id"], salt_by="stock_id", keep_blocks=True
    )
    return joined.selectExpr(*holdings.columns, "_block", "inline(matches_by_date[dt])")


def get_latest_dates(holdings: DataFrame) -> tuple[date | None, date | None]:
    """Return the table's ``(previous, latest)`` load dates, regardless of the gap; ``None`` for a missing date."""
    dates = [
        row.dt for row in holdings.select("dt").distinct().orderBy(F.desc("dt")).take(2)
    ]
    latest, previous = [*dates, None, None][:2]
    return previous, latest


def filter_by_date(holdings: DataFrame, load_date: date | None) -> DataFrame:
    """Return the rows for one load date. The date is a literal, which enables partition pruning."""
    return holdings.filter(F.col("dt") == F.lit(load_date))


def get_latest_snapshots(holdings: DataFrame) -> DataFrame:
    """Return the rows for the table's latest load date."""
    return filter_by_date(holdings, holdings.agg(F.max("dt")).first()[0])


def get_current_portfolios(holdings: DataFrame) -> DataFrame:
    """Return each fund's rows for its own latest load date, regardless of age."""
    latest_dates = holdings.groupBy("etf_id").agg(F.max("dt").alias("dt"))
    return join_snapshots(holdings, latest_dates, "left_semi")


def build_load_calendar(holdings: DataFrame) -> DataFrame:
    """Return every load date with its ``previous_dt`` and ``next_dt``.

    There is at most one row per calendar day, so the dates fit in one array and can be broadcast.
    """
    dates = (
        holdings.select("dt")
        .distinct()
        .agg(F.sort_array(F.collect_list("dt")).alias("dates"))
    )
    return dates.select("dates", F.posexplode("dates").alias("index", "dt")).selectExpr(
        "dt", "get(dates, index - 1) AS previous_dt", "get(dates, index + 1) AS next_dt"
    )


def build_fund_calendar(
    holdings: DataFrame, *series_cols: str, **aggregates: Column
) -> DataFrame:
    """Return every ``(etf_id, dt)`` with the fund's own ``previous_dt`` and ``next_dt``.

    ``series_cols`` partition each fund into independent calendars. ``aggregates`` are computed per snapshot in
    the same scan. Drop the aggregates before comparing positions, or they will be treated as series columns.
    """
    fund_window = Window.partitionBy("etf_id", *series_cols).orderBy("dt")
    columns = {
        "previous_dt": F.lag("dt").over(fund_window),
        "next_dt": F.lead("dt").over(fund_window),
    } | aggregates
    return holdings.groupBy(*series_cols, *SNAPSHOT_KEY).agg(
        *[column.alias(name) for name, column in columns.items()]
    )


def with_previous_position(
    holdings: DataFrame,
    calendar: DataFrame,
    measures: Sequence[str],
    by_fund: bool = False,
) -> DataFrame:
    """Return the holdings on the calendar's dates, each with the same position's values on ``previous_dt``.

    Adds the calendar's columns, ``was_held``, ``last_held_dt`` and ``previous_<measure>``. Previous measures
    are null if the position had no row on ``previous_dt``, even if it was held earlier.

    Set ``by_fund`` if the result is aggregated per fund next. The fund calendar join and the comparison then
    share one shuffle, which co-locates a fund's positions. Otherwise the rows are partitioned by position.
    """
    positions = holdings.select(*HOLDING_KEY, *measures)
    if "etf_id" in calendar.columns:
        joined = join_snapshots(positions, calendar, by_fund=by_fund)
    else:
        joined = positions.join(F.broadcast(calendar), "dt")
    position_window = _position_window(joined, calendar)
    lagged = joined.withColumns(
        {"last_held_dt": F.lag("dt").over(position_window)}
        | {
            f"previous_{measure}": F.lag(measure).over(position_window)
            for measure in measures
        }
    )
    was_held = F.expr("coalesce(last_held_dt = previous_dt, false)")
    return lagged.withColumns(
        {"was_held": was_held}
        | {
            f"previous_{measure}": F.when(was_held, F.col(f"previous_{measure}"))
            for measure in measures
        }
    )


def build_position_transitions(
    holdings: DataFrame,
    calendar: DataFrame,
    measures: Sequence[str],
    by_fund: bool = False,
) -> DataFrame:
    """Extend ``with_previous_position`` with an ``is_held = false`` row on the first date a closed position is absent.

    Equivalent to a full outer join of each snapshot with the previous one, but uses one shuffle instead of two.
    """
    position_pairs = with_previous_position(holdings, calendar, measures, by_fund)
    held_positions = position_pairs.withColumn(
        "next_held_dt", F.lead("dt").over(_position_window(position_pairs, calendar))
    )
    is_closing = "next_dt IS NOT NULL AND next_dt IS DISTINCT FROM next_held_dt"
    return held_positions.selectExpr(
        "*", f"explode(IF({is_closing}, array(true, false), array(true))) AS is_held"
    ).selectExpr(
        *_get_series_columns(calendar),
        *POSITION_KEY,
        "IF(is_held, dt, next_dt) AS dt",
        "IF(is_held, previous_dt, dt) AS previous_dt",
        "IF(is_held, last_held_dt, dt) AS last_held_dt",
        "is_held",
        "was_held OR NOT is_held AS was_held",
        *[f"IF(is_held, {measure}, NULL) AS {measure}" for measure in measures],
        *[
            f"IF(is_held, previous_{measure}, {measure}) AS previous_{measure}"
            for measure in measures
        ],
    )


def net_change(measure: str) -> Column:
    """Return a measure's change over a position transition. A missing row counts as 0; null values propagate."""
    return F.expr(f"IF(is_held, {measure}, 0) - IF(was_held, previous_{measure}, 0)")


def assign_run_numbers(positions: DataFrame, continues_run: Column) -> DataFrame:
    """Add a per-position ``run`` number that increments on each row where ``continues_run`` is false or null."""
    cumulative_window = (
        Window.partitionBy(*POSITION_KEY)
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged = positions.withColumn("run", F.when(continues_run, 0).otherwise(1))
    return flagged.withColumn("run", F.sum("run").over(cumulative_window))


def _position_window(df: DataFrame, calendar: DataFrame) -> WindowSpec:
    """Return a window over each position's rows, ordered by date.

    A position never spans blocks, so partitioning by ``_block`` avoids a shuffle without changing the result.
    """
    block_cols = ["_block"] if "_block" in df.columns else []
    return Window.partitionBy(
        *POSITION_KEY, *block_cols, *_get_series_columns(calendar)
    ).orderBy("dt")


def _get_series_columns(calendar: DataFrame) -> list[str]:
    return [
        name
        for name in calendar.columns
        if name not in (*SNAPSHOT_KEY, "previous_dt", "next_dt")
    ]
