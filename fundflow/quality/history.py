"""Checks for gaps, stale snapshots and inconsistencies in the stored history."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.analytics.movers import DEFAULT_TOP_N
from fundflow.analytics.snapshots import (
    build_fund_calendar,
    has_null_measure,
    get_latest_dates,
    filter_by_date,
    with_previous_position,
)
from fundflow.functions.dates import is_weekday, weekday_from_number, weekday_number
from fundflow.functions.numbers import sum_or_zero
from fundflow.schemas import MEASURES, POSITION_KEY, SNAPSHOT_KEY


def summarize_loads(holdings: DataFrame) -> DataFrame:
    """Count rows and funds per load date, including funds dropped or added since the previous load.

    Many funds dropping out at once suggests a partial load, which would exclude them from the top movers.
    """
    by_fund = holdings.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("n_rows"))
    last_seen_dt = F.lag("dt").over(Window.partitionBy("etf_id").orderBy("dt"))
    by_date = (
        by_fund.withColumn("seen_dt", last_seen_dt)
        .groupBy("dt", "seen_dt")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_funds"))
        .groupBy("dt")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_funds").alias("n_funds"),
            F.max(F.struct("seen_dt", "n_funds")).alias("freshest"),
        )
    )
    # Only one row per load date remains, so an unpartitioned window is safe.
    date_window = Window.orderBy("dt")
    previous_dt = F.lag("dt").over(date_window)
    n_retained = F.when(
        F.col("freshest.seen_dt") == previous_dt, F.col("freshest.n_funds")
    ).otherwise(0)
    return by_date.select(
        "dt",
        previous_dt.alias("previous_dt"),
        F.datediff("dt", previous_dt).alias("gap_days"),
        "n_rows",
        "n_funds",
        (F.lag("n_funds").over(date_window) - n_retained).alias("n_funds_gone"),
        F.when(previous_dt.isNotNull(), F.col("n_funds") - n_retained).alias(
            "n_funds_arrived"
        ),
        F.lead("dt").over(date_window).isNull().alias("is_latest"),
    )


def check_mover_coverage(holdings: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Report whether each fund loaded on either of the two latest dates has top movers, and if not, why.

    Two statuses need attention because the fund did trade: ``crowded_out`` means new or unchanged positions
    filled the top N, and ``only_opened_or_closed`` means it only opened or closed positions, which are never shown.
    """
    previous_dt, latest_dt = get_latest_dates(holdings)
    previous = filter_by_date(holdings, previous_dt).selectExpr(
        *POSITION_KEY, "num_shares AS previous", "true AS was_held"
    )
    current = filter_by_date(holdings, latest_dt).selectExpr(
        *POSITION_KEY, "num_shares", "true AS is_held"
    )
    count_conditions = {
        "n_uncompared": "is_held AND num_shares - previous IS NULL",
        "n_bought": "num_shares > previous",
        "n_unchanged": "num_shares = previous",
        "n_sold": "num_shares < previous",
        "n_opened": "was_held IS NULL",
        "n_closed": "is_held IS NULL",
    }
    counts = (
        current.join(previous, POSITION_KEY, "full")
        .groupBy("etf_id")
        .agg(
            F.expr("any(was_held) AS was_loaded"),
            *[
                F.expr(f"IF(any(is_held), count_if({condition}), NULL) AS {name}")
                for name, condition in count_conditions.items()
            ],
        )
    )
    status = f"""CASE
        WHEN n_bought IS NULL THEN 'missed_latest_load'
        WHEN was_loaded IS NULL THEN 'missed_previous_load'
        WHEN n_bought + n_sold = 0 THEN IF(n_opened + n_closed = 0, 'no_trades', 'only_opened_or_closed')
        WHEN n_uncompared + IF(n_bought = 0, n_unchanged, 0) >= {top_n} THEN 'crowded_out'
        ELSE 'shown'
    END AS status"""
    return counts.selectExpr("etf_id", status, *count_conditions)


def find_missed_loads(
    holdings: DataFrame, urls: DataFrame, ignored: DataFrame
) -> DataFrame:
    """Find ranges of weekdays within the history's date range on which a catalogued fund has no rows.

    Gaps are derived from each fund's consecutive load dates, avoiding a cross join of funds and dates.
    """
    first_dt, last_dt = (
        F.lit(day).cast("date")
        for day in holdings.agg(F.min("dt"), F.max("dt")).first()
    )
    first_day = weekday_number(first_dt)
    end_day = weekday_number(F.date_add(last_dt, 1))
    expected_funds = urls.select("etf_id").join(ignored, "etf_id", "left_anti")
    loaded = (
        holdings.select(*SNAPSHOT_KEY)
        .distinct()
        .filter(is_weekday(F.col("dt")))
        .join(expected_funds, "etf_id")
    )
    # A sentinel load on the day after the date range closes each fund's trailing gap.
    days = loaded.select("etf_id", weekday_number(F.col("dt")).alias("day")).union(
        expected_funds.select("etf_id", end_day)
    )
    gap_start = F.coalesce(
        F.lag("day").over(Window.partitionBy("etf_id").orderBy("day")) + 1, first_day
    )
    return (
        days.withColumn("gap_start", gap_start)
        .filter("gap_start < day")
        .select(
            "etf_id",
            weekday_from_number(F.col("gap_start")).alias("from_dt"),
            weekday_from_number(F.col("day") - 1).alias("to_dt"),
            F.expr("day - gap_start AS n_days"),
            (F.col("day") == end_day).alias("is_ongoing"),
        )
    )


def find_repeated_snapshots(holdings: DataFrame) -> DataFrame:
    """Find snapshots identical to the fund's previous one, with the last fresh date and the repeat count.

    The digest is only a prefilter. Candidates are compared position by position, so the result is exact.
    """
    is_unchanged = " AND ".join(
        ["was_held", *[f"{name} <=> previous_{name}" for name in MEASURES]]
    )
    snapshot_stats = (
        with_previous_position(
            holdings, _find_candidate_repeats(holdings), list(MEASURES)
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("n_positions"),
            F.expr(f"every({is_unchanged}) AS all_unchanged"),
        )
    )
    fund_window = Window.partitionBy("etf_id").orderBy("dt")
    is_stale = F.col("all_unchanged") & (
        F.col("n_positions") == F.lag("n_positions").over(fund_window)
    )
    flagged = snapshot_stats.withColumns(
        {"is_stale": is_stale, "snapshot_no": F.count("*").over(fund_window)}
    )
    last_fresh = F.max(F.when(~F.col("is_stale"), F.struct("snapshot_no", "dt"))).over(
        fund_window
    )
    stale = flagged.withColumn("fresh", last_fresh).filter("is_stale")
    return stale.selectExpr(
        *SNAPSHOT_KEY,
        "fresh.dt AS fresh_dt",
        "snapshot_no - fresh.snapshot_no AS n_repeats",
        "n_positions",
    )


def reconcile_snapshots(
    holdings: DataFrame,
    value_tolerance: Decimal = Decimal("0.01"),
    weight_tolerance: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Check each snapshot for complete rows, a weight sum near one, and values near shares times price."""
    is_mismatched = f"abs(market_value - num_shares * average_price) > abs(market_value) * {value_tolerance}"
    snapshot_stats = holdings.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("n_positions"),
        F.count_if(has_null_measure()).alias("n_incomplete"),
        F.expr("count_if(num_shares < 0) AS n_short"),
        F.expr(f"count_if({is_mismatched}) AS n_mismatched"),
        sum_or_zero("weight").alias("weight_sum"),
    )
    is_clean = f"abs(weight_sum - 1) <= {weight_tolerance} AND n_incomplete = 0 AND n_mismatched = 0"
    return snapshot_stats.withColumn("is_clean", F.expr(is_clean))


def _find_candidate_repeats(holdings: DataFrame) -> DataFrame:
    """Return calendar rows for snapshots whose digest matches the fund's previous or next snapshot.

    Identical snapshots have equal digests, so this includes every run of repeats and the fresh snapshot that starts it.
    """
    calendar = build_fund_calendar(
        holdings, digest=F.bit_xor(F.xxhash64("stock_id", *MEASURES))
    )
    digest = F.col("digest")
    fund_window = Window.partitionBy("etf_id").orderBy("dt")
    matches_adjacent = (digest == F.lag(digest).over(fund_window)) | (
        digest == F.lead(digest).over(fund_window)
    )
    return (
        calendar.withColumn("is_alike", matches_adjacent)
        .filter("is_alike")
        .select(*SNAPSHOT_KEY, "previous_dt")
    )
