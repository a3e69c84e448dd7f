"""Properties of the physical plans that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from fundflow.analytics import movers, snapshots, trading
from fundflow.operators import joins
from fundflow.operators.ordering import top_n
from fundflow.quality.history import find_repeated_snapshots
from fundflow.schemas import MEASURES
from fundflow.session import materialize, get_shared_folder
from fundflow.sources.dataset import read_history
from tests.support import (
    day,
    get_executed_plan,
    make_df,
    holdings,
    collect_sorted_rows,
    settings,
)

# Settings under which a few thousand rows behave like a table that is too large to broadcast.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    """Positions for a single date, skewed so that fund 0 has half of the rows."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id % 500) AS etf_id",
        "xxhash64(id) AS stock_id",
        "date_from_unix_date(int(id div 60000)) AS dt",
    )


@pytest.fixture
def five_days(spark):
    """4,000 positions that change on each of five dates. Fund 0 has half of them, and 100 others have 20 each."""
    keys_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 200) AS etf_id",
        "id % 4000 AS stock_id",
        "date_from_unix_date(int(id div 4000)) AS dt",
    )
    return keys_df.withColumns(
        {name: F.col("id").cast(dtype) for name, dtype in MEASURES.items()}
    )


def get_shuffle_stats(df):
    """Execute the DataFrame with AQE disabled and return the column names and row count of each shuffle."""

    def walk_exchanges(node):
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        for i in range(node.children().size()):
            yield from walk_exchanges(node.children().apply(i))

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return list(walk_exchanges(df._jdf.queryExecution().executedPlan()))


def test_join_summary_uses_aqe_skew_join_for_hot_key(spark, skewed):
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined_df = joins.join_summary(
            skewed, skewed.groupBy("etf_id").count(), ["etf_id"]
        )
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.max("stock_id"), F.max("count"))
        )


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, monkeypatch):
    def get_plan():
        return get_executed_plan(
            snapshots.get_current_portfolios(skewed).agg(F.max("stock_id"))
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "SortMergeJoin" not in get_plan()
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
        assert "SortMergeJoin" in get_plan()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_join_is_salted_without_aqe(spark, skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_GROUP_ROWS", 1_000)
    lookup_df = skewed.groupBy("etf_id").count().filter("etf_id < 400")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = joins.join_lookup(
            skewed, lookup_df, ["etf_id"], salt_by="stock_id", how=how
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(lookup_df, "etf_id", how)
        )
        assert (
            joined_df.filter("etf_id = 0")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            >= 4
        )


def test_many_to_many_skew_join_spreads_hot_key_across_partitions(spark, skewed):
    right_df = spark.range(6).selectExpr("id % 2 AS etf_id", "id AS held")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = joins.skew_join(skewed, right_df, ["etf_id"])
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(right_df, "etf_id")
        )
        assert (
            joined_df.filter("etf_id = 0")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            >= 4
        )


def test_repeated_snapshot_check_shuffles_only_candidate_holdings(five_days):
    repeated_df = five_days.filter("etf_id = 1 AND unix_date(dt) = 4").withColumn(
        "dt", F.date_add("dt", 1)
    )
    stale_df = find_repeated_snapshots(five_days.union(repeated_df))
    assert [
        n_rows
        for columns, n_rows in get_shuffle_stats(stale_df)
        if "stock_id" in columns
    ] == [2 * repeated_df.count()]
    assert collect_sorted_rows(stale_df, "etf_id", "n_repeats", "n_positions") == [
        (1, 1, 20)
    ]


def test_attribution_shuffles_each_holding_once_plus_snapshot_aggregates(
    spark, five_days
):
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert (
            sum(
                n_rows
                for _, n_rows in get_shuffle_stats(
                    trading.compute_value_attribution(five_days)
                )
            )
            < 1.05 * five_days.count()
        )


def test_turnover_prunes_unused_measures_before_shuffle(spark, five_days):
    with settings(spark, LARGE_TABLE_SETTINGS):
        shuffled_columns = [
            columns
            for columns, _ in get_shuffle_stats(
                trading.compute_monthly_turnover(five_days)
            )
            if "stock_id" in columns
        ]
    assert [columns & set(MEASURES) for columns in shuffled_columns] == [
        {"num_shares", "average_price"}
    ]


def test_transitions_by_fund_split_only_large_funds_across_partitions(
    spark, five_days, monkeypatch
):
    monkeypatch.setattr(joins, "KEPT_BLOCK_ROWS", 100)
    holdings_df = five_days.filter("id % 7 != 0")
    calendar_df = snapshots.build_fund_calendar(holdings_df)
    transitions_df = snapshots.build_position_transitions(
        holdings_df, calendar_df, ["num_shares"], by_fund=True
    )
    assert collect_sorted_rows(transitions_df) == collect_sorted_rows(
        snapshots.build_position_transitions(holdings_df, calendar_df, ["num_shares"])
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partitions_per_fund = dict(
            collect_sorted_rows(
                transitions_df.select("etf_id", F.spark_partition_id())
                .distinct()
                .groupBy("etf_id")
                .count()
            )
        )
    assert partitions_per_fund.pop(0) == 8 and set(partitions_per_fund.values()) == {1}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_by_fund_matches_plain_join_for_null_missing_and_duplicate_keys(
    spark, how
):
    keys = [(fund, dt) for fund in (1, 2, None) for dt in (day(1), day(2), None)]
    holdings_df = make_df(
        spark,
        "etf_id bigint, dt date, stock_id bigint",
        [(*key, stock) for key in keys for stock in (1, 1, None)],
    )
    notes = [
        (1, day(1), "a"),
        (1, day(1), None),
        (1, day(3), "b"),
        (1, None, "c"),
        (None, day(1), "d"),
    ]
    notes = make_df(spark, "etf_id bigint, dt date, note string", notes)
    joined_df = snapshots.join_snapshots(holdings_df, notes, how, by_fund=True)
    assert collect_sorted_rows(
        joined_df, *holdings_df.columns, "note"
    ) == collect_sorted_rows(holdings_df.join(notes, ["etf_id", "dt"], how))


def test_rankings_apply_window_group_limit_before_shuffle(skewed):
    changes_df = skewed.withColumns(
        {"shares_change": F.col("stock_id"), "market_val_change": F.lit(0)}
    )
    for ranked_df in (
        top_n(skewed, ["etf_id"], ["stock_id"], 5),
        movers.rank_changes(changes_df),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(ranked_df))


def test_position_changes_prune_partitions_and_columns(spark, warehouse):
    warehouse.holdings.append(holdings(spark, [(1, 2, dt, dt) for dt in range(1, 6)]))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            movers.compute_position_changes(warehouse.holdings.read())
        )
    assert sorted(re.findall(r"PartitionFilters: \[[^\]]*= ([\d-]+)", plan)) == [
        str(day(4)),
        str(day(5)),
    ]
    assert "average_price" not in plan


def test_latest_date_filter_is_pushed_down_to_unpartitioned_scan(spark, sample_dir):
    assert "EqualTo(dt," in get_executed_plan(
        snapshots.get_latest_snapshots(read_history(spark, str(sample_dir)))
    )


def test_materialize_checkpoints_to_shared_folder(spark):
    checkpointed_rdd = (
        materialize(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    )
    assert (
        checkpointed_rdd.getCheckpointFile().get().startswith(get_shared_folder(spark))
    )
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_folder(spark)
