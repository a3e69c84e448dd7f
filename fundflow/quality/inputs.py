"""Data quality checks for constraint violations in incoming rows and errors in the manually maintained ignore list."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.numbers import nan_to_null
from fundflow.functions.text import empty_to_null
from fundflow.jobs.master import (
    REQUIRED_COLUMNS,
    active_assets,
    listed_companies,
    listed_funds,
)
from fundflow.operators.constraints import missing_columns
from fundflow.operators.joins import join_summary
from fundflow.operators.merge import union_all
from fundflow.schemas import HOLDING_KEY, MEASURES, POSITION_KEY
from fundflow.sources.tables import collect_load_dates


def find_missing_values(
    staged: DataFrame,
    exchange_listings: DataFrame,
    fund_listings: DataFrame,
    broker_feed: DataFrame,
) -> DataFrame:
    """Return one row per missing required value, with the row count of the batch that would be rejected."""

    def check_required_columns(
        table_name: str, raw_df: DataFrame, df: DataFrame, required: list[str]
    ) -> DataFrame:
        violations = df.select(
            "row_id",
            "batch_id",
            F.explode(missing_columns(required)).alias("column_name"),
        )
        batch_sizes = raw_df.groupBy("batch_id").agg(
            F.count_distinct("row_id").alias("batch_rows")
        )
        return join_summary(violations.distinct(), batch_sizes, ["batch_id"]).select(
            F.lit(table_name).alias("table_name"),
            "row_id",
            "column_name",
            "batch_id",
            "batch_rows",
        )

    companies = listed_companies(exchange_listings)
    funds = listed_funds(fund_listings).withColumnRenamed("symbol", "ticker")
    return union_all(
        [
            check_required_columns("staged_holdings", staged, staged, HOLDING_KEY),
            check_required_columns(
                "exchange_listings",
                exchange_listings,
                companies,
                REQUIRED_COLUMNS["exchange"],
            ),
            check_required_columns(
                "fund_listings", fund_listings, funds, ["ticker", "name"]
            ),
            check_required_columns(
                "broker_assets",
                broker_feed,
                active_assets(broker_feed),
                REQUIRED_COLUMNS["broker"],
            ),
        ]
    )


def find_key_conflicts(staged: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return staged keys that are duplicated or already stored. ``n_versions`` > 1 means the duplicates differ."""
    rows_with_keys = staged.dropna(subset=HOLDING_KEY)
    # Copies of a row are exact duplicates, so each row counts towards exactly one version.
    row_versions = rows_with_keys.select(
        *HOLDING_KEY,
        "row_id",
        "batch_id",
        F.struct(*[nan_to_null(F.col(name)) for name in MEASURES]).alias("version")
    ).distinct()
    key_stats = row_versions.groupBy(*HOLDING_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.count_distinct("version").alias("n_versions"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
    holdings_for_dates = holdings.filter(
        F.col("dt").isin(collect_load_dates(rows_with_keys))
    )
    stored_keys = holdings_for_dates.selectExpr(
        *HOLDING_KEY, "true AS is_stored"
    ).distinct()
    return (
        key_stats.join(stored_keys, HOLDING_KEY, "left")
        .fillna({"is_stored": False})
        .filter("n_rows > 1 OR is_stored")
    )


def find_unknown_ids(tables: Mapping[str, DataFrame], stocks: DataFrame) -> DataFrame:
    """Return the fund and stock ids in ``tables`` that are missing from the security master, with row counts."""

    def unpivot_ids(table_name: str, df: DataFrame) -> DataFrame:
        id_columns = [name for name in POSITION_KEY if name in df.columns]
        ids = df.unpivot([], id_columns, "column_name", "missing_id").filter(
            "missing_id IS NOT NULL"
        )
        return ids.withColumn("table_name", F.lit(table_name))

    keys = ["table_name", "column_name", "missing_id"]
    grouped = union_all(unpivot_ids(name, df) for name, df in tables.items()).groupBy(
        *keys
    )
    master_ids = stocks.selectExpr("id AS missing_id")
    return (
        grouped.agg(F.count("*").alias("n_rows"))
        .join(master_ids, "missing_id", "left_anti")
        .select(*keys, "n_rows")
    )


def validate_ignore_list(
    ignored: DataFrame, stocks: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Check that each entry's id and symbol refer to the same security, and count the holdings loaded under either."""
    holding_counts = holdings.groupBy("etf_id").count()
    entries = (
        ignored.select("etf_id", empty_to_null(F.col("symbol")).alias("symbol"))
        .distinct()
        .join(
            stocks.selectExpr("id AS etf_id", "symbol AS master_symbol"),
            "etf_id",
            "left",
        )
        .join(stocks.selectExpr("symbol", "id AS master_id"), "symbol", "left")
        .join(holding_counts.toDF("etf_id", "n_by_id"), "etf_id", "left")
        .join(holding_counts.toDF("master_id", "n_by_symbol"), "master_id", "left")
    )
    id_matches = F.col("master_symbol").isNotNull()
    symbol_matches = F.col("master_id").isNotNull()
    verdict = (
        F.when(F.col("master_id") == F.col("etf_id"), "ok")
        .when(id_matches & symbol_matches, "conflict")
        .when(id_matches, "id_only")
        .when(symbol_matches, "symbol_only")
        .otherwise("unknown")
    )
    n_holdings = F.expr(
        "zeroifnull(n_by_id) + IF(master_id <=> etf_id, 0, zeroifnull(n_by_symbol)) AS n_holdings"
    )
    return entries.select(
        "etf_id",
        "symbol",
        "master_symbol",
        "master_id",
        verdict.alias("verdict"),
        n_holdings,
    )
