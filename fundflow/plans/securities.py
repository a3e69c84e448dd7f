"""Queries on security prices, ownership and trading activity."""

from pyspark.sql import DataFrame, SparkSession

from fundflow.analytics import ownership, peers, prices, sketches, social
from fundflow.jobs.master import decode_broker_feed
from fundflow.sources.dataset import read_history, read_tables
from fundflow.sources.warehouse import Warehouse


def stock_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price reported by holders, per security and date."""
    return prices.compute_price_series(read_history(spark, data_dir))


def weekly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly open, high, low and close (OHLC) bars for each security."""
    return prices.compute_weekly_bars(read_history(spark, data_dir))


def stock_rolling_volatility(
    spark: SparkSession, data_dir: str, n_days: int = 10
) -> DataFrame:
    """Compute each security's moving average price and rolling volatility of returns."""
    return prices.compute_rolling_volatility(read_history(spark, data_dir), n_days)


def stock_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's market beta."""
    return prices.compute_market_betas(read_history(spark, data_dir))


def detect_stock_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect splits and reverse splits, which would otherwise look like very large trades."""
    return prices.detect_splits(read_history(spark, data_dir))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's daily prices, adjusted for subsequent splits."""
    return prices.split_adjusted_prices(read_history(spark, data_dir))


def price_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdings whose price deviates by more than 5% from what other holders report."""
    return prices.find_price_outliers(read_history(spark, data_dir))


def stock_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each security's holder count, total amount held and largest holder."""
    return ownership.summarize_ownership(
        *read_tables(spark, data_dir, "etf_holdings", "stocks")
    )


def stock_net_buying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and sales across all funds, per security and date."""
    return ownership.compute_net_buying(read_history(spark, data_dir))


def inactive_securities_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current holdings in securities that the broker last reported as inactive."""
    holdings, stocks, feed = read_tables(
        spark, data_dir, "etf_holdings", "stocks", "broker_assets"
    )
    return ownership.find_inactive_holdings(holdings, stocks, decode_broker_feed(feed))


def stock_social_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest public posts about each fund's top holdings and movers."""
    return social.build_social_feed(
        *read_tables(spark, data_dir, "etf_holdings", "stocks", "posts")
    )


def trending_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when mentions of a security spike, with the amount held by funds at the time."""
    return social.find_trending_securities(
        *read_tables(spark, data_dir, "posts", "stocks", "etf_holdings")
    )


def frequent_stock_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets: pairs and triples of securities that many funds hold together."""
    return peers.find_frequent_holding_sets(read_history(spark, data_dir))


def approx_distinct_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct fund, security and position counts per period from stored daily sketches."""
    sketch_table = Warehouse.sandbox(spark).publish(
        "daily_sketches", sketches.build_daily_sketches(read_history(spark, data_dir))
    )
    return sketches.estimate_distinct_counts(sketch_table.read())


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of position market value per date and exchange."""
    return sketches.estimate_market_value_quantiles(
        *read_tables(spark, data_dir, "etf_holdings", "stocks")
    )


def approx_most_held_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the securities with the most holdings rows in each month, with estimated counts."""
    return sketches.find_most_held_securities(read_history(spark, data_dir))
