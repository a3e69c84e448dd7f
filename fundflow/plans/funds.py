"""Queries on fund composition, trading activity and relationships between funds."""

from pyspark.sql import DataFrame, SparkSession

from fundflow.analytics import composition, network, peers, trading
from fundflow.sources.dataset import read_history, read_tables


def top_holdings(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return each fund's largest current holdings, with their cumulative share of the fund."""
    return composition.get_top_holdings(
        *read_tables(spark, data_dir, "etf_holdings", "stocks"), places
    )


def fund_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio concentration per fund and date."""
    return composition.compute_concentration(read_history(spark, data_dir))


def fund_exposure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each fund's current value by country and exchange, with subtotals."""
    return composition.compute_exposure_breakdown(
        *read_tables(spark, data_dir, "etf_holdings", "stocks")
    )


def fund_active_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active share per fund and date, benchmarked against the pooled portfolio of all funds."""
    return composition.compute_active_share(read_history(spark, data_dir))


def fund_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's monthly purchases, sales and turnover."""
    return trading.compute_monthly_turnover(read_history(spark, data_dir))


def value_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each change in a fund's value to prices, trades, and opened and closed positions."""
    return trading.compute_value_attribution(read_history(spark, data_dir))


def flow_adjusted_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest share changes, adjusted for fund inflows and outflows."""
    return trading.flow_adjusted_trades(read_history(spark, data_dir))


def fund_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fund's compounded price return and drawdown from its holdings."""
    return trading.compute_performance(read_history(spark, data_dir))


def fund_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of funds that share most of their portfolio weight."""
    return peers.find_overlapping_funds(read_history(spark, data_dir))


def fund_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds that hold nearly the same securities."""
    return peers.cluster_similar_funds(read_history(spark, data_dir))


def approx_similar_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of funds with nearly the same securities over their full history. May miss a few pairs."""
    return peers.find_substitute_funds(read_history(spark, data_dir))


def look_through_exposure(
    spark: SparkSession, data_dir: str, max_steps: int = 10
) -> DataFrame:
    """Expand funds of funds into their underlying securities."""
    return network.compute_look_through_exposure(
        read_history(spark, data_dir), max_steps
    )


def fund_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds held directly or indirectly by another fund, and flag circular holdings."""
    return network.find_nested_funds(read_history(spark, data_dir))


def ownership_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each fund and security in the holdings graph."""
    return network.compute_centrality(read_history(spark, data_dir))
