"""Queries that build the security master and the catalog of holdings URLs."""

from pyspark.sql import DataFrame, SparkSession

from fundflow.jobs import catalog, master
from fundflow.jobs.bootstrap import bootstrap
from fundflow.sources.dataset import read_table, read_tables, table_path
from fundflow.sources.listings import read_product_paths, read_sources
from fundflow.sources.warehouse import Warehouse

ISSUER_HOST = "http://funds.example"

_SOURCE_TABLES = {
    "broker": "broker_assets",
    "exchange": "exchange_listings",
    "fund": "fund_listings",
}


def load_broker_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the broker's active assets into the master and return the inserted securities."""
    return _load_source(spark, data_dir, "broker")


def load_exchange_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exchange listings into the master and return the inserted securities, with cleaned symbols."""
    return _load_source(spark, data_dir, "exchange")


def load_fund_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the issuers' listings into the master and return the inserted funds."""
    return _load_source(spark, data_dir, "fund")


def build_security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all three sources and return the full master, with each symbol's source of record."""
    return master.build_master(
        Warehouse.sandbox(spark, data_dir),
        _read_master_sources(spark, data_dir, *_SOURCE_TABLES),
    )


def symbol_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings the source merge would drop for a symbol conflict, with the record that takes precedence."""
    valid_listings = master.validate_sources(
        _read_master_sources(spark, data_dir, *_SOURCE_TABLES)
    ).accepted
    return master.find_conflicts(valid_listings, read_table(spark, data_dir, "stocks"))


def upsert_security_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert security names from the exchange listings and return the full master."""
    return master.update_names(
        Warehouse.sandbox(spark, data_dir),
        read_table(spark, data_dir, "exchange_listings"),
    )


def repair_listing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exchange listings, filling in missing symbols by company name where it is safe to do so."""
    return master.repair_symbols(
        *read_tables(spark, data_dir, "exchange_listings", "stocks")
    )


def extract_download_links(
    spark: SparkSession, data_dir: str, host: str = ISSUER_HOST
) -> DataFrame:
    """Return each product page's URL with the URL of its holdings file."""
    return catalog.extract_links(
        Warehouse.sandbox(spark, data_dir), *_read_site_tables(spark, data_dir), host
    )


def build_url_catalog(
    spark: SparkSession, data_dir: str, host: str = ISSUER_HOST
) -> DataFrame:
    """Add the funds linked from the product pages and return the full catalog."""
    return catalog.build_catalog(
        Warehouse.sandbox(spark, data_dir), *_read_site_tables(spark, data_dir), host
    )


def bootstrap_reference_data(
    spark: SparkSession, data_dir: str, host: str = ISSUER_HOST
) -> DataFrame:
    """Repair missing symbols, extend the master and catalog, and return the full master with each fund's URLs."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    sources = _read_master_sources(spark, data_dir, *_SOURCE_TABLES)
    return bootstrap(
        warehouse,
        sources,
        *_read_site_tables(spark, data_dir),
        host,
        repair_symbols=True
    )


def product_path_outcomes(
    spark: SparkSession, data_dir: str, host: str = ISSUER_HOST
) -> DataFrame:
    """Report whether each product path is added to the catalog, or which step filters it out."""
    return catalog.explain_paths(
        *_read_site_tables(spark, data_dir),
        *read_tables(spark, data_dir, "stocks", "etf_urls"),
        host
    )


def _read_master_sources(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return read_sources(
        spark, {name: table_path(data_dir, _SOURCE_TABLES[name]) for name in names}
    )


def _load_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    result = master.extend_master(
        Warehouse.sandbox(spark, data_dir), _read_master_sources(spark, data_dir, name)
    )
    return result.added.drop("source")


def _read_site_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    paths = read_product_paths(spark, table_path(data_dir, "product_paths"))
    return paths, read_table(spark, data_dir, "product_pages")
