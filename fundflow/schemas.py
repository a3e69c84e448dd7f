"""Schemas, data types and keys for the stored tables and raw inputs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()

AMOUNT = DecimalType(20, 2)
AMOUNT_CHANGE = DecimalType(21, 2)
AMOUNT_TOTAL = DecimalType(30, 2)
AMOUNT_PRODUCT = DecimalType(38, 4)
MEDIAN_PRICE = DecimalType(21, 3)
WEIGHT = DecimalType(12, 6)
WEIGHT_TOTAL = DecimalType(22, 6)


def columns(**types: DataType) -> StructType:
    """Build a schema from the given column names and types, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


MEASURES = {
    "num_shares": AMOUNT,
    "weight": WEIGHT,
    "market_value": AMOUNT,
    "average_price": AMOUNT,
}

POSITION_KEY = ["etf_id", "stock_id"]
SNAPSHOT_KEY = ["etf_id", "dt"]
HOLDING_KEY = ["etf_id", "stock_id", "dt"]

# Stored tables. Funds are securities too, so etf_id and stock_id are both foreign keys to STOCKS.
STOCKS = columns(
    id=BIGINT, symbol=TEXT, name=TEXT, exchange=TEXT, country=TEXT, ipo_year=INT
)
HOLDINGS = columns(
    holding_id=BIGINT, etf_id=BIGINT, stock_id=BIGINT, dt=DATE, **MEASURES
)
URLS = columns(etf_id=BIGINT, csv_url=TEXT, base_url=TEXT)
MOVERS = columns(
    etf_id=BIGINT,
    stock_id=BIGINT,
    etf=TEXT,
    etf_name=TEXT,
    stock=TEXT,
    stock_name=TEXT,
    dt=DATE,
    shares_change=AMOUNT_CHANGE,
    market_val_change=AMOUNT_CHANGE,
)
DOWNLOADS = columns(
    etf_id=BIGINT,
    dt=DATE,
    fetched_at=TIMESTAMP,
    outcome=TEXT,
    status=INT,
    content=BinaryType(),
)

# Holdings history with source file lineage. file_id is null for rows that were not loaded from a file.
TRACED_HOLDINGS = StructType([*HOLDINGS, StructField("file_id", BIGINT)])

# Raw inputs. row_id is the arrival order, and a batch is accepted or rejected atomically.
BROKER_ASSETS = columns(row_id=BIGINT, batch_id=BIGINT, payload=TEXT)
EXCHANGE_LISTINGS = columns(
    row_id=BIGINT,
    batch_id=BIGINT,
    symbol=TEXT,
    name=TEXT,
    country=TEXT,
    ipo_year=INT,
    exchange=TEXT,
)
FUND_LISTINGS = columns(
    row_id=BIGINT, batch_id=BIGINT, ticker=TEXT, name=TEXT, inception_date=DATE
)
IGNORED_FUNDS = columns(etf_id=BIGINT, symbol=TEXT)
PRODUCT_PATHS = columns(row_id=BIGINT, path=TEXT)
PRODUCT_PAGES = columns(page_id=BIGINT, url=TEXT, fetched_at=TIMESTAMP, html=TEXT)
URL_PAIRS = columns(base_url=TEXT, csv_url=TEXT)
DOWNLOAD_RESPONSES = columns(url=TEXT, status=INT, redirect_url=TEXT, body=TEXT)
HOLDINGS_FILES = columns(
    file_id=BIGINT, file_name=TEXT, dt=DATE, fetched_at=TIMESTAMP, content=TEXT
)
STAGED_HOLDINGS = columns(
    row_id=BIGINT,
    batch_id=BIGINT,
    staged_at=TIMESTAMP,
    etf_id=BIGINT,
    stock_id=BIGINT,
    dt=DATE,
    **dict.fromkeys(MEASURES, DOUBLE),
)
POSTS = columns(post_id=BIGINT, posted_at=TIMESTAMP, author_id=BIGINT, text=TEXT)

# Tables that a data directory may contain, each stored as <name>.parquet.
DATASET_TABLES = {
    "stocks": STOCKS,
    "etf_holdings": HOLDINGS,
    "etf_urls": URLS,
    "broker_assets": BROKER_ASSETS,
    "exchange_listings": EXCHANGE_LISTINGS,
    "fund_listings": FUND_LISTINGS,
    "ignored_funds": IGNORED_FUNDS,
    "product_paths": PRODUCT_PATHS,
    "product_pages": PRODUCT_PAGES,
    "download_responses": DOWNLOAD_RESPONSES,
    "holdings_files": HOLDINGS_FILES,
    "staged_holdings": STAGED_HOLDINGS,
    "posts": POSTS,
}
