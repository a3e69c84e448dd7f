"""Readers for the listings and manually maintained lists that feed the security master and the catalog.

A location is a raw file or a folder of raw files. Each file is one batch, and ``row_id`` numbers the
lines in file name order. A location ending in ``.parquet`` is read as a table of previously
captured lines with ids already assigned.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundflow import schemas
from fundflow.functions import csv_text
from fundflow.functions.text import empty_to_null, reduced_name
from fundflow.operators.ordering import number_rows
from fundflow.session import materialize
from fundflow.sources.tables import LOSSLESS_CSV_OPTIONS

# Headers are matched on alphanumeric characters only. Some exchanges label the IPO year column as a date.
_HEADER_ALIASES = {"ipo_year": ["IPO Date"]}

# Parsers for non-string columns. A spreadsheet may have turned the year 1999 into 1999.0.
_PARSERS: dict[str, Callable[[Column], Column]] = {
    "ipo_year": lambda text: F.regexp_replace(text, r"\.0*\z", "").try_cast("int"),
    "inception_date": lambda text: text.try_cast("date"),
}


def read_broker_feed(spark: SparkSession, location: str) -> DataFrame:
    """Read a broker's JSON Lines export. Lines are left unparsed so malformed records can be preserved."""
    return _read_lines(spark, location, schemas.BROKER_ASSETS)


def read_exchange_listings(spark: SparkSession, location: str) -> DataFrame:
    """Read the Symbol, Name, Country, IPO Year and Exchange columns from CSV by header, ignoring any others."""
    return _read_csv_with_header(spark, location, schemas.EXCHANGE_LISTINGS)


def read_fund_listings(spark: SparkSession, location: str) -> DataFrame:
    """Read the Ticker, Name and Inception Date columns from CSV by header, ignoring any others."""
    return _read_csv_with_header(spark, location, schemas.FUND_LISTINGS)


def read_sources(
    spark: SparkSession, locations: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read each security master source in ``locations`` (``broker``, ``exchange`` or ``fund``), preserving order."""
    readers = {
        "broker": read_broker_feed,
        "exchange": read_exchange_listings,
        "fund": read_fund_listings,
    }
    return {
        source: readers[source](spark, location)
        for source, location in locations.items()
    }


def read_product_paths(spark: SparkSession, location: str) -> DataFrame:
    """Read fund page paths from text, one per line."""
    return _read_lines(spark, location, schemas.PRODUCT_PATHS)


def read_ignore_list(spark: SparkSession, location: str) -> DataFrame:
    """Read the ids and symbols of funds to exclude from loading, from CSV with a header row."""
    reader = spark.read.schema(schemas.IGNORED_FUNDS)
    return (
        reader.parquet(location)
        if is_captured(location)
        else reader.csv(location, header=True, **LOSSLESS_CSV_OPTIONS)
    )


def is_captured(location: str) -> bool:
    """Return whether a location is a Parquet table of previously captured input, rather than raw files."""
    return location.rstrip("/").endswith(".parquet")


def with_file_position(df: DataFrame) -> DataFrame:
    """Add a ``position`` sort key to a file scan that orders rows by file path, then by position within the file."""
    return df.withColumn(
        "position",
        F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("serial"),
        ),
    )


def _read_lines(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    if is_captured(location):
        return spark.read.schema(schema).parquet(location)
    lines = with_file_position(spark.read.text(location)).withColumnRenamed(
        "value", schema.names[-1]
    )
    return _add_row_and_batch_ids(lines).select(*schema.names)


def _read_csv_with_header(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read CSV files, resolving columns from each file's header. ``defect`` gives the reason a row is invalid.

    Spark's CSV reader would apply one column order to all files, and turn malformed values into nulls.
    """
    if is_captured(location):
        return spark.read.schema(schema).parquet(location)
    column_names = [name for name in schema.names if name not in ("row_id", "batch_id")]

    def parse_fields(record: Column) -> Column:
        return F.transform(csv_text.split_fields(record), csv_text.unquote)

    def find_column_index(name: str) -> Column:
        aliases = [
            reduced_name(F.lit(alias))
            for alias in (name, *_HEADER_ALIASES.get(name, []))
        ]
        return F.coalesce(
            *[F.nullifzero(F.array_position("header", alias)) for alias in aliases]
        ).cast("int")

    files = (
        spark.read.text(location, wholetext=True)
        .select(
            "_metadata.file_path",
            F.explode(F.array(csv_text.split_records(F.col("value")))).alias("records"),
        )
        .withColumn(
            "header", F.transform(parse_fields(F.get("records", 0)), reduced_name)
        )
        .withColumn(
            "places",
            F.struct(*[find_column_index(name).alias(name) for name in column_names]),
        )
    )
    df = files.select(
        "file_path", "places", F.size("header").alias("width"), F.posexplode("records")
    )
    df = df.filter("pos > 0").withColumn(
        "fields", F.explode(F.array(parse_fields(F.col("col"))))
    )
    raw_cols = {
        name: empty_to_null(F.try_element_at("fields", F.col("places")[name]))
        for name in column_names
    }
    parsed_cols = {
        name: _PARSERS[name](text)
        for name, text in raw_cols.items()
        if name in _PARSERS
    }
    defect = F.coalesce(
        *[
            F.when(F.col("places")[name].isNull(), f"no column for {name}")
            for name in column_names
        ],
        F.when(csv_text.has_open_quote(F.col("col")), "a quote that is never closed"),
        F.when(F.size("fields") > F.col("width"), "more fields than the header"),
        *[
            F.when(raw_cols[name].isNotNull() & value.isNull(), f"unreadable {name}")
            for name, value in parsed_cols.items()
        ],
    )
    output_cols = [
        value.alias(name)
        for name, value in (raw_cols | parsed_cols | {"defect": defect}).items()
    ]
    df = materialize(
        df.select(F.struct("file_path", "pos").alias("position"), *output_cols)
    )
    return _add_row_and_batch_ids(df).select(*schema.names, "defect")


def _add_row_and_batch_ids(lines: DataFrame) -> DataFrame:
    return number_rows(lines, ["position"], "row_id").withColumn(
        "batch_id", F.xxhash64("position.file_path")
    )
