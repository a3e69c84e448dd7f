"""Download each fund's holdings file and land its raw bytes."""

from datetime import date
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.sources.warehouse import Warehouse
from fundflow.sources.web import Fetcher


def download_files(
    warehouse: Warehouse, fetch: Fetcher, load_date: date, keep: DataFrame | None = None
) -> DataFrame:
    """Fetch every catalog URL and return the date's partition of the downloads table, one row per fund.

    Response bodies are stored regardless of HTTP status. A rerun retains the downloads of the funds
    in ``keep`` (by default, the successful downloads) and replaces the rest.
    """
    retained = warehouse.downloads.read([load_date])
    retained = (
        retained.filter(F.col("status") == HTTPStatus.OK.value)
        if keep is None
        else retained.join(keep, "etf_id", "semi")
    )
    pending = warehouse.urls.read().join(retained, "etf_id", "left_anti")
    fetched = (
        fetch(pending.selectExpr("etf_id AS request_id", "csv_url AS url"))
        .withColumnRenamed("request_id", "etf_id")
        .withColumns({"dt": F.lit(load_date), "fetched_at": F.current_timestamp()})
    )
    warehouse.downloads.replace_partitions(
        retained.unionByName(fetched), rebalance=False
    )
    return warehouse.downloads.read([load_date])


def get_landed_files(downloads: DataFrame) -> DataFrame:
    """Return one date's landed downloads as holdings files. Each fund has one, so ``file_id`` is its ``etf_id``."""
    return downloads.filter("outcome = 'landed'").select(
        F.col("etf_id").alias("file_id"),
        _file_name().alias("file_name"),
        "dt",
        "fetched_at",
        F.col("content").cast("string"),
    )


def describe_downloads(downloads: DataFrame) -> DataFrame:
    """Return each download's outcome, with the file name, size and checksum if a file landed."""
    return downloads.select(
        "etf_id",
        "dt",
        "outcome",
        F.when(F.col("outcome") == "landed", _file_name()).alias("file_name"),
        "status",
        F.octet_length("content").cast("long").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def _file_name() -> Column:
    return F.concat(F.col("etf_id").cast("string"), F.lit(".csv"))
