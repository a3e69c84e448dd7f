"""Build the security master and the catalog from listings and product pages in a single run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fundflow.jobs.catalog import build_catalog
from fundflow.jobs.master import build_master, with_repaired_symbols
from fundflow.sources.warehouse import Warehouse


def bootstrap(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    paths: DataFrame,
    pages: DataFrame,
    host: str,
    repair_symbols: bool = False,
) -> DataFrame:
    """Load the security master and then the catalog, and return every security with its URLs, if any.

    Links are resolved against the updated master, so a newly listed fund gets its URL in the same run. With
    ``repair_symbols``, missing listing symbols are first restored from the securities stored before this
    run. The warehouse may be empty. The job is idempotent: a rerun changes no existing row or ID.
    """
    if repair_symbols:
        sources = with_repaired_symbols(sources, warehouse.stocks.read())
    securities = build_master(warehouse, sources)
    return securities.join(
        build_catalog(warehouse, paths, pages, host).withColumnRenamed("etf_id", "id"),
        "id",
        "left",
    )
