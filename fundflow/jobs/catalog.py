"""Build the catalog of holdings URLs from the issuer's product pages."""

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.html import extract_first_link
from fundflow.functions.text import dot_share_class, empty_to_null
from fundflow.functions.urls import absolute_url, page_url, ticker_from_url
from fundflow.operators.joins import join_summary
from fundflow.operators.merge import get_rows_to_insert, last_per_key
from fundflow.schemas import PRODUCT_PAGES, URL_PAIRS, URLS
from fundflow.session import materialize, ensure_min_parallelism
from fundflow.sources.listings import with_file_position
from fundflow.sources.tables import LOSSLESS_CSV_OPTIONS, Table
from fundflow.sources.warehouse import Warehouse
from fundflow.sources.web import Fetcher

# Anchor text of the holdings download link on a product page.
LINK_LABEL = "Download Holdings"


def capture_pages(
    warehouse: Warehouse, paths: DataFrame, fetch: Fetcher, host: str
) -> DataFrame:
    """Fetch each product page once, append HTTP 200 responses to ``product_pages``, and return the full table.

    JavaScript is not executed, so pages that render their links client-side must be captured separately.
    """
    requests = _deduplicate_paths(paths, host).selectExpr(
        "row_id AS request_id", "base_url AS url"
    )
    ok_responses = (
        fetch(requests)
        .filter(F.col("status") == HTTPStatus.OK.value)
        .join(requests, "request_id")
    )
    pages_table = warehouse.table("product_pages", PRODUCT_PAGES)
    page_id_expr = f"request_id + {pages_table.next_id('page_id')} AS page_id"
    pages_table.append(
        ok_responses.selectExpr(
            page_id_expr, "url", "current_timestamp() AS fetched_at", "content AS html"
        )
    )
    return pages_table.read()


def parse_product_pages(
    paths: DataFrame, pages: DataFrame, host: str, label: str = LINK_LABEL
) -> DataFrame:
    """Return one row per distinct path, with its first ``row_id``, ``base_url``, ``has_page`` and ``csv_url``.

    Only a page's latest capture is used, so ``csv_url`` is null if that capture has no link. Links are
    extracted before deduplication to avoid shuffling the HTML.
    """
    captures = ensure_min_parallelism(pages.filter("html IS NOT NULL")).select(
        F.col("url").alias("base_url"),
        "fetched_at",
        "page_id",
        extract_first_link(F.col("html"), label).alias("href"),
    )
    latest_captures = last_per_key(captures, ["base_url"], ["fetched_at", "page_id"])
    paths_with_captures = _deduplicate_paths(paths, host).join(
        latest_captures, "base_url", "left"
    )
    return paths_with_captures.select(
        "path",
        "row_id",
        "base_url",
        F.col("page_id").isNotNull().alias("has_page"),
        absolute_url(F.col("base_url"), F.col("href")).alias("csv_url"),
    )


def get_url_pairs_table(warehouse: Warehouse) -> Table:
    """Return the headerless CSV table of page and download URLs, in the input order of the product paths."""
    return warehouse.table(
        "url_pairs", URL_PAIRS, file_format="csv", options=LOSSLESS_CSV_OPTIONS
    )


def extract_links(
    warehouse: Warehouse, paths: DataFrame, pages: DataFrame, host: str
) -> DataFrame:
    """Overwrite ``url_pairs`` with the download links found on the product pages, and return its rows."""
    pairs_table = get_url_pairs_table(warehouse)
    pairs_table.replace(
        materialize(parse_product_pages(paths, pages, host))
        .filter("csv_url IS NOT NULL")
        .orderBy("row_id")
    )
    return pairs_table.read()


def resolve_funds(links: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add the ``ticker`` parsed from each ``csv_url``, its ``etf_id``, and the match type (``origin``).

    Links omit the share class dot, so a ticker with no exact symbol match falls back to matching
    with a dot before its last character.
    """
    ticker = empty_to_null(F.col("ticker"))
    exact_lookup = stocks.selectExpr("symbol AS exact_symbol", "id AS exact_id")
    dotted_lookup = stocks.selectExpr("symbol AS dotted_symbol", "id AS dotted_id")
    joined_links = (
        links.withColumn("ticker", ticker_from_url(F.col("csv_url")))
        .join(exact_lookup, ticker == F.col("exact_symbol"), "left")
        .join(dotted_lookup, dot_share_class(ticker) == F.col("dotted_symbol"), "left")
    )
    match_type = F.when(F.col("exact_id").isNotNull(), "exact").when(
        F.col("dotted_id").isNotNull(), "dotted"
    )
    return joined_links.select(
        *links.columns,
        "ticker",
        F.coalesce("exact_id", "dotted_id").alias("etf_id"),
        match_type.alias("origin"),
    )


def register_links(warehouse: Warehouse) -> DataFrame:
    """Insert new funds from ``url_pairs`` into the catalog, and return the full catalog with each row's ``origin``.

    Existing rows take precedence, followed by the earliest pair. Links whose ticker matches no security
    are published as ``unresolved_links``.
    """
    existing_urls = warehouse.urls.read()
    links = materialize(
        resolve_funds(
            with_file_position(get_url_pairs_table(warehouse).read()),
            warehouse.stocks.read(),
        )
    )
    warehouse.publish(
        "unresolved_links",
        links.filter("etf_id IS NULL").select("ticker", *URL_PAIRS.names),
    )
    new_urls = get_rows_to_insert(
        links.filter("etf_id IS NOT NULL"), existing_urls, ["etf_id"], ["position"]
    )
    warehouse.urls.append(new_urls)
    return existing_urls.withColumn("origin", F.lit("stored")).unionByName(
        new_urls.select(*URLS.names, "origin")
    )


def build_catalog(
    warehouse: Warehouse, paths: DataFrame, pages: DataFrame, host: str
) -> DataFrame:
    """Extract the download links for the product paths into ``url_pairs``, then register them in the catalog."""
    extract_links(warehouse, paths, pages, host)
    return register_links(warehouse)


def explain_paths(
    paths: DataFrame, pages: DataFrame, stocks: DataFrame, urls: DataFrame, host: str
) -> DataFrame:
    """Report whether each product path would be added to the catalog, or why it would be skipped."""
    links = materialize(
        resolve_funds(materialize(parse_product_pages(paths, pages, host)), stocks)
    )
    first_row_ids = links.groupBy("etf_id").agg(F.min("row_id").alias("first_row_id"))
    existing_funds = urls.select("etf_id", F.lit(True).alias("is_stored"))
    outcome = (
        F.when(~F.col("has_page"), "no_page")
        .when(F.col("csv_url").isNull(), "no_link")
        .when(F.col("etf_id").isNull(), "unresolved")
        .when(F.col("is_stored"), "stored")
        .when(F.col("row_id") > F.col("first_row_id"), "shadowed")
        .otherwise("added")
    )
    enriched_links = join_summary(links, first_row_ids, ["etf_id"], "left").join(
        existing_funds, "etf_id", "left"
    )
    return enriched_links.select("path", outcome.alias("outcome"), "ticker", "etf_id")


def _deduplicate_paths(paths: DataFrame, host: str) -> DataFrame:
    unique_paths = (
        paths.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(F.min("row_id").alias("row_id"))
    )
    return unique_paths.withColumn("base_url", page_url(host, F.col("path")))
