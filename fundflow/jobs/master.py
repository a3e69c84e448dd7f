"""Build the security master from a broker feed, exchange listings and fund listings.

The symbol is the natural key and is matched exactly: case and whitespace are significant, and ``NA``
is a valid symbol. Ids are assigned once and never change.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.text import comparable_name, empty_to_null, normalize_symbol
from fundflow.operators.constraints import (
    ValidationResult,
    flag_missing,
    validate_batches,
)
from fundflow.operators.joins import join_summary
from fundflow.operators.merge import (
    get_rows_to_insert,
    conform_to_schema,
    union_all,
    upsert,
)
from fundflow.operators.ordering import number_rows
from fundflow.schemas import BIGINT, INT, STOCKS, TEXT, columns
from fundflow.session import materialize
from fundflow.sources.warehouse import Warehouse

# Common schema for all sources before the merge. Raw file readers may populate ``defect``.
LISTING = columns(
    row_id=BIGINT,
    batch_id=BIGINT,
    symbol=TEXT,
    name=TEXT,
    exchange=TEXT,
    country=TEXT,
    ipo_year=INT,
    defect=TEXT,
)

# Required columns per source, in the usual order of precedence. Fund listings have no exchange.
REQUIRED_COLUMNS = {
    "broker": ["symbol", "name", "exchange"],
    "exchange": ["symbol", "name", "exchange"],
    "fund": ["symbol", "name"],
}

_PRECEDENCE = ["priority", "row_id"]

_ASSET_LIST = "array<struct<symbol: string, name: string, exchange: string, status: string, _end: string>>"
# Captures the text up to the next number outside a JSON string, and that number if it is a complete value.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class MasterLoadResult(NamedTuple):
    """The inserted securities with their ``source``, and the rows dropped because of symbol conflicts."""

    added: DataFrame
    conflicts: DataFrame


def decode_broker_feed(feed: DataFrame) -> DataFrame:
    """Parse each payload's top-level symbol, name, exchange and status, and add an ``is_malformed`` flag.

    The JSON parser ignores trailing content after the first value, so each payload is wrapped in an array
    with a sentinel, which is the second element only if the payload is exactly one value. The sentinel is
    the payload's own hash, which it cannot contain. Numbers are quoted first to preserve their original text.
    """
    sentinel = F.sha2("payload", 256)
    quoted = F.regexp_replace("payload", _NEXT_NUMBER, '$1"$2"')
    json_array = F.concat(
        F.lit("["), quoted, F.lit(',{"_end":"'), sentinel, F.lit('"}]')
    )
    parsed = feed.withColumn(
        "values",
        F.explode_outer(F.array(F.from_json(json_array, _ASSET_LIST, _STRICT_JSON))),
    )
    asset = F.when(F.get("values", 1)["_end"] == sentinel, F.get("values", 0))
    decoded = parsed.withColumn("asset", asset).selectExpr(
        *feed.columns, "asset.*", "asset IS NULL AS is_malformed"
    )
    return decoded.drop("_end")


def active_assets(feed: DataFrame) -> DataFrame:
    """Return the active assets of a raw or decoded broker feed in the listing schema, preserving empty strings."""
    decoded = feed if "is_malformed" in feed.columns else decode_broker_feed(feed)
    return conform_to_schema(decoded.filter("status = 'active'"), LISTING)


def listed_companies(listings: DataFrame) -> DataFrame:
    """Conform exchange listings to the listing schema, normalizing symbols to the master's format."""
    cleaned_cols = {
        name: empty_to_null(F.col(name))
        for name in ("symbol", "name", "exchange", "country")
    }
    return conform_to_schema(
        listings.withColumns(
            cleaned_cols | {"symbol": normalize_symbol(cleaned_cols["symbol"])}
        ),
        LISTING,
    )


def listed_funds(listings: DataFrame) -> DataFrame:
    """Conform fund listings to the listing schema, using the inception year as ``ipo_year``."""
    column_mapping = {
        "symbol": empty_to_null(F.col("ticker")),
        "name": empty_to_null(F.col("name")),
        "ipo_year": F.year("inception_date"),
    }
    return conform_to_schema(listings.withColumns(column_mapping), LISTING)


_LISTING_CONVERTERS = {
    "broker": active_assets,
    "exchange": listed_companies,
    "fund": listed_funds,
}


def validate_sources(sources: Mapping[str, DataFrame]) -> ValidationResult:
    """Union the listings of all sources, add ``source`` and ``priority``, and validate each batch.

    ``sources`` maps any of ``broker``, ``exchange`` and ``fund`` to its raw rows, highest precedence first.
    """
    flagged = union_all(
        flag_missing(
            _LISTING_CONVERTERS[source](raw), REQUIRED_COLUMNS[source]
        ).withColumns({"source": F.lit(source), "priority": F.lit(priority)})
        for priority, (source, raw) in enumerate(sources.items())
    )
    return validate_batches(flagged, ["source", "batch_id"])


def extend_master(
    warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> MasterLoadResult:
    """Append the securities that are not yet in the master.

    For each symbol, an existing row takes precedence, then the earliest source, then the earliest row. All
    columns come from the selected row. New ids are assigned in the same order. The load is idempotent.
    """
    existing = warehouse.stocks.read()
    incoming = _validate_and_quarantine(warehouse, sources)
    new_rows = get_rows_to_insert(incoming, existing, ["symbol"], _PRECEDENCE)
    inserted = number_rows(new_rows, _PRECEDENCE, "id", warehouse.stocks.next_id("id"))
    warehouse.stocks.append(inserted)
    return MasterLoadResult(
        inserted.select(*STOCKS.names, "source"), find_conflicts(incoming, existing)
    )


def build_master(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Extend the master, publish the symbol conflicts, and return every security with its ``source``."""
    existing = warehouse.stocks.read().withColumn("source", F.lit("stored"))
    result = extend_master(warehouse, sources)
    warehouse.publish("symbol_conflicts", result.conflicts)
    return existing.unionByName(result.added)


def find_conflicts(incoming: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the accepted listings that share a symbol with a higher-precedence row.

    Where ``same_name`` is false, the two rows may refer to different companies.
    """
    existing = stocks.selectExpr(
        "symbol", "name", "'stored' AS source", "-1 AS priority", "id AS row_id"
    )
    sort_key = F.struct(*_PRECEDENCE, "source", "name")
    winners = (
        union_all([existing, incoming])
        .groupBy("symbol")
        .agg(F.min(sort_key).alias("winner"))
    )
    conflicts = join_summary(incoming, winners, ["symbol"]).filter(
        sort_key != F.col("winner")
    )
    return conflicts.select(
        "source",
        "row_id",
        "symbol",
        "name",
        F.col("winner.source").alias("winner_source"),
        F.col("winner.name").alias("winner_name"),
        (comparable_name(F.col("name")) == comparable_name(F.col("winner.name"))).alias(
            "same_name"
        ),
    )


def update_names(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Upsert exchange listings into the master, using the last listed name for each symbol.

    Existing securities keep their id and other columns; new ones derive them from their first row.
    Returns the full master with each row's ``action``.
    """
    existing = warehouse.stocks.read()
    incoming = (
        _validate_and_quarantine(warehouse, {"exchange": listings})
        .groupBy("symbol")
        .agg(
            F.max_by("name", "row_id").alias("name"),
            *[
                F.min_by(name, "row_id").alias(name)
                for name in ("row_id", "exchange", "country", "ipo_year")
            ],
        )
    )
    merged = materialize(upsert(existing, incoming, ["symbol"], update=["name"]))
    inserted = number_rows(
        merged.filter("action = 'inserted'"),
        ["row_id"],
        "id",
        warehouse.stocks.next_id("id"),
    )
    master = (
        merged.filter("action != 'inserted'")
        .unionByName(inserted)
        .select(*STOCKS.names, "action")
    )
    warehouse.stocks.replace(master)
    return master


def repair_symbols(listings: DataFrame, stocks: DataFrame) -> DataFrame:
    """Fill in missing symbols, such as ``NA`` parsed as null, by looking up the company name.

    A symbol is filled in only if the name matches exactly one security.
    """
    name_lookup = stocks.groupBy("name").agg(
        F.count("*").alias("n_named"), F.min("symbol").alias("named_symbol")
    )
    state = (
        F.when(F.col("symbol").isNotNull(), "given")
        .when(F.col("n_named") == 1, "repaired")
        .when(F.col("n_named") > 1, "ambiguous")
        .otherwise("missing")
    )
    symbol = F.coalesce("symbol", F.when(F.col("n_named") == 1, F.col("named_symbol")))
    return join_summary(
        listed_companies(listings), name_lookup, ["name"], "left"
    ).select("row_id", "batch_id", symbol.alias("symbol"), "name", state.alias("state"))


def with_repaired_symbols(
    sources: Mapping[str, DataFrame], stocks: DataFrame
) -> dict[str, DataFrame]:
    """Return the sources in their original order, with ``repair_symbols`` applied to the exchange listings."""

    def repair_listings(listings: DataFrame) -> DataFrame:
        return listings.drop("symbol").join(
            repair_symbols(listings, stocks).select("row_id", "symbol"), "row_id"
        )

    return {
        source: repair_listings(df) if source == "exchange" else df
        for source, df in sources.items()
    }


def _validate_and_quarantine(
    warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Quarantine malformed payloads and rejected listings, and return the accepted rows."""
    if "broker" in sources:
        decoded = decode_broker_feed(sources["broker"]).withColumn(
            "payload", F.expr("IF(is_malformed, payload, NULL)")
        )
        sources = {**sources, "broker": materialize(decoded)}
        malformed = sources["broker"].filter("is_malformed")
        warehouse.quarantine(
            "broker_payloads",
            malformed.selectExpr(
                "row_id", "batch_id", "payload", "'not a JSON object' AS reason"
            ),
        )
    accepted, rejected = validate_sources(sources)
    warehouse.quarantine("listings", rejected.drop("priority"))
    return accepted
