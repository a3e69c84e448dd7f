"""Build, resolve and parse the URLs of fund pages and holdings files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query string that bypasses the locale and entry pages on an issuer's site.
PAGE_QUERY = "?switchLocale=y&siteEntryPassthrough=true"

# Delimiters around the fund ticker in a download URL.
TICKER_START = "fileName="
TICKER_END = "_holdings"

# Captures the five URL components (RFC 3986, appendix B). Each includes its delimiter, or is empty if absent.
_URL_PARTS = (
    r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*+:)?+(//[^/?#]*+)?+([^?#]*+)(\?[^#]*+)?+(#.*+)?+"
)


def page_url(host: str, path: Column) -> Column:
    """Build the URL of the product page at ``path``."""
    return F.concat(F.lit(host), path, F.lit(PAGE_QUERY))


def ticker_from_url(url: Column) -> Column:
    """Extract the fund ticker from a download URL. If a delimiter is missing, that side is not trimmed."""
    return F.substring_index(F.substring_index(url, TICKER_START, -1), TICKER_END, 1)


def absolute_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` according to RFC 3986, section 5.2."""
    base_scheme, base_host, base_path, base_query, _ = _split_url(base_url)
    scheme, host, path, query, fragment = _split_url(href)
    base_dir = F.when(base_path == "", "/").otherwise(
        F.regexp_extract(base_path, r"(?s)\A.*/", 0)
    )
    origin = (
        F.when(scheme != "", F.concat(scheme, host))
        .when(host != "", F.concat(base_scheme, host))
        .otherwise(F.concat(base_scheme, base_host))
    )
    is_absolute = (scheme != "") | (host != "") | path.startswith("/")
    full_path = _remove_dot_segments(
        F.when(is_absolute, path).otherwise(F.concat(base_dir, path))
    )
    base_resource = F.concat(
        base_path, F.when(query != "", query).otherwise(base_query)
    )
    resource = F.when(is_absolute | (path != ""), F.concat(full_path, query)).otherwise(
        base_resource
    )
    return F.concat(origin, resource, fragment)


def _split_url(url: Column) -> list[Column]:
    return [F.regexp_extract(url, _URL_PARTS, group) for group in range(1, 6)]


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    # A path ending in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
