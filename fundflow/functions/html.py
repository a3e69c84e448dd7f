"""Extract links from captured HTML.

Every pattern consumes whole tags from left to right, so markup embedded in an
attribute, comment or script is never matched as a link.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_REST_OF_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+(?:>|\z)"""
_TAG = rf"</?[a-z]{_REST_OF_TAG}"
_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT_OR_STYLE = (
    rf"<(script|style)(?=[\s/>]){_REST_OF_TAG}.*?(?:</\1(?=[\s/>])[^>]*+>|\z)"
)
_ANCHOR = rf"<a(?=[\s/>]){_REST_OF_TAG}(?:[^<]++|(?!</?a[\s/>])(?:{_TAG}|<))*+"

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_HREF_NAME = r"href(?=[\s/>=])"
_OTHER_ATTRIBUTE = rf"(?!{_HREF_NAME})[^\s/>=]++(?:\s*+=\s*+{_VALUE})?+"
_HREF = (
    rf"(?i)\A<a(?:[\s/]++|{_OTHER_ATTRIBUTE})*+{_HREF_NAME}(?:\s*+=\s*+({_VALUE}))?+"
)


def extract_first_link(html: Column, label: str) -> Column:
    """Return the ``href`` of the first link whose visible text contains ``label``, or null if none matches."""
    links = F.filter(
        _extract_anchors(html),
        lambda anchor: anchor.rlike(_HREF) & _extract_text(anchor).contains(label),
    )
    raw_href = F.regexp_extract(F.get(links, 0), _HREF, 1)
    return F.replace(
        F.regexp_replace(raw_href, r"""(?s)\A(["'])(.*)\1\z""", "$2"),
        F.lit("&amp;"),
        F.lit("&"),
    )


def _extract_anchors(html: Column) -> Column:
    visible_html = F.regexp_replace(
        html, rf"(?is){_COMMENT}|{_SCRIPT_OR_STYLE}|({_TAG})", "$2"
    )
    return F.array_remove(
        F.regexp_extract_all(visible_html, F.lit(rf"(?i)({_ANCHOR})|{_TAG}"), 1), ""
    )


def _extract_text(element: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(element, rf"(?i){_TAG}", ""), r"(?U)\s+", " "
    )
