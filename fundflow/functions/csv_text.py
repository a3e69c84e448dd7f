"""Split CSV text into records and fields.

Spark's CSV reader requires a single schema across files and a header on the first line. Fund files
have neither, so they are parsed with column expressions. A quote is special only at the start of a
field, and a quoted field may contain commas, escaped (doubled) quotes and line breaks.

The patterns treat a doubled quote as the end of one quoted segment and the start of the next. All
quantifiers are possessive, which keeps matching linear and stack depth constant for any field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_AT_FIELD_START = r"(?<![^,\n])"
_RECORD = rf'(?:[^"\r\n]++|{_AT_FIELD_START}(?:"[^"]*+"?+)++|"|\r(?!\n))++'
_FIELD = r'(?:"[^"]*+")*+(?!")[^,]*+'
_QUOTED_THEN_REST = r'(?s)\A"((?:[^"]++|"")*+)"(.*+)'


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping empty lines and any leading byte-order mark.

    After an unclosed quote, the remaining text becomes part of the last record.
    """
    without_bom = F.when(
        text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.regexp_extract_all(without_bom, F.lit(_RECORD), 0)


def has_open_quote(record: Column) -> Column:
    """Check whether a record ends inside a quoted field."""
    return ~record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def starts_with_field(record: Column, value: str) -> Column:
    """Check whether a record's first field equals ``value``, with or without quotes."""
    return F.substring_index(record, ",", 1).isin(value, f'"{value}"')


def has_more_fields(record: Column, count: Column) -> Column:
    """Check whether a record has more than ``count`` fields, without splitting it."""
    pattern = F.concat(F.lit(rf"\A(?:{_FIELD},){{"), count.cast("string"), F.lit("}+"))
    return F.regexp_instr(record, pattern) > 0


def split_fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes so that ``unquote`` only has to run on the selected fields."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is unchanged."""
    quote = F.lit('"')
    has_only_outer_quotes = F.locate('"', field, 2) == F.length(field)
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_THEN_REST, 1), F.lit('""'), quote
    )
    return (
        F.when(~field.startswith(quote), field)
        .when(has_only_outer_quotes, F.replace(field, quote))
        .otherwise(F.concat(unescaped, F.regexp_extract(field, _QUOTED_THEN_REST, 2)))
    )
