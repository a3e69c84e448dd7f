"""String helpers for symbols, security names and file names."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_LENGTH = 3


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing whitespace. Unlike ``trim``, this handles tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def normalize_symbol(symbol: Column) -> Column:
    """Normalize an exchange symbol to the security master format: ``ABC-A`` and ``ABC^A`` become ``ABC.A``."""
    return F.translate(symbol, "-^", "..")


def dot_share_class(ticker: Column) -> Column:
    """Insert a share class dot before a ticker's last character: ``ABCU`` becomes ``ABC.U``."""
    return F.regexp_replace(ticker, r"(?s)(.)\z", ".$1")


def fund_id_from_file_name(file_name: Column) -> Column:
    """Parse the fund ID from a name such as ``42.csv``. Return null unless the text before the first dot is an ID."""
    stem = F.substring_index(file_name, ".", 1)
    return F.when(stem.rlike(r"\A[0-9]{1,18}\z"), stem.try_cast("long"))


def is_currency_name(name: Column) -> Column:
    """Check whether a stripped name is 8 characters containing ``CASH``, or has the form ``XXX/YYY``.

    This prevents a cash balance or currency pair from matching a security with the same ticker. Null returns false.
    """
    matches_pattern = strip_white_space(name).rlike(
        r"(?s)\A(?:(?=.*CASH).{8}|.{3}/.{3})\z"
    )
    # The cheap substring check skips the regex for nearly all rows.
    return F.when(
        name.contains("CASH") | name.contains("/"), matches_pattern
    ).otherwise(False)


def comparable_name(name: Column) -> Column:
    """Trim a name and lowercase its ASCII letters. Accented letters are unchanged."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def reduced_name(name: Column) -> Column:
    """Keep only a name's ASCII letters and digits, converted to uppercase."""
    return F.upper(F.regexp_replace(name, "[^A-Za-z0-9]+", ""))


def character_grams(text: Column) -> Column:
    """Return the distinct character trigrams in a string."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{GRAM_LENGTH}}}))"), 1)
    )
