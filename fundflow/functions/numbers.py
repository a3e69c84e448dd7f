"""Parse, round and divide measures while preserving precision."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Placeholders that fund files use for missing values.
MISSING_MARKERS = ("NA", "N/A", "NaN", "null")

# Parsed numbers keep 18 decimal places, so nearly all sums are exact before they are rounded for storage.
PARSED_NUMBER = DecimalType(38, 18)

_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *+\z"
_EXCESS_DECIMAL_PLACES = r"(?<=\.[0-9]{17})[0-9]0*+[1-9][0-9]*+"
_WITH_EXPONENT = r"\A *+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)[eE]([+-]?[0-9]++) *+\z"
# Larger exponents give the same parsed result, so they are clamped to limit zero padding.
_MAX_EXPONENT = 10_000
_MAX_PRECISION = 38
_LARGEST_EXACT_DOUBLE = 2.0**53


def is_missing(text: Column) -> Column:
    """Check whether a value is null or a missing-value marker, as opposed to malformed."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def expand_scientific_notation(text: Column) -> Column:
    """Convert scientific notation such as ``-2.5E-4`` to plain decimal notation. Other text is unchanged."""
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(text, _WITH_EXPONENT, group) for group in (1, 2, 3, 4)
    )
    max_shift = F.length(text) + _MAX_EXPONENT
    shift = F.greatest(
        F.least(exponent.try_cast("double"), max_shift), -max_shift
    ).cast("int")
    digits = F.concat(
        F.repeat(F.lit("0"), -shift), int_part, frac_part, F.repeat(F.lit("0"), shift)
    )
    expanded = F.concat(
        sign,
        F.overlay(
            digits, F.lit("."), F.length(int_part) + F.greatest(shift, F.lit(0)) + 1, 0
        ),
    )
    return F.when(text.rlike(_WITH_EXPONENT), expanded).otherwise(text)


def may_lose_digits(text: Column) -> Column:
    """Flag every number with more decimal places than ``parse_number`` keeps, with occasional false positives."""
    is_candidate = (
        (F.octet_length(text) > PARSED_NUMBER.scale)
        | text.contains("e-")
        | text.contains("E-")
    )
    return is_candidate & text.rlike(r"\.[0-9,]{18}|[0-9,]{9}[eE]-|[eE]-[0-9,]{2}")


def parse_number(text: Column) -> Column:
    """Parse a decimal with an optional exponent and surrounding spaces. Return null for any other text.

    Nonzero digits past the 18th decimal place are truncated and the last digit is set to 1, to avoid false rounding ties.
    """
    parsed_scientific = F.transform(
        F.array(expand_scientific_notation(text)), _parse_plain
    )[0]
    return F.when(text.contains("e") | text.contains("E"), parsed_scientific).otherwise(
        _parse_plain(text)
    )


def _parse_plain(text: Column) -> Column:
    truncated = F.when(
        F.octet_length(text) > PARSED_NUMBER.scale,
        F.regexp_replace(text, _EXCESS_DECIMAL_PLACES, "1"),
    )
    return F.when(
        text.rlike(_DECIMAL_NUMBER), truncated.otherwise(text).try_cast(PARSED_NUMBER)
    )


def parse_grouped_number(text: Column) -> Column:
    """Parse a decimal that may contain thousands separators, such as ``1,250.50``."""
    return parse_number(F.replace(text, F.lit(",")))


def percent_to_fraction(percent: Column, scale: int) -> Column:
    """Convert a decimal percentage to a fraction, rounded half to even to ``scale`` decimal places."""
    return F.bround(percent, scale - 2) * F.lit(Decimal("0.01"))


def round_to(value: Column, target_type: DecimalType) -> Column:
    """Round a decimal half to even and cast it to ``target_type``. Return null on overflow."""
    return F.bround(value, target_type.scale).try_cast(target_type)


def double_to_decimal(value: Column, target_type: DecimalType) -> Column:
    """Convert a double to a decimal, rounding half to even. Return null if it is non-finite or out of range.

    Rounding uses the shortest decimal representation, so 2.675 is treated as a tie even though the
    nearest double is slightly smaller.
    """
    wide_type = DecimalType(
        _MAX_PRECISION, _MAX_PRECISION - target_type.precision + target_type.scale
    )
    # Before Java 19, very large doubles are formatted with more digits than necessary.
    candidates = [F.format_string(f"%.{digits - 1}e", value) for digits in (15, 16, 17)]
    shortest_repr = F.coalesce(
        *[F.when(text.try_cast("double") == value, text) for text in candidates]
    )
    direct_cast = F.when(
        F.abs(value) < _LARGEST_EXACT_DOUBLE, value.try_cast(wide_type)
    )
    return round_to(
        direct_cast.otherwise(shortest_repr.try_cast(wide_type)), target_type
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null in a double column."""
    return F.when(~F.isnan(value), value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero.

    Dividing high-precision decimals directly would round the quotient to six decimal places.
    """
    operands = [
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    ]
    return F.try_divide(*[operand.cast("double") for operand in operands])


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
