"""Calendar periods and weekday arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FREQUENCIES = ("week", "month", "quarter", "year")

# Offset in days from the Unix epoch to the first Monday, where weekday numbering starts.
_FIRST_MONDAY = 4


def enclosing_periods(day: Column, frequencies: Sequence[str]) -> Column:
    """Return an array of (``frequency``, ``period_start``) structs for the periods that contain ``day``.

    Weeks start on Monday.
    """
    if not frequencies or not set(frequencies) <= set(FREQUENCIES):
        raise ValueError(f"Choose frequencies from {FREQUENCIES}, not {frequencies!r}")
    return F.array(
        *[
            F.struct(
                F.lit(frequency).alias("frequency"),
                F.trunc(day, frequency).alias("period_start"),
            )
            for frequency in dict.fromkeys(frequencies)
        ]
    )


def is_weekday(day: Column) -> Column:
    """Check whether a date falls on Monday to Friday."""
    return F.weekday(day) < 5


def weekday_number(day: Column) -> Column:
    """Return a date's sequential weekday index. Weekend dates map to the following Monday."""
    weeks = F.floor((F.unix_date(day) - _FIRST_MONDAY) / 7)
    return weeks * 5 + F.least(F.weekday(day), F.lit(5))


def weekday_from_number(number: Column) -> Column:
    """Convert a ``weekday_number`` index back to a date."""
    return F.date_from_unix_date(
        (F.floor(number / 5) * 7 + F.pmod(number, 5) + _FIRST_MONDAY).cast("int")
    )
