"""Numeric expressions: rounding, exact sums, ratios and text-to-number.

Every rounding is half away from zero (``round``, not ``bround``).  Ratios
whose divisor must never be zero raise instead of returning null, whatever
the session's ANSI setting, because a zero area or population means the
input is wrong and the load must stop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A text number: ASCII digits, optionally a decimal point and more digits.
NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int = 0) -> Column:
    return F.round(_col(c), places)


def to_fixed_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Round through a fixed decimal and back to double (overflow raises)."""
    return _col(c).cast(f"decimal({precision},{scale})").cast("double")


def exact_sum(c: Column | str, scale: int = 2) -> Column:
    """Sum values that have ``scale`` decimals exactly, whatever the partition order."""
    return F.sum(_col(c).cast(f"decimal(18,{scale})")).cast("double")


def truncate_to_int(c: Column | str) -> Column:
    """Convert a double to int truncating toward zero; null stays null."""
    return _col(c).cast("int")


def checked_divide(numerator: Column, divisor: Column, what: str) -> Column:
    """``numerator / divisor``; a zero divisor raises, a null operand gives null."""
    return F.when(divisor == 0, F.raise_error(F.lit(f"division by zero in {what}"))) \
        .otherwise(numerator / divisor)


def ratio_or_null(numerator: Column, divisor: Column) -> Column:
    """``numerator / divisor``, null when the divisor is null or zero."""
    return F.when(divisor != 0, numerator / divisor)


def is_number_text(c: Column | str) -> Column:
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def headcount_number(c: Column | str, strict: bool = True) -> Column:
    """Read a staff count stored as text.

    Spaces at both ends are trimmed, a blank text means 0 and null stays
    null.  Any other text that is not a plain number raises when ``strict``,
    or becomes null otherwise.
    """
    text = F.trim(_col(c))
    parsed = F.when(text == "", F.lit(0.0)).when(text.rlike(NUMBER_PATTERN), text.cast("double"))
    if strict:
        parsed = parsed.when(text.isNotNull(),
                             F.raise_error(F.concat(F.lit("headcount is not a number: "), text)))
    return parsed


def density(count: Column, area: Column) -> Column:
    """Inhabitants per km2, to 2 places."""
    return F.round(checked_divide(count.cast("double"), area, "density"), 2)


def rate_per_thousand(count: Column, population: Column) -> Column:
    """``count / population * 1000`` to 2 places, through DECIMAL(10,2)."""
    return to_fixed_decimal(checked_divide(count, population.cast("double"), "rate") * 1000)
