"""Safe numeric conversions of untrusted text and double values.

ANSI mode makes a plain ``cast`` of dirty text raise, and a bare ``try_cast``
accepts forms such as ``NaN``, ``Infinity`` or ``1d``. The pattern below
admits only plain decimal numbers before ``try_cast`` runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

INT32_MIN = -2147483648
INT32_MAX = 2147483647

_POS_INF = float("inf")


def is_finite(col: Column) -> Column:
    """True for a double that is neither NaN nor infinite; NULL for NULL."""
    # NaN sorts after infinity.
    return F.abs(col) < F.lit(_POS_INF)


def parse_decimal(text: Column, trim_spaces: bool = False) -> Column:
    """The decimal number written in ``text`` as the nearest double, else NULL.

    Anything but a plain decimal number (see ``DECIMAL_PATTERN``) gives NULL,
    as does a number too large to be finite. ``trim_spaces`` drops leading and
    trailing spaces first.
    """
    if trim_spaces:
        text = F.trim(text)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def number_or_zero(text: Column) -> Column:
    """Read imported number text: spaces trimmed, a plain decimal, else 0.0."""
    return F.coalesce(parse_decimal(text, trim_spaces=True), F.lit(0.0))


def is_whole(col: Column) -> Column:
    """True when a finite double has no fractional part."""
    return (col % F.lit(1.0)) == F.lit(0.0)


def truncate_to_int32(col: Column) -> Column:
    """Truncate a double toward zero into a 32-bit integer; NULL when it does not fit."""
    fits = (col > F.lit(INT32_MIN - 1.0)) & (col < F.lit(INT32_MAX + 1.0))
    return F.when(fits, col.cast("int"))


def significant_digits_key(col: Column, digits: int = 6) -> Column:
    """A text key equal for doubles that agree to ``digits`` significant digits.

    Rounding is half away from zero on the shortest decimal form of the
    double (Java's ``%e`` formatting); 12345.61 and 12345.64 share a key.
    Zero and negative zero share one key.
    """
    normalized = F.when(col == F.lit(0.0), F.lit(0.0)).otherwise(col)
    return F.format_string(f"%.{digits - 1}e", normalized)
