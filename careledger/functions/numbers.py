"""Number parsing and exact money arithmetic.

Money is summed as ``decimal(38,10)`` so that totals do not depend on the
order in which partitions are combined, then rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.functions.text import _col, strip_ws

# A plain decimal number, optionally signed, optionally with an exponent.
NUMERIC_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

MONEY = "decimal(38,10)"


def to_number(c: Column | str) -> Column:
    """Text to double, else null. ``$39.37``, ``UNKNOWN`` and ``12d`` give null."""
    s = strip_ws(c)
    return F.when(s.rlike(NUMERIC_TEXT), s.try_cast("double"))


def parse_currency(c: Column | str) -> Column:
    """Currency text such as ``$1,234.50`` to double; unreadable text gives null."""
    return to_number(F.translate(_col(c).cast("string"), "$,", ""))


def money(c: Column | str) -> Column:
    """Exact decimal form of a double amount, for order-independent sums."""
    return _col(c).try_cast(MONEY)


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, half to even, through the exact decimal value."""
    return F.bround(_col(c).try_cast(MONEY), places).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` when ``den`` is not 0, else null; never raises under ANSI."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


# Text that reads as true in exported flag columns (compared trimmed, any case).
TRUE_WORDS = ("true", "t", "yes", "y")


def parse_bool(c: Column | str) -> Column:
    """Exported flag to boolean: ``true``, ``t``, ``yes``, ``y`` in any case, or a
    non-zero number, is true; anything else, null included, is false."""
    s = F.lower(strip_ws(_col(c).cast("string")))
    number = to_number(s)
    return F.coalesce(s.isin(*TRUE_WORDS) | (F.coalesce(number, F.lit(0.0)) != 0), F.lit(False))
