"""Text and identifier cleaning as native column expressions.

Exports from the care-management and payroll systems carry IDs as text with
padding, trailing newlines, `.0` suffixes, leading zeros and sentinel strings.
These helpers turn them into canonical values without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode-aware so that newlines and
# non-breaking spaces inside exported cells are removed as well.
_EDGE_WS = r"(?U)^\s+|\s+$"

# Text that the exports write for a missing identifier.
ID_NULL_TOKENS = ("", "nan", "None", "<NA>")

_WHOLE_NUMBER = r"^[+-]?\d+(\.0*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, newlines included."""
    return F.regexp_replace(_col(c).cast("string"), _EDGE_WS, "")


def null_if_blank(c: Column) -> Column:
    return F.when(c != "", c)


def clean_text(c: Column | str) -> Column:
    """Trim all edge white space; blank text becomes null."""
    return null_if_blank(strip_ws(c))


def clean_id(c: Column | str) -> Column:
    """Canonical text form of an exported identifier.

    Trimmed; blank, ``nan``, ``None`` and ``<NA>`` become null; a whole number
    loses leading zeros and a ``.0`` suffix (``007`` and ``7.0`` give ``7``);
    any other text is kept as it is.
    """
    text = _col(c).cast("string")
    s = strip_ws(text)
    canonical = F.regexp_replace(s, r"\.0*$", "").try_cast("decimal(38,0)").cast("string")
    return (
        # Most IDs are plain numbers already; they are told apart without a pattern search.
        F.when(text.try_cast("bigint").cast("string") == text, text)
        .when(s.isNull() | s.isin(*ID_NULL_TOKENS), F.lit(None).cast("string"))
        .when(s.rlike(_WHOLE_NUMBER), F.coalesce(canonical, s))
        .otherwise(s)
    )


def lower_trim(c: Column | str) -> Column:
    """Trimmed, lower-cased text; null stays null."""
    return F.lower(strip_ws(c))


def contains_ci(c: Column | str, pattern: str) -> Column:
    """Case-insensitive regex search that treats a null value as no match."""
    return F.coalesce(_col(c).rlike("(?i)" + pattern), F.lit(False))
