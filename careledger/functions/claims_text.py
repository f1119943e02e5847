"""Parsing of raw DVA claim lines: visit IDs named in free text and charge amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.functions.text import _col

# "Visit IDs: [a, b, c]" — case ignored, the list may span lines.
VISIT_ID_LIST = r"(?is)\bVisit IDs\b\s*:\s*\[(.*?)\]"
# "Visit ID: a" — tried only when the list form is absent.
SINGLE_VISIT_ID = r"(?i)\bVisit ID\b\s*:\s*(\d{6,})"
# A visit ID is a whole number of six or more digits.
VISIT_ID_NUMBER = r"\b\d{6,}\b"


def claim_visit_ids(description: Column | str, as_text: bool = False) -> tuple[Column, Column]:
    """Visit IDs named by a claim description, and whether the list was truncated.

    Returns ``(ids, truncated)``: ``ids`` is an array of bigint (or of the digits
    ``as_text``) in text order, repeats kept, empty when the line names no visit.
    """
    d = _col(description)
    has_list = F.coalesce(d.rlike(VISIT_ID_LIST), F.lit(False))
    inside = F.regexp_extract(d, VISIT_ID_LIST, 1)
    listed = F.regexp_extract_all(inside, F.lit(VISIT_ID_NUMBER), 0)
    single = F.regexp_extract(d, SINGLE_VISIT_ID, 1)
    ids_text = F.when(has_list, listed).when(
        F.coalesce(single, F.lit("")) != "", F.array(single)
    ).otherwise(F.array().cast("array<string>"))
    ids = ids_text if as_text else F.transform(ids_text, lambda x: x.try_cast("bigint"))
    truncated = has_list & inside.contains("...")
    return ids, truncated


# Keep digits, point and minus; the rest of the currency text is dropped.
_AMOUNT_CHARS = r"[^0-9.\-]"
_EXACT_AMOUNT = r"^-?(\d+\.?\d*|\.\d+)$"


def claim_amount_cents(charge: Column | str) -> Column:
    """Charge text to whole cents, rounded half up; unreadable text gives null.

    ``$12.34`` gives 1234, ``-$5.00`` gives -500, ``(12.00)`` gives +1200,
    ``1.005`` gives 101 and ``1.2.3`` gives null.
    """
    kept = F.regexp_replace(_col(charge).cast("string"), _AMOUNT_CHARS, "")
    exact = F.when(kept.rlike(_EXACT_AMOUNT), kept.try_cast("decimal(38,18)"))
    return F.round(exact, 2).try_cast("decimal(38,2)").__mul__(100).try_cast("bigint")


def split_cents(cents: Column, n: Column, position: Column) -> Column:
    """Share of ``cents`` at zero-based ``position`` when split over ``n`` parts.

    Floor division keeps the parts summing exactly: the first ``cents mod n``
    parts take one cent more. -100 over three gives -33, -33, -34.
    """
    r = F.pmod(cents, n)
    q = F.floor((cents - r) / n).cast("bigint")
    return F.when(position < r, q + 1).otherwise(q)
