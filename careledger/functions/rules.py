"""Business-rule expressions: rate keys, class groups, claim rates, pay-rule flags.

All are plain column expressions so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger import config
from careledger.functions.numbers import NUMERIC_TEXT, to_number
from careledger.functions.text import _col, contains_ci, lower_trim, strip_ws


def rate_key(c: Column | str) -> Column:
    """Lookup key of a visit-rate label.

    Trimmed text; text that reads as a number is written canonically without
    trailing zeros or point, so ``45``, ``45.0`` and ``45.00`` share key ``45``.
    Null or blank gives null.
    """
    s = strip_ws(c)
    as_text = s.try_cast("decimal(38,12)").cast("string")
    canonical = F.regexp_replace(F.regexp_replace(as_text, r"0+$", ""), r"\.$", "")
    return (
        F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
        .when(s.rlike(NUMERIC_TEXT), F.coalesce(canonical, s))
        .otherwise(s)
    )


def class_group_prefix(class_name: Column | str) -> Column:
    """Workbook class group: the untrimmed first two characters when 12, 13 or 14, else ``other``."""
    prefix = F.substring(_col(class_name), 1, 2)
    return F.when(prefix.isin("12", "13", "14"), prefix).otherwise(F.lit("other"))


def class_group_digits(class_name: Column | str) -> Column:
    """Allocation-detail class group: the leading digits of the class, else ``""``."""
    return F.coalesce(F.regexp_extract(strip_ws(class_name), r"^(\d+)", 1), F.lit(""))


def is_aged_care(class_name: Column | str) -> Column:
    """A class is aged care when it contains ``12 aged care``, case ignored; null is false."""
    return F.coalesce(F.lower(_col(class_name)).contains("12 aged care"), F.lit(False))


def gl_code(gl_account: Column | str) -> Column:
    """Numeric ledger code: a number rounded to an integer, else the first ``500dd`` word."""
    s = strip_ws(gl_account)
    numeric = F.rint(to_number(s))
    word = F.regexp_extract(s, r"\b(500\d{2})\b", 1)
    return F.coalesce(
        F.when(numeric.between(-2147483648, 2147483647), numeric.cast("int")),
        F.when(word != "", word.cast("int")),
    )


def vhc_rate(service_type: Column | str, rates: dict | None = None) -> Column:
    """Hourly VHC rate of a service code; unknown or null codes give 0."""
    rates = rates if rates is not None else config.VHC_SERVICE_RATES
    code = lower_trim(service_type)
    expr = None
    for key, value in rates.items():
        expr = (F.when(code == key, F.lit(value)) if expr is None
                else expr.when(code == key, F.lit(value)))
    return expr.otherwise(F.lit(0.0)) if expr is not None else F.lit(0.0)


def chsp_rate(outlet: Column | str, service: Column | str,
              outlet_rates: tuple = config.CHSP_OUTLET_RATES) -> Column:
    """Hourly CHSP rate from the outlet, and the service for home-support outlets."""
    o = F.coalesce(_col(outlet).cast("string"), F.lit(""))
    s = F.coalesce(_col(service).cast("string"), F.lit(""))
    expr = F.when(
        o.contains(config.CHSP_HOME_SUPPORT_OUTLET),
        F.when(s.contains(config.CHSP_HOME_SUPPORT_SERVICE),
               F.lit(config.CHSP_HOME_SUPPORT_RATE)).otherwise(F.lit(0.0)),
    )
    for label, rate in outlet_rates:
        expr = expr.when(o.contains(label), F.lit(rate))
    return expr.otherwise(F.lit(0.0))


# Pay-rule keyword patterns, searched in the rule name with case ignored.
PAY_RULE_PATTERNS = {
    "has_vehicle_cost_lines": "vehicle",
    "has_overtime": "overtime",
    "is_weekend": "saturday|sunday",
    "is_public_holiday": "holiday",
    "is_afternoon": "afternoon",
    "is_night": "night",
    "is_broken_shift": "brokenshift",
    "is_casual_loading": r"casual\s*loading",
    "is_minimum_shift_length": r"minimum\s*shift\s*length",
    "has_allowance": "allowance",
}


def pay_rule_flags(rule_name: Column | str) -> dict[str, Column]:
    """The twelve keyword flags of a payroll line, keyed by shift-feed flag name."""
    flags = {name: contains_ci(rule_name, pat) for name, pat in PAY_RULE_PATTERNS.items()}
    travel = contains_ci(rule_name, "travel")
    flags["has_travel_allowance"] = flags["has_allowance"] & travel
    flags["has_other_allowance"] = flags["has_allowance"] & ~travel
    return flags
