"""Hand-worked examples of the column rules."""

from decimal import Decimal

from pyspark.sql import functions as F

from careledger.functions.claims_text import claim_amount_cents, claim_visit_ids
from careledger.functions.json_fields import profile_coordinates
from careledger.functions.numbers import parse_currency, round_half_even, to_number
from careledger.functions.rules import (chsp_rate, class_group_digits, class_group_prefix, gl_code,
                                        is_aged_care, pay_rule_flags, rate_key, vhc_rate)
from careledger.functions.text import clean_id, clean_text
from careledger.operators.claims import claims_export


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_id(spark):
    got = one_col(spark, [" 007 ", "7.0", "12\n", "nan", "None", "<NA>", "", None, "A-12", "7.5", "00"], clean_id)
    assert got == ["7", "7", "12", None, None, None, None, None, "A-12", "7.5", "0"]


def test_clean_text_strips_newlines_and_blanks(spark):
    assert one_col(spark, ["  a b \n", " \n ", None], clean_text) == ["a b", None, None]


def test_numbers(spark):
    assert one_col(spark, ["12.5", "$39.37", "UNKNOWN", "12d", " 3 "], to_number) == [12.5, None, None, None, 3.0]
    assert one_col(spark, ["$1,234.50", " $39.37 ", "UNKNOWN", None], parse_currency) == [1234.5, 39.37, None, None]
    assert one_col(spark, [0.285, 1.015, 2.5e-3, -0.005], lambda c: round_half_even(c, 2), "double") == \
        [0.28, 1.02, 0.0, 0.0]


def test_rate_key(spark):
    got = one_col(spark, ["45", "45.0", "45.00", "62.50", " Personal Care ", "", None, "045"], rate_key)
    assert got == ["45", "45", "45", "62.5", "Personal Care", None, None, "45"]


def test_class_groups(spark):
    names = ["12 Aged Care", "120 Nursing", "13 Disability", " 12 x", None, "Other"]
    assert one_col(spark, names, class_group_prefix) == ["12", "12", "13", "other", "other", "other"]
    assert one_col(spark, names, class_group_digits) == ["12", "120", "13", "12", "", ""]
    assert one_col(spark, ["12 Aged Care HCP", "13 Disability", None], is_aged_care) == [True, False, False]


def test_gl_code(spark):
    got = one_col(spark, ["50001 - Direct Wages - General", "50012", "GL 50012 travel",
                          "61020 - Motor Vehicle Expenses", "Training 60110", None, " 50013.0 "], gl_code)
    assert got == [50001, 50012, 50012, None, None, None, 50013]


def test_vhc_and_chsp_rates(spark):
    assert one_col(spark, [" PC ", "da", "Ri", "XX", None], vhc_rate) == [115.05, 98.72, 73.0, 0.0, 0.0]
    df = spark.createDataFrame([
        ("Community Home Support - North", "Domestic Assistance"),
        ("Community Home Support - North", "Personal Care"),
        ("Personal Care Outlet", None),
        ("Domestic Assistance and Personal Care", None),
        ("Unknown", None),
        (None, None),
    ], "o string, s string")
    got = [r[0] for r in df.select(chsp_rate("o", "s")).collect()]
    assert got == [65.24, 0.0, 64.69, 65.24, 0.0, 0.0]


def test_pay_rule_flags(spark):
    df = spark.createDataFrame([("Travel Allowance - KM",), ("Casual  Loading",), ("MINIMUM shift LENGTH",),
                                ("Sunday Rate",), (None,)], "r string")
    flags = pay_rule_flags("r")
    rows = df.select(*[v.alias(k) for k, v in flags.items()]).collect()
    assert rows[0]["has_allowance"] and rows[0]["has_travel_allowance"] and not rows[0]["has_other_allowance"]
    assert rows[1]["is_casual_loading"] and rows[2]["is_minimum_shift_length"] and rows[3]["is_weekend"]
    assert not any(rows[4].asDict().values())


def test_claim_amount_cents(spark):
    got = one_col(spark, ["$12.34", "-$5.00", "(12.00)", "1,234.50", "1.005", "1.2.3", "", None], claim_amount_cents)
    assert got == [1234, -500, 1200, 123450, 101, None, None, None]


def test_claim_visit_ids(spark):
    df = spark.createDataFrame([
        ("Visit IDs: [100001, 100002, 100001]",), ("visit ids :\n[100003,\n100004, ...]",),
        ("visit id: 100005",), ("Visit IDs: [12] Visit ID: 100007",), ("no visit",), (None,),
    ], "d string")
    ids, truncated = claim_visit_ids(F.col("d"))
    got = [(r[0], r[1]) for r in df.select(ids, truncated).collect()]
    assert got[0] == ([100001, 100002, 100001], False)
    assert got[1] == ([100003, 100004], True)
    assert got[2] == ([100005], False)
    assert got[3] == ([], False)
    assert got[4][0] == [] and got[5][0] == []


def test_claim_split_examples(spark):
    rows = [
        (1, "Visit IDs: [100001, 100002, 100003]", "$100.00", "f.csv"),
        (2, "Visit IDs: [100001, 100002, 100003]", "-1.00", "f.csv"),
        (3, "visit id: 100004", "1.005", "f.csv"),
        (4, "Visit IDs: [100005, 100006, ...]", "10", "f.csv"),
        (5, "Visit IDs: [12] Visit ID: 100007", "10", "f.csv"),
        (6, "Visit IDs: [100008, 100009]", None, "f.CSV"),
    ]
    lines = spark.createDataFrame(rows, "claim_line_id bigint, description string, charge_amount string, source_file string")
    got = {(r.claim_line_id, r.position): (r.visit_id, r.amount) for r in claims_export(lines).collect()}
    assert [got[(1, i)][1] for i in range(3)] == [Decimal("33.34"), Decimal("33.33"), Decimal("33.33")]
    assert [got[(2, i)][1] for i in range(3)] == [Decimal("-0.33"), Decimal("-0.33"), Decimal("-0.34")]
    assert got[(3, 0)] == (100004, Decimal("1.01"))
    assert got[(4, 0)] == (None, Decimal("10.00")) and (4, 1) not in got
    assert got[(5, 0)] == (None, Decimal("10.00"))
    assert got[(6, 0)] == (100008, None) and got[(6, 1)] == (100009, None)
    truncated = {(r.claim_line_id, r.position): r.amount
                 for r in claims_export(lines, allow_truncated=True).filter("claim_line_id = 4").collect()}
    assert truncated == {(4, 0): Decimal("5.00"), (4, 1): Decimal("5.00")}


def test_profile_coordinates(spark):
    payloads = ['{"profile": {"lonlat": {"latitude": -33.5, "longitude": "151.2"}}}',
                '{"profile": {"lonlat": {"latitude": "abc", "longitude": 151.2}}}',
                '{"profile": {"lonlat": null}}', '{"profile": {"lonlat": {"latitude": -33.5', None]
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    lat, lon = profile_coordinates("p")
    got = [tuple(r) for r in df.select(lat, lon).collect()]
    assert got == [(-33.5, 151.2), (None, None), (None, None), (None, None), (None, None)]
