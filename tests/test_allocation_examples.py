"""Hand-worked allocation examples: account and class split, workbook, invoices, helper hours."""

import pytest

from careledger.operators import allocation, ledger, transactions

VISIT_SCHEMA = ("visit_id bigint, shift_id string, helper_id string, class_name string, "
                "actual_hours double, in_feed boolean, shift_total_cost double")
LINE_SCHEMA = "shift_id string, gl_code int, rate_value double, row_cost double"


def allocate(spark, hours_a, hours_b, lines, feed_cost):
    visits = spark.createDataFrame([
        (1, "S", "h1", "12 Aged Care", hours_a, True, feed_cost),
        (2, "S", "h1", "13 Disability", hours_b, True, feed_cost),
    ], VISIT_SCHEMA)
    feed = spark.createDataFrame([("S", feed_cost)], "shift_id string, total_cost double")
    lines_df = spark.createDataFrame(lines or [], LINE_SCHEMA)
    out = allocation.gl_class_allocation(visits, lines_df, feed)
    got = {r.visit_id: r.visit_cost_allocated for r in out.collect()}
    return round(got[1] / 1.2075, 2), round(got[2] / 1.2075, 2)


BASE = [("S", 50001, 60.0, 60.0), ("S", 50001, 40.0, 120.0), ("S", 50012, 20.0, 20.0)]


@pytest.mark.parametrize("hours_a, hours_b, lines, feed_cost, expected", [
    (1.0, 3.0, BASE, 200.0, (65.0, 135.0)),
    (1.0, 3.0, BASE, 240.0, (78.0, 162.0)),          # an unmapped line of 40 scales by 1.2
    (0.0, 3.0, BASE, 200.0, (0.0, 200.0)),
    (1.0, 0.0, BASE, 200.0, (200.0, 0.0)),
    (0.0, 0.0, BASE, 200.0, (100.0, 100.0)),
    (1.0, 3.0, [("S", 50012, 20.0, 20.0), ("S", 50012, 20.0, -20.0)], 40.0, (20.0, 20.0)),
    (1.0, 3.0, [], 40.0, (10.0, 30.0)),               # only unmapped cost: by hours
])
def test_account_class_split(spark, hours_a, hours_b, lines, feed_cost, expected):
    assert allocate(spark, hours_a, hours_b, lines, feed_cost) == pytest.approx(expected, abs=0.011)


def workbook(spark, visits, lines):
    v = spark.createDataFrame(visits, "visit_id bigint, shift_id string, visit_rate string, actual_hours double")
    lines_df = spark.createDataFrame(
        lines, "shift_cost_line_id bigint, shift_id string, rule_name string, rate_value double, units double")
    classes = spark.createDataFrame([("R12", "12 Aged Care"), ("R13", "13 Disability"), ("R14", "14 Private")],
                                    "wb_key string, class_name string")
    rules = spark.createDataFrame([("General", "50001 - Direct Wages - General"),
                                   ("Travel", "50012 - Direct Wages - Travel")],
                                  "wb_rule string, gl_account string")
    return ledger.WorkbookStages(v, lines_df, classes, rules)


def totals(df):
    return sorted(round(r.allocated_cost, 2) for r in df.collect() if r.allocated_cost is not None)


def test_workbook_examples(spark):
    two_groups = [(1, "1", "R12", 1.0), (2, "1", "R13", 3.0)]
    st = workbook(spark, two_groups, [(1, "1", "General", 60.0, 1.0), (2, "1", "General", 40.0, 3.0)])
    assert totals(st.allocation()) == [60.0, 120.0]
    st = workbook(spark, two_groups, [(1, "1", "General", 60.0, 1.0), (2, "1", "General", 40.0, 2.0),
                                      (3, "1", "General", 40.0, 1.0)])
    assert sum(totals(st.allocation())) == pytest.approx(120.0)      # k lines allocate 1/k each
    no12 = [(1, "1", "R13", 1.0), (2, "1", "R14", 3.0)]
    st = workbook(spark, no12, [(1, "1", "General", 60.0, 1.0), (2, "1", "General", 40.0, 3.0)])
    assert sum(totals(st.allocation())) == pytest.approx(300.0)      # lower-rate lines counted twice
    st = workbook(spark, [(1, "1", "R13", 0.0)], [(1, "1", "General", 40.0, 1.0)])
    assert totals(st.allocation()) == [0.0]
    st = workbook(spark, [(1, "9", "R13", 1.0)], [(1, "1", "General", 40.0, 1.0), (2, "1", "Travel", 20.0, 1.0)])
    rows = st.allocation().collect()
    assert [(r.allocated_cost, r.class_name) for r in rows] == [(20.0, None)]


def test_conserving_allocation_keeps_every_dollar(spark):
    cases = [
        ([(1, "1", "R12", 1.0), (2, "1", "R13", 3.0)],
         [(1, "1", "General", 60.0, 1.0), (2, "1", "General", 40.0, 2.0), (3, "1", "General", 40.0, 1.0)], 180.0),
        ([(1, "1", "R13", 1.0), (2, "1", "R14", 3.0)],
         [(1, "1", "General", 60.0, 1.0), (2, "1", "General", 40.0, 3.0)], 180.0),
        ([(1, "1", "R13", 0.0)], [(1, "1", "General", 40.0, 1.0)], 40.0),
        ([(1, "9", "R13", 1.0)], [(1, "1", "General", 40.0, 1.0), (2, "1", "Travel", 20.0, 1.0)], 60.0),
    ]
    for visits, lines, cost_in in cases:
        out = ledger.conserving_allocation(workbook(spark, visits, lines))
        assert sum(r.allocated_cost for r in out.collect()) == pytest.approx(cost_in, abs=0.01)


def test_invoice_example(spark):
    # Invented invoice lines of one made-up client account.
    lines = spark.createDataFrame([
        (1, "m1", "invoice", "Care Management", "", 100.0),
        (2, "m1", "invoice", "Service", "Care", -50.0),
        (3, "m1", " Credit_Note ", "Service", "Care", 30.0),
        (4, "m1", None, "Service", "0", 126.0),
        (5, "m1", "credit_note", "Service", " ", 21.0),
    ], "invoice_line_id bigint, membership_uuid string, invoice_category string, "
       "line_sah_service_type string, product_name string, line_net_amount double")
    accounts = transactions.invoice_line_accounts(lines)
    revenue = transactions.member_revenue(accounts)
    assert revenue.collect()[0].sah_revenue == pytest.approx(120.0)
    visits = spark.createDataFrame([(10, "m1", " Ann ", 1.0), (11, "m1", "Ann B", 3.0)],
                                   "visit_id bigint, membership_uuid string, membership_name string, actual_hours double")
    purchases = transactions.purchases_export(accounts, visits).collect()[0]
    assert (purchases.membership_name, purchases.total_cost, purchases.purchases) == ("Ann", 105.0, pytest.approx(100.0))
    shares = {r.visit_id: r.sah_visit_revenue for r in transactions.visit_member_revenue(visits, revenue).collect()}
    assert shares == {10: 30.0, 11: 90.0}


def test_helper_hours_denominator_and_status(spark):
    visits = spark.createDataFrame([(1, "S", "h1", 2.0), (2, None, "h1", 2.0)],
                                   "visit_id bigint, shift_id string, helper_id string, actual_hours double")
    feed = spark.createDataFrame([("S", "h1", 400.0)], "shift_id string, helper_id string, total_cost double")
    feed_only = {r.visit_id: (r.visit_cost_allocated, r.allocation_reason)
                 for r in allocation.helper_hours_allocation(visits, feed, "feed").collect()}
    assert feed_only == {1: (483.0, "ok"), 2: (0.0, "missing_shift_id")}
    all_hours = {r.visit_id: r.visit_cost_allocated
                 for r in allocation.helper_hours_allocation(visits, feed, "all").collect()}
    assert all_hours == {1: 241.5, 2: 0.0}
    alone = visits.filter("visit_id = 2")
    reason = allocation.helper_hours_allocation(alone, feed, "feed").collect()[0].allocation_reason
    assert reason == "zero_helper_hours"


@pytest.mark.parametrize("currency_rates, expected", [(True, (60.0, 120.0)), (False, (180.0, 0.0))])
def test_rates_written_as_currency_rank_lines(spark, currency_rates, expected):
    """Read as plain numbers, "$60.00" and "$40.00" are both 0 and tie: aged care takes every line."""
    from careledger import config

    visits = spark.createDataFrame([
        (1, "S", "h1", "12 Aged Care", 1.0, True, 180.0),
        (2, "S", "h1", "13 Disability", 3.0, True, 180.0),
    ], VISIT_SCHEMA)
    feed = spark.createDataFrame([("S", 180.0)], "shift_id string, total_cost double")
    lines = spark.createDataFrame([("S", 50001, 60.0, "$60.00", 60.0), ("S", 50001, 40.0, "$40.00", 120.0)],
                                  "shift_id string, gl_code int, rate_value double, rate string, row_cost double")
    settings = config.Settings(currency_rates=currency_rates)
    out = allocation.gl_class_allocation(visits, lines, feed, settings)
    got = {r.visit_id: r.visit_cost_allocated for r in out.collect()}
    assert (round(got[1] / 1.2075, 2), round(got[2] / 1.2075, 2)) == pytest.approx(expected, abs=0.011)


def test_claim_with_an_unreadably_long_visit_id_is_split_once(spark):
    from careledger.operators.claims import expand_claims

    lines = spark.createDataFrame([(1, "Visit IDs: [12345678, 12345678901234567890123]", "$10.00", "a.csv")],
                                  "claim_line_id long, description string, charge_amount string, source_file string")
    assert [float(r.amount) for r in expand_claims(lines).orderBy("position").collect()] == [5.0, 5.0]
