"""Hand-worked values of the allocation reports, for two shifts and a visit without one."""

from datetime import date, datetime

import pytest

from careledger.operators import allocation, feed, ledger

JULY, AUGUST = datetime(2026, 7, 31, 22), datetime(2026, 8, 1, 1)


@pytest.fixture(scope="module")
def visits(spark):
    return spark.createDataFrame([
        (1, "S", "h1", "12 Aged Care", 1.0, 80.0, "m1", "North", "Hill", JULY),
        (2, "S", "h1", "13 Disability", 3.0, 120.0, "m1", "North", "Lake", AUGUST),
        (3, "T", "h2", "13 Disability", 0.0, 50.0, None, None, "Lake", AUGUST),
        (4, None, "h1", "12 Aged Care", 4.0, 30.0, "m2", "North", "Hill", AUGUST)],
        "visit_id bigint, shift_id string, helper_id string, class_name string, actual_hours double, price double, "
        "membership_uuid string, helper_region string, membership_community_name string, visit_scheduled_start_time timestamp")


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([
        ("S", 50001, 60.0, 60.0), ("S", 50001, 40.0, 120.0), ("S", 50012, 20.0, 20.0), ("T", 50001, 30.0, 30.0), ("U", 50001, 1.0, 1.0)],
        "shift_id string, gl_code int, rate_value double, row_cost double")


@pytest.fixture(scope="module")
def shifts(spark):
    # Shift S costs 240, of which 40 came from lines without an account.
    return spark.createDataFrame([("S", "h1", 240.0), ("T", "h2", 30.0)], "shift_id string, helper_id string, total_cost double")


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_detail_per_account_and_class(visits, lines, shifts):
    detail = allocation.allocation_detail(visits, lines, shifts)
    assert rows(detail, "shift_id", "GL_account", "Class", "Location", "class_group", "Rate", "total_cost", "allocated_cost") == [
        ("S", 50001, "12 Aged Care", "North", "12", 60.0, 180.0, 72.0),     # the line at the top rate
        ("S", 50001, "13 Disability", "North", "13", 60.0, 180.0, 144.0),
        ("S", 50012, "12 Aged Care", "North", "12", 20.0, 20.0, 6.0),       # by hours
        ("S", 50012, "13 Disability", "North", "13", 20.0, 20.0, 18.0),
        ("T", 50001, "13 Disability", "", "13", 30.0, 30.0, 30.0)]


def test_monthly_cost_takes_the_month_of_the_first_visit(visits, lines, shifts):
    monthly = allocation.class_account_monthly_cost(allocation.allocation_detail(visits, lines, shifts), visits)
    assert rows(monthly, "month", "Class", "GL_account", "allocated_cost", "shifts") == [
        (date(2026, 7, 1), "12 Aged Care", 50001, 72.0, 1), (date(2026, 7, 1), "12 Aged Care", 50012, 6.0, 1),
        (date(2026, 7, 1), "13 Disability", 50001, 144.0, 1), (date(2026, 7, 1), "13 Disability", 50012, 18.0, 1),
        (date(2026, 8, 1), "13 Disability", 50001, 30.0, 1)]


def test_enriched_visits(spark, visits, lines, shifts):
    revenue = spark.createDataFrame([("m1", 100.0)], "membership_uuid string, sah_revenue double")
    out = {r.visit_id: r for r in allocation.enriched_visits(visits, shifts, lines, revenue).collect()}
    names = ("shift_total_revenue", "shift_total_cost", "visit_cost_allocated", "allocation_reason", "sah_revenue", "sah_visit_revenue")
    assert {i: tuple(r[n] for n in names) for i, r in out.items()} == {
        1: (200.0, 240.0, 94.18, "ok", 100.0, 25.0),     # (72 + 6) x 1.2075 = 94.185, rounded half to even
        2: (200.0, 240.0, 195.62, "ok", 100.0, 75.0),    # (144 + 18) x 1.2075 = 195.615
        3: (50.0, 30.0, 36.22, "zero_helper_hours", None, None),  # 30 x 1.2075 = 36.225
        4: (0.0, 0.0, 0.0, "missing_shift_id", None, None)}


def test_communities_share_a_shift_by_hours(visits, shifts):
    margin = feed.community_monthly_margin(visits, shifts)
    assert rows(margin, "membership_community_name", "month", "revenue", "cost", "profit") == [
        ("Hill", date(2026, 7, 1), 80.0, 60.0, 20.0), ("Lake", date(2026, 8, 1), 170.0, 210.0, -40.0)]


def test_a_cost_over_three_classes_keeps_its_cents(spark):
    visits = spark.createDataFrame([(i, "1", f"R{i}", 1.0) for i in (12, 13, 14)],
                                   "visit_id bigint, shift_id string, visit_rate string, actual_hours double")
    lines = spark.createDataFrame([(1, "1", "Travel", 100.0, 1.0)], "shift_cost_line_id bigint, shift_id string, rule_name string, "
                                  "rate_value double, units double")
    classes = spark.createDataFrame([(f"R{i}", f"{i} Care") for i in (12, 13, 14)], "wb_key string, class_name string")
    rules = spark.createDataFrame([("Travel", "50012 - Direct Wages - Travel")], "wb_rule string, gl_account string")
    out = ledger.conserving_allocation(ledger.WorkbookStages(visits, lines, classes, rules)).collect()
    assert sorted(float(r.allocated_cost) for r in out) == [33.33, 33.33, 33.34]


def test_missing_keys_and_repeated_visits_with_a_whole_feed(spark, lines):
    visits = spark.createDataFrame([
        (1, "S", "h1", "12 Aged Care", 1.0, 80.0, "m1"), (1, "S", "h1", "12 Aged Care", 1.0, 80.0, "m1"),
        (2, "S", None, None, None, 120.0, None), (3, None, "h1", "13 Disability", 2.0, None, "m1"), (None, "T", "h2", "", 0.0, 5.0, "m2")],
        "visit_id bigint, shift_id string, helper_id string, class_name string, actual_hours double, price double, membership_uuid string")
    shifts = spark.createDataFrame([("S", "h1", 200.0), ("T", "h2", 30.0)], "shift_id string, helper_id string, total_cost double")
    revenue = spark.createDataFrame([("m1", 100.0), ("m3", 7.0)], "membership_uuid string, sah_revenue double")
    names = ("visit_id", "shift_total_revenue", "shift_total_cost", "visit_cost_allocated", "helper_hours", "allocation_reason", "sah_visit_revenue")
    for whole in (False, True):
        out = allocation.enriched_visits(visits, shifts, lines, revenue, whole_feed=whole)
        assert sorted((tuple(r[n] for n in names) for r in out.collect()), key=str) == [
            (1, 280.0, 200.0, 120.75, 2.0, "ok", 25.0), (1, 280.0, 200.0, 120.75, 2.0, "ok", 25.0),
            (2, 280.0, 200.0, 0.0, 0.0, "missing_helper_id", None), (3, 0.0, 0.0, 0.0, 2.0, "missing_shift_id", 50.0),
            (None, 5.0, 30.0, 36.22, 0.0, "zero_helper_hours", None)]


def test_rates_that_differ_by_rounding_share_the_top(spark):
    lines = spark.createDataFrame([("S", 50001, 60.0, 1.0), ("S", 50001, 60.0 + 1e-9, 2.0), ("S", 50001, 40.0, 4.0), ("S", 50012, 0.0, 8.0)],
                                  "shift_id string, gl int, rate double, row_cost double")
    assert rows(allocation.account_costs(lines), "gl", "gl_total", "_high", "_low") == [(50001, 7, 3, 4), (50012, 8, 8, 0)]


def test_helper_hours_of_missing_keys_and_repeated_visits_with_a_whole_feed(spark):
    visits = spark.createDataFrame([
        (1, "S", "h1", 1.0), (1, "S", "h1", 1.0), (2, "S", None, 3.0), (3, None, "h1", 2.0), (4, "T", "h2", None), (None, "T", "h1", 2.0)],
        "visit_id bigint, shift_id string, helper_id string, actual_hours double")
    shifts = spark.createDataFrame([("S", "h1", 200.0), ("T", "h2", 30.0)], "shift_id string, helper_id string, total_cost double")
    names = ("visit_id", "helper_cost", "helper_hours", "visit_cost_allocated", "allocation_ok", "shift_total_cost")
    for denominator, hours, cost in (("feed", 4.0, 60.38), ("all", 6.0, 40.25)):  # 200 x 1 / 4 x 1.2075 = 60.375
        for whole in (False, True):
            out = allocation.helper_hours_allocation(visits, shifts, denominator, whole_feed=whole)
            assert sorted((tuple(r[n] for n in names) for r in out.collect()), key=str) == [
                (1, 200.0, hours, cost, True, 200.0), (1, 200.0, hours, cost, True, 200.0), (2, 0.0, 0.0, 0.0, False, 200.0),
                (3, 200.0, hours, 0.0, False, 0.0), (4, 30.0, 0.0, 0.0, False, 30.0),
                (None, 200.0, hours, {4.0: 120.75, 6.0: 80.5}[hours], True, 30.0)]
