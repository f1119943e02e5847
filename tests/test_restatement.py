"""Months at their close and now, worked out by hand."""

from datetime import date, datetime

from careledger.operators.restatement import month_close_restatement


def test_late_visits_and_corrections(spark):
    july, august = datetime(2026, 7, 10), datetime(2026, 8, 3)
    visits = spark.createDataFrame([
        (1, july, 100.0, datetime(2026, 7, 11)), (1, july, 100.0, datetime(2026, 7, 11)),
        (2, july, 50.0, datetime(2026, 8, 8)),  # July closes at this very moment
        (3, july, None, datetime(2026, 7, 12)), (4, august, 10.0, datetime(2026, 8, 4))],
        "visit_id long, visit_scheduled_start_time timestamp, visit_projected_price double, exported_at timestamp")
    costs = spark.createDataFrame([
        (1, "9/07/2026", 10.0, 2.0, datetime(2026, 7, 20)), (1, "9/07/2026", 10.0, 2.0, datetime(2026, 7, 20)),
        (1, " 9/07/2026 ", 10.0, 3.0, datetime(2026, 8, 20)),  # corrected after the close
        (2, "9/07/2026", 5.0, 1.0, datetime(2026, 7, 20)), (2, "1/08/2026", 5.0, 1.0, datetime(2026, 7, 25)),  # moved before it
        (3, "9/07/2026", 7.0, 1.0, datetime(2026, 7, 20)), (3, "2/08/2026", 7.0, 1.0, datetime(2026, 8, 30)),  # moved after it
        (4, "soon", 3.0, 1.0, datetime(2026, 7, 1)), (5, None, 4.0, None, datetime(2026, 7, 1)), (6, "1/09/2026", 1.0, 1.0, datetime(2026, 9, 1))],
        "shift_cost_line_id long, shift_date string, shift_cost_line_amount double, units double, shift_updated_at timestamp")
    got = {r.month: tuple(r)[1:] for r in month_close_restatement(visits, costs).collect()}
    assert got == {
        date(2026, 7, 1): (100.0, 150.0, 27.0, 30.0, 47.0),
        date(2026, 8, 1): (10.0, 10.0, 12.0, 12.0, 0.0),
        date(2026, 9, 1): (0.0, 0.0, 1.0, 1.0, 0.0),
        None: (None, 0.0, None, 3.0, None)}
