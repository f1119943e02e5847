"""Care and paid time against a count of single minutes."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from careledger.operators.worked_time import paid_time_check

VISIT = "visit_id long, employee_id string, visit_status string, visit_scheduled_start_time timestamp, visit_scheduled_end_time timestamp"
LINE = "shift_cost_line_id string, shift_updated_at timestamp, employee_id string, shift_start string, shift_end string"


def text(t):
    return f"{t.day}/{t.month:02}/{t.year} {t.hour}:{t.minute:02}"


def test_minutes_match_a_count_of_single_minutes(spark):
    rng, first = random.Random(3), datetime(2026, 6, 28)
    visits, lines, care, paid = [], [], defaultdict(set), defaultdict(set)

    def period():
        start = first + timedelta(minutes=15 * rng.randrange(600))
        return start, start + timedelta(minutes=rng.choice((-30, 0, 15, 60, 240, 3000)))

    def fill(minutes, worker, start, end):
        for i in range(int((end - start).total_seconds() // 60)):
            t = start + timedelta(minutes=i)
            minutes[worker, t.date().replace(day=1)].add(t)
    for i in range(150):
        worker, (start, end), status = rng.choice("123"), period(), rng.choice((" Completed", "completed", "cancelled"))
        visits += [(i, f"0{worker}.0", status, start, end)] * rng.choice((1, 2))
        if status != "cancelled":
            fill(care, worker, start, end)
        worker, (start, end) = rng.choice("234"), period()
        lines += [(f"l{i}", first, worker, text(start - timedelta(days=2)), text(end)),
                  (f"l{i}", first + timedelta(days=1), worker, text(start), text(end))]
        fill(paid, worker, start, end)
    visits += [(900, None, "completed", first, first + timedelta(days=1)), (901, "9", "completed", None, first)]
    lines += [("a", first, "9", "soon", text(first)), ("b", first, "9", None, None), ("c", first, "nan", text(first), "2/07/2026 0:00")]
    expected = {k: (len(care[k]), len(paid[k]), len(care[k] - paid[k]), len(paid[k] - care[k])) for k in {*care, *paid}}
    got = paid_time_check(spark.createDataFrame(visits, VISIT), spark.createDataFrame(lines, LINE)).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == expected and len(got) == len(expected)
    assert {k[1] for k in expected} == {date(2026, 6, 1), date(2026, 7, 1)}
