"""Overlapping visits against a comparison of all pairs."""

import os
import random
from datetime import datetime, timedelta

import pytest

from careledger.operators.bookings import double_booked_visits
from compare import data_dir


def expected(rows):
    """Every pair compared, minutes counted over the cuts between all starts and ends."""
    out = {}
    for visit, helper, start, end in rows:
        others = [(max(s, start), min(e, end)) for v, h, s, e in rows
                  if v != visit and h == helper and e > s and end > start and max(s, start) < min(e, end)]
        cuts = sorted({t for pair in others for t in pair})
        shared = sum((b - a).total_seconds() / 60 for a, b in zip(cuts, cuts[1:]) if any(s <= a and b <= e for s, e in others))
        if others:
            out[visit] = (helper, len(others), round(shared, 6))
    return out


def result(df):
    return {r.visit_id: (r.helper_id, r.overlapping_visits, round(r.overlapped_minutes, 6)) for r in df.collect()}


def test_overlaps_match_all_pairs(spark):
    rng, first = random.Random(1), datetime(2026, 7, 1)
    rows = []
    for i in range(400):  # times on a coarse grid, so that many touch, coincide, cross midnight or last for days
        start = first + timedelta(minutes=30 * rng.randrange(600))
        length = rng.choice((0, 30, 30, 60, 90, 24 * 60, 5000, -30))
        rows.append((i, rng.choice("abcdefgh"), start, start + timedelta(minutes=length, seconds=rng.choice((0, 0, 20)))))
    table = [(*r, " Completed") for r in rows] + [(*rows[0], "completed"), (900, None, *rows[1][2:], "completed"),
                                                  (901, "a", first, first + timedelta(days=9), "cancelled")]
    got = double_booked_visits(spark.createDataFrame(table, "visit_id long, helper_id string, visit_scheduled_start_time "
                                                     "timestamp, visit_scheduled_end_time timestamp, visit_status string"))
    assert result(got) == expected(rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_overlaps_of_exported_visits(spark, name):
    visits = spark.read.parquet(os.path.join(data_dir(name), "visits.parquet"))
    done = visits.filter("lower(trim(visit_status)) = 'completed'").selectExpr(
        "visit_id", "try_cast(trim(helper_id) as double) h", "visit_scheduled_start_time", "visit_scheduled_end_time")
    rows = [(r[0], str(int(r[1])), r[2], r[3]) for r in done.distinct().collect() if r[1] is not None and r[1] == r[1]]
    assert result(double_booked_visits(visits)) == expected(rows)
