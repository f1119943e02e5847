"""Per-key joins keep every row."""

from careledger.operators.joins import attach


def test_attach_keeps_every_row_of_a_hot_key(spark):
    # A hot key (0) holding most rows of the large side, as one client account does.
    big = spark.range(2000).selectExpr("id as visit_id", "if(id % 10 < 7, 0, id % 13) as k")
    per_key = spark.range(1, 13).selectExpr("id as k", "id * 1.5 as v")
    rows = attach(big, per_key, "k").collect()
    assert len(rows) == 2000
    hot = sum(1 for i in range(2000) if i % 10 < 7 or i % 13 == 0)
    assert sum(1 for r in rows if r.k == 0 and r.v is None) == hot
    assert all(r.v == r.k * 1.5 for r in rows if r.k != 0)
