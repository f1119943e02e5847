"""Streams give the batch results, once, across restarts from their checkpoints."""

import datetime
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from careledger.operators.claims import claims_export
from careledger.plans import queries
from careledger.streaming import jobs
from careledger.streaming.incremental_feed import IncrementalFeed, incremental_feed_table
from compare import data_dir

STATIC = ("rate_classes", "rule_accounts", "dva_claim_lines", "vhc_claims", "chsp_sessions")


def land_in_parts(spark, source, folder, part_col, parts):
    """Write ``source`` as one file per value bucket of ``part_col``; return the file groups."""
    ordered = source.withColumn("_part", F.ntile(parts).over(Window.orderBy(part_col)))
    paths = []
    for k in range(1, parts + 1):
        path = os.path.join(folder, f"part-{k:03d}")
        ordered.filter(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_files(src_dir, dst_dir):
    os.makedirs(dst_dir, exist_ok=True)
    for name in os.listdir(src_dir):
        if name.endswith(".parquet"):
            os.replace(os.path.join(src_dir, name), os.path.join(dst_dir, f"{os.path.basename(src_dir)}-{name}"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_claims_stream_restart_writes_each_line_once(spark, scratch_dir):
    base = data_dir("sf0.001")
    lines = spark.read.parquet(os.path.join(base, "dva_claim_lines.parquet"))
    staged = land_in_parts(spark, lines, os.path.join(scratch_dir, "staged"), "claim_line_id", 3)
    landing = os.path.join(scratch_dir, "landing", "dva_claim_lines")
    sink, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for i, part in enumerate(staged):
        move_files(part, landing)
        stream = jobs.claims_stream(jobs.stream_source(spark, os.path.dirname(landing), "dva_claim_lines", 1))
        jobs.run_to_sink(stream, sink, checkpoint)
        if i == 0:
            # Restarting with nothing new adds nothing.
            jobs.run_to_sink(jobs.claims_stream(jobs.stream_source(
                spark, os.path.dirname(landing), "dva_claim_lines", 1)), sink, checkpoint)
    assert rows(spark.read.parquet(sink)) == rows(claims_export(lines))


def test_transaction_and_cost_line_streams_match_batch(spark):
    base = data_dir("sf0.001")
    assert rows(queries.transaction_classify_stream(spark, base)) == rows(queries.invoice_line_accounts(spark, base))
    flags = queries.cost_line_flags_stream(spark, base)
    assert flags.count() == spark.read.parquet(os.path.join(base, "shift_costs.parquet")).count()


def test_incremental_feed_equals_batch_feed_after_every_batch(spark, scratch_dir):
    base = data_dir("sf0.001")
    visits = spark.read.parquet(os.path.join(base, "visits.parquet"))
    costs = spark.read.parquet(os.path.join(base, "shift_costs.parquet"))
    staged_v = land_in_parts(spark, visits, os.path.join(scratch_dir, "sv"), "exported_at", 3)
    staged_c = land_in_parts(spark, costs, os.path.join(scratch_dir, "sc"), "shift_updated_at", 3)
    landing = os.path.join(scratch_dir, "landing")
    for t in STATIC:
        spark.read.parquet(os.path.join(base, f"{t}.parquet")).write.parquet(os.path.join(landing, t))
    store_root = os.path.join(scratch_dir, "store")
    checkpoint = os.path.join(scratch_dir, "ck")
    received = os.path.join(scratch_dir, "received")
    for k in range(3):
        move_files(staged_v[k], os.path.join(landing, "visits"))
        move_files(staged_c[k], os.path.join(landing, "shift_costs"))
        # A new store object per step: each run restarts from the checkpoint.
        store = IncrementalFeed(spark, landing, store_root)
        store.run(landing, checkpoint, max_files_per_trigger=1)
        for t in STATIC:
            target = os.path.join(received, f"{k}", t)
            if not os.path.exists(target):
                spark.read.parquet(os.path.join(landing, t)).write.parquet(target)
        spark.read.parquet(os.path.join(landing, "visits")).write.parquet(os.path.join(received, f"{k}", "visits"))
        spark.read.parquet(os.path.join(landing, "shift_costs")).write.parquet(
            os.path.join(received, f"{k}", "shift_costs"))
        expected = queries.shift_feed(spark, os.path.join(received, f"{k}")).select(
            "shift_id", "helper_id", "revenue", "total_cost", "profit", "margin", "visit_count")
        assert rows(incremental_feed_table(store)) == rows(expected)


T0 = datetime.datetime(2026, 8, 1, 9, 0)


def visit(spark, visit_id, shift, price, scheme="Private"):
    """A made-up visit."""
    schema = spark.read.parquet(os.path.join(data_dir("sf0.001"), "visits.parquet")).schema
    row = {f.name: None for f in schema.fields}
    row.update(visit_id=visit_id, visit_shift_id=shift, helper_id="55", visit_projected_price=price,
               actual_visit_hours=1.0, membership_funding_scheme=scheme, visit_rate="45",
               visit_scheduled_start_time=T0, visit_scheduled_end_time=T0, exported_at=T0)
    return spark.createDataFrame([row], schema)


def cost_line(spark, line_id, shift, units, updated):
    """A made-up payroll line."""
    schema = spark.read.parquet(os.path.join(data_dir("sf0.001"), "shift_costs.parquet")).schema
    row = {f.name: None for f in schema.fields}
    row.update(shift_cost_line_id=line_id, shift_id=shift, helper_id="55", rate="$40.00", units=units,
               shift_cost_line_amount=40.0, rule_name="Ordinary Hours", shift_updated_at=updated,
               shift_created_at=T0)
    return spark.createDataFrame([row], schema)


def test_incremental_feed_replays_a_batch_that_stopped_after_its_rows_were_kept(spark, scratch_dir, monkeypatch):
    store = IncrementalFeed(spark, data_dir("sf0.001"), os.path.join(scratch_dir, "store"))
    visits = visit(spark, 900001, "7001", 80.0).unionByName(visit(spark, 900002, "7003", 90.0))
    store.apply(visits, cost_line(spark, 800001, "7001", 2.0, T0), 0)
    moved = cost_line(spark, 800001, "7003", 2.0, T0 + datetime.timedelta(days=3))

    def stop(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(store, "_recompute", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.apply(None, moved, 1)
    store.apply(None, moved, 1)
    assert {r["shift_id"]: r["total_cost"] for r in incremental_feed_table(store).collect()} == {"7001": 0.0, "7003": 80.0}


def test_incremental_feed_takes_up_claims_that_arrive_later(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "store")
    for t in STATIC:
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{t}.parquet")).write.parquet(os.path.join(landing, t))
    store = IncrementalFeed(spark, landing, root)
    visits = visit(spark, 900001, "7001", 80.0, "CHSP").unionByName(visit(spark, 900002, "7003", 90.0))
    store.apply(visits, cost_line(spark, 800001, "7001", 2.0, T0), 0)
    revenue = {r["shift_id"]: r["revenue"] for r in incremental_feed_table(store).collect()}
    assert revenue == {"7001": 0.0, "7003": 90.0}

    # A made-up session that names the visit, with a contribution and no time.
    schema = spark.read.parquet(os.path.join(landing, "chsp_sessions")).schema
    session = {f.name: None for f in schema.fields} | {"session_id": "900001", "client_contribution": 12.5}
    spark.createDataFrame([session], schema).write.mode("append").parquet(os.path.join(landing, "chsp_sessions"))
    later = IncrementalFeed(spark, landing, root)
    later.refresh_claims()
    revenue = {r["shift_id"]: r["revenue"] for r in incremental_feed_table(later).collect()}
    assert revenue == {"7001": 12.5, "7003": 90.0}
    later.apply(visit(spark, 900003, "7001", 70.0), None, 1)
    revenue = {r["shift_id"]: r["revenue"] for r in incremental_feed_table(later).collect()}
    assert revenue == {"7001": 82.5, "7003": 90.0}


@pytest.mark.parametrize("folder", ["invoice_lines", "invoice_lines.parquet"])
@pytest.mark.parametrize("scheme", ["", "file://"])
def test_streams_and_reports_read_landed_folders(spark, scratch_dir, folder, scheme):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "invoice_lines.parquet"))
    lines.repartition(2).write.parquet(os.path.join(scratch_dir, "landing", folder))
    base = f"{scheme}{scratch_dir}/landing"
    streamed = queries.transaction_classify_stream(spark, base)
    assert streamed.count() == lines.count()
    assert rows(streamed) == rows(queries.invoice_line_accounts(spark, base))


def test_incremental_feed_reads_a_batch_once(spark, scratch_dir):
    seen = spark.sparkContext.accumulator(0)

    def passes(line):
        seen.add(1)
        return True
    counted = F.udf(passes, "boolean").asNondeterministic()
    store = IncrementalFeed(spark, data_dir("sf0.001"), os.path.join(scratch_dir, "store"))
    for batch_id in range(2):
        line = cost_line(spark, 800001 + batch_id, "7001", 2.0, T0).filter(counted("shift_cost_line_id"))
        store.apply(visit(spark, 900001 + batch_id, "7001", 80.0), line, batch_id)
        assert seen.value == batch_id + 1
    assert [r["total_cost"] for r in incremental_feed_table(store).collect()] == [160.0]
