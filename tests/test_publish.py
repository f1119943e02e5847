"""Publishing the workbook stages: every written table equals the stage computed in one plan."""

import os

from careledger.operators import ledger
from careledger.plans.run import LedgerRun
from compare import data_dir


def test_published_stage_tables_equal_in_memory_stages(spark, scratch_dir):
    stages = LedgerRun(spark, data_dir("odd")).workbook
    out_dir = os.path.join(scratch_dir, "stages")
    paths = ledger.publish_stage_tables(spark, stages, out_dir)
    expected = stages.stage_tables()
    assert set(paths) == set(expected)
    for name, df in expected.items():
        written = spark.read.parquet(paths[name])
        assert written.columns == df.columns, name
        assert written.exceptAll(df).count() == 0, name
        assert df.exceptAll(written).count() == 0, name
    manifest = {r["table_name"]: r["rows"] for r in ledger.published_manifest(spark, paths).collect()}
    assert manifest == {name: df.count() for name, df in expected.items()}
