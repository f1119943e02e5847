import time

from careledger.llm.tables import stored


def test_stored_rows_leave_nothing_shuffled_behind(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    counts = stored(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "counts")
    until = time.time() + 10
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert counts.count() == 7
