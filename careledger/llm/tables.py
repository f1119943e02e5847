"""Helpers shared by the text operators: reading tables and cutting lineage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.session import work_dir

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class RecentWords(dict):
    """Values per word, computed when first asked for; holds the last ``size`` to twice as many words used."""

    def __init__(self, compute: Callable[[str], bytes], size: int):
        super().__init__()
        self._compute, self._size, self._before = compute, size, {}

    def __missing__(self, word: str) -> bytes:
        value = self._before.get(word)
        if value is None:
            value = self._compute(word)
        if len(self) >= self._size:
            self._before = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a landing folder, by any path Spark can read."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so a lost executor repeats their own work only.
    What was shuffled to compute them is removed from the executors' disks at once.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(df: DataFrame, column: str = "text") -> Column:
    """The text column with null as the empty string."""
    return F.coalesce(df[column].cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """The words of ``text``: maximal runs of characters outside white space."""
    return F.array_remove(F.split(text, f"[{SPACE_CLASS}]+", -1), "")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, also inside lambdas."""
    return F.transform(F.array(value), use)[0]
