"""Small helpers over the cluster file system (any Hadoop-supported store)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` (folders ``version=N``) whose write completed."""
    out = []
    for name in list_dirs(spark, root):
        if name.startswith("version="):
            num = name.split("=", 1)[1]
            if num.isdigit() and path_exists(spark, f"{root}/{name}/_SUCCESS"):
                out.append(int(num))
    return sorted(out)


def next_version(spark: SparkSession, root: str) -> int:
    """A version number that no folder under ``root`` has, committed or not."""
    used = [int(n) for name in list_dirs(spark, root) if (n := name.removeprefix("version=")).isdigit()]
    return max(used, default=0) + 1


def commit_version(spark: SparkSession, root: str, version: int) -> None:
    """Mark all that ``version=N`` holds as complete, in one step."""
    fs, marker = _fs(spark, f"{root}/version={version}/_SUCCESS")
    fs.create(marker, False).close()


def read_latest_version(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    """The latest committed version of a versioned table, and its number (0 if none)."""
    versions = committed_versions(spark, root)
    if not versions:
        return None, 0
    return spark.read.parquet(f"{root}/version={versions[-1]}"), versions[-1]


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())
