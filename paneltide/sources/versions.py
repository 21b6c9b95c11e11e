"""Numbered versions of a stored table.

Each version is a folder of its own that never changes once it is whole, so a
reader is never disturbed by a writer. Spark marks a finished folder as its last
step, and the highest marked number is the current version: that one mark is what
moves readers on, and a write that stops before it leaves them where they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _numbers(spark: SparkSession, pattern: str) -> list[int]:
    """The version numbers in the paths that match ``pattern``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().toString().split("/version=")[1].split("/")[0]) for f in files or [])


def version_path(root: str, number: int) -> str:
    return f"{root}/version={number:09d}"


def current_version(spark: SparkSession, root: str) -> int | None:
    """The highest whole version below ``root``, if there is one."""
    return max(_numbers(spark, f"{root}/version=*/_SUCCESS"), default=None)


def write_version(df: DataFrame, root: str, number: int | None = None) -> str:
    """Write ``df`` as version ``number``, the next free one by default, and return its folder.

    A number that a stopped write left unfinished may be given again.
    """
    spark = df.sparkSession
    if number is None:
        number = max(_numbers(spark, f"{root}/version=*"), default=0) + 1
    elif number in _numbers(spark, f"{root}/version=*/_SUCCESS"):
        return version_path(root, number)
    path = version_path(root, number)
    df.write.mode("overwrite").parquet(path)
    return path
