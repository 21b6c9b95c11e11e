"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import wraps
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors reach.

    A local session without that setting gets a temporary folder, since its one
    machine holds the driver and all tasks. On a cluster the setting is required.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors can reach")
        folder = tempfile.mkdtemp(prefix="corpus-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and cut its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def rewritten(df: DataFrame, name: str) -> DataFrame:
    """Like ``checkpointed``, as compressed Parquet: for tables about as large as the corpus."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder.

    Local workers are told where this package lies, should it not be installed.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def evenly_drawn(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` of the rows, those of lowest hash of ``key``.

    A bound on the hash leaves hardly more than ``size`` rows before any are
    sorted, however many tasks hold them.
    """
    place, total = F.xxhash64(key), rows.count()
    share = (size + 6 * size**0.5 + 36) / max(1, total)
    if share < 1:
        rows = rows.where(place < int(share * 2**64) - 2**63)
    return rows.orderBy(place, key).limit(size)


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with its columns outside ``used`` kept in one column, ``others``, where no new name can clash with theirs."""
    return docs.select(*used, F.struct(*(c for c in docs.columns if c not in used), F.lit(0).alias("")).alias("others"))


def restored(df: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The columns that ``set_aside`` took, in their first order."""
    return df.select(*(F.col(c) if c in used else F.col("others")[c].alias(c) for c in columns))


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can do so."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def tidy(task: Callable[[Iterator[T]], Iterator[T]]) -> Callable[[Iterator[T]], Iterator[T]]:
    """``task``, a function over a partition's batches, with freed memory given back at its end.

    Python workers outlive their tasks. What they keep is missing for the other
    processes of the executor, idle workers' memory included.
    """

    @wraps(task)
    def run(batches: Iterator[T]) -> Iterator[T]:
        yield from task(batches)
        release_memory()

    return run
