"""Where jobs write their outputs.

On a cluster, jobs never pick a machine-local folder. Outputs go under the shared
folder the cluster names in ``spark.checkpoint.dir`` unless the caller passes an
explicit location.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(or pass an explicit output path to the job)"
        )
    return root.rstrip("/")


def new_output_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Where job ``name`` writes: always the same folder under the caller's ``root``, so that a rerun
    replaces or resumes its own output, and a fresh one under the shared root if there is none."""
    if root:
        return f"{root.rstrip('/')}/{name}"
    return f"{shared_root(spark)}/paneltide/{name}-{uuid.uuid4().hex[:12]}"


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging output), through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and cut its lineage.

    Meant for a derived table that one plan reads several times, such as the
    area-year table under the panel, or one whose row order must not change.
    Executors write the rows to the reliable folder of ``spark.checkpoint.dir``,
    so a lost executor does not lose them. A cluster without that setting fails
    with a message. A local session gets a temporary folder, as its one machine
    runs all tasks.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        one_machine = context.master.startswith("local") and not context.master.startswith("local-cluster")
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if one_machine and not configured:
            context.setCheckpointDir(tempfile.mkdtemp(prefix="paneltide-"))
        else:
            context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
