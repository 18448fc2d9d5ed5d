"""Where jobs keep durable intermediate state (checkpoints, stored tables).

The shared folder comes from the session setting ``spark.checkpoint.dir``,
as a cluster names it.  A session without that setting gets a fresh folder on
its default file system, which must be a shared one unless the session is local.
"""

from __future__ import annotations

import hashlib
import math
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Rows of a large table that one task sorts, about 100 to 200 MB for laps.
ROWS_PER_TASK = 500_000

# Rows shuffled to more partitions than this are held and sorted before they are written.
MOST_UNSORTED = 200


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext for ``checkpoint()``."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        path = sc._jvm.org.apache.hadoop.fs.Path(f"/tmp/lapforge-checkpoints-{uuid.uuid4().hex}")
        root = path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toString()
        if root.startswith("file:") and not sc.master.startswith("local["):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by all executors")
        spark.conf.set(CHECKPOINT_SETTING, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """The folder under the checkpoint root in which a job keeps its output for ``data_dir``, the same for every run."""
    return f"{checkpoint_root(spark)}/{purpose}-of-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in ``folder`` and return a scan of it.

    Cuts the lineage (later plans start from the written files, so they stay
    small and a lost executor re-reads files instead of recomputing), at the
    cost of one write; unlike an eager reliable checkpoint, the input is
    computed only once.  ``folder`` should come from ``run_folder``.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def partitions_for(table: DataFrame) -> int:
    """Partitions to sort the rows of ``table`` in: one for every ``ROWS_PER_TASK`` up to ``MOST_UNSORTED``, or the session's number for shuffles if that is larger.

    The rows are counted at once; for a Parquet table that reads the files' footers only.
    """
    by_rows = min(math.ceil(table.count() / ROWS_PER_TASK), MOST_UNSORTED)
    return max(by_rows, int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """``df`` hash partitioned by ``keys`` into ``partitions`` (see ``partitions_for``), which are not merged.

    Adaptive execution merges the partitions of other shuffles up to a size in
    compressed bytes.  Rows of a few small numbers, as laps are, compress so well
    that millions of them would then be sorted in one task.
    """
    return df.repartition(partitions, *keys)


def remove_run_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder made by ``run_folder`` in this run, once nothing reads it any more.

    Only folders under the checkpoint root whose name this module generated
    are accepted; any other path is refused.
    """
    root = checkpoint_root(spark)
    name = folder[len(root) + 1:] if folder.startswith(root + "/") else ""
    if not name or "/" in name or len(name) < 33 or not all(c in "0123456789abcdef" for c in name[-32:]):
        raise ValueError(f"not a run folder made here: {folder}")
    remove_made_here(spark, folder)


def remove_made_here(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling code itself made in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
