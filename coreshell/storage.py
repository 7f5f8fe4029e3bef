"""Durable scratch space and small file-system helpers.

Iterative jobs cut their lineage by writing each round to a folder under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  On a cluster
that setting must name shared storage; only a local-mode session without the
setting gets a private folder of its own.  File-system calls go through the
Hadoop ``FileSystem`` of the session, so the same code works on local disk,
HDFS or an object store.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh private folder; any
    other session without it is an error, because a machine-local folder does
    not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not conf and sc.master.startswith("local"):
        conf = tempfile.mkdtemp(prefix="coreshell-ckpt-")
    if not conf:
        raise ValueError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
            "to keep their rounds in"
        )
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the checkpoint folder, having let go of earlier steps.

    Spark deletes a finished step's shuffle files only after the driver has
    collected the objects that own them, which can take half an hour; asking for
    a collection here keeps a job of many steps at the disk use of its largest.
    """
    checkpoint_root(frame.sparkSession)
    frame.sparkSession.sparkContext._jvm.System.gc()
    return frame.checkpoint()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unused so far, for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(hconf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` finished (its ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


class Steps:
    """The state of an iteration, written as Parquet step by step.

    Reading a step back gives Spark its true size, and a lost executor costs at most the
    present step.  A step is deleted once the next one is written; the last one stays.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self.count = 0

    def write(self, frame: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/step-{self.count}"
        frame.write.parquet(path)
        if self.count > 1:
            remove_own_dir(self.spark, f"{self.root}/step-{self.count - 1}")
        return self.spark.read.schema(frame.schema).parquet(path)
