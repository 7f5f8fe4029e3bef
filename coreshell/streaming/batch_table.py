"""A folder of per-micro-batch outputs that tolerates replays.

``foreachBatch`` may run a batch again after a failure (same id, same rows).
Each write goes to ``<root>/batch=<id>-<token>``; a batch counts once its
Spark write committed, a replay of a committed batch writes nothing, and
readers take one committed folder per batch id.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from coreshell import storage


def _batch_id(name: str) -> int:
    return int(name.split("=", 1)[1].split("-", 1)[0])


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id to the path of one committed write of that batch."""
    found: dict[int, str] = {}
    for name in storage.list_dirs(spark, root):
        if not name.startswith("batch="):
            continue
        path = f"{root.rstrip('/')}/{name}"
        bid = _batch_id(name)
        if bid not in found and storage.is_committed(spark, path):
            found[bid] = path
    return found


def check_progress(spark: SparkSession, root: str, checkpoint: str) -> None:
    """Raise if ``root`` holds batches that the query of ``checkpoint`` did not write.

    A query that starts with a fresh checkpoint numbers its batches from 0 again, and
    its new rows would pass for replays of the old ones.
    """
    started = storage.path_exists(spark, f"{checkpoint.rstrip('/')}/offsets")
    if not started and committed(spark, root):
        raise ValueError(f"{root} holds the batches of a query with another checkpoint")


def write_batch(frame: DataFrame, root: str, batch_id: int) -> str:
    """Write ``frame`` as batch ``batch_id`` unless that batch already committed."""
    spark = frame.sparkSession
    done = committed(spark, root)
    if batch_id in done:
        return done[batch_id]
    path = f"{root.rstrip('/')}/batch={batch_id:09d}-{uuid.uuid4().hex[:8]}"
    frame.write.mode("errorifexists").parquet(path)
    return path


def read_batches(spark: SparkSession, root: str, schema: str, upto: int | None = None) -> DataFrame:
    """All committed batches (up to ``upto``), unioned; empty with ``schema`` if none."""
    paths = [p for b, p in sorted(committed(spark, root).items()) if upto is None or b <= upto]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def latest_batch(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The committed batch with the highest id; empty with ``schema`` if none."""
    done = committed(spark, root)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(done[max(done)])
