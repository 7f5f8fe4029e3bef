"""Fixity audit of web archive replicas with Merkle trees.

Every record of an archive file is hashed.  Records whose offsets lie in the same
byte range form a leaf, ``FANOUT`` neighboring nodes form the node above, and a
file's root stands for all its bytes.  Two replicas are compared from the roots
down: only the children of nodes that differ are looked at, and in the end only
the records of damaged ranges.  A range holds a bounded number of bytes, so no
group grows with the archive.

A replica is a table of ``file``, ``offset`` and ``record``, the record's text.  A null
record counts as an empty one, and a null file or offset as a value of its own.  Records
that repeat count as often as they occur, so losing one of two equal records is damage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BYTES = 1 << 18
FANOUT = 16


def warc_record(record_id: Column, url: Column, content: Column) -> Column:
    """A WARC/1.1 resource record, with the blank lines that end it."""
    body = F.coalesce(content, F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(record_id.cast("string"), F.lit("unknown")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("about:blank")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"),
    )


@dataclass
class FixityTree:
    """Hashes of one replica: its records, and its nodes from the leaves to the roots."""

    records: DataFrame
    levels: list[DataFrame]


def record_hash(record: Column) -> Column:
    return F.sha2(F.coalesce(record, F.lit("")), 256)


def record_hashes(replica: DataFrame) -> DataFrame:
    """``file``, ``offset`` and ``hash`` of every record, computed where it is read."""
    return replica.select("file", "offset", record_hash(F.col("record")).alias("hash"))


def _counted(hashes: DataFrame) -> DataFrame:
    """Equal records of one place as one row.  A struct makes a null file equal to itself in joins."""
    return hashes.groupBy(F.struct("file").alias("file"), "offset", "hash").agg(
        F.count(F.lit(1)).alias("copies")
    ).withColumn("node", F.coalesce(F.floor(F.col("offset") / RANGE_BYTES), F.lit(-1).cast("bigint")))


def _parents(nodes: DataFrame, node: Column, *parts: str) -> DataFrame:
    """One node for the children with the same ``node`` number, hashed with their ``parts`` in order."""
    children = F.array_sort(F.collect_list(F.struct(*parts)))
    joined = F.transform(children, lambda x: F.concat_ws(":", *[x[part].cast("string") for part in parts]))
    return nodes.groupBy("file", node.alias("node")).agg(
        F.sha2(F.array_join(joined, " "), 256).alias("hash")
    )


def fixity_tree(records: DataFrame, depth: int) -> FixityTree:
    """Hash counted records into trees of ``depth`` levels above the leaves; see :func:`tree_depth`."""
    levels = [_parents(records, F.col("node"), "offset", "hash", "copies").checkpoint()]
    for _ in range(depth):
        levels.append(_parents(levels[-1], F.floor(F.col("node") / FANOUT), "node", "hash").checkpoint())
    return FixityTree(records, levels)


def tree_depth(*replicas: DataFrame) -> int:
    """Levels needed for one root above the leaves of the longest file of any replica."""
    ends = [replica.agg(F.max("offset")).collect()[0][0] or 0 for replica in replicas]
    leaves, depth = max(ends) // RANGE_BYTES + 1, 0
    while leaves > 1:
        leaves, depth = -(-leaves // FANOUT), depth + 1
    return depth


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    mine, other = (t.select("file", "node", F.col("hash").alias(n)) for t, n in ((a, "hash_a"), (b, "hash_b")))
    return mine.join(other, ["file", "node"], "full").where(
        ~F.col("hash_a").eqNullSafe(F.col("hash_b"))
    ).select("file", "node")


def compare_hashes(a: DataFrame, b: DataFrame) -> DataFrame:
    """Like :func:`find_damage`, for replicas whose :func:`record_hashes` are known."""
    records = [_counted(hashes).checkpoint() for hashes in (a, b)]
    depth = tree_depth(*records)
    left, right = (fixity_tree(counted, depth) for counted in records)
    suspects = _differing(left.levels[-1], right.levels[-1])
    for lower_a, lower_b in zip(left.levels[-2::-1], right.levels[-2::-1]):
        above = suspects.select("file", F.col("node").alias("parent"))
        within = lambda t: t.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(
            above, ["file", "parent"], "left_semi"
        )
        suspects = _differing(within(lower_a), within(lower_b)).checkpoint()
    # What one replica has more often than the other, side by side.
    surplus = [
        tree.records.join(suspects, ["file", "node"], "left_semi").select(
            "file", "offset", "hash", (sign * F.col("copies")).alias("more")
        ) for tree, sign in ((left, 1), (right, -1))
    ]
    single = surplus[0].unionByName(surplus[1]).groupBy("file", "offset", "hash").agg(
        F.sum("more").alias("more")
    ).where(F.col("more") != 0).select(
        "file", "offset", "hash", (F.col("more") > 0).alias("in_a"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("more"))),
    )
    nth = F.row_number().over(Window.partitionBy("file", "offset", "in_a").orderBy("hash"))
    return single.withColumn("nth", nth).groupBy("file", "offset", "nth").agg(
        F.max(F.when(F.col("in_a"), F.col("hash"))).alias("hash_a"),
        F.max(F.when(~F.col("in_a"), F.col("hash"))).alias("hash_b"),
    ).select(
        "file.file", "offset", "hash_a", "hash_b",
        F.when(F.col("hash_b").isNull(), "missing").when(F.col("hash_a").isNull(), "extra")
        .otherwise("changed").alias("difference"),
    )


def find_damage(a: DataFrame, b: DataFrame) -> DataFrame:
    """Records that differ between two replicas: ``file``, ``offset``, both hashes and
    ``difference``: ``changed``, ``missing`` (only in ``a``) or ``extra`` (only in ``b``)."""
    return compare_hashes(record_hashes(a), record_hashes(b))
