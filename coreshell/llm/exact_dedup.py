"""Exact deduplication against a persistent digest index.

The index is a table with one row per distinct text, bucketed and sorted by the
text's SHA-256.  A batch of documents is reduced to one candidate per digest
(map-side first, so a text copied by a third of all rows costs one row per
task), the candidates already in the index are removed by a sort-merge
anti-join that reads the index in place, and the rest are appended.  Adding the
same batch again adds nothing, so a job that stopped can simply be run again.

Two texts are equal when they are identical after all ASCII white space is
removed.  Of equal texts in one batch the longest original stays, then the one
with the smallest id; a text that an earlier batch brought stays the keeper.
A null text counts as empty.  A row without id can only be kept if no equal
text has one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coreshell import storage
from coreshell.llm.text import without_white_space


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the normalised text and ``n_chars`` of the original."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.unhex(F.sha2(without_white_space(text), 256)).alias("digest"),
        F.length(text).alias("n_chars"),
    )


class DigestIndex:
    """A table of known digests in the folder ``path``, registered as ``table`` in the catalog.

    The folder outlives the session: a later one, whose catalog does not know the table,
    registers it from there, with the bucketing it was written with.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int | None = None):
        self.spark = spark
        self.table = table
        # The name of the inner folder tells in how many buckets the digests lie.
        known = [name for name in storage.list_dirs(spark, path) if name.startswith("buckets-")]
        if known:
            buckets = int(known[0].removeprefix("buckets-"))
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.path = f"{path.rstrip('/')}/buckets-{self.buckets}"
        if known and not self.exists() and storage.is_committed(spark, self.path):
            columns = spark.read.parquet(self.path).schema.simpleString()[len("struct<"):-1].replace(":", " ")
            spark.sql(
                f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
                f"INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
            )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.table)

    def read(self) -> DataFrame:
        """``digest``, ``keep_id`` and ``keep_chars``, one row per distinct text."""
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the texts of a batch (as :func:`text_digests` gives it) that are new."""
        best = F.min(F.struct(
            (-F.col("n_chars")).alias("minus_chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id"
        ))
        fresh = digests.groupBy("digest").agg(best.alias("best")).select(
            "digest",
            F.col("best.doc_id").alias("keep_id"),
            (-F.col("best.minus_chars")).alias("keep_chars"),
        )
        if self.exists():
            fresh = fresh.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        (
            fresh.repartition(self.buckets, "digest")
            .write.format("parquet")
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .option("path", self.path)
            .mode("append")
            .saveAsTable(self.table)
        )


def scratch_index(spark: SparkSession) -> DigestIndex:
    """An empty index of its own in the shared checkpoint folder."""
    return DigestIndex(
        spark, f"digest_index_{uuid.uuid4().hex}", storage.new_run_dir(spark, "digest-index")
    )


def find_exact_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to ``index`` and tell for every row which document stays for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows of this batch with the
    same text), ``kept`` and ``text_sha256``.  Rows that repeat a document in
    full are one document to this operator: each of them carries the same answer.
    """
    digests = text_digests(docs).transform(storage.cut_lineage)
    index.add(digests)
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    keepers = sizes.join(index.read().hint("merge"), "digest")
    return digests.join(keepers, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns; repeats of one row leave one."""
    kept = find_exact_copies(docs, index).where("kept").select(
        F.col("doc_id").alias("id"), "text_sha256"
    ).distinct()
    rows = docs.select(
        F.col("doc_id").alias("id"),
        F.sha2(without_white_space(F.coalesce(F.col("text"), F.lit(""))), 256).alias("text_sha256"),
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
    )
    same = rows["id"].eqNullSafe(kept["id"]) & (rows["text_sha256"] == kept["text_sha256"])
    return (
        rows.join(kept, same, "left_semi")
        .groupBy("id", "text_sha256").agg(F.first("row").alias("row"))
        .select("row.*")
    )
