"""Corpus jobs over a folder of Parquet tables, each a function ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coreshell import storage
from coreshell.llm import (
    centroids,
    exact_dedup,
    jaccard_join,
    license_scan,
    mixing,
    packing,
    passages,
    quality_classifier,
    quality_rules,
    sharding,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    storage.checkpoint_root(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    sized = mixing.document_sizes(_table(spark, data_dir, "documents"))
    return mixing.mix_documents(sized, weights=(5, 2, 1), share=1.5, max_uses=2).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        F.col("sources")[0].alias("source"), "copies",
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.judge_documents(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every document's text, white space aside."""
    return exact_dedup.find_exact_copies(
        _table(spark, data_dir, "documents"), exact_dedup.scratch_index(spark)
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.near_duplicate_groups(_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of at most 32 MiB of text that every document goes to."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"), 32 << 20)


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by its own evidence and its site's record."""
    return quality_classifier.classify(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    )


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's passages of over 50 words that another document has as well."""
    return passages.find_repeated_passages(_table(spark, data_dir, "documents"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding vector, and how tight the clusters are."""
    return centroids.cluster_vectors(_table(spark, data_dir, "embeddings"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))
