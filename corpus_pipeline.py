"""From raw documents to packed training sequences, in five stages.

Each stage takes the rows that its predecessor kept and returns the rows that
go on, with the columns of ``documents``; the last one returns where every piece
of every document lies in the packed sequences.  ``run`` writes each stage's
result as Parquet to the shared checkpoint folder and reads it again, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coreshell import storage
from coreshell.llm import exact_dedup, jaccard_join, mixing, packing, quality_rules


def reject_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules learned from ``labels`` reject go."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    storage.checkpoint_root(spark)
    return quality_rules.keep_good_documents(docs, labels)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal text, white space aside, one stays."""
    return exact_dedup.drop_exact_copies(docs, exact_dedup.scratch_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of documents linked by similar text one stays."""
    storage.checkpoint_root(spark)
    return jaccard_join.keep_one_of_each_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources uses them."""
    storage.checkpoint_root(spark)
    return mixing.mixed_rows(docs, weights=(5, 2, 1), share=1.5, max_uses=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix, tokenised and packed into sequences of 2,048 tokens."""
    storage.checkpoint_root(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", reject_bad_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mix", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = storage.new_run_dir(spark, "corpus-pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
