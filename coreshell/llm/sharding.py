"""Sharding by extendible hashing: shards that fit a byte limit, named by hash prefixes.

A directory is indexed by the leading bits of each document's hash.  A bucket
that is over the limit splits on the next bit, and only that one, until every
shard fits.  Buckets are sums over hash prefixes, so the splits are decided from
one aggregate and no document moves before its shard is known.

A document larger than the limit cannot be helped by splitting: it does not count
in its bucket and has a numbered overflow shard to itself.  Rows that repeat an id
have the same hash and cannot be split by it; if they alone are over the limit they
continue in overflow shards as well.  Null texts have no bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 62
BITS_AT_ONCE = 3


def _sized(docs: DataFrame, carried: Column) -> DataFrame:
    return docs.select(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS).alias("hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        carried.alias("carried"),
    )


def _place(rows: DataFrame, sizes: DataFrame, max_bytes: int) -> DataFrame:
    """``rows`` with their ``shard`` (depth, bucket and bytes) and ``overflow``; ``sizes`` are theirs."""
    prefix = lambda bits: F.shiftright("hash", HASH_BITS - bits)
    fits = F.col("n_bytes") <= max_bytes
    counted = F.when(fits, F.col("n_bytes")).otherwise(0)
    total = sizes.agg(F.sum(counted)).collect()[0][0] or 0
    bits = min(HASH_BITS, max(1, total // max_bytes).bit_length() + BITS_AT_ONCE)
    while True:
        known = F.when(fits, F.col("hash"))
        cells = sizes.groupBy(prefix(bits).alias("cell")).agg(
            F.sum(counted).alias("bytes"), (F.min(known) < F.max(known)).alias("divisible")
        ).checkpoint()
        too_large = cells.where(F.col("divisible") & (F.col("bytes") > max_bytes))
        if bits == HASH_BITS or too_large.isEmpty():
            break
        bits = min(HASH_BITS, bits + BITS_AT_ONCE)
    # Every cell lies in one bucket per depth; its shard is the first bucket that fits.
    levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("bucket", F.expr(f"shiftright(cell, {bits} - depth)"))
    buckets = levels.groupBy("depth", "bucket").agg(F.sum("bytes").alias("shard_bytes")).where(
        (F.col("shard_bytes") <= max_bytes) | (F.col("depth") == bits)
    )
    directory = levels.join(buckets, ["depth", "bucket"]).groupBy("cell").agg(
        F.min(F.struct("depth", "bucket", "shard_bytes")).alias("shard")
    )
    placed = rows.withColumn("cell", prefix(bits)).join(directory, "cell").drop("cell")
    overflows = (F.col("shard.shard_bytes") > max_bytes) | ~fits
    # Rows over half of the limit get odd numbers, one each; the others share the even ones,
    # each of which has half of its room free for the row that ends in it.
    half = max(1, max_bytes // 2)
    wide = F.col("n_bytes") > half
    so_far = Window.partitionBy("shard.depth", "shard.bucket").orderBy("n_bytes").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before = F.sum(F.when(~wide, F.col("n_bytes")).otherwise(0)).over(so_far) - F.col("n_bytes")
    number = F.when(wide, 2 * F.sum(wide.cast("bigint")).over(so_far) - 1).otherwise(2 * F.floor(before / half))
    return placed.where(~overflows).withColumn("overflow", F.lit(0).cast("bigint")).unionByName(
        placed.where(overflows).withColumn("overflow", number.cast("bigint"))
    )


def _name() -> Column:
    digits = F.lpad(F.bin("shard.bucket"), F.col("shard.depth"), F.lit("0"))
    return F.when(F.col("shard.depth") > 0, digits).otherwise("")


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``shard`` and its ``depth``, ``overflow`` and ``shard_bytes``.

    ``shard`` is the hash prefix as bits, empty if one shard holds everything.
    """
    sized = _sized(docs, F.col("doc_id")).checkpoint()
    return _place(sized, sized, max_bytes).select(
        F.col("carried").alias("doc_id"), "n_bytes", _name().alias("shard"),
        F.col("shard.depth").alias("depth"), "overflow",
        F.when(F.col("n_bytes") > max_bytes, F.col("n_bytes")).otherwise(F.col("shard.shard_bytes"))
        .alias("shard_bytes"),
    )


def write_shards(docs: DataFrame, max_bytes: int, path: str) -> None:
    """Write ``docs`` below ``path``, one folder ``shard=...`` for each shard.

    If ``docs`` has a column ``shard``, the folders are named ``shard_=...`` instead.
    """
    taken, folder = {c.lower() for c in docs.columns}, "shard"
    while folder in taken:
        folder += "_"
    sizes = _sized(docs, F.lit(None)).checkpoint()
    rows = _place(_sized(docs, F.struct(*[docs[c] for c in docs.columns])), sizes, max_bytes)
    rows.select(
        "carried.*", F.concat_ws("-", F.lit("s"), _name(), F.col("overflow").cast("string")).alias(folder)
    ).repartition(folder).write.partitionBy(folder).parquet(path)
