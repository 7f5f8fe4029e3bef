"""Similarity join of documents on word shingles, by a size-aware heavy-light split.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is 0.75 or more.  The join is exact.

*Light* sets are those so small that listing all their subsets of the size that
a link needs costs less than comparing texts; two light sets link exactly when
they share a subset as large as sets of their sizes need.  A smaller subset proves
nothing for them, but each of them that links with any set in its list also links
with the smallest one there, which therefore stands for the list.  *Heavy* sets are found through inverted lists: order
all shingles in one way, and two linked sets share one of the first quarter of
each.  Shingles that many documents share come last in that order, so a passage
or a licence text that recurs everywhere does not bring its documents together.

An inverted list is not expanded into all its pairs.  Its members are first compared with
its lowest id only; linked ones are one component, however many near copies a
text has.  Only members that are still in different components are then paired
with each other.  A short parity sketch of each set bounds how much two sets can have
in common, so that most pairs end inside the join; the rest must also share as many
lists as linked sets do before their texts are compared.  No bound loses a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coreshell.llm.components import connected_components
from coreshell.storage import cut_lineage

WORDS = 5
# A link needs 100 * intersection >= PERCENT * union.
PERCENT = 75
# What comparing one candidate costs, in listed subsets.
COMPARISON_COST = 4
# Shingles counted together in a task, the documents there that make one frequent,
# and how many of the most frequent ones are put last.  The order never changes a result.
COUNTED_AT_ONCE = 4_000_000
FREQUENT_IN_TASK = 2
FREQUENT = 8
ORDERED_LAST = 200_000
# 64-bit numbers in a set's parity sketch; sets of up to some hundred shingles are told apart well.
SKETCH = 8

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def scatter(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, each to one other."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_sequence(text: str | None) -> np.ndarray:
    """A 64-bit hash of the five words from each word on, in the order of a whole text.

    Words are compared with A-Z in lower case.  Fewer than five words make one shingle.
    """
    found = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found))], np.uint64)
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    joined = words[: len(words) - WORDS + 1].copy()
    for k in range(1, WORDS):
        joined *= _MULTIPLIER
        joined += words[k : len(words) - WORDS + 1 + k]
    return scatter(joined)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct hashes of :func:`shingle_sequence`, sorted."""
    return np.unique(shingle_sequence(text))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of shingles falls on each of them.

    Two sketches differ in at most as many bits as the sets differ in shingles.
    """
    bit = (shingles % np.uint64(64 * SKETCH)).astype(np.int64)
    return np.packbits(np.bincount(bit, minlength=64 * SKETCH) % 2 == 1).view(np.int64)


def needed_overlap(n: int, m: int) -> int:
    """Least intersection with which sets of ``n`` and ``m`` shingles link."""
    return -(-PERCENT * (n + m) // (100 + PERCENT))


@lru_cache(None)
def subset_sizes(n: int) -> tuple[int, ...]:
    """Sizes of the subsets through which a set of ``n`` meets every size it can link with."""
    partners = range(-(-PERCENT * n // 100), 100 * n // PERCENT + 1)
    return tuple(sorted({needed_overlap(n, m) for m in partners}))


def prefix_length(n: int) -> int:
    return n - -(-PERCENT * n // 100) + 1


def light_boundary() -> int:
    """Largest set for which listing subsets is cheaper than inverted lists and comparisons."""
    n = 1
    while sum(comb(n + 1, k) for k in subset_sizes(n + 1)) <= COMPARISON_COST * prefix_length(n + 1):
        n += 1
    return n


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document size, digest and sketch of its set; now and then a row of frequent shingles."""
    held: list[np.ndarray] = []
    seen: set[bytes] = set()  # equal sets count once a task, as they enter the lists once

    def frequent() -> tuple[list, list]:
        shingles, n = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
        often = n >= FREQUENT_IN_TASK
        held.clear()
        return shingles[often].view(np.int64), n[often]

    def rows(ids, sizes, digests, sketches, shingles, counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(sketches, pa.list_(pa.int64())), pa.array(shingles, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "digest", "sketch", "frequent", "counts"],
        )

    id_type = None
    for batch in batches:
        id_type = batch.schema.field(0).type
        sets = [shingle_set(text.as_py()) for text in batch.column(1)]
        digests = [xxhash.xxh3_128_digest(s) for s in sets]
        for s, digest in zip(sets, digests):
            if digest not in seen:
                seen.add(digest)
                held.append(s)
        nothing = [None] * len(sets)
        yield rows(batch.column(0), [len(s) for s in sets], digests,
                   [parity_sketch(s) for s in sets], nothing, nothing)
        if sum(map(len, held)) >= COUNTED_AT_ONCE:
            yield rows(pa.nulls(1, id_type), [None], [None], [None], *([x] for x in frequent()))
    if held:
        yield rows(pa.nulls(1, id_type), [None], [None], [None], *([x] for x in frequent()))


def _list_entries(last: np.ndarray, boundary: int):
    """The function that writes each set into the lists where its links must meet it.

    ``subset`` is the size of the subset that a list stands for, 0 for inverted lists;
    ``size`` is that of the set, given only where the smallest set leads the list.
    ``last`` holds the frequent shingles, most frequent last.
    """
    by_value = np.argsort(last)
    values = last[by_value]

    def first_ones(s: np.ndarray) -> np.ndarray:
        n = prefix_length(len(s))
        if not len(values):
            return s[:n]
        at = np.minimum(np.searchsorted(values, s), len(values) - 1)
        late = np.where(values[at] == s, by_value[at] + 1, 0)
        return s[np.lexsort((s, late))[:n]] if late.any() else s[:n]

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written: set[bytes] = set()  # equal sets enter the lists once a task
        for batch in batches:
            keys, counts = [], []
            subsets: list[np.ndarray] = []
            sizes: list[int] = []
            for text in batch.column(1):
                s = shingle_set(text.as_py())
                own, listed = [np.empty(0, np.uint64)], np.empty(0, np.int32)
                if len(s) and (digest := xxhash.xxh3_128_digest(s)) not in written:
                    written.add(digest)
                    if len(s) <= boundary:
                        parts = [part for size in subset_sizes(len(s)) for part in combinations(s, size)]
                        own.append(np.array([
                            xxhash.xxh3_64_intdigest(np.array(part, np.uint64), seed=len(part)) for part in parts
                        ], np.uint64))
                        listed = np.array([len(part) for part in parts], np.int32)
                    if 100 * len(s) >= PERCENT * (boundary + 1):
                        own.append(first_ones(s))
                keys.append(np.concatenate(own))
                counts.append(len(keys[-1]))
                subsets.append(np.pad(listed, (0, counts[-1] - len(listed))))
                sizes.append(len(s))
            source = np.repeat(np.arange(len(counts)), counts)
            subset = np.concatenate(subsets)
            size = np.where(subset > 0, np.array(sizes, np.int32)[source], 0).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)),
                 batch.column(0).take(pa.array(source)), pa.array(subset), pa.array(size)],
                names=["key", "doc_id", "subset", "size"],
            )

    return entries


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those of the candidate pairs whose whole texts are similar enough."""
    known, own = None, np.empty(0, np.uint64)
    for batch in batches:
        keep = []
        for text, other in zip(batch.column(2), batch.column(3)):
            text = text.as_py()
            if text != known:
                known, own = text, shingle_set(text)
            compared = shingle_set(other.as_py())
            common = len(np.intersect1d(own, compared, assume_unique=True))
            keep.append(100 * common >= PERCENT * (len(own) + len(compared) - common) > 0)
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the lowest id reachable over links.

    A document with fewer than five words has its whole text as one shingle.
    One without words, or with a null text, links with nothing.  ``doc_id`` must
    not be null; rows that repeat an id with the same text are one document.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    summaries = docs.mapInArrow(
        _summaries, f"doc_id {id_type}, n_shingles bigint, digest binary, "
        "sketch array<bigint>, frequent array<bigint>, counts array<bigint>"
    ).transform(cut_lineage)
    last = (
        summaries.where("frequent is not null").select(F.inline(F.arrays_zip("frequent", "counts")))
        .groupBy("frequent").agg(F.sum("counts").alias("n")).where(F.col("n") >= FREQUENT)
        .orderBy(F.desc("n"), "frequent").limit(ORDERED_LAST).collect()
    )
    order = np.array([r["frequent"] for r in reversed(last)], np.int64).view(np.uint64)

    # Documents with equal sets are one class, named by its lowest id.
    sizes = summaries.where("digest is not null").select("doc_id", "n_shingles", "digest", "sketch")
    lowest = sizes.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.first("sketch").alias("sketch")
    )
    classes = sizes.join(lowest.drop("sketch"), "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")
    ).transform(cut_lineage)
    class_of = classes.select("doc_id", "class_id", "n_shingles").distinct()

    in_list = Window.partitionBy("key", "subset")
    member = F.struct("size", "doc_id")
    lists = (
        docs.mapInArrow(
            _list_entries(order, light_boundary()), f"key bigint, doc_id {id_type}, subset int, size int"
        )
        .withColumn("first", F.min(member).over(in_list))
        .withColumn("last", F.max(member).over(in_list))
        .where(F.col("first") < F.col("last"))
        .withColumn("first_id", F.col("first.doc_id"))
        .join(class_of, "doc_id")
        .select("key", "subset", "first_id", "class_id", "n_shingles")
        .transform(cut_lineage)
    )
    first_class = class_of.select(
        F.col("doc_id").alias("first_id"), F.col("class_id").alias("a"), F.col("n_shingles").alias("n")
    )
    # First only pairs that a common subset proves, or that meet in so many lists that they are likely to link.
    proven = F.col("subset") > 0
    pairs = (
        lists.groupBy("first_id", "class_id", "subset", "n_shingles").agg(F.count(F.lit(1)).alias("shared"))
        .join(first_class, "first_id")
        .select("a", F.col("class_id").alias("b"), "subset", "n", F.col("n_shingles").alias("m"), "shared")
        .where((F.col("a") != F.col("b")) & _sizes_allow("n", "m"))
        .where(F.when(proven, F.col("subset") >= _needed_overlap("n", "m"))
               .otherwise(F.col("shared") >= _shared_in_lists("n", "m")))
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.max(proven).alias("proven"))
        .transform(cut_lineage)
    )

    def verify(candidates: DataFrame) -> DataFrame:
        members = candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        texts = docs.join(members, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        texts = texts.transform(cut_lineage)
        return (
            candidates.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), "text"), "a")
            .select("a", "b", "text", "other")
            .mapInArrow(_linked, f"a {id_type}, b {id_type}")
        )

    links = pairs.where("proven").select("a", "b").unionByName(
        verify(pairs.where("not proven").select("a", "b"))
    ).transform(cut_lineage)
    reached = connected_components(links).transform(cut_lineage)

    # What is left: members of one list in different components, not yet compared.
    placed = lists.where("subset = 0").select("key", "class_id", "n_shingles").distinct().join(
        reached, F.col("class_id") == F.col("id"), "left"
    ).select("key", "class_id", "n_shingles", F.coalesce("component", "class_id").alias("component"))
    by_key = Window.partitionBy("key")
    open_lists = placed.withColumn("low", F.min("component").over(by_key)).withColumn(
        "high", F.max("component").over(by_key)
    ).where(F.col("low") < F.col("high")).drop("low", "high").join(lowest.drop("digest"), "class_id").transform(cut_lineage)
    x, y = open_lists.alias("x"), open_lists.alias("y")
    apart = (
        x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.class_id") < F.col("y.class_id"))
               & (F.col("x.component") != F.col("y.component"))
               & _sizes_allow("x.n_shingles", "y.n_shingles") & _sketches_allow("x", "y"))
        .groupBy(F.col("x.class_id").alias("a"), F.col("y.class_id").alias("b"))
        .agg(F.count(F.lit(1)).alias("shared"), F.first("x.n_shingles").alias("n"),
             F.first("y.n_shingles").alias("m"))
        .where(F.col("shared") >= _shared_in_lists("n", "m"))
        .select("a", "b")
        .join(pairs, ["a", "b"], "left_anti")
        .transform(cut_lineage)
    )
    joined = reached
    if apart.take(1):
        joined = connected_components(links.unionByName(verify(apart)))
    return classes.join(joined, F.col("class_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id")
    )


def _sizes_allow(n: str, m: str):
    return (100 * F.col(n) >= PERCENT * F.col(m)) & (100 * F.col(m) >= PERCENT * F.col(n))


def _needed_overlap(n: str, m: str):
    return F.ceil(PERCENT * (F.col(n) + F.col(m)) / (100 + PERCENT))


def _sketches_allow(x: str, y: str):
    """Whether two sets can differ in as few shingles as linked sets do."""
    n, m = f"{x}.n_shingles", f"{y}.n_shingles"
    differing = sum(
        F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i])) for i in range(SKETCH)
    )
    return differing <= F.col(n) + F.col(m) - 2 * _needed_overlap(n, m)


def _shared_in_lists(n: str, m: str):
    """Fewest lists that two linked sets share.

    Of the set whose listed part ends first, only the rest can add to the
    intersection beyond the lists both are in.
    """
    rest = lambda size: F.ceil(PERCENT * F.col(size) / 100) - 1
    return _needed_overlap(n, m) - F.greatest(rest(n), rest(m))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the lowest id stays.

    A row without an id is known by its text and comes after all ids.
    """
    row_id = F.col("doc_id")
    if not docs.where(row_id.isNull()).isEmpty():
        none = F.lit(0).cast(docs.schema["doc_id"].dataType)
        digest = F.when(row_id.isNull(), F.md5(F.coalesce("text", F.lit("")))).otherwise("")
        row_id = F.struct(
            row_id.isNull().alias("missing"), F.coalesce(row_id, none).alias("id"), digest.alias("digest")
        )
    groups = near_duplicate_groups(docs.select(row_id.alias("doc_id"), "text"))
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("row_id"))
    rows = docs.select(row_id.alias("row_id"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(kept.distinct(), "row_id", "left_semi").select("row.*")
