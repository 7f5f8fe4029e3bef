"""Near-duplicate passages of over 50 words, found with compact windows.

For one hash function, the Cartesian tree over the hashes of a text's shingles
groups all its subsequences by their smallest hash.  Nodes that span at least a
passage are *compact windows*: how far to both sides one shingle is the smallest.
There are about two per passage length, and two texts that share a passage have
windows with the same smallest shingle there, under every hash function.  An
interval join keeps the pairs of windows that can hold a common passage; pairs
of documents that meet under any hash function are verified word by word.

A window is paired with the first of its group and with those whose following
words are nearest in order, not with all others, so a passage in a third of all
documents costs a few comparisons for each of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coreshell.llm.jaccard_join import WORDS, scatter, shingle_sequence
from coreshell.storage import Steps, cut_lineage

MIN_WORDS = 51
SPAN = MIN_WORDS - WORDS + 1  # a passage in shingles
HASHES = 2
NEIGHBOURS = 1  # windows before it in its group that a window is compared with
CONTEXT = 8  # shingles that follow the smallest one, by which a group is ordered
SHINGLES_AT_ONCE = 1_000_000
# A mismatch undoes three matches, so a passage is at least three quarters the same.
MISMATCH = 3
_PLACE_BITS = np.uint64(28)
# A window in one number: following shingle, place, reach to both sides, hash function.
_AHEAD, _PLACE, _LEFT, _RIGHT = 41, 14, 8, 2


def compact_windows(shingles: np.ndarray, text: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Windows of hash function ``k``: place of the smallest shingle, reach to the left and right.

    ``shingles`` may join several texts; ``text`` tells which one each belongs to.
    The smallest hashes of all spans of ``SPAN`` shingles are the tree's nodes that
    are wide enough, each for as long as it stays the smallest.
    """
    if len(shingles) < SPAN:
        return (np.empty(0, np.int64),) * 3
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    least = scatter(shingles + np.uint64(k + 1)) & ~low | np.arange(len(shingles), dtype=np.uint64)
    width = 1
    while 2 * width <= SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < SPAN:
        least = np.minimum(least[: width - SPAN], least[SPAN - width :])
    starts = np.flatnonzero(text[: len(least)] == text[SPAN - 1 :])
    place = (least[starts] & low).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    place = place[first] if len(first) else place
    return place, place - starts[first], starts[last] + SPAN - 1 - place


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(ids: pa.Array, texts: list[np.ndarray]) -> pa.RecordBatch:
        lengths = np.array([len(t) for t in texts])
        text = np.repeat(np.arange(len(texts)), lengths)
        begins = np.cumsum(lengths) - lengths
        joined = np.concatenate(texts)
        out = []
        for k in range(HASHES):
            place, left, right = compact_windows(joined, text, k)
            key = scatter(joined[place] ^ np.uint64(k)).view(np.int64)
            ahead = (joined[np.minimum(place + CONTEXT, len(joined) - 1)] >> np.uint64(42)).astype(np.int64)
            owner = text[place]
            window = ahead << _AHEAD | (place - begins[owner]) << _PLACE | left << _LEFT | right << _RIGHT | k
            out.append((key, owner, window))
        key, owner, window = map(np.concatenate, zip(*out))
        return pa.RecordBatch.from_arrays(
            [pa.array(key), ids.take(pa.array(owner)), pa.array(window)], names=["key", "doc_id", "window"]
        )

    for batch in batches:
        held, first = [], 0
        for at, text in enumerate(batch.column(1)):
            held.append(shingle_sequence(text.as_py()))
            if at + 1 == len(batch) or sum(map(len, held)) >= SHINGLES_AT_ONCE:
                yield rows(batch.column(0).slice(first, len(held)), held)
                held, first = [], at + 1


def _best_run(same: np.ndarray, anchor: int) -> tuple[int, int]:
    """The stretch around ``anchor`` with most matches, mismatches counted against them."""
    score = np.where(same, 1, -MISMATCH)
    ahead, behind = np.cumsum(score[anchor:]), np.cumsum(score[anchor::-1])
    return anchor - int(np.argmax(behind)), anchor + int(np.argmax(ahead)) + 1


def common_passages(a: np.ndarray, b: np.ndarray, anchors: list[tuple[int, int]]) -> list[tuple]:
    """Passages that two texts share, as (start in a, end in a, start in b, end in b) in words."""
    runs: list[list[int]] = []
    for at, other in sorted(set(anchors)):
        if any(r[0] <= at < r[1] and other - at == r[2] - r[0] for r in runs):
            continue
        back = min(at, other)
        size = back + min(len(a) - at, len(b) - other)
        same = a[at - back : at - back + size] == b[other - back : other - back + size]
        if same[back]:
            start, end = _best_run(same, back)
            runs.append([at - back + start, at - back + end, other - back + start, other - back + end])
    joined: list[list[int]] = []
    for run in sorted(runs):
        # A word put in or left out shifts the rest of a passage and breaks its shingles.
        if joined and all(0 <= run[s] - joined[-1][s + 1] <= 2 * WORDS for s in (0, 2)):
            joined[-1][1], joined[-1][3] = run[1], run[3]
        else:
            joined.append(run)
    words = [(r[0], r[1] + WORDS - 1, r[2], r[3] + WORDS - 1) for r in joined]
    return [r for r in words if min(r[1] - r[0], r[3] - r[2]) >= MIN_WORDS]


def run_starts(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Where runs of equal shingles start in two texts, taking each shingle's first place."""
    _, at, there = np.intersect1d(a, b, return_indices=True)
    order = np.argsort(at)
    at, there = at[order], there[order]
    new = (np.diff(at, prepend=-2) != 1) | (np.diff(there, prepend=-2) != 1)
    return list(zip(at[new].tolist(), there[new].tolist()))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, as every pair carries two of them."""
    for batch in batches:
        packed = [zlib.compress(text.as_py().encode()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], names=["doc_id", "text"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, own = None, np.empty(0, np.uint64)
    for batch in batches:
        source, spans = [], []
        columns = (batch.column(name) for name in ("text", "other", "anchors"))
        for row, (text, other, anchors) in enumerate(zip(*columns)):
            if (text := text.as_py()) != known:
                known, own = text, shingle_sequence(zlib.decompress(text).decode())
            theirs = shingle_sequence(zlib.decompress(other.as_py()).decode())
            # Edited words cut a passage into runs, and the windows met in some of them only.
            pairs = [(x["at"], x["there"]) for x in anchors.as_py()] + run_starts(own, theirs)
            for span in common_passages(own, theirs, pairs):
                source.append(row)
                spans.append(span)
        taken = pa.array(source, pa.int64())
        places = np.array(spans, np.int64).reshape(-1, 4)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a").take(taken), batch.column("b").take(taken), *map(pa.array, places.T)],
            names=["a", "b", "a_start", "a_end", "b_start", "b_end"],
        )


def find_repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of over 50 words that another document has as well, word for word or nearly.

    One row per document and passage: ``doc_id``, ``start_word`` and ``end_word``
    (exclusive, from 0), ``other_id``, the lowest other document it was compared
    with there, and ``first``, true if this document has the lowest id of those.
    Documents without such passages have no row.  Null and short texts have none;
    rows that repeat an id are one document.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Ordered by the following words first, so that near copies lie side by side.
    in_order = Window.partitionBy("key").orderBy("window", "doc_id")
    own = F.struct("doc_id", "window")
    windows = docs.mapInArrow(_windows, f"key bigint, doc_id {id_type}, window bigint")
    others = [F.lag(own, n).over(in_order) for n in range(1, NEIGHBOURS + 1)]
    met = (
        windows.select(own.alias("x"), F.array(F.first(own).over(in_order), *others).alias("others"))
        .where(F.get("others", F.lit(1)).isNotNull())
        .select("x", F.explode(F.array_distinct("others")).alias("y"))
        .where(F.col("x.doc_id") != F.col("y.doc_id"))
    )

    def part(side: str, start: int, end: int) -> Column:
        return F.shiftright(f"{side}.window", start).bitwiseAND(F.lit((1 << end - start) - 1))

    # Two windows can hold a common passage if it fits into what both reach.
    reach = [F.least(part("x", start, end), part("y", start, end)) for start, end in ((_LEFT, _PLACE), (_RIGHT, _LEFT))]
    swap = F.col("x.doc_id") > F.col("y.doc_id")
    lower, higher = F.when(swap, F.col("y")).otherwise(F.col("x")), F.when(swap, F.col("x")).otherwise(F.col("y"))
    pairs = (
        met.where(reach[0] + reach[1] + 1 >= SPAN).select(lower.alias("low"), higher.alias("high"))
        .groupBy(F.col("low.doc_id").alias("a"), F.col("high.doc_id").alias("b"))
        .agg(F.collect_set(F.struct(
            part("low", _PLACE, _AHEAD).alias("at"), part("high", _PLACE, _AHEAD).alias("there")
        )).alias("anchors"))
    )
    pairs = Steps(docs.sparkSession, "passage-pairs").write(pairs)
    # Written first, so that Spark knows how few ids these are before it reads the texts.
    members = Steps(docs.sparkSession, "passage-members").write(
        pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    )
    texts = docs.join(members, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
        _packed, f"doc_id {id_type}, text binary"
    ).transform(cut_lineage)
    shared = (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), "text"), "a")
        .mapInArrow(_verified, f"a {id_type}, b {id_type}, a_start bigint, a_end bigint, "
                    "b_start bigint, b_end bigint")
        .transform(cut_lineage)
    )
    spans = shared.select(
        F.col("a").alias("doc_id"), F.col("a_start").alias("start_word"), F.col("a_end").alias("end_word"),
        F.col("b").alias("other_id"),
    ).unionByName(shared.select(
        F.col("b").alias("doc_id"), F.col("b_start").alias("start_word"), F.col("b_end").alias("end_word"),
        F.col("a").alias("other_id"),
    )).groupBy("doc_id", "start_word", "end_word").agg(F.min("other_id").alias("other_id"))
    # Overlapping passages of a document are one.
    by_start = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start_word") < reached, 0).otherwise(1)
    return (
        spans.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(by_start))
        .groupBy("doc_id", "passage").agg(
            F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"),
            F.min("other_id").alias("other_id"),
        )
        .select("doc_id", "start_word", "end_word", "other_id",
                (F.col("doc_id") < F.col("other_id")).alias("first"))
    )
