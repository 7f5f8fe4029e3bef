"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents become pieces of at most ``max_tokens`` ids; only longer documents
are cut.  A full piece is a sequence by itself.  The others are dealt into
groups of bounded size; each group is packed best fit first and then improved
by local search: documents move to, or are exchanged one for one or two for one
with, documents of other underfull sequences whenever that increases the sum of
squared fills.  Fuller sequences get fuller and the emptiest ones run empty.
The emptiest sequence of every group is taken apart and packed again with those
of the other groups, until one group is left.

A null text is an empty document, which still has its end mark.  Rows that
repeat are packed as often as they occur.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coreshell.storage import cut_lineage

MAX_TOKENS = 2048
GROUP_PIECES = 4_000
# The local search gives up when this many of the emptiest sequences resist in a row.
PATIENCE = 4
END_ID = 0
# From this many white-space characters in a row on, a text goes to the more patient tokenizer.
LONG_RUN = 400_000

# How a byte-level BPE splits text before merging: English contractions, then
# letters, digits and other marks with the blank before them, then white space.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def byte_level_bpe(path: str):
    """The tokenizer of a file of base64 tokens with their ranks, which are their ids.

    Tokens added to the vocabulary, such as an end mark written out in a text, are in
    the ``.json`` file of the same name, if there is one.
    """
    import tiktoken

    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    added = {}
    if os.path.exists(described := os.path.splitext(path)[0] + ".json"):
        with open(described, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding(
        "byte_level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=added
    )


class ByteLevelTokenizer:
    """Ids of texts, also of those whose white space is too long a run for the faster tokenizer."""

    def __init__(self, path: str):
        self.path, self.fast, self.patient = path, byte_level_bpe(path), None

    def ids(self, text: str) -> list[int]:
        if len(text) < LONG_RUN or not re.search(rf"\s{{{LONG_RUN}}}", text):
            return self.fast.encode(text, allowed_special="all")
        if self.patient is None:
            from tokenizers import Tokenizer

            self.patient = Tokenizer.from_file(os.path.splitext(self.path)[0] + ".json")
        return self.patient.encode(text, add_special_tokens=False).ids


def tokenize_pieces(
    docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS,
    keep_ids: bool = False,
) -> DataFrame:
    """Cut documents into pieces of at most ``max_tokens`` ids, the end mark included.

    Returns ``doc_id``, ``piece`` from 0, ``start`` (the document's ids before
    it), ``length`` and ``ids_crc32``; with ``keep_ids`` also the ``ids``.  If a
    document is cut, its first piece takes the remainder.  ``tokenizer`` is the
    path of a file of ranks, see :func:`byte_level_bpe`, by default ``byte_bpe_50k.tiktoken`` in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteLevelTokenizer(path)
        for batch in batches:
            rows: list[tuple] = []
            source: list[int] = []
            for at, text in enumerate(batch.column(1)):
                ids = np.array([*tokenizer.ids(text.as_py() or ""), END_ID], dtype="<u4")
                first = (len(ids) - 1) % max_tokens + 1
                starts = [0, *range(first, len(ids), max_tokens)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    extra = (ids[a:b].astype(np.int32),) if keep_ids else ()
                    rows.append((piece, a, b - a, zlib.crc32(ids[a:b]), *extra))
                    source.append(at)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())),
                 *[pa.array([r[k] for r in rows], kind) for k, (_, kind) in enumerate(fields)]],
                names=["doc_id", *[name for name, _ in fields]],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids array<int>" * keep_ids)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest bin that has room; bins as lists of positions."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for at in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[at])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[chosen].append(at)
        else:
            room, chosen = capacity, len(bins)
            bins.append([at])
        if room > need:
            by_room[room - need].append(chosen)
            rooms |= 1 << (room - need)
    return bins


class LocalSearch:
    """Moves and exchanges between underfull bins that increase the sum of squared fills."""

    def __init__(self, lengths: np.ndarray, bins: list[list[int]], capacity: int):
        self.lengths, self.bins, self.capacity = lengths, bins, capacity
        self.fill = np.array([int(lengths[b].sum()) for b in bins], dtype=np.int64)
        self.fewest = -(-int(lengths.sum()) // capacity)

    def run(self) -> list[list[int]]:
        resisted: set[int] = set()
        while np.count_nonzero(self.fill) > self.fewest and len(resisted) < PATIENCE:
            open_bins = np.flatnonzero((self.fill > 0) & (self.fill < self.capacity))
            by_fill = open_bins[np.argsort(self.fill[open_bins], kind="stable")].tolist()
            source = next((b for b in by_fill if b not in resisted), None)
            if source is None:
                break
            if not resisted:
                self._index(open_bins)
            if self._improve(source):
                resisted.clear()
                while self.fill[source] and self._improve(source):
                    pass
            else:
                resisted.add(source)
        return [b for b in self.bins if b]

    def _index(self, open_bins: np.ndarray) -> None:
        """What a source bin may take in exchange: nothing, one document or two of one bin."""
        owner, gives, size = [], [], []
        for b in open_bins.tolist():
            one_each = list({int(self.lengths[i]): i for i in self.bins[b]}.items())
            options = [(0, ())] + [(n, (i,)) for n, i in one_each]
            options += [(n + m, (i, j)) for k, (n, i) in enumerate(one_each)
                        for m, j in one_each[k + 1 :]]
            owner += [b] * len(options)
            size += [n for n, _ in options]
            gives += [g for _, g in options]
        self.owner, self.gives = np.array(owner), gives
        self.size = np.array(size, dtype=np.int64)
        self.usable = np.ones(len(owner), dtype=bool)
        self.pair = np.array([len(g) == 2 for g in gives])

    def _improve(self, source: int) -> bool:
        """Make the change that fills another bin most; false if none increases the squares."""
        own = list({int(self.lengths[i]): i for i in self.bins[source]}.items())
        offers = [(n, (i,)) for n, i in own]
        offers += [(n + m, (i, j)) for k, (n, i) in enumerate(own) for m, j in own[k + 1 :]]
        best = (0, None, None)
        others = self.usable & (self.owner != source)
        fill = self.fill[self.owner]
        for n, offer in offers:
            gain = n - self.size
            after = fill + gain
            # One for one, two for one and moves; never two for two.
            fits = others & (gain > 0) & (after <= self.capacity) & (after > self.fill[source])
            if len(offer) == 2:
                fits &= ~self.pair
            if fits.any():
                at = int(np.argmax(np.where(fits, after, 0)))
                # Squares grow by 2 * gain * (after - source fill).
                worth = int(gain[at] * (after[at] - self.fill[source]))
                best = max(best, (worth, offer, at), key=lambda x: x[0])
        if best[1] is None:
            return False
        _, offer, at = best
        target, back = int(self.owner[at]), self.gives[at]
        self.bins[source] = [i for i in self.bins[source] if i not in offer] + list(back)
        self.bins[target] = [i for i in self.bins[target] if i not in back] + list(offer)
        moved = int(self.lengths[list(offer)].sum() - self.lengths[list(back)].sum())
        self.fill[source] -= moved
        self.fill[target] += moved
        self.usable[self.owner == target] = False  # its options are stale
        return True


def pack_group(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    return LocalSearch(lengths, best_fit(lengths, capacity), capacity).run()


def pack_pieces(
    pieces: DataFrame, max_tokens: int = MAX_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences have no gaps."""
    pieces = pieces.transform(cut_lineage)
    columns = pieces.columns
    row = F.monotonically_increasing_id()
    whole = pieces.where(F.col("length") == max_tokens).select(
        *columns, (-row - 1).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    parts = [whole]
    left = pieces.where(F.col("length") < max_tokens)
    level = 0
    while True:
        groups = -(-left.count() // group_pieces)
        if not groups:
            break
        dealt = left.select(*columns, F.pmod(row, F.lit(groups)).alias("packing_group"))

        def place(table: pa.Table) -> pa.Table:
            lengths = table["length"].to_numpy()
            bins = pack_group(lengths, max_tokens)
            bins.sort(key=lambda b: -int(lengths[b].sum()))
            number = np.zeros(len(lengths), dtype=np.int64)
            offset = np.zeros(len(lengths), dtype=np.int64)
            for k, members in enumerate(bins):
                number[members] = k
                offset[members] = np.cumsum(lengths[members]) - lengths[members]
            first = (level << 56) + (table["packing_group"][0].as_py() << 20)
            return (
                table.drop_columns(["packing_group"])
                .append_column("sequence_id", pa.array(number + first))
                .append_column("offset", pa.array(offset))
                .append_column("emptiest", pa.array(number == len(bins) - 1))
            )

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema)
        placed = dealt.groupBy("packing_group").applyInArrow(
            place, f"{schema}, sequence_id bigint, offset bigint, emptiest boolean"
        ).transform(cut_lineage)
        if groups == 1:
            parts.append(placed.drop("emptiest"))
            break
        parts.append(placed.where(~F.col("emptiest")).drop("emptiest"))
        left = placed.where("emptiest").select(*columns)
        level += 1
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenise ``docs`` and pack them; one row per piece, see the functions above."""
    return pack_pieces(tokenize_pieces(docs, tokenizer, max_tokens, keep_ids), max_tokens)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id`` and all its ``ids``, from pieces packed with ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids")
    )
