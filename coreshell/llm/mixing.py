"""Mixing sources to target weights by min-cost flow.

A document may belong to several sources.  Documents with the same memberships
form one supply; each source wants a quota of words.  Words flow from supplies
to the quotas of their sources, and using a supply again costs more each time,
so the flow repeats as little as it can and spreads repetition evenly.  Only
sums per membership pattern reach the driver, where the flow is solved: their
number is that of the combinations of sources in use, not of documents.  Each
supply then gives what the flow takes: all its documents as often as whole
passes fit, and once more some of them.  The few documents that hold a large
part of their supply are chosen first, so that the others can fill what is left:
these come in a seeded order, up to one threshold per supply.

Rows that repeat a document are used equally often, and each counts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coreshell.llm.text import words
from coreshell.storage import cut_lineage

Pattern = tuple[str | None, ...]
# The seeded order of 63 bits has 2**16 parts; one part of each supply is ordered row by row.
PART_SHIFT = 47
# A document with more than one part in so many of its supply's words is chosen by itself, so
# there are fewer of them in a supply, and the others miss an amount by half of that at most.
LARGE_PART = 512
# Sums of large documents are compared to one part in 2**18.
SUM_BITS = 18


def code_point_order(sources) -> list[str | None]:
    return sorted(sources, key=lambda s: (s is None, s or ""))


def weighted_targets(
    sizes: dict[str | None, int], weights: Sequence[float], total: float, max_uses: int
) -> dict[str | None, float]:
    """Share ``total`` by weight; no source gets over ``max_uses`` times its size.

    ``weights`` repeat over the sources by code point, null last.  What a full
    source leaves is shared again among the others by weight.
    """
    order = code_point_order(sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left = min(float(total), float(max_uses * sum(sizes.values())))
    while len(targets) < len(order):
        share = left / sum(weight[s] for s in order if s not in targets)
        full = [s for s in order if s not in targets and share * weight[s] > max_uses * sizes[s]]
        if not full:
            targets |= {s: share * weight[s] for s in order if s not in targets}
        for s in full:
            targets[s] = float(max_uses * sizes[s])
            left -= targets[s]
    return targets


def route_words(
    supplies: dict[Pattern, int], quotas: dict[str | None, int], max_uses: int
) -> dict[tuple[Pattern, str | None], int]:
    """Words each supply gives to each quota: the largest flow of least repetition cost.

    The k-th use of a word costs ``k - 1``, so the cost of a supply is convex.
    Flow is sent along cheapest paths until none is left.
    """
    flow: dict[tuple[Pattern, str | None], int] = {}
    takers: dict[str | None, list[Pattern]] = {}
    for pattern in supplies:
        for source in pattern:
            takers.setdefault(source, []).append(pattern)
    used = dict.fromkeys(supplies, 0)

    def room(pattern: Pattern) -> tuple[int, int]:
        """Cost of the next word of a supply, and how many come at that cost."""
        size = supplies[pattern]
        uses = used[pattern] // size if size else max_uses
        return uses, (uses + 1) * size - used[pattern] if uses < max_uses else 0

    def cheapest(source: str | None) -> tuple[list, int] | None:
        """The path from any supply to the source, over words that may change their quota."""
        came: dict[str | None, tuple] = {source: ()}
        queue, best = deque([source]), None
        while queue:
            at = queue.popleft()
            for pattern in takers.get(at, []):
                cost, words_left = room(pattern)
                if words_left and (best is None or cost < best[0]):
                    best = (cost, words_left, pattern, at)
                for other in pattern:
                    if other not in came and flow.get((pattern, other), 0):
                        came[other] = (pattern, at)
                        queue.append(other)
        if best is None:
            return None
        _, amount, pattern, at = best
        path = [(pattern, None, at)]
        while came[at]:
            pattern, following = came[at]
            amount = min(amount, flow[pattern, at])
            path.append((pattern, at, following))
            at = following
        return path, amount

    for source in code_point_order(quotas):
        wanted = quotas[source]
        while wanted and (found := cheapest(source)):
            path, amount = found
            amount = min(amount, wanted)
            used[path[0][0]] += amount
            flow[path[0][0], path[0][2]] = flow.get((path[0][0], path[0][2]), 0) + amount
            for pattern, loser, winner in path[1:]:
                flow[pattern, loser] -= amount
                flow[pattern, winner] = flow.get((pattern, winner), 0) + amount
            wanted -= amount
    return {k: n for k, n in flow.items() if n}


def best_subset(sizes: list[int], goal: int, low: int, high: int) -> set[int]:
    """Positions whose sizes add up to ``low`` to ``high``, and there as near ``goal`` as any do.

    If no subset lies between the limits, the one nearest to them is taken.
    """
    reached = [1]  # bit n of entry k is set if the first k sizes can add up to n
    for size in sizes:
        reached.append(reached[-1] | reached[-1] << size)
    near = set()
    for n in (low, goal, high):
        near.add((reached[-1] & ((1 << (n + 1)) - 1)).bit_length() - 1)
        if above := reached[-1] >> (n + 1):
            near.add(n + (above & -above).bit_length())
    total = min(near, key=lambda n: (max(low - n, n - high, 0), abs(n - goal), n))
    chosen = set()
    for k in range(len(sizes), 0, -1):
        if not reached[k - 1] >> total & 1:
            chosen.add(k - 1)
            total -= sizes[k - 1]
    return chosen


def choose_large(sizes: list[int], words: int, rest: int) -> set[int]:
    """Which large documents join a pass of ``rest`` of a supply's ``words``.

    They give about their share of it, and leave an amount that the other documents can fill.
    """
    large = sum(sizes)
    unit = (large >> SUM_BITS) + 1
    return best_subset(
        [round(n / unit) for n in sizes], large * rest // words // unit,
        max(0, rest - (words - large)) // unit, rest // unit,
    )


def select_documents(sized: DataFrame, amounts: dict[Pattern, int], seed: int = 0) -> DataFrame:
    """Choose how often each document is used so that supplies give ``amounts`` words.

    ``sized`` holds ``doc_id``, ``size`` and ``sources``; returns these with
    ``copies``.  Reruns choose the same documents.  What is broadcast has a row
    per supply, or per large document, and was made on the driver.
    """
    spark = sized.sparkSession
    source_type = sized.schema["sources"].dataType.simpleString()

    def known(rows: list[tuple], columns: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame(rows, f"sources {source_type}, {columns}"))

    totals = {
        tuple(r["sources"]): r["words"]
        for r in sized.groupBy("sources").agg(F.sum("size").alias("words")).collect() if r["words"]
    }
    passes = {p: divmod(amounts.get(p, 0), words) for p, words in totals.items()}
    rows = sized.select(
        "doc_id", "size", "sources", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1).alias("hash")
    ).join(known([(list(p), n) for p, n in totals.items()], "words bigint"), "sources", "left").withColumn(
        "large", F.coalesce(F.col("size") * LARGE_PART > F.col("words"), F.lit(False))
    )
    large: dict[Pattern, list] = {p: [] for p in totals}
    for r in rows.where("large").groupBy("sources", "hash").agg(F.sum("size").alias("size")).collect():
        large[tuple(r["sources"])].append((r["hash"], r["size"]))
    chosen, left = [], {}
    for pattern, (_, rest) in passes.items():
        documents = sorted(large[pattern])
        taken = choose_large([n for _, n in documents], totals[pattern], rest)
        chosen += [(list(pattern), documents[k][0], True) for k in taken]
        left[pattern] = rest - sum(documents[k][1] for k in taken)

    # Of the others, those up to a threshold of the seeded order: first its part, then its row.
    others = rows.where(~F.col("large") & (F.col("size") > 0)).withColumn(
        "part", F.shiftright("hash", PART_SHIFT)
    )
    before = F.sum("words").over(Window.partitionBy("sources").orderBy("part")) - F.col("words")
    last = others.groupBy("sources", "part").agg(F.sum("size").alias("words")).withColumn("before", before).join(
        known([(list(p), n) for p, n in left.items()], "rest bigint"), "sources"
    ).where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))).select(
        "sources", "part", (F.col("rest") - F.col("before")).alias("rest")
    ).collect()
    so_far = F.sum("size").over(
        Window.partitionBy("sources").orderBy("hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inside = others.join(known([tuple(r) for r in last], "part bigint, rest bigint"), ["sources", "part"])
    # A document is in if at least half of it fits.
    within = inside.withColumn("so_far", so_far).where(
        2 * F.col("so_far") - F.col("size") <= 2 * F.col("rest")
    ).groupBy("sources").agg(F.max("hash").alias("through")).collect()
    # Without a last part all documents are in, or none if nothing is left to fill.
    through = {p: (1 << 63) - 1 if n > 0 else -1 for p, n in left.items()}
    through |= {tuple(r["sources"]): (r["part"] << PART_SHIFT) - 1 for r in last}
    through |= {tuple(r["sources"]): r["through"] for r in within}

    plans = known([(list(p), passes[p][0], through[p]) for p in totals], "passes bigint, through bigint")
    once_more = F.when(F.col("large"), F.coalesce("chosen", F.lit(False))).otherwise(
        F.col("hash") <= F.col("through")
    )
    return rows.join(plans, "sources", "left").join(
        known(chosen, "hash bigint, chosen boolean"), ["sources", "hash"], "left"
    ).select(
        "doc_id", "size", "sources",
        F.when(F.col("size") > 0, F.col("passes") + once_more.cast("bigint")).otherwise(0).alias("copies"),
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` in words and ``sources``, here the one that ``source`` names."""
    return docs.select(
        "doc_id", F.size(words(F.col("text"))).cast("bigint").alias("size"),
        F.array("source").alias("sources"),
    )


def mix_documents(
    sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
    max_uses: int = 2, seed: int = 0,
) -> DataFrame:
    """How often each document goes into a mix of ``share`` times all words.

    Returns ``sized`` (``doc_id``, ``size``, ``sources``) with ``copies``, and
    per document the summed ``source_size`` and ``target`` of its sources.  A
    null source is a source of its own; a document without words is not used.
    """
    sized = sized.withColumn("sources", F.array_sort(F.array_distinct("sources"))).transform(cut_lineage)
    supplies = {
        tuple(r["sources"]): r["words"]
        for r in sized.groupBy("sources").agg(F.sum("size").alias("words")).collect()
    }
    sizes: dict[str | None, int] = {}
    for pattern, n in supplies.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + n
    targets = weighted_targets(sizes, weights, share * sum(supplies.values()), max_uses)
    flow = route_words(supplies, {s: round(t) for s, t in targets.items()}, max_uses)
    amounts: dict[Pattern, int] = {}
    for (pattern, _), n in flow.items():
        amounts[pattern] = amounts.get(pattern, 0) + n
    source_type = sized.schema["sources"].dataType.simpleString()
    goals = sized.sparkSession.createDataFrame(
        [(list(p), sum(sizes[s] for s in p), float(sum(targets[s] for s in p))) for p in supplies],
        f"sources {source_type}, source_size bigint, target double",
    )
    return select_documents(sized, amounts, seed).join(F.broadcast(goals), "sources")


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document of ``docs`` as often as it is used, with its columns."""
    chosen = mix_documents(document_sizes(docs), **options).where(F.col("copies") > 0)
    copies = chosen.groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    rows = docs.select("doc_id", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(copies, F.col("doc_id").eqNullSafe(F.col("id"))).select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    ).select("row.*")
