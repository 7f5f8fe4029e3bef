"""Quality rules: text statistics and a decision list learned from labelled documents.

A decision list is an ordered list of rules, each a conjunction of thresholds
on text statistics, and the first rule that holds rejects the document.
Sequential covering learns it: grow one rule, condition by condition, on two
thirds of the labelled rows; cut it back to the conditions that serve best on
the other third; remove the rows it covers; repeat.  The driver only ever sees
counts per statistic and threshold, and the learned list becomes one Spark
conditional expression, so both learning and filtering are plain DataFrame work
at any size.

Without labelled rows of both kinds the list has no rules and only the fixed
base rule rejects: fewer than 20 words, or more than 30% of the words in
repeated 8-word windows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coreshell.llm.text import bind, without_white_space, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8

def _count_of(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _covered_words(windows: Column) -> Column:
    """Words lying in windows that occur more than once; ``windows`` holds a hash per start."""

    def starts(ordered: Column) -> Column:
        def repeated(x: Column, k: Column) -> Column:
            same = lambda other: F.coalesce(other["hash"] == x["hash"], F.lit(False))
            return F.when(same(F.get(ordered, k - 1)) | same(F.get(ordered, k + 1)), x["at"])

        return F.sort_array(F.filter(F.transform(ordered, repeated), lambda at: at.isNotNull()))

    def lengths(at: Column) -> Column:
        gaps = F.transform(at, lambda x, k: F.coalesce(
            F.least(F.get(at, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)
        ))
        return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda a, b: a + b)

    ordered = F.sort_array(
        F.transform(windows, lambda h, k: F.struct(h.alias("hash"), k.alias("at")))
    )
    return bind(bind(ordered, starts), lengths)


def text_statistics(docs: DataFrame, carry: Column | str = "doc_id") -> DataFrame:
    """The column ``carry`` and counts over the whole text; a null text is an empty one.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words in 8-word windows that occur twice or more in
    the text, the first occurrence included; and ``n_upper``, letters A-Z.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    carry = F.col(carry) if isinstance(carry, str) else carry
    split = docs.select(
        carry.alias("carried"),
        _count_of(text, SYMBOLS).cast("bigint").alias("n_symbols"),
        _count_of(text, "A-Z").cast("bigint").alias("n_upper"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")
        .alias("n_dup_lines"),
        words(F.col("text")).alias("words"),
    )
    hashed = split.select(
        "*",
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )

    def joined(h: Column, reach: int) -> Column:
        return F.transform(h, lambda x, k: F.xxhash64(x, F.get(h, k + reach)))

    def windows(h: Column) -> Column:
        # Hashes of 2, 4 and then 8 words from each start; the last 7 starts have no window.
        n_starts = F.size(h) - (WINDOW - 1)
        pairs = bind(h, lambda x: joined(x, 1))
        fours = bind(pairs, lambda x: joined(x, 2))
        return F.when(n_starts > 0, F.slice(bind(fours, lambda x: joined(x, 4)), 1, n_starts))

    # Most texts repeat nothing; only the others pay for the sort.
    repeats = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered_words(w))
    return hashed.select(
        "carried",
        F.size("hashes").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.coalesce(bind(windows(F.col("hashes")), repeats), F.lit(0)).cast("bigint")
        .alias("n_repeat_words"),
        "n_upper",
    )


def rule_features() -> dict[str, Column]:
    """What a rule may test, from the columns of :func:`text_statistics`."""
    share = lambda a, b: F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0))
    return {
        "n_words": F.col("n_words").cast("double"),
        "mean_word_chars": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "upper_share": share("n_upper", "word_chars"),
        "dup_lines_per_word": share("n_dup_lines", "n_words"),
        "repeat_share": share("n_repeat_words", "n_words"),
    }


def base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = rule_features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a document is rejected by the first one that holds."""

    rules: tuple[tuple[Condition, ...], ...]

    def rejecting_rule(self) -> Column:
        """Number of the first rule that holds, from 1; null if none does."""
        out = F.lit(None).cast("int")
        for number, rule in reversed(list(enumerate(self.rules, 1))):
            out = F.when(_all_of([c.column() for c in rule]), F.lit(number)).otherwise(out)
        return out

    def __str__(self) -> str:
        return "\n".join(" and ".join(map(str, rule)) for rule in self.rules)


def _all_of(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition
    return out


def learn_decision_list(
    labelled: DataFrame, n_cuts: int = 32, max_conditions: int = 4,
    min_precision: float = 0.95, min_rows: int = 5,
) -> DecisionList:
    """Learn rules that reject rows whose ``bad`` is true.

    ``labelled`` holds the columns of :func:`text_statistics` and a boolean
    ``bad``; rows where it is null are left out.  Thresholds lie between the
    ``n_cuts`` quantiles of each statistic in each of the two classes.  A rule is accepted
    while it is right on ``min_precision`` of the held-out rows it covers and
    covers ``min_rows`` bad ones.
    """
    names = list(rule_features())
    rows = labelled.where(F.col("bad").isNotNull()).select(
        *[c.alias(n) for n, c in rule_features().items()],
        "bad",
        (F.pmod(F.xxhash64("carried"), F.lit(3)) == 0).alias("held_out"),
    )
    at = F.array(*[F.lit(k / n_cuts) for k in range(n_cuts)])
    quantiles = rows.groupBy("bad").agg(
        *[F.percentile_approx(n, at, F.lit(10_000)).alias(n) for n in names]
    ).collect()
    if len(quantiles) < 2:
        return DecisionList(())
    seen_at = [sorted({x for row in quantiles for x in row[n]}) for n in names]
    # Halfway between values, so that a rule keeps its distance from both classes.
    cuts = [[(a + b) / 2 for a, b in zip(values, values[1:])] for values in seen_at]
    # One row per combination of threshold intervals: an interval's number is
    # how many thresholds the value exceeds.
    def interval(name: str, thresholds: list[float]) -> Column:
        above = F.filter(
            F.lit(thresholds).cast("array<double>"), lambda x: F.col(name) > x
        )
        return F.size(above).alias(name)

    cells = rows.select(*map(interval, names, cuts), "bad", "held_out").groupBy(*names, "bad", "held_out").agg(
        F.count(F.lit(1)).alias("n")
    ).checkpoint()

    def tested(rule: list[tuple[int, bool, int]]) -> Column:
        return _all_of([
            F.col(names[f]) > cut if above else F.col(names[f]) <= cut for f, above, cut in rule
        ])

    def counts(rows: DataFrame) -> dict[tuple[int, int, bool, bool], int]:
        """Rows by statistic, interval, class and part; as many as there are intervals."""
        return {
            (r["pos"], r["col"], r["bad"], r["held_out"]): r["n"]
            for r in rows.select(F.posexplode(F.array(*names)), "bad", "held_out", "n")
            .groupBy("pos", "col", "bad", "held_out").agg(F.sum("n").alias("n")).collect()
        }

    def split(seen: dict, f: int, above: bool, cut: int, held_out: bool) -> tuple[int, int]:
        side = [x > cut if above else x <= cut for x in range(len(cuts[f]) + 1)]
        total = lambda bad: sum(seen.get((f, x, bad, held_out), 0) for x, y in enumerate(side) if y)
        return total(True), total(False)

    rules: list[tuple[Condition, ...]] = []
    left = cells
    while True:
        rule: list[tuple[int, bool, int]] = []
        grown: list[tuple[float, int, int]] = []  # held-out worth, rows hit and missed by length
        while len(rule) < max_conditions:
            seen = counts(left.where(tested(rule)))
            hit, miss = split(seen, 0, False, len(cuts[0]), False)
            if not hit or (rule and not miss):
                break
            best = (0.0, None)
            for f in range(len(names)):
                for cut in range(len(cuts[f])):
                    for above in (False, True):
                        p, n = split(seen, f, above, cut, False)
                        if p >= min_rows:
                            gain = p * (math.log2(p / (p + n)) - math.log2(hit / (hit + miss)))
                            best = max(best, (gain, (f, above, cut)), key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
            p, n = split(seen, *best[1], True)
            grown.append(((p - n) / (p + n) if p + n else -1.0, p, n))
        if not rule:
            break
        length = max(range(len(rule)), key=lambda k: (grown[k][0], -k)) + 1
        _, p, n = grown[length - 1]
        if p < max(1, min_rows // 2) or p < min_precision * (p + n):
            break
        rules.append(tuple(
            Condition(names[f], above, cuts[f][cut]) for f, above, cut in rule[:length]
        ))
        left = left.where(~tested(rule[:length]))
    return DecisionList(tuple(rules))


def with_bad_label(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of the documents that have a ``quality`` label, with ``bad`` where it is 0."""
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad")
    )
    return statistics.join(known, statistics["carried"] == known["doc_id"]).drop("doc_id")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its statistics, ``base_failed``, ``kept`` and the ``rule`` that rejects it."""
    statistics = text_statistics(docs).checkpoint()
    learned = learn_decision_list(with_bad_label(statistics.where(~base_failed()), labels))
    rule = learned.rejecting_rule()
    return statistics.select(
        F.col("carried").alias("doc_id"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper",
        base_failed().alias("base_failed"),
        (~base_failed() & rule.isNull()).alias("kept"),
        F.when(~base_failed(), rule).alias("rule"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that neither the base rule nor the learned list rejects."""
    known = labels.where(F.col("quality").isNotNull()).select("doc_id")
    judged = text_statistics(docs.join(known, "doc_id", "left_semi")).checkpoint()
    learned = learn_decision_list(with_bad_label(judged.where(~base_failed()), labels))
    rows = text_statistics(docs, F.struct(*[docs[c] for c in docs.columns]))
    return rows.where(~base_failed() & learned.rejecting_rule().isNull()).select("carried.*")
