"""Find licence phrases and notices in texts by diagonal voting.

Every place in a text at which a few words in a row also stand in a template votes for one
*diagonal*: its position in the text minus that in the template.  A template that a text
holds word for word puts all its votes on one diagonal; words put in or left out move the
rest to a neighbouring one.  So votes are counted by diagonal, neighbouring diagonals are
merged, and a span counts once enough of the template's words have been found within about
the template's length.

The templates are a small table, so texts are joined with it where they are read; only votes
and one row per document are shuffled.  Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coreshell.llm.license_texts import MORE_PHRASES, NOTICES, PHRASES

# A word has ASCII letters and digits, and any characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT, LONG = 2, 4  # words that vote together, for phrases and for notices
NEIGHBOURS = 8  # words by which diagonals of one span may differ
LEAST_SHARE = 0.6  # of a notice's words
LONGEST = 1.5  # times a notice's length, which its span may take


def scanned_words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def template_table(spark: SparkSession) -> DataFrame:
    """``template``, ``kind``, ``label`` and ``words`` of every phrase and notice."""
    kinds = [("base", PHRASES), ("phrase", MORE_PHRASES), ("notice", NOTICES)]
    rows = [(kind, label, text) for kind, texts in kinds for label, text in texts]
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], "template int, kind string, label string, text string"
    ).select("template", "kind", "label", scanned_words(F.col("text")).alias("words"))


def _pairs(words: Column) -> Column:
    """A hash of the two words from each position on; the last position has none."""
    return F.transform(words, lambda w, k: F.when(
        k < F.size(words) - 1, F.xxhash64(w, F.get(words, k + 1))
    ))


def _fours(pairs: Column) -> Column:
    return F.transform(pairs, lambda p, k: F.when(
        k < F.size(pairs) - 3, F.xxhash64(p, F.get(pairs, k + 2))
    ))


def _votes(pairs: Column, fours: Column) -> Column:
    """The hashes of two, then of four words from every position."""
    return F.posexplode(F.concat(pairs, fours))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence labels of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``; ``n_base``, the places where a phrase of
    ``license_texts.PHRASES`` stands, with ``first_word`` and ``last_word``, the lowest and
    highest position of such a place (null without one); ``base_labels``, the labels of these
    phrases, and ``labels``, with those of further phrases and of notices, which need not be
    word for word.  Both are distinct, sorted and joined by commas.  ``score`` is the largest
    share of a phrase's or notice's words that was found, 0 without a label.

    A null or empty text has no words and no labels.  Rows may repeat: each gets its answer.
    """
    templates = template_table(docs.sparkSession)
    grams = (
        templates.withColumn("pairs", _pairs(F.col("words"))).withColumn("fours", _fours(F.col("pairs")))
        .select("template", "kind", F.size("words").alias("length"), _votes(F.col("pairs"), F.col("fours")))
        .withColumn("long", F.col("pos") >= F.col("length"))
        .where(F.col("col").isNotNull() & (F.col("long") == (F.col("kind") == "notice")))
        .select("template", F.pmod("pos", "length").alias("at"), "long", F.col("col").alias("gram"))
    )
    # Every document has one more vote, for no template, so that none is lost in the join.
    any_text = docs.sparkSession.range(1).select(
        F.lit(-1).alias("template"), F.lit(0).alias("at"), F.lit(False).alias("long"), F.lit(0).cast("bigint").alias("gram")
    )
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), scanned_words(F.col("text")).alias("words")
    ).select("doc_id", "text_hash", F.size("words").alias("n_words"), _pairs(F.col("words")).alias("pairs"))
    places = texts.select(
        "doc_id", "text_hash", "n_words",
        F.posexplode(F.concat("pairs", _fours(F.col("pairs")), F.array(F.lit(0).cast("bigint")))).alias("pos", "gram"),
    ).withColumn("long", (F.col("pos") >= F.col("n_words")) & (F.col("pos") < 2 * F.col("n_words")))
    document = ["doc_id", "text_hash", "n_words"]
    diagonals = (
        places.join(F.broadcast(grams.unionByName(any_text)), ["gram", "long"])
        .withColumn("word", F.when(F.col("long"), F.col("pos") - F.col("n_words")).otherwise(F.col("pos")))
        .groupBy(*document, "template", (F.col("word") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("found"), F.count(F.lit(1)).alias("rows"))
    )
    return _labelled(diagonals, templates, document)


def _covered(found: Column, votes: Column) -> Column:
    """Words of a template that lie in the groups of ``votes`` words starting at ``found``."""
    in_order = F.sort_array(found)
    gaps = F.transform(in_order, lambda at, k: F.least(F.coalesce(F.get(in_order, k + 1) - at, votes), votes))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _labelled(diagonals: DataFrame, templates: DataFrame, document: list[str]) -> DataFrame:
    """Merge a document's diagonals into spans, check these and put a document's labels together."""
    known = diagonals.join(F.broadcast(templates.select(
        "template", "kind", "label", F.size("words").alias("length")
    )), "template", "left")
    notice = F.col("kind") == "notice"
    by_diagonal = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.when(notice, NEIGHBOURS).otherwise(0)
    spans = (
        known.withColumn("starts", F.when(F.coalesce(apart, F.lit(False)), 1).otherwise(0))
        .withColumn("span", F.sum("starts").over(by_diagonal))
        .groupBy(*document, "template", "kind", "label", "length", "span")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"),
            F.min(F.col("diagonal") + F.array_min("found")).alias("first"),
            F.max(F.col("diagonal") + F.array_max("found")).alias("last"),
            F.max("rows").alias("rows"),
        )
    )
    votes = F.when(F.col("kind") == "notice", LONG).otherwise(SHORT)
    checked = spans.withColumn("share", _covered(F.col("found"), votes) / F.col("length"))
    tight = F.col("last") + LONG - F.col("first") <= LONGEST * F.col("length")
    holds = F.when(F.col("kind") == "notice", (F.col("share") >= LEAST_SHARE) & tight).otherwise(F.col("share") == 1)
    base = holds & (F.col("kind") == "base")
    joined = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    return (
        checked.groupBy(*document).agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("first"))).cast("bigint").alias("first_word"),
            F.max(F.when(base, F.col("first"))).cast("bigint").alias("last_word"),
            joined(base).alias("base_labels"),
            joined(holds).alias("labels"),
            F.coalesce(F.max(F.when(holds, F.col("share"))), F.lit(0.0)).alias("score"),
            F.max(F.when(F.col("template") < 0, F.col("rows"))).alias("rows"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "rows")))
        .select("doc_id", F.col("n_words").cast("bigint"), "n_base", "first_word", "last_word",
                "base_labels", "labels", "score")
    )
