"""A quality classifier that weighs each document's own evidence with its site's record.

A logistic regression on hashed words and word shapes, trained on a bounded
sample of labelled documents, gives the probability that a document is good.
Sites, and sections within sites, get posteriors of their own by empirical
Bayes: expected good documents from a grouped sum, shrunk toward the level above
as strongly as the observed spread between groups warrants, so that a site with
few documents says little.  The posterior odds of a document are its own odds
times those of its section relative to the whole corpus.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coreshell.llm.text import bind, words

HASHED_FEATURES = 1 << 17
TRAINING_ROWS = 20_000


def evidence(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``site``, ``section`` and hashed ``features`` of the whole text.

    Features are the distinct words without marks and case, the distinct shapes
    of words, in which a run of letters is one letter, and how varied the words
    are, in twentieths.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = words(F.regexp_replace(F.lower(text), r"[\p{Punct}]+", ""))
    shape = F.regexp_replace(F.regexp_replace(text, r"\p{Ll}+", "a"), r"\p{Lu}{2,}", "A")
    shapes = F.transform(F.array_distinct(words(shape)), lambda w: F.concat(F.lit("shape "), w))
    counted = docs.select(
        "doc_id", F.col("source").alias("site"), F.col("lang").alias("section"),
        bind(plain, lambda w: F.struct(
            F.size(w).alias("n"), F.array_distinct(w).alias("distinct")
        )).alias("words"), shapes.alias("shapes"),
    )
    varied = F.floor(20 * F.size("words.distinct") / F.greatest(F.lit(1), F.col("words.n")))
    tokens = counted.select("doc_id", "site", "section", F.concat(
        "words.distinct", "shapes", F.array(F.concat(F.lit("varied "), varied.cast("string")))
    ).alias("tokens"))
    hashed = HashingTF(
        numFeatures=HASHED_FEATURES, binary=True, inputCol="tokens", outputCol="features"
    )
    return hashed.transform(tokens).drop("tokens")


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS):
    """Fit the document model on about ``rows`` documents labelled good or not.

    Good is ``quality`` 1 and not ``toxic``.  Returns None unless both kinds occur.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(
        ((F.min("quality") == 1) & (F.coalesce(F.max("toxic"), F.lit(0)) == 0))
        .cast("double").alias("label")
    )
    share = rows / max(rows, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = evidence(docs.join(chosen.select("doc_id"), "doc_id", "left_semi")).join(chosen, "doc_id")
    sample = sample.select("features", "label").checkpoint()
    if sample.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=0.0005, maxIter=60, standardization=False).fit(sample)


def _odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return p / (1 - p)


def _strength(groups: DataFrame, mean: Column) -> float:
    """How many documents the level above is worth, by the method of moments."""
    rate = F.col("good") / F.col("n")
    row = groups.agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("n") * (rate - mean) ** 2).alias("spread"),
        F.sum(F.col("n") * mean * (1 - mean)).alias("noise"),
    ).collect()[0]
    if not row["n"] or not row["noise"]:
        return 1.0
    noise = row["noise"] / row["n"]
    # Spread between groups beyond what their finite sizes explain.
    real = (row["spread"] - row["groups"] * noise) / row["n"]
    return noise / max(real, noise * 1e-6)


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per document its own ``document_score``, its section's ``section_score``, the
    combined ``posterior`` and ``kept``.

    A null site or section is one of its own.  Without labels of both kinds every
    document scores 0.5 and stays.
    """
    model = train(docs, labels)
    rows = evidence(docs)
    if model is None:
        scored = rows.select("doc_id", "site", "section", F.lit(0.5).alias("document_score"))
    else:
        scored = model.transform(rows).select(
            "doc_id", "site", "section", vector_to_array("probability")[1].alias("document_score")
        )
    scored = scored.checkpoint()
    sections = scored.groupBy("site", "section").agg(
        F.sum("document_score").alias("good"), F.count(F.lit(1)).alias("n")
    ).checkpoint()
    totals = sections.agg(F.sum("good"), F.sum("n")).collect()[0]
    base = totals[0] / totals[1] if totals[1] else 0.5
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    weight = _strength(sites, F.lit(base))
    sites = sites.select(
        F.col("site").alias("of"), ((F.col("good") + weight * base) / (F.col("n") + weight)).alias("prior")
    )
    known = sections.join(sites, F.col("site").eqNullSafe(F.col("of")))
    weight = _strength(known, F.col("prior"))
    known = known.select(
        "of", F.col("section").alias("part"),
        ((F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)).alias("section_score"),
    )
    same = F.col("site").eqNullSafe(F.col("of")) & F.col("section").eqNullSafe(F.col("part"))
    odds = _odds(F.col("document_score")) * _odds(F.col("section_score")) / _odds(F.lit(base))
    posterior = odds / (1 + odds)
    return scored.join(known, same).select(
        "doc_id", "site", "section", "document_score", "section_score",
        posterior.alias("posterior"), (posterior >= threshold).alias("kept"),
    )
