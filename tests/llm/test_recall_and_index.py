"""Recall of near-copy passages against full comparison, and a digest index that outlives its session."""

from __future__ import annotations

import random

import pytest

from coreshell.llm import exact_dedup, passages


def near_copies(count: int, edited: float) -> list[tuple[int, str]]:
    """Made-up texts that each hold a copy of one 60-word passage with some words changed."""
    draw = random.Random(count)

    def prose(n: int) -> list[str]:
        return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 7))) for _ in range(n)]

    passage = prose(60)
    return [
        (n, " ".join(prose(draw.randint(20, 80))
                     + [w if draw.random() >= edited else f"new{draw.randrange(10**5)}" for w in passage]
                     + prose(draw.randint(20, 80))))
        for n in range(count)
    ]


def with_partner(rows: list[tuple[int, str]]) -> set[int]:
    texts = [passages.shingle_sequence(text) for _, text in rows]
    found: set[int] = set()
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if not {i, j} <= found and passages.common_passages(a, b, passages.run_starts(a, b)):
                found |= {i, j}
    return found


@pytest.mark.parametrize("count", [10, 40, 400])
def test_near_copies_of_a_passage_are_found(spark, count):
    rows = near_copies(count, 0.03)
    expected = with_partner(rows)
    found = {r.doc_id for r in passages.find_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).collect()}
    assert found <= expected and len(found) >= 0.9 * len(expected) > 0


def test_the_digest_index_outlives_the_catalog(spark, scratch):
    def add(rows: list[tuple], table: str, buckets: int) -> dict:
        index = exact_dedup.DigestIndex(spark, table, f"{scratch}/index", buckets)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.find_exact_copies(docs, index).collect()}

    assert add([(1, "a b"), (2, "c")], "first_index", 3) == {1: (1, True), 2: (2, True)}
    # A new session's catalog knows nothing of the table.
    spark.sql("DROP TABLE first_index")
    assert add([(3, "ab"), (4, "d")], "second_index", 5) == {3: (1, False), 4: (4, True)}
    kept = spark.table("second_index")
    assert sorted(r.keep_id for r in kept.collect()) == [1, 2, 4]
    spark.sql("DROP TABLE second_index")
