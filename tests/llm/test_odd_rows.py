"""Rows that repeat, lack values, are very large or bring columns with clashing names."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from coreshell.llm import jaccard_join, packing, sharding, warc_fixity


def test_shards_of_repeated_ids_and_large_documents(spark, scratch):
    sizes = [(1, 900), (1, 1800), (1, 700), (1, 700), (1, 100), (2, 9000), (2, 9000), (None, 1500), (None, 600)]
    sizes += [(i, 150) for i in range(10, 60)]
    docs = spark.createDataFrame([(i, "x" * n, "a", "b") for i, n in sizes], "doc_id long, text string, id string, shard string")
    rows = sharding.assign_shards(docs, 2000).collect()
    assert Counter((r["doc_id"], r["n_bytes"]) for r in rows) == Counter(sizes)
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"], r["overflow"]].append(r["n_bytes"])
    assert all(sum(s) <= 2000 or len(s) == 1 for s in shards.values())
    # Large documents do not split the others further.
    assert max(r["depth"] for r in rows) < 12
    sharding.write_shards(docs, 2000, f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards")
    assert written.columns == [*docs.columns, "shard_"]
    assert Counter((r["doc_id"], len(r["text"])) for r in written.collect()) == Counter(sizes)
    per_folder = written.groupBy("shard_").agg(F.sum(F.length("text")).alias("n"), F.count("*").alias("rows"))
    assert per_folder.where("n > 2000 and rows > 1").isEmpty()
    assert per_folder.count() == len(shards)


def test_fixity_of_repeated_records_and_unnamed_files(spark):
    # Made-up archives; the second one is deliberately corrupted.
    good = [("f", 0, "a"), ("f", 0, "a"), ("f", 0, "b"), (None, 10, "c"), (None, 400_000, None), ("f", None, "d"), ("", 10, "c")]
    bad = [("f", 0, "a"), ("f", 0, "b"), (None, 10, "C"), (None, 400_000, ""), ("f", None, "e"), ("", 10, "c"), ("f", 9, "n")]
    made = [spark.createDataFrame(rows, "file string, offset long, record string") for rows in (good, bad)]
    found = {(r["file"], r["offset"], r["difference"]) for r in warc_fixity.find_damage(*made).collect()}
    assert found == {("f", 0, "missing"), (None, 10, "changed"), ("f", None, "changed"), ("f", 9, "extra")}
    assert warc_fixity.find_damage(made[0], made[0]).isEmpty()


def test_a_million_blanks_are_tokenised(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "a" + " " * 1_000_000 + "b"
    made = spark.createDataFrame([(1, text)], "doc_id long, text string")
    pieces = packing.tokenize_pieces(made, keep_ids=True).orderBy("piece").collect()
    assert [i for r in pieces for i in r["ids"]] == [*reference.encode(text, add_special_tokens=False).ids, 0]


def test_near_copies_go_whatever_columns_are_called(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text, "x", 5), (2, text.upper(), "y", 6), (3, "something else", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id string, row int")
    kept = jaccard_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_pipeline_on_a_small_folder(spark, scratch):
    # Made-up documents: clean ones, a copy, a near copy, one of few words and one that repeats itself.
    clean = {i: " ".join(f"w{i}x{k}" for k in range(40)) for i in range(12)}
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in clean.items()]
    rows += [(20, clean[0] + " \n", "en", "s0", 1), (21, clean[1] + " more", "en", "s1", 1),
             (22, "too short", "en", None, 1), (23, "a b c d e f g h " * 9, None, "s0", 1), (24, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    placed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in placed} == {*range(1, 12), 20}
    ends = defaultdict(list)
    for r in placed:
        ends[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in ends.values():
        assert sum(n for _, n in pieces) == max(at + n for at, n in pieces) <= 2048
