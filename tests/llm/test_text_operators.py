"""Corpus operators on small tables, against plain Python versions of what they compute."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from coreshell.llm import (
    exact_dedup,
    jaccard_join,
    mixing,
    packing,
    passages,
    quality_classifier,
    quality_rules,
    sharding,
    warc_fixity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: plain, empty, null, long, copies, near copies and a shared passage."""
    rng = random.Random(5)
    base, shared = prose(rng, 120), prose(rng, 60)
    near = base.split()
    near[60] = "changed"
    texts = {i: prose(rng, rng.randint(1, 90)) for i in range(20)}
    texts |= {20: None, 21: "", 22: " \t\n", 23: prose(rng, 9000), 24: base, 25: base + "\n",
              26: " ".join(near), 27: base.upper(), 28: "a b", 29: "A  b", 30: "w " * 50}
    texts |= {31: prose(rng, 30) + " " + shared, 32: shared + " " + prose(rng, 200), 33: "ça va ¿sí? 日本 x"}
    return texts


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "x", "y")
            for i, t in texts.items()]
    return spark.createDataFrame(rows + [rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_text_statistics(docs, texts):
    for row in quality_rules.text_statistics(docs).collect():
        text = texts[row["carried"]] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} \
            if len(words) < 500 else set()
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(covered))


def test_decision_list_learns_a_threshold(spark, docs, empty):
    rng = random.Random(1)
    rows = [(i, prose(rng, 40) + (" ## $$" * rng.randint(4, 9) if i % 3 == 0 else "")) for i in range(240)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(0, 240, 2)], "doc_id long, quality int")
    judged = quality_rules.judge_documents(made, labels).collect()
    assert all(r["kept"] == (r["doc_id"] % 3 != 0) for r in judged)
    assert quality_rules.keep_good_documents(docs, labels.limit(0)).columns == docs.columns
    assert quality_rules.judge_documents(empty, labels).count() == 0


def test_exact_copies(spark, docs, texts, empty):
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault("".join(WORD.findall(text or "")), []).append(i)
    keep = {i: min(g, key=lambda k: (-len(texts[k] or ""), k)) for g in groups.values() for i in g}
    index = exact_dedup.scratch_index(spark)
    found = exact_dedup.find_exact_copies(docs, index).collect()
    assert len(found) == docs.count() and all(r["keep_id"] == keep[r["doc_id"]] for r in found)
    assert exact_dedup.drop_exact_copies(docs, exact_dedup.scratch_index(spark)).count() == len(groups)
    # The index persists: a later copy of a known text goes, and adding again adds nothing.
    later = spark.createDataFrame([(99, texts[24] + "   "), (98, "new")], "doc_id long, text string")
    assert {r["doc_id"] for r in exact_dedup.drop_exact_copies(later, index).collect()} == {98}
    assert index.read().count() == len(groups) + 1
    assert exact_dedup.drop_exact_copies(empty, exact_dedup.scratch_index(spark)).count() == 0


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    for n, changed in ((0, 1), (5, 2), (150, 30), (6000, 900)):
        a = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
        b = np.union1d(a[changed:], rng.integers(0, 2**63, changed, dtype=np.uint64))
        bits = np.unpackbits((jaccard_join.parity_sketch(a) ^ jaccard_join.parity_sketch(b)).view(np.uint8))
        assert bits.sum() <= len(np.setxor1d(a, b))


def similar_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return {i: (len(s), group[i]) for i, s in sets.items()}


def found_groups(docs) -> dict[int, tuple[int, int]]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"])
            for r in jaccard_join.near_duplicate_groups(docs).collect()}


def test_near_duplicate_groups(docs, texts, empty):
    assert found_groups(docs) == similar_groups(texts)
    assert jaccard_join.near_duplicate_groups(empty).count() == 0


def test_near_duplicate_groups_of_short_texts(spark):
    # Made-up stretches of one word sequence, with and without another word at an end.
    words = "a b c d e f g h i j k l".split()
    short = [words[i : i + n] for n in range(7, 12) for i in range(0, 13 - n, 3)]
    short += [[*words[:n], "x"] for n in range(7, 10)] + [["y", *words[:n]] for n in range(7, 10)]
    alone = {0: "a b c d e f g h", 1: "a b c d e f g x", 2: "p q r s t u v w x", 3: "p q r s t u v w y"}
    assert {i: c for i, (_, c) in similar_groups(alone).items()} == {i: i for i in alone}
    random.Random(1).shuffle(short)
    for texts in (alone, {i: " ".join(w) for i, w in enumerate(short)}):
        made = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
        assert found_groups(made) == similar_groups(texts)


def test_rows_without_id_are_compared_too(spark):
    long = prose(random.Random(2), 90)
    rows = [(None, long + " end"), (0, long), (None, "a b c d e f g"), (None, "A b c d e f g"), (None, None),
            (None, prose(random.Random(3), 80)), (4, "x")]
    kept = jaccard_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r["doc_id"], r["text"]) for r in kept}
    # Of the two that differ only in case, either may stay.
    assert len(kept) == 5 and found - {rows[2], rows[3]} == {rows[1], rows[4], rows[5], rows[6]}


def test_repeated_passages(docs, empty):
    found = {r["doc_id"]: r for r in passages.find_repeated_passages(docs).collect()}
    assert set(found) == {24, 25, 26, 27, 31, 32}
    assert (found[31]["start_word"], found[31]["end_word"]) == (30, 90)
    assert (found[32]["start_word"], found[32]["end_word"], found[32]["other_id"]) == (0, 60, 31)
    assert passages.find_repeated_passages(empty).count() == 0


def mix_target(mix: list, source: str | None) -> float:
    return next(r["target"] for r in mix if r["sources"][0] == source)


def test_mix_reaches_its_targets(docs, texts, empty):
    mix = mixing.mix_documents(mixing.document_sizes(docs)).collect()
    taken: dict = {}
    largest: dict = {}
    for r in mix:
        assert 0 <= r["copies"] <= 2 and r["size"] == len(WORD.findall(texts[r["doc_id"]] or ""))
        key = (r["sources"][0], r["target"])
        taken[key] = taken.get(key, 0) + r["size"] * r["copies"]
        largest[key] = max(largest.get(key, 0), r["size"])
    # Documents are taken whole, so a source is off by half of its largest one at most.
    assert all(abs(n - key[1]) <= largest[key] / 2 + 1 for key, n in taken.items())
    assert abs(taken[None, mix_target(mix, None)] - mix_target(mix, None)) <= 3
    assert mixing.mixed_rows(empty).count() == 0


def test_flow_uses_overlapping_sources_before_repeating():
    supplies = {("a",): 10, ("a", "b"): 30, ("b",): 5}
    flow = mixing.route_words(supplies, {"a": 25, "b": 20}, 2)
    used = {p: sum(n for (q, _), n in flow.items() if q == p) for p in supplies}
    assert used == {("a",): 10, ("a", "b"): 30, ("b",): 5}
    assert mixing.weighted_targets({"x": 10, None: 100}, (5, 2), 150, 2) == {"x": 20.0, None: 130.0}


def test_packing_is_an_exact_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, keep_ids=True).cache()
    whole: dict = {}
    for r in rows.where("doc_id <> 3").orderBy("doc_id", "piece").collect():
        assert zlib.crc32(np.array(r["ids"], "<u4")) == r["ids_crc32"]
        assert r["start"] == len(whole.setdefault(r["doc_id"], []))
        whole[r["doc_id"]] += r["ids"]
    assert whole == {
        i: [*reference.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items() if i != 3
    }
    sequences = packing.assemble_sequences(rows).select(F.size("ids").alias("n")).collect()
    total = sum(r["n"] for r in sequences)
    assert max(r["n"] for r in sequences) <= 2048 and len(sequences) == -(-total // 2048)
    assert packing.pack_documents(empty).count() == 0


def test_added_tokens_in_a_text_keep_their_ids(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts with the end mark written out.
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>\n", "it's  <|endoftext| > <|endoftext|>x"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["ids"] for r in packing.tokenize_pieces(made, keep_ids=True).collect()}
    assert found == {i: [*reference.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert found[0] == [64, 220, 50256, 275, 0]


def test_local_search_beats_best_fit():
    lengths = np.random.default_rng(0).integers(600, 800, 400)
    before, after = packing.best_fit(lengths, 2048), packing.pack_group(lengths, 2048)
    assert len(after) < len(before) and sorted(i for b in after for i in b) == list(range(400))
    assert max(int(lengths[b].sum()) for b in after) <= 2048


def test_shards_fit_their_limit(docs, texts, empty):
    rows = sharding.assign_shards(docs, 2000).collect()
    assert len(rows) == docs.count()
    shards: dict = {}
    for r in rows:
        shards.setdefault((r["shard"], r["overflow"]), []).append(r["n_bytes"])
    assert len(shards) > 3 and all(sum(s) <= 2000 or len(s) == 1 for s in shards.values())
    names = sorted(name for name, _ in shards)
    assert not any(b.startswith(a) and a != b for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(empty, 10).count() == 0


def test_classifier_on_held_out_documents(spark, empty):
    rng = random.Random(3)
    rows = [(i, prose(rng, 60) + (" vile" if i % 4 == 0 else ""), "en", f"s{i % 2}") for i in range(400)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame(
        [(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int"
    )
    held_out = quality_classifier.classify(made, labels).where("doc_id >= 200").collect()
    assert sum(r["kept"] == (r["doc_id"] % 4 != 0) for r in held_out) >= 0.95 * len(held_out)
    assert quality_classifier.classify(empty, labels.limit(0)).count() == 0


def test_fixity_audit_finds_planted_damage(spark):
    rows = [(f"f{i % 3}", i * 50_000, f"record {i}") for i in range(300)]
    good = spark.createDataFrame(rows, "file string, offset long, record string")
    # Deliberately corrupted copies of the made-up records above.
    bad = [(f, at, r + "!" if at == 500_000 else r) for f, at, r in rows if at != 7_000_000]
    found = warc_fixity.find_damage(good, spark.createDataFrame(bad, good.schema)).collect()
    assert {(r["offset"], r["difference"]) for r in found} == {(500_000, "changed"), (7_000_000, "missing")}
    assert warc_fixity.find_damage(good, good).count() == 0
    assert warc_fixity.find_damage(good.limit(0), good.limit(0)).count() == 0
