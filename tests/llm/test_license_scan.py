"""The licence scan, compared with a plain search for phrases."""

from __future__ import annotations

import re

import pytest

from coreshell.llm.license_scan import scan_licenses
from coreshell.llm.license_texts import NOTICES, PHRASES

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_places(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split(SEPARATORS, lowered) if w]
    places, labels = [], set()
    for label, phrase in PHRASES:
        phrase = phrase.split()
        for at in range(len(words)):
            if words[at:at + len(phrase)] == phrase:
                places.append(at)
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


NOTICE = dict(NOTICES)
TEXTS = [
    None, "", "  \n ", "mit", "license", "MIT\nLicense", "the mit-license, the MIT License and the Apache License",
    "mit license mit license license mit license", "general public license general public public license",
    "GNU General  Public License", "KKit license", "mİt license", "apache license " * 4000,
    "word " * 30_000 + "general public license",
]


def test_phrases_are_found_where_they_stand(spark):
    rows = [(i, t, "own") for i, t in enumerate(TEXTS)] + [(None, "mit license", "own"), (5, TEXTS[5], "own")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string").repartition(3))
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found.collect()), key=str)
    assert got == sorted(((i, *plain_places(t)) for i, t, _ in rows), key=str)


def edited(text: str) -> str:
    """A notice with a word changed, one put in and one left out."""
    words = text.split()
    words[10], words[25] = "thing", f"very {words[25]}"
    return " ".join(words[:15] + words[16:])


@pytest.mark.parametrize("label", sorted({label for label, _ in NOTICES}))
def test_notices_are_found_whole_or_slightly_edited(spark, label):
    rows = [(1, f"some code\n{NOTICE[label].upper()} more code"), (2, "a b c " * 50 + edited(NOTICE[label]))]
    for row in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert label in row.labels.split(",") and 0.6 <= row.score <= 1


def test_texts_without_a_licence_have_no_label(spark):
    # Common words of the notices, and pieces of one that lie far apart.
    words = NOTICE["mit"].split()
    far = " ".join(" ".join(words[k:k + 5]) + " filler" * 60 for k in range(0, 80, 5))
    rows = [(1, "in the use of the software and to permit persons to do so"), (2, far), (3, "put the editor in cc by hand")]
    for row in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert (row.labels, row.score, row.n_base, row.first_word) == ("", 0.0, 0, None)


def test_an_empty_table_gives_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
