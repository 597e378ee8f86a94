"""Licence phrases against a plain search, and notices with words changed, put in and left out."""

import random
import re

import pytest

from staffline.llm.license_texts import BASE_PHRASES, NOTICES
from staffline.llm.licenses import common_words, license_summary, scan_licenses, template

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id BIGINT, text STRING, key STRING, row STRING, template STRING, spans STRING"


def scanned(spark, rows, templates=None):
    docs = spark.createDataFrame([(key, text, "k", "r", "t", "s") for key, text in rows], SCHEMA)
    return [tuple(r) for r in license_summary(scan_licenses(docs, templates)).collect()]


def plain_base(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_base_phrases_match_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["under the MIT License", "under the mit", "license", "Apache License, Version 2.0", "apache license version", "CC BY-NC 4.0", "cc by", "cc_by_nc", "é", "ÉTÉ", "word", "\n", "under\tthe\x00mit-license", "日本"]
    texts = [None, "", " ", "cc by nc", "cc by nc cc by nc cc by", "MIT"] + [" ".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(150)]
    texts += [" ".join(["word"] * 70_000 + ["cc by nc"] + ["word"] * 70_000)]  # longer than one row of runs
    rows = list(enumerate(texts)) + [(None, "cc by nc"), (1, "cc by nc"), (3, "cc by nc")]
    got = scanned(spark, rows)
    assert sorted((r[0] is None, r[0] or 0, *map(str, r[1:6])) for r in got) == sorted((k is None, k or 0, *map(str, plain_base(t))) for k, t in rows)


@pytest.mark.parametrize("label", ["mit", "isc", "zlib", "unlicense"])
def test_edited_notices_are_found(spark, label):
    rng = random.Random(label)
    words = NOTICES[label].split()
    edited = list(words)
    for at in sorted(rng.sample(range(len(words)), len(words) // 20), reverse=True):
        edited[at : at + 1] = rng.choice([[], ["changed"], [words[at], "added"]])
    half = words[: len(words) // 3]
    filler = [f"w{k}" for k in range(50)]
    rows = [(1, " ".join(words)), (2, " ".join(filler + edited + filler)), (3, " ".join(filler + half + filler)), (4, " ".join((filler + words) * 3))]
    found = {r[0]: r for r in scanned(spark, rows)}
    assert found[1][6] == label and found[1][7] == 1.0
    assert found[2][6] == label and 0.8 <= found[2][7] < 1
    assert found[3][6] == "" and found[3][7] == 0
    assert found[4][6] == label and found[4][2] == 0


def test_own_templates_and_empty_tables(spark):
    own = [template("ask the owner first", "ask")]
    assert [r[6] for r in scanned(spark, [(1, "Ask the owner first!")], own)] == ["ask"]
    assert scanned(spark, []) == []
    with pytest.raises(ValueError):
        template("too short", "x")


def test_common_words_is_the_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.choices([b"a", b"b", b"c"], k=rng.randint(0, 12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_words(a, b) == table[-1][-1]
