"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from staffline.llm import collocations as module
from staffline.llm.collocations import collocations

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, phrase STRING, word STRING, n STRING"


def plain(rows, least, top):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(zip(*(words[k:] for k in range(size))))
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * count[p[i:j]]}
        ranked = []
        for phrase, a in found.items():
            if phrase not in inside:
                score, cut = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        out += [(lang, k, p.decode(), -a, left, right, totals[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "kKlmé" for b in ("a", "o", "'s", "日")]
    set_phrases = ["new york city hall", "as well as", "by and large", "ÉTÉ été"]
    texts = [" ".join(rng.choice(words) if rng.random() < 0.8 else rng.choice(set_phrases) for _ in range(rng.randint(1, 300))) for _ in range(60)]
    texts = ["".join(c if c != " " or rng.random() < 0.9 else rng.choice([", ", "\n", " \t", "?", " . "]) for c in t) for t in texts]
    odd = [None, "", " ", ".", "one", "a a a a a a " * 20, "x\x00y x\x00y " * 40, "very rare words only"]
    return [(rng.choice(["en", "fr", None]), t) for t in texts + texts[:9] + odd]


@pytest.mark.parametrize("least, top", [(3, 25), (30, 2000)])
def test_matches_a_plain_count(spark, rows, least, top, monkeypatch):
    monkeypatch.setattr(module, "GROUP_SUFFIXES", 500)  # many groups, and first words split over several
    docs = spark.createDataFrame([(k, t, lang, "p", "w", "n") for k, (lang, t) in enumerate(rows)], SCHEMA).repartition(6)
    assert sorted(map(tuple, collocations(docs, least, top).collect())) == plain(rows, least, top)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
