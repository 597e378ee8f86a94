"""The index of the near-copy join: hubs and frequent entries, read in order over many batches."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from staffline.llm import shingle_join


@pytest.mark.parametrize("limit", [1, 3, 64])
def test_entries_are_told_apart_across_batches(limit):
    rng = random.Random(limit)
    for _ in range(300):
        places = {(entry, node): rng.randrange(5) for entry in range(-3, 6) for node in rng.sample(range(200), rng.choice([1, 1, 2, 3, 4, 70]))}
        rows = sorted((entry, at, node) for (entry, node), at in places.items() for _ in range(rng.choice([1, 1, 2])))
        expected, nodes = set(), defaultdict(list)
        for entry, _, node in dict.fromkeys(rows):
            nodes[entry].append(node)
        for entry, found in nodes.items():
            expected |= {(entry, node, entry ^ node, found[0], len(found) > limit) for node in found if len(found) > 1}
        cuts = sorted(rng.choices(range(len(rows) + 1), k=rng.randint(0, 30)))
        parts = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]
        columns = [[[entry for entry, _, _ in part], [node for _, _, node in part], [entry ^ node for entry, _, node in part]] for part in parts]
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in part], ["entry", "node", "before"]) for part in columns]
        got = [tuple(r.values()) for b in shingle_join._with_hubs(limit)(iter(batches)) for r in b.to_pylist()]
        assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("hot_bits", [shingle_join.HOT_BITS, -50])
def test_an_opening_that_thousands_of_unlike_texts_share(spark, monkeypatch, hot_bits):
    monkeypatch.setattr(shingle_join, "HOT_BITS", hot_bits)
    monkeypatch.setattr(shingle_join, "HOT_FACTOR", 6 if hot_bits > 0 else -50)
    rng = random.Random(6)
    opening = " ".join(f"o{k}" for k in range(30))
    texts = [f"{opening} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(90)) for _ in range(3000)]
    texts += [texts[k] + " end" for k in range(0, 3000, 100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").repartition(8)
    found = {r.key: r.component for r in shingle_join.group_alike(docs).collect()}
    assert found == {k: k if k < 3000 else (k - 3000) * 100 for k in range(len(texts))}


def test_much_edited_copies_are_not_compared_with_a_whole_group(spark, monkeypatch):
    rng = random.Random(8)

    def edited(edits):
        words = [f"w{k}" for k in range(400)]
        for k in rng.sample(range(5, 395, 10), edits):
            words[k] = f"x{rng.randrange(10**9)}"
        return " ".join(words)

    texts = [edited(3) for _ in range(300)] + [edited(11) for _ in range(30)]
    compared, alike = [], shingle_join._Verifier.alike

    def counted(self, pairs):
        compared.append(pairs.count())
        return alike(self, pairs)

    monkeypatch.setattr(shingle_join._Verifier, "alike", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").repartition(4)
    found = {r.key: r.component for r in shingle_join.group_alike(docs).collect()}
    assert found == {k: 0 if k < 300 else k for k in range(330)}
    of_hubs, between_groups = compared
    assert between_groups < len(texts)
