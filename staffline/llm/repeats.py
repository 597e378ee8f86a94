"""Finds word passages that repeat across documents, and removes all but the first.

A passage of ``WINDOW`` words repeats if another document holds the same words.
Suffix trees find such passages, but a tree over a whole corpus fits no machine,
so the suffixes are split by their prefixes:

1. Every window is tied to one suffix that starts inside it, at the window's
   anchor: the run of ``PREFIX`` words with the least hash. Equal windows have
   equal anchors, so about every fifth suffix is enough.
2. Suffixes whose prefix only one document has are dropped.
3. The others are sent, with the words around them, to a group for their prefix.
   A prefix with more suffixes than a task should hold is extended to the whole
   window.
4. In each group the sorted suffixes and their common prefixes form the tree. A
   node that is deep enough, split by the words to the left, is a repeat; its
   windows are marked in every document but the one with the smallest key.

The tree compares words by one byte of their hashes, which keeps suffixes short. Seven
more bytes for each window, of a hash of all its words, split the nodes that unlike words share.

Within a batch, equal suffixes are settled at once, so a passage found in a third
of all documents sends one row per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.words import Block, blocks, covered, mixed
from staffline.session import fresh_folder, stage

WINDOW = 13
PREFIX = 5
OFFSETS = WINDOW - PREFIX + 1  # places that an anchor can have in its window
AROUND = OFFSETS - 1 + WINDOW  # words kept for a suffix: those before it, then its own
CELLS = AROUND + 7 * OFFSETS  # bytes kept for a suffix: one for each word, seven for each window
# Suffixes of one prefix that a task takes together; from there on the prefix is extended.
HEAVY = 10_000
# Prefixes compared in one task, and suffixes sorted in one task.
PREFIXES_PER_GROUP = 1_000_000
SUFFIXES_PER_GROUP = 50_000
_PLACE = np.uint64((1 << 28) - 1)
# Stands for the rows of a prefix that several rows of a batch have; they know it already.
TOLD = np.int64(-(1 << 63))

_SUFFIX = "key BIGINT, row BIGINT, place INT, offsets INT"


def anchors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window: its first word, its anchor's first word, and the hash of the anchor's prefix."""
    first, hashes = block.ngrams(PREFIX)
    n = len(block.starts)
    ranked = np.full(n + OFFSETS, np.iinfo(np.uint64).max, np.uint64)
    ranked[first] = (hashes & ~_PLACE) | first.astype(np.uint64)
    least = ranked[:n].copy()
    for k in range(1, OFFSETS):
        np.minimum(least, ranked[k : k + n], out=least)
    starts = np.arange(n)
    starts = starts[starts + WINDOW <= block.word_offsets[1:][block.text_of_word]]
    at = (least[starts] & _PLACE).astype(np.int64)
    of = np.zeros(n, np.uint64)
    of[first] = hashes
    return starts, at, of[at]


def _first_of_each(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """In sorted ``order``, where a new combination of keys begins."""
    fresh = np.zeros(len(order), bool)
    fresh[:1] = True
    for key in keys:
        fresh[1:] |= key[order[1:]] != key[order[:-1]]
    return fresh


def _shared_prefixes(docs: DataFrame, groups: int) -> DataFrame:
    """For each row with any, the prefixes that some other document has too, as packed 64-bit hashes."""

    def collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, hashes, first = [], [], 0
            for block in blocks(batch.column("text")):
                _, at, found = anchors(block)
                new = np.flatnonzero(np.diff(at, prepend=-1))
                owners.append(block.text_of_word[at[new]] + first)
                hashes.append(found[new])
                first += len(block)
            if not hashes or not sum(map(len, hashes)):
                continue
            owners, hashes = np.concatenate(owners), np.concatenate(hashes)
            rows = batch.column("row").to_numpy()
            order = np.lexsort((owners, hashes))
            fresh = _first_of_each(order, hashes, owners)
            order = order[fresh]
            owners, hashes = owners[order], hashes[order]
            starts = np.flatnonzero(_first_of_each(np.arange(len(hashes)), hashes))
            sizes = np.diff(np.append(starts, len(hashes)))
            # Shared within the batch: known for all its rows. One entry tells the other batches.
            own = np.repeat(sizes > 1, sizes)
            yield _per_row(rows, owners[own], hashes[own])
            part = (hashes[starts] >> np.uint64(32)).astype(np.int64) * groups >> 32
            cuts = np.searchsorted(part, np.arange(groups + 1))
            entries = np.stack([hashes[starts].view(np.int64), np.where(sizes > 1, TOLD, rows[owners[starts]])], axis=1)
            used = np.flatnonzero(np.diff(cuts))
            yield _rows(used, np.full(len(used), TOLD), [entries[cuts[k] : cuts[k + 1]].tobytes() for k in used])

    def compared(entries: pa.Table) -> pa.Table:
        hashes, rows = np.frombuffer(b"".join(x.as_py() for x in entries["data"]), np.int64).reshape(-1, 2).T
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(_first_of_each(order, hashes))
        many = np.repeat(np.diff(np.append(starts, len(order))) > 1, np.diff(np.append(starts, len(order))))
        told = np.zeros(len(order), bool)
        told[order] = many
        asked = told & (rows != TOLD)
        found, owners = np.unique(rows[asked], return_inverse=True)
        return pa.Table.from_batches([_per_row(found, owners, hashes[asked])])

    schema = "part INT, row BIGINT, data BINARY"
    entries = stage(docs.mapInArrow(collected, schema), "repeat-prefixes")
    across = entries.filter("part >= 0").groupBy("part").applyInArrow(compared, schema)
    return entries.filter("part < 0").unionByName(across).groupBy("row").agg(F.collect_list("data").alias("prefixes"))


def _rows(parts, rows, data) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(rows, pa.int64()), pa.array(data, pa.binary())], ["part", "row", "data"])


def _per_row(rows: np.ndarray, owners: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(owners, kind="stable")
    owners, hashes = owners[order], hashes[order]
    starts = np.flatnonzero(_first_of_each(np.arange(len(owners)), owners))
    data = [x.tobytes() for x in np.split(hashes, starts[1:])] if len(owners) else []
    return _rows(np.full(len(starts), -1), rows[owners[starts]], data)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes with a shared prefix: where they start, which windows they stand for, and the words around them.

    A suffix that an earlier document of the block has with the same words around
    it comes without words: its windows are repeats for certain.
    """
    for batch in batches:
        keys, rows = batch.column("key").to_numpy(), batch.column("row").to_numpy()
        for block in blocks(batch.column("text")):
            starts, at, hashes = anchors(block)
            owner = block.text_of_word[at]
            shared = np.zeros(len(at), bool)
            cuts = np.searchsorted(starts, block.word_offsets)
            for k in range(len(block)):
                known = np.frombuffer(b"".join(x.as_py() for x in batch.column("prefixes")[block.first + k].values), np.uint64)
                shared[cuts[k] : cuts[k + 1]] = np.isin(hashes[cuts[k] : cuts[k + 1]], known)
            starts, at, hashes, owner = starts[shared], at[shared], hashes[shared], owner[shared]
            if not len(at):
                continue
            new = np.flatnonzero(np.diff(at, prepend=-1))
            offsets = np.add.reduceat(1 << (at - starts), new)
            at, hashes, owner = at[new], hashes[new], owner[new]
            around = at[:, None] + np.arange(1 - OFFSETS, WINDOW)
            inside = (around >= block.word_offsets[owner][:, None]) & (around < block.word_offsets[owner + 1][:, None])
            # Words that none of the suffix's windows holds are left out.
            place, last, first = around - at[:, None], np.log2(offsets).astype(np.int64), np.log2(offsets & -offsets).astype(np.int64)
            inside &= (place >= -last[:, None]) & (place < WINDOW - first[:, None])
            codes = (block.word_hashes >> np.uint64(56)).astype(np.uint8)
            words = np.where(inside, codes[np.clip(around, 0, len(codes) - 1)], np.uint8(0))
            words = np.concatenate([words, _window_hashes(block, at, offsets)], axis=1)

            key = keys[block.first + owner]
            same = mixed((words * mixed(np.arange(1, CELLS + 1, dtype=np.uint64))).sum(axis=1, dtype=np.uint64))
            order = np.lexsort((key, same))
            fresh = np.flatnonzero(_first_of_each(order, same))
            least = np.empty(len(order), np.int64)
            least[order] = np.repeat(key[order[fresh]], np.diff(np.append(fresh, len(order))))
            # Equal 64-bit hashes of all that is kept of two suffixes are taken as equal words.
            settled = key > least
            data = [None if done else row.tobytes() for done, row in zip(settled, words)]
            arrays = [pa.array(key), pa.array(rows[block.first + owner]), pa.array(at - block.word_offsets[owner], pa.int32()), pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "row", "place", "offsets", "prefix", "words"])


def _window_hashes(block: Block, at: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Seven bytes of the hash of each window that a suffix stands for; zeros for other windows."""
    first, hashes = block.ngrams(WINDOW)
    of = np.zeros(len(block.starts), "<u8")
    of[first] = hashes
    k = np.arange(OFFSETS)
    found = np.where(offsets[:, None] >> k & 1, of[np.maximum(at[:, None] - k, 0)], np.uint64(0))
    return found.view(np.uint8).reshape(len(at), OFFSETS, 8)[:, :, 1:].reshape(len(at), -1)


def repeated_windows(words: np.ndarray, keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which windows of each suffix an earlier document has; bit k is the window that starts k words before the suffix.

    ``words`` has a row per suffix: the words before it, its own, and the hashes of
    its windows. Rows sorted by their own words are the leaves of the suffix tree in
    order, and runs of rows with at least d common words are its nodes of depth d.
    """
    order = np.lexsort(words[:, OFFSETS - 1 : AROUND].T[::-1])
    words, keys, offsets = words[order], keys[order], offsets[order]
    before, own = words[:, : OFFSETS - 1], words[:, OFFSETS - 1 : AROUND]
    hashes = np.zeros((len(words), OFFSETS, 8), np.uint8)
    hashes[:, :, 1:] = words[:, AROUND:].reshape(len(words), OFFSETS, 7)
    hashes = hashes.view("<u8")[:, :, 0]
    common = np.concatenate([[0], np.logical_and.accumulate(own[1:] == own[:-1], axis=1).sum(axis=1)])
    found = np.zeros(len(keys), np.int32)
    left = np.zeros(len(keys), np.uint64)
    for k in range(OFFSETS):
        if k:
            left = mixed(left + before[:, OFFSETS - 1 - k])
        held = np.flatnonzero(offsets >> k & 1)
        if not len(held):
            continue
        node = np.cumsum(common < WINDOW - k)[held]
        passage = mixed(left[held] + node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        passage = mixed(passage + hashes[held, k])
        rank = np.lexsort((keys[held], passage))
        starts = np.flatnonzero(_first_of_each(rank, passage))
        least = np.repeat(keys[held][rank[starts]], np.diff(np.append(starts, len(rank))))
        found[held[rank[keys[held][rank] > least]]] |= 1 << k
    out = np.empty(len(keys), np.int32)
    out[order] = found
    return out


def _marked(group: pa.Table) -> pa.Table:
    words = np.frombuffer(b"".join(x.as_py() for x in group["words"]), np.uint8).reshape(-1, CELLS)
    found = repeated_windows(words, group["key"].to_numpy(), group["offsets"].to_numpy())
    group = group.select(["key", "row", "place"]).append_column("offsets", pa.array(found, pa.int32()))
    return group.filter(pa.array(found != 0))


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For rows that repeat a window of a document with a smaller key: where.

    Rows are told apart by ``key`` and ``row``, a hash of key and text. Each entry of
    ``marks`` has the place of a suffix, counted in words, and the windows around
    it as in :func:`repeated_windows`. A null key counts as larger than all others.
    """
    docs = _identified(docs, key, text)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.filter("text IS NOT NULL")
    shared = _shared_prefixes(rows, n_bytes // (20 * PREFIXES_PER_GROUP) + 1)
    joined = rows.join(shared, "row").select("key", "row", "text", "prefixes")
    folder = fresh_folder(docs.sparkSession, "repeat-suffixes")
    joined.mapInArrow(_suffixes, f"{_SUFFIX}, prefix BIGINT, words BINARY").write.option("compression", "zstd").parquet(folder)
    suffixes = docs.sparkSession.read.parquet(folder)

    open_ones = suffixes.filter("words IS NOT NULL")
    counts = open_ones.groupBy("prefix").agg(F.count(F.lit(1)).alias("n"))
    heavy = stage(counts.filter(F.col("n") > HEAVY).select("prefix"), "repeat-heavy")
    groups = open_ones.count() // SUFFIXES_PER_GROUP + 1
    light = open_ones.join(heavy, "prefix", "left_anti")
    windows = F.filter(F.sequence(F.lit(0), F.lit(OFFSETS - 1)), lambda k: F.getbit("offsets", k) == 1)
    longer = open_ones.join(heavy, "prefix").withColumn("k", F.explode(windows))
    window = F.substring("words", OFFSETS - F.col("k"), F.lit(WINDOW))
    longer = longer.withColumn("prefix", F.xxhash64(window)).withColumn("offsets", F.expr("shiftleft(1, k)")).drop("k")
    columns = ["key", "row", "place", "offsets", "words", F.pmod(F.xxhash64("prefix"), F.lit(groups)).alias("group")]
    grouped = light.select(columns).unionByName(longer.select(columns)).groupBy("group")
    marks = grouped.applyInArrow(_marked, _SUFFIX).unionByName(suffixes.filter("words IS NULL").select("key", "row", "place", "offsets"))
    return marks.groupBy("key", "row").agg(F.collect_list(F.struct("place", "offsets")).alias("marks"))


def _identified(docs: DataFrame, key: str, text: str) -> DataFrame:
    rows = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit((1 << 63) - 1)).alias("key"), F.col(text).alias("text"))
    return rows.select("key", F.xxhash64("key", "text").alias("row"), "text")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", keep_text: bool = True) -> DataFrame:
    """For each row its ``key``, ``n_words``, ``n_removed``, the kept words' ``kept_sha256`` and, if asked for, ``kept``.

    Every word in a window that a document with a smaller key also has is removed;
    windows are judged on the texts as given. Kept words are joined by one space.
    A null text has no words. Rows with equal keys do not count as earlier than
    each other.
    """

    @F.arrow_udf("n_words BIGINT, n_removed BIGINT, kept_sha256 STRING, kept STRING")
    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        rows = []
        for source, found in zip(texts, marks):
            words = (source.as_py() or "").encode().split()
            kept = words
            if found.is_valid:
                place, offsets = found.values.field("place").to_numpy(), found.values.field("offsets").to_numpy()
                starts = np.unique(np.concatenate([place[offsets >> k & 1 == 1] - k for k in range(OFFSETS)]))
                kept = [word for word, gone in zip(words, covered(starts, WINDOW, len(words))) if not gone]
            kept_text = b" ".join(kept)
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(kept_text).hexdigest(), kept_text.decode() if keep_text else None))
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_words", "n_removed", "kept_sha256", "kept"])

    repeats = find_repeats(docs, key, text)
    rows = _identified(docs, key, text).withColumn("id", F.when(F.col("key") < (1 << 63) - 1, F.col("key")))
    joined = rows.join(repeats, ["key", "row"], "left")
    found = joined.select("id", cut.asNondeterministic()("text", "marks").alias("found")).select(F.col("id").alias("key"), "found.*")
    return found if keep_text else found.drop("kept")
