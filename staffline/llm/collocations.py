"""Phrases whose words keep company more than their parts would suggest, counted in partitioned suffix trees.

The suffixes of all texts, cut off after four words, form a tree in which every phrase
is a path and its count the total of the leaves below it. The tree is never built whole.
First words are counted, and put into groups whose suffixes fit a budget; a first word
with more suffixes than that is split by its second word. Each group's suffixes are
sorted by themselves, which lays the leaves of its subtrees side by side, and one pass
over them reads off the counts, with nothing in memory but the path it is on.

A suffix also ends before a word that is too rare to be in any phrase. A small bitmap
tells such words; those it misses make suffixes longer, never counts wrong.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from staffline.llm.words import Block, blocks, mixed
from staffline.session import stage

# Longest phrase.
DEPTH = 4
# Suffixes of one group, at most, as long as no pair of words has more.
GROUP_SUFFIXES = 1_000_000
# First words are dealt to groups by so many hashed cells, so the plan does not grow with the vocabulary.
CELLS = 1 << 16
# Bits of the map of frequent words for each of them, and all bits at most, as a power of two.
BITS_PER_WORD, MOST_BITS = 32, 27
# A task hands on its counts when it holds so many words, and its suffixes when it holds so many.
WORDS_HELD, SUFFIXES_HELD = 400_000, 1_000_000
NO_LANGUAGE = "und"

_WORD = re.compile(rb"[^\x20\x09-\x0D.,;:!?]+")
_PATH = [f"w{k}" for k in range(1, DEPTH + 1)]


class PhraseBlock(Block):
    """Words between blanks and punctuation; a phrase does not go beyond punctuation or a line."""

    separator = np.isin(np.arange(256), [*b" \t\n\v\f\r.,;:!?"])
    _breaks = np.isin(np.arange(256), [*b"\n\v\f\r.,;:!?"])

    def pieces(self) -> np.ndarray:
        """For each word a number that is equal for words of one piece of one text."""
        before = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(self._breaks[self.data], out=before[1:])
        return before[self.starts] + self.text_of_word


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language's texts have each word."""
    held: dict[str, Counter] = defaultdict(Counter)

    def drained() -> pa.RecordBatch:
        rows = [(lang, word, n) for lang, words in held.items() for word, n in words.items()]
        held.clear()
        columns = list(zip(*rows)) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.binary()).cast(pa.string()), pa.array(columns[2], pa.int64())], ["lang", "word", "n"])

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for piece in _slices(text.as_buffer()):
                held[lang].update(_WORD.findall(piece))
                if sum(map(len, held.values())) > WORDS_HELD:
                    yield drained()
    yield drained()


def _slices(text: pa.Buffer, size: int = 1 << 24) -> Iterator[bytes]:
    """The text in small letters, a long one in parts that end between words."""
    view, first = memoryview(text), 0
    while first < len(view):
        part = bytes(view[first : first + size])
        if first + size < len(view):
            ends = max(part.rfind(b" "), part.rfind(b"\n"))
            part = part[: ends + 1] if ends >= 0 else bytes(view[first:])
        first += len(part)
        yield part.lower()


def _language_hashes(langs: pa.Array) -> np.ndarray:
    return np.concatenate([b.span_hashes(b.offsets[:-1], b.offsets[1:]) for b in blocks(langs)] or [np.zeros(0, np.uint64)])


def _word_ids(words: np.ndarray, langs: np.ndarray) -> np.ndarray:
    """Hashes by which a word of one language is known; zero stands for no word."""
    return np.maximum(mixed(words + langs * np.uint64(3)), np.uint64(1))


@F.arrow_udf(LongType())
def word_id(lang: pa.Array, word: pa.Array) -> pa.Array:
    hashes = np.concatenate([b.span_hashes(b.offsets[:-1], b.offsets[1:]) for b in blocks(word, fold_case=True)] or [np.zeros(0, np.uint64)])
    return pa.array(_word_ids(hashes, _language_hashes(lang)).view(np.int64))


def _frequent_bits(words: DataFrame, n_words: int) -> np.ndarray:
    """A bitmap in which every frequent word has its bit set."""
    bits = min(max((BITS_PER_WORD * n_words).bit_length(), 16), MOST_BITS)
    place = F.shiftrightunsigned("id", 64 - bits)
    # Each row holds the bits of 2**15 places.
    rows = words.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1).cast("bigint"))).alias("bits")).collect()
    out = np.zeros(((1 << bits) >> 15, 4096), np.uint8)
    for part, found in rows:
        out[part] = np.frombuffer(found, np.uint8)
    return out.ravel()


def _groups(words: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """For each cell of first words its group, and over how many groups its second words spread; and the number of groups."""
    size = np.zeros(CELLS, np.int64)
    for cell, n in words.groupBy(F.pmod("id", F.lit(CELLS)).alias("cell")).agg(F.sum("n").alias("n")).collect():
        size[cell] = n
    spread = size // GROUP_SUFFIXES + 1
    filled = np.cumsum(np.where(spread == 1, size, 0)) // GROUP_SUFFIXES
    first = np.where(spread == 1, filled, filled[-1] + 1 + np.cumsum(np.where(spread > 1, spread, 0)) - spread)
    return first, spread, int((first + spread).max())


def _suffixes(frequent: np.ndarray, first: np.ndarray, spread: np.ndarray):
    """Makes a function that turns texts into their distinct suffixes of two to four words, with ``n`` and the ``part`` for each."""
    shift = np.uint64(64 - (len(frequent) * 8).bit_length() + 1)

    def merged(paths: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = paths[0].copy()
        for column in paths[1:]:
            key *= np.uint64(0x9E3779B97F4A7C15)
            key += column
        order = np.argsort(key, kind="stable")
        paths = paths[:, order]
        starts = np.flatnonzero(np.append(True, (paths[:, 1:] != paths[:, :-1]).any(axis=0))) if len(order) else order
        return paths[:, starts], np.add.reduceat(n[order], starts) if len(order) else n

    def rows(held: list[np.ndarray]) -> pa.RecordBatch:
        paths = np.concatenate(held, axis=1) if held else np.zeros((DEPTH, 0), np.uint64)
        paths, n = merged(paths, np.ones(paths.shape[1], np.int64))
        cells = (paths[0].view(np.int64) % CELLS).astype(np.int64)
        part = first[cells] + (paths[1] % spread[cells].astype(np.uint64)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *(pa.array(c.view(np.int64)) for c in paths), pa.array(n)], ["part", *_PATH, "n"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            langs = _language_hashes(batch.column("lang"))
            for block in blocks(batch.column("text"), fold_case=True, kind=PhraseBlock):
                ids = _word_ids(block.word_hashes, langs[block.first + block.text_of_word])
                place = ids >> shift
                known = (frequent[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                piece, n = block.pieces(), len(ids)
                paths = np.zeros((DEPTH, n), np.uint64)
                paths[0] = ids
                follows = known
                for k in range(1, min(DEPTH, n)):
                    follows = follows[: n - k] & known[k:] & (piece[: n - k] == piece[k:])
                    paths[k, : n - k] = np.where(follows, ids[k:], 0)
                held.append(paths[:, paths[1] > 0])
                n_held += held[-1].shape[1]
                if n_held > SUFFIXES_HELD:
                    yield rows(held)
                    held, n_held = [], 0
        yield rows(held)

    return suffixes


def _read_off(least: int):
    """Makes a function that reads the counts of all phrases with ``least`` or more from suffixes in order."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, totals = None, [0] * DEPTH  # the last leaf's path, and what each of its nodes has so far
        for batch in batches:
            if not batch.num_rows:
                continue
            paths = np.stack([batch.column(c).to_numpy() for c in _PATH])
            n = batch.column("n").to_numpy()
            changed, found = np.zeros(len(n), bool), []
            differs = paths[:, 1:] != paths[:, :-1]
            changed[0] = path is None or paths[0, 0] != path[0]
            for depth in range(1, DEPTH):
                changed[1:] = differs[: depth + 1].any(axis=0)
                changed[0] = path is None or (paths[: depth + 1, 0] != path[: depth + 1]).any()
                starts = np.flatnonzero(changed)
                if changed[0]:
                    found += _phrase(path, depth, totals[depth], least)
                    sums = np.add.reduceat(n, starts)
                else:  # the first leaves go on with the node before them
                    sums = np.add.reduceat(n, np.append(0, starts))
                    sums[0] += totals[depth]
                    starts = np.append(0, starts)
                totals[depth] = int(sums[-1])
                starts, sums = starts[:-1], sums[:-1]
                frequent = (sums >= least) & (paths[depth, starts] != 0)
                closed = paths[:, starts[frequent]]
                closed[depth + 1 :] = 0
                found.append((closed, sums[frequent]))
            path = paths[:, -1].copy()
            yield _phrases(found)
        yield _phrases([phrase for depth in range(1, DEPTH) for phrase in _phrase(path, depth, totals[depth], least)])

    return counts


def _phrase(path: np.ndarray | None, depth: int, total: int, least: int) -> list[tuple[np.ndarray, np.ndarray]]:
    if path is None or total < least or path[depth] == 0:
        return []
    return [(np.append(path[: depth + 1], np.zeros(DEPTH - depth - 1, np.int64))[:, None], np.array([total]))]


def _phrases(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    paths = np.concatenate([np.zeros((DEPTH, 0), np.int64), *(p for p, _ in found)], axis=1)
    n = np.concatenate([np.zeros(0, np.int64), *(n for _, n in found)])
    return pa.RecordBatch.from_arrays([*map(pa.array, paths), pa.array(n)], [*_PATH, "n"])


def _part(first: int, length: int) -> Column:
    """The words ``first`` to ``first + length - 1`` of a phrase, from 0, as a phrase of its own."""
    none = F.lit(0).cast("bigint")
    return F.struct(*(F.col(_PATH[first + k]).alias(_PATH[k]) if k < length else none.alias(_PATH[k]) for k in range(DEPTH)))


def count_phrases(docs: DataFrame, least: int = 30, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts of words and phrases: ``words`` and ``phrases`` that occur ``least`` times or more, and all words of each language.

    ``words`` has ``lang``, ``word``, ``id`` and ``n``; ``phrases`` the ids ``w1`` to
    ``w4`` of two to four words, 0 where there is none, and ``n``; the last one ``lang`` and ``total``.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text")).filter("text IS NOT NULL")
    counts = stage(texts.mapInArrow(_counted, "lang STRING, word STRING, n BIGINT").groupBy("lang", "word").agg(F.sum("n").alias("n")), "phrase-words")
    words = stage(counts.filter(F.col("n") >= least).withColumn("id", word_id("lang", "word")), "phrase-frequent")
    first, spread, groups = _groups(words)
    suffixes = texts.mapInArrow(_suffixes(_frequent_bits(words, words.count()), first, spread), f"part INT, {', '.join(f'{w} BIGINT' for w in _PATH)}, n BIGINT")
    phrases = suffixes.repartitionById(groups, "part").sortWithinPartitions(*_PATH).select(*_PATH, "n").mapInArrow(_read_off(least), f"{', '.join(f'{w} BIGINT' for w in _PATH)}, n BIGINT")
    return words, stage(phrases, "phrase-counts"), counts.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two to four words by ``score``.

    A phrase that occurs ``a`` times, ``least`` or more, is cut in two where that gives
    the lowest score: two million times ``a`` by the counts ``l`` and ``r`` of its parts
    together, rounded down; of equal ones the first cut counts. Phrases that lie in a
    longer one with at least 80 % of their count are left out. ``n`` is the number of
    all words of the language. A null language is ``und``; null texts have no words.
    """
    words, phrases, totals = count_phrases(docs, least, text, lang)
    length = sum(F.when(F.col(w) != 0, 1).otherwise(0) for w in _PATH)
    phrase = F.struct(*_PATH)
    none = F.lit(0).cast("bigint")
    single = words.select(F.struct(F.col("id").alias("w1"), *(none.alias(w) for w in _PATH[1:])).alias("part"), F.col("n").alias("count"))
    known = single.unionByName(phrases.select(phrase.alias("part"), F.col("n").alias("count")))

    cut = lambda k, size: F.array(*(F.struct(F.lit(k).alias("cut"), F.lit(side).alias("right"), part.alias("part")) for side, part in ((0, _part(0, k)), (1, _part(k, size - k)))))
    cuts = F.when(length == 2, cut(1, 2)).when(length == 3, F.concat(cut(1, 3), cut(2, 3))).otherwise(F.concat(*(cut(k, 4) for k in (1, 2, 3))))
    asked = phrases.select(phrase.alias("phrase"), F.col("n").alias("a"), F.explode(cuts).alias("of")).select("phrase", "a", "of.*")
    sides = asked.join(known, "part").groupBy("phrase", "a", "cut").agg(F.sum(F.when(F.col("right") == 0, F.col("count"))).alias("l"), F.sum(F.when(F.col("right") == 1, F.col("count"))).alias("r"))
    exact = "decimal(38,0)"
    score = F.expr("(CAST(2000000 AS DECIMAL(10,0)) * CAST(a AS DECIMAL(19,0))) DIV (CAST(l AS DECIMAL(19,0)) + CAST(r AS DECIMAL(19,0)))")
    lowest = sides.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")).select("phrase", "a", "best.*")

    inner = F.when(length == 3, F.array(_part(0, 2), _part(1, 2))).otherwise(F.array(_part(0, 2), _part(1, 2), _part(2, 2), _part(0, 3), _part(1, 3)))
    longer = phrases.filter(length > 2).select(F.explode(inner).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("longest"))
    kept = lowest.join(longer, "phrase", "left").filter(F.col("longest").isNull() | (F.col("longest").cast(exact) * 100 < F.col("a").cast(exact) * 80))

    # All that tie with the last place stay until their words are known.
    names = words.select("id", "lang", "word")
    kept = kept.select("phrase.*", "a", "l", "r", "score").join(names.select(F.col("id").alias("w1"), "lang", F.col("word").alias("word1")), "w1")
    by_figures = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = kept.withColumn("place", F.rank().over(by_figures)).filter(F.col("place") <= top).drop("place")
    for k in range(2, DEPTH + 1):
        best = best.join(names.select(F.col("id").alias(f"w{k}"), F.col("word").alias(f"word{k}")), f"w{k}", "left")
    best = best.withColumn("phrase", F.concat_ws(" ", *(f"word{k}" for k in range(1, DEPTH + 1))))
    in_order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
