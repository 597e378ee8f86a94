"""Quality rules from repetition: how much of a text lies in lines and n-grams that it repeats.

Each text is judged on its own, so the job is one pass without a shuffle. Rolling
word hashes of several n-gram lengths are sorted per block of texts; characters
inside an n-gram seen earlier in the same text count once, however many repeated
n-grams cover them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.words import Block, blocks, covered, mixed, repeated

# Largest share of a text's word characters that may lie in n-grams seen earlier in it.
NGRAM_LIMITS = {5: 0.15, 7: 0.13, 10: 0.10}
# The same for lines seen earlier in it.
LINE_LIMIT = 0.20
MIN_WORDS = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SHARES = ("dup_line_share", *(f"dup_{n}gram_share" for n in NGRAM_LIMITS))
SCHEMA = ", ".join([*(f"{c} BIGINT" for c in _COUNTS), "base_failed BOOLEAN", "kept BOOLEAN", *(f"{c} DOUBLE" for c in _SHARES)])


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line that holds a word."""
    breaks = np.flatnonzero(block.data == 0x0A)
    cuts = np.unique(np.concatenate([block.offsets, breaks + 1]))
    starts, ends = cuts[:-1], cuts[1:].copy()
    ends -= block.data[ends - 1] == 0x0A
    words = np.searchsorted(block.starts, ends) - np.searchsorted(block.starts, starts)
    keep = words > 0
    texts = np.searchsorted(block.offsets, starts[keep], "right") - 1
    return starts[keep], ends[keep], texts


def _within(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same text."""
    return mixed(hashes + texts.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))


def measure(block: Block) -> dict[str, np.ndarray]:
    """The counts and the verdict for every text of a block."""
    n, texts = block.n_words, block.text_of_word
    is_char = block.inside & ((block.data & 0xC0) != 0x80)
    before = np.zeros(len(is_char) + 1, np.int64)
    np.cumsum(is_char, out=before[1:])
    chars = before[block.ends] - before[block.starts]
    out = {"n_words": n, "word_chars": block.word_sums(chars), "n_symbols": block.sums(_SYMBOL[block.data])}

    starts, ends, line_texts = _lines(block)
    _, later = repeated(_within(block.span_hashes(starts, ends), line_texts))
    count = lambda weights: np.bincount(line_texts, weights, len(block))
    out["n_dup_lines"] = count(later).astype(np.int64)

    first, hashes = block.ngrams(3)
    many, _ = repeated(_within(hashes, texts[first]))
    out["n_repeat_words"] = block.word_sums(covered(first[many], 3, len(texts)))
    out["base_failed"] = (n < MIN_WORDS) | (100 * out["n_repeat_words"] > 50 * n)

    whole = np.maximum(out["word_chars"], 1)
    out["dup_line_share"] = count((before[ends] - before[starts]) * later) / whole
    kept = ~out["base_failed"] & (out["dup_line_share"] <= LINE_LIMIT)
    for size, limit in NGRAM_LIMITS.items():
        first, hashes = block.ngrams(size)
        _, later = repeated(_within(hashes, texts[first]))
        share = block.word_sums(chars * covered(first[later], size, len(texts))) / whole
        out[f"dup_{size}gram_share"] = share
        kept &= share <= limit
    return out | {"kept": kept}


def _measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    names = [*_COUNTS, "base_failed", "kept", *_SHARES]
    for texts in batches:
        found = [measure(b) for b in blocks(texts)]
        empty = measure(Block(0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
        yield pa.StructArray.from_arrays([np.concatenate([x[c] for x in found or [empty]]) for c in names], names)


def repetition(text: Column | str) -> Column:
    """A struct of counts, repetition shares and ``kept`` for each text.

    A null or empty text has no words: all counts are 0 and it is not kept.
    Texts of under 50 words, and texts with more than half of their words in
    repeated 3-word runs, fail whatever else they hold.
    """

    @F.arrow_udf(SCHEMA)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _measured(batches)

    return measured.asNondeterministic()(text)


def keep_varied(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass the rules, with their own columns only."""
    scored = docs.select(F.struct("*").alias("row"), repetition(docs[text]).alias("repetition"))
    return scored.filter("repetition.kept").select("row.*")
