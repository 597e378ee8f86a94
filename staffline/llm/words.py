"""Words, n-grams and their hashes for many texts at once, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All functions work on blocks: the UTF-8 bytes of
consecutive texts with their offsets, taken from Arrow without copying. A block
holds about ``BLOCK_BYTES`` of text (or one longer text), so memory does not
depend on how many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

# Hashes are polynomials in _BASE over one random 64-bit value per byte, modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64; kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@dataclass
class Block:
    """Texts ``first`` to ``first + len(block) - 1`` of an Arrow array."""

    # For each byte, whether it separates words; a kind of block with other words has its own.
    separator = _SEPARATOR

    first: int
    data: np.ndarray
    offsets: np.ndarray
    fold_case: bool = False

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def inside(self) -> np.ndarray:
        """For each byte, whether it belongs to a word."""
        return ~self.separator[self.data]

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        inside, n = self.inside, len(self.data)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < n)]  # words end where a text ends
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @property
    def starts(self) -> np.ndarray:
        """Byte position at which each word starts."""
        return self._bounds[0]

    @property
    def ends(self) -> np.ndarray:
        """Byte position behind each word."""
        return self._bounds[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    @cached_property
    def _prefix_hashes(self) -> np.ndarray:
        values = (_FOLDED_VALUES if self.fold_case else _BYTE_VALUES)[self.data]
        values *= powers(_BASE, len(values))
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=out[1:])
        return out

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span of bytes; equal spans have equal hashes."""
        raw = self._prefix_hashes[ends] - self._prefix_hashes[starts]
        return mixed(raw * powers(_BASE_INVERSE, len(self.data) + 1)[starts] + (ends - starts).astype(np.uint64))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words that lies within one text."""
        total = len(self.starts)
        if total < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        hashes = np.zeros(total - n + 1, np.uint64)
        for k in range(n):
            hashes *= np.uint64(_BASE)
            hashes += self.word_hashes[k : k + len(hashes)]
        first = np.arange(len(hashes))
        whole = first + n <= self.word_offsets[1:][self.text_of_word[: len(hashes)]]
        return first[whole], mixed(hashes[whole])

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """For each text, the sum of a value held for every byte."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])

    def word_sums(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of a value held for every word."""
        total = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return np.diff(total[self.word_offsets])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of an Arrow string array; a null counts as empty."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    if texts.null_count:
        return utf8(texts.fill_null(""))
    return data, offsets


def blocks(texts: pa.Array, fold_case: bool = False, block_bytes: int = BLOCK_BYTES, kind: type[Block] = Block) -> Iterator[Block]:
    """Cuts an Arrow string array into blocks of a kind; ``fold_case`` hashes A-Z as a-z."""
    if not len(texts):
        return
    data, offsets = utf8(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield kind(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], fold_case)
        first = last


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    many, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    many[order[1:]] = same
    many[order[:-1]] |= same
    return many, later


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a span of ``length`` that begins at one of ``starts``."""
    change = np.zeros(total + length + 1, np.int32)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change[:total]) > 0
