"""Fingerprints from improbable features, for finding texts that share long passages.

Every window of ``WINDOW`` bytes has an entropy. Most windows of a corpus have
much the same; the rarer a window's entropy is in the corpus, the more telling the
window. A window that is the rarest among its neighbours often enough becomes a
feature. Features go into Bloom filters of ``FILTER_BITS`` bits, a new filter
starting after every ``FEATURES`` of them, so long texts have longer fingerprints
and still compare part by part. Short texts have too few such windows, so all of
their shorter windows are features. Texts somewhat longer have both kinds, and so
compare with either side.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.ordering import range_of, range_starts
from staffline.llm.words import blocks, mixed, powers, repeated

WINDOW = 32
NEIGHBOURS = 32
# A feature is the rarest window of at least this many runs of NEIGHBOURS windows.
WINS = 12
ENTROPIES = 256
FILTER_BITS = 2048
FEATURES = 128
HASHES = 5
PART_BYTES = 48_000
# Texts under SHORT bytes have short windows as features, and those under BOTH bytes have them as well.
# So do longer ones in which no window stands out.
SHORT = 256
BOTH = 4 * SHORT
SHORT_WINDOW = 8
# Texts are fingerprinted together up to about this size.
BLOCK_BYTES = 1 << 20

_LOG = np.zeros(WINDOW + 1)
_LOG[1:] = np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1))
_GAIN = np.round(np.diff(_LOG) * (1 << 20)).astype(np.int32)  # of one more byte beside c equal ones
_VALUES = np.random.default_rng(977).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def entropies(data: np.ndarray) -> np.ndarray:
    """The entropy of each window of ``data``, in ``ENTROPIES`` steps from none to the most possible."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    after, before, same = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8), np.empty(len(data), bool)
    for lag in range(1, WINDOW):
        equal = np.equal(data[lag:], data[:-lag], out=same[lag:]).view(np.uint8)
        after[:-lag] += equal  # equal bytes among the next ones
        before[lag:] += equal
    seen = np.minimum(before[:WINDOW], np.arange(WINDOW))
    change = np.empty(n, np.int32)
    change[0] = _GAIN[seen].sum()
    change[1:] = _GAIN[before[WINDOW:]] - _GAIN[after[: n - 1]]
    repeats = np.cumsum(change, dtype=np.int64)  # sum of c log c over the bytes' counts
    return (ENTROPIES - 1) - np.clip(repeats * ((ENTROPIES - 1) / (_LOG[WINDOW] * (1 << 20))), 0, ENTROPIES - 1).astype(np.int64)


def ranked_windows(data: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The rank of every window, worked out in parts that fit a processor's cache."""
    parts = [entropies(data[k : k + PART_BYTES + WINDOW - 1]) for k in range(0, len(data) - WINDOW + 1, PART_BYTES)]
    return rank[np.concatenate(parts)] if parts else np.zeros(0, np.int64)


def features(texts: list[bytes], rank: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes of each text's distinct chosen windows and of its distinct short windows, in text order.

    A window is chosen if it ranks lowest, leftmost of equals, in at least
    ``WINS`` runs of neighbours; texts of under ``SHORT`` bytes have none. Short
    windows are all stretches of ``SHORT_WINDOW`` bytes in a text of under ``BOTH``
    bytes or without chosen windows, and all of it if it is shorter still.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    end_of, short = np.repeat(ends, sizes), np.repeat(sizes < SHORT, sizes)
    starts = np.append(True, end_of[1:] != end_of[:-1]) if len(data) else np.zeros(0, bool)

    low = ranked_windows(data, rank) << 32
    low |= np.arange(len(low))
    size = 1
    while size < NEIGHBOURS and len(low) > size:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    runs = np.arange(len(low))
    whole = (runs + NEIGHBOURS + WINDOW - 1 <= end_of[: len(low)]) & ~short[: len(low)] if size == NEIGHBOURS else np.zeros(len(low), bool)
    chosen = np.flatnonzero(np.bincount(low[whole] & 0xFFFFFFFF) >= WINS)

    plain = np.bincount(np.searchsorted(ends, chosen, "right"), minlength=len(texts)) == 0
    small = np.flatnonzero(np.repeat(plain | (sizes < BOTH), sizes))
    small = small[(small + SHORT_WINDOW <= end_of[small]) | starts[small]]

    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=prefix[1:])
    shifts = powers(_INVERSE, len(data) + 1)

    def distinct(at: np.ndarray, size: int) -> list[np.ndarray]:
        hashes = mixed((prefix[np.minimum(at + size, end_of[at])] - prefix[at]) * shifts[at])
        owner = np.searchsorted(ends, at, "right")
        _, later = repeated(mixed(hashes + owner.astype(np.uint64) * np.uint64(_BASE)))
        return np.split(hashes[~later], np.searchsorted(owner[~later], np.arange(1, len(texts))))

    return list(zip(distinct(chosen, WINDOW), distinct(small, SHORT_WINDOW)))


def filters(hashes: np.ndarray) -> np.ndarray:
    """The chain of Bloom filters for features of one kind, one row of bytes each."""
    chain = np.zeros((-(-len(hashes) // FEATURES), FILTER_BITS), bool)
    at = np.arange(len(hashes)) // FEATURES
    for k in range(HASHES):
        chain[at, (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    return np.packbits(chain, axis=1)


def chain_of(chosen: np.ndarray, short: np.ndarray) -> np.ndarray:
    """The filters of a text's chosen windows, then, after an empty filter, those of its short windows if it has any."""
    if not len(short):
        return filters(chosen)
    return np.concatenate([filters(chosen), np.zeros((1, FILTER_BITS // 8), np.uint8), filters(short)])


def kinds(chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filters of chosen windows and those of short ones."""
    for k in range(min(2, len(chain))):  # a text with short windows has one filter of chosen ones at most
        if not chain[k].any():
            return chain[:k], chain[k + 1 :]
    return chain, chain[:0]


_BITS = np.array([bin(b).count("1") for b in range(256)], np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How far two fingerprints agree, from 0 to 1.

    Each filter of the shorter chain takes its best match in the other. A match
    counts the common bits beyond those that filters of unrelated texts share,
    relative to the most possible. Texts compare by their chosen windows if both
    have some, else by their short ones; without a kind in common, one is several
    times as long as the other. Two empty texts are alike; an empty text is like
    no other.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    a, b = next(((x, y) for x, y in zip(kinds(a), kinds(b)) if len(x) and len(y)), (a[:0], b[:0]))
    if not len(a):
        return 0.0
    a, b = sorted((a, b), key=lambda x: (len(x), x.tobytes()))
    ones_a, ones_b = _BITS[a].sum(1, dtype=np.int64), _BITS[b].sum(1, dtype=np.int64)
    total = 0.0
    for row, ones in zip(a, ones_a):
        common = _BITS[row & b].sum(1, dtype=np.int64)
        most = np.minimum(ones, ones_b)
        chance = ones * ones_b / FILTER_BITS
        total += float(np.clip((common - chance) / np.maximum(most - chance, 1), 0, 1).max()) * ones
    return total / float(ones_a.sum())


def rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The rank of each entropy step, 0 for the one that the fewest windows of the corpus have.

    Steps without windows, and windows of one repeated byte, rank last: they tell
    nothing.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENTROPIES, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                within = np.arange(len(block.data)) + WINDOW <= np.repeat(block.offsets[1:], np.diff(block.offsets))
                steps = ranked_windows(block.data, np.arange(ENTROPIES))
                total += np.bincount(steps[within[: len(steps)]], minlength=ENTROPIES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ENTROPIES)), pa.array(total)], ["step", "n"])

    rows = docs.select(text).mapInArrow(counted, "step BIGINT, n BIGINT").groupBy("step").agg(F.sum("n").alias("n")).collect()
    n = np.zeros(ENTROPIES, np.int64)
    for row in rows:
        n[row["step"]] = row["n"]
    telling = (n > 0) & (np.arange(ENTROPIES) > ENTROPIES // 4)
    rank = np.empty(ENTROPIES, np.int64)
    rank[np.lexsort((np.arange(ENTROPIES), n, ~telling))] = np.arange(ENTROPIES)
    return rank


def fingerprints(texts: list[str], rank: np.ndarray) -> list[np.ndarray]:
    """The chain of filters for each text; equal texts have equal chains."""
    return [chain_of(*found) for found in features([t.encode() for t in texts], rank)] if texts else []


SCHEMA = "key BIGINT, n_chars BIGINT, edited_sha256 STRING, fingerprint STRING, edited_fingerprint STRING, near_edited DOUBLE, near_next DOUBLE"


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints every text and an edit of it, whose last half is the start of the next document's text.

    The next document has the next smaller key; after the smallest comes the
    largest. Rows are dealt into ranges of keys. The first row of each range also
    goes to the range before it, so one pass over sorted rows sees every text with
    its successor. Rows with equal keys follow each other in order of their
    texts; null keys come last.
    """
    rank = rarity(docs, text)
    starts = range_starts(docs, key)
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    own = range_of(F.col("key"), starts)
    rows = rows.withColumn("part", own)
    # The largest key of a range is the successor of the smallest one in the range above.
    heads = rows.groupBy("part").agg(F.max("key").alias("key"))
    order = {r["part"]: r["key"] for r in heads.collect()}  # one row per range
    parts = sorted(order, reverse=True)
    above = {order[p]: parts[k - 1] for k, p in enumerate(parts)}
    if not order:
        return docs.sparkSession.createDataFrame([], SCHEMA)
    copied_to = F.lit(None).cast("int")
    known = [(k, p) for k, p in above.items() if k is not None]
    if known:
        copied_to = F.element_at(F.create_map(*(F.lit(x) for pair in known for x in pair)), F.col("key"))
    if None in above:
        copied_to = F.when(F.col("key").isNull(), F.lit(above[None])).otherwise(copied_to)
    places = F.array_compact(F.array(F.struct(F.lit(0).alias("copy"), F.col("part").alias("part")), F.when(copied_to.isNotNull(), F.struct(F.lit(1).alias("copy"), copied_to.alias("part")))))
    dealt = rows.select("key", "text", F.explode(places).alias("place")).select("key", "text", "place.*")
    dealt = dealt.repartitionById(len(starts) + 1, F.col("part") + 1).sortWithinPartitions("part", "copy", F.desc_nulls_last("key"), "text")
    return dealt.select("key", "text", "part", "copy").mapInArrow(_compared(rank), SCHEMA)


def _compared(rank: np.ndarray):
    names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def encoded(chain: np.ndarray) -> str:
        return base64.b64encode(chain.tobytes()).decode()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before this block: its key, text, part, copy mark and fingerprint
        for rows in _in_blocks(batches):
            chains = fingerprints([text for _, text, _, _ in rows], rank)
            rows = ([last] if last else []) + [(*row, chain) for row, chain in zip(rows, chains)]
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[2] == b[2] and not a[3]]
            edits = [a[1][: len(a[1]) - len(a[1]) // 2] + b[1][: len(a[1]) // 2] for a, b in pairs]
            out = [
                (a[0], len(a[1]), hashlib.sha256(edit.encode()).hexdigest(), encoded(a[4]), encoded(chain), likeness(a[4], chain), likeness(a[4], b[4]))
                for (a, b), edit, chain in zip(pairs, edits, fingerprints(edits, rank))
            ]
            last = rows[-1]
            columns = list(zip(*out)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return compared


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    rows, size = [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            rows.append(tuple(value.as_py() for value in row))
            size += len(rows[-1][1])
            if size >= BLOCK_BYTES:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows
