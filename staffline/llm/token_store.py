"""A compact store of token ids: canonical Huffman codes, written in document order.

The ids of all documents are counted first; the counts give one code of at most
``MAX_BITS`` bits for every id of the vocabulary. A store is a folder with two
Parquet tables:

* ``code``: one row per code length of an id (``id``, ``length``); canonical codes
  follow from the lengths alone.
* ``blocks``: one row per document in ascending key order, holding its code
  words as one bit string (``bits``), the number of ids, and the bit offset of
  every ``STEP``-th id. Each row decodes without any other, and each offset is a
  place to start from.

The decoder looks up the next ``MAX_BITS`` bits in a table and moves all offsets
of many documents forward together, one id at a time.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffline.llm.memory import Remembered
from staffline.llm.ordering import range_of, range_starts, running_totals
from staffline.llm.words import utf8
from staffline.session import fresh_folder, stage

MAX_BITS = 20
STEP = 128
# Ids decoded together; bounds a worker's memory.
DECODED_AT_ONCE = 1 << 20
# Words of letters that have one code point each in both cases, and marks behind them.
_MARKS = "!#$%&*,.:;?"
_PLAIN = re.compile(f"([A-Za-zÀ-ÖØ-öø-þ]+)([{_MARKS}]*)")


class WordTokenizer:
    """A tokenizer whose tokens never reach over white space, asked once per distinct word."""

    def __init__(self, model: bytes):
        self.library = Tokenizer.from_buffer(model)
        self.library.no_truncation()
        self.library.no_padding()
        self.words = Remembered(self.encode_word)
        self.merges = self.library.model
        self.letters = self._plain_letters()

    def _plain_letters(self) -> dict[int, str]:
        """What the merge step is given for each letter of ``_PLAIN``; empty if it depends on what is beside it."""
        normalizer, splitter = self.library.normalizer, self.library.pre_tokenizer

        def parts(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

        letters = [c for c in map(chr, range(256)) if c.isalpha() and _PLAIN.fullmatch(c)]
        alone = [parts(c) for c in letters]
        together = ["".join(part for found in alone for part in found)]
        if any(len(found) != 1 for found in alone) or parts("".join(letters)) != together:
            return {}
        if any(parts("a" + mark) != parts("a") + parts(mark) for mark in _MARKS):
            return {}
        return {ord(c): found for c, (found,) in zip(letters, alone)}

    def encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.letters and (plain := _PLAIN.fullmatch(text)):
            if plain[2]:
                return self.words[plain[1].encode()] + self.words[plain[2].encode()]
            ids = [token.id for token in self.merges.tokenize(text.translate(self.letters))]
        else:
            ids = self.library.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.replace(b"\n", b" ").split(b" ")))


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(model: bytes) -> WordTokenizer:
    key = hashlib.sha256(model).hexdigest()
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(model)
    return _tokenizers[key]


def tokenize(text: Column | str, tokenizer_file: str, end_id: int) -> Column:
    """The ids of each text and ``end_id`` as little-endian 32-bit integers; a null text is empty."""
    model = Path(tokenizer_file).read_bytes()
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("BINARY")
    def tokenized(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = tokenizer(model)
        for texts in batches:
            data, offsets = utf8(texts)
            yield pa.array([words.encode(data[a:b].tobytes()) + end for a, b in zip(offsets, offsets[1:])], pa.binary())

    return tokenized.asNondeterministic()(text)


def count_ids(tokens: DataFrame, ids: str) -> dict[int, int]:
    """How often each id occurs in all documents; one entry per id of the vocabulary at most."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(binary(batch.column(0))[0], "<u4"))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = tokens.select(ids).mapInArrow(counted, "id BIGINT, n BIGINT").groupBy("id").agg(F.sum("n").alias("n"))
    return {row["id"]: row["n"] for row in rows.collect()}


def code_lengths(counts: dict[int, int], max_bits: int = MAX_BITS) -> dict[int, int]:
    """Bits per id: the best prefix code whose words have at most ``max_bits`` bits.

    In each of ``max_bits`` rounds the cheapest packages of the round before are
    paired and merged with the ids; an id's length is the number of chosen
    packages that hold it.
    """
    if len(counts) > 1 << max_bits:
        raise ValueError(f"{len(counts)} ids need more than {max_bits} bits")
    if len(counts) < 2:
        return dict.fromkeys(counts, 1)
    ids = sorted(counts, key=lambda i: (counts[i], i))
    weights = np.array([counts[i] for i in ids], np.int64)
    rounds, packages = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        rounds.append(order < len(ids))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(len(ids), np.int64), 2 * len(ids) - 2
    for is_id in reversed(rounds):
        singles = int(is_id[:take].sum())
        lengths[:singles] += 1
        take = 2 * (take - singles)
    return {i: int(n) for i, n in zip(ids, lengths)}


class Code:
    """Canonical code words: shorter ones first, equal lengths in order of id."""

    def __init__(self, lengths: dict[int, int]):
        lengths = lengths or {0: 1}  # a store without documents
        order = sorted(lengths, key=lambda i: (lengths[i], i))
        self.ids = np.array(order, np.uint32)
        bits = np.array([lengths[i] for i in order], np.int64)
        starts = np.zeros(len(order), np.int64)  # of each word's share of the decoding table
        np.cumsum((1 << (MAX_BITS - bits))[:-1], out=starts[1:])
        size = int(max(order, default=0)) + 1
        self.length, self.word = np.zeros(size, np.int64), np.zeros(size, np.uint64)
        self.length[self.ids], self.word[self.ids] = bits, (starts >> (MAX_BITS - bits)).astype(np.uint64)
        self.table = np.repeat(np.arange(len(order)), 1 << (MAX_BITS - bits))
        self.table = np.pad(self.table, (0, (1 << MAX_BITS) - len(self.table)))
        self.table_ids, self.table_bits = self.ids[self.table], bits[self.table]

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The code words of ``ids`` as one bit string, and the bit offset of every ``STEP``-th id."""
        bits = self.length[ids]
        at = np.cumsum(bits) - bits
        cell, shift = at >> 5, (64 - (at & 31) - bits).astype(np.uint64)
        spread = self.word[ids] << shift  # over this 32-bit cell and the next
        first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        cells = np.zeros(int(cell[-1]) + 2, np.uint64)
        cells[cell[first]] = np.add.reduceat(spread >> np.uint64(32), first)
        cells[cell[first] + 1] += np.add.reduceat(spread & np.uint64(0xFFFFFFFF), first)
        return cells.astype(">u4").tobytes()[: int(at[-1] + bits[-1] + 7) // 8], at[::STEP].astype("<u4")

    def decode(self, data: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Decodes from many bit offsets at once; row k holds ``left[k]`` ids."""
        data = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
        windows = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        out, at = np.zeros((STEP, len(at)), np.uint32), at.copy()
        for k in range(int(left.max(initial=0))):
            np.minimum(at, 8 * len(windows) - 8, out=at)  # offsets past their last id
            found = (windows[at >> 3] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32)) & np.uint32((1 << MAX_BITS) - 1)
            out[k] = self.table_ids[found]
            at += self.table_bits[found]
        return out.T[np.arange(STEP) < left[:, None]]


def binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of an Arrow binary array without nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def write_store(tokens: DataFrame, folder: str, key: str, ids: str) -> None:
    """Writes the ids of every row as a store under ``folder``, in ascending order of an integer key."""
    spark = tokens.sparkSession
    # The ids are read for the counts and again for the code, but found only once.
    scratch = fresh_folder(spark, "token-ids")
    tokens.select(key, ids).write.option("compression", "zstd").parquet(scratch)
    tokens = spark.read.parquet(scratch)
    lengths = code_lengths(count_ids(tokens, ids))
    spark.createDataFrame([*lengths.items()], "id BIGINT, length INT").coalesce(1).write.parquet(f"{folder}/code")

    @F.arrow_udf("n BIGINT, offsets BINARY, bits BINARY")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        code = Code(lengths)
        for batch in batches:
            data, offsets = binary(batch)
            rows = [code.encode(np.frombuffer(data[a:b], "<u4")) for a, b in zip(offsets, offsets[1:])]
            arrays = [pa.array(np.diff(offsets) // 4), pa.array([x.tobytes() for _, x in rows], pa.binary()), pa.array([x for x, _ in rows], pa.binary())]
            yield pa.StructArray.from_arrays(arrays, ["n", "offsets", "bits"])

    starts = range_starts(tokens, key)
    blocks = tokens.select(F.col(key).alias("key"), packed.asNondeterministic()(ids).alias("block")).select("key", "block.*")
    blocks = blocks.withColumn("part", range_of(F.col("key"), starts))
    blocks.repartitionById(len(starts) + 1, F.col("part") + 1).sortWithinPartitions("part", "key").write.parquet(f"{folder}/blocks")


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Decodes a store: ``key``, ``part`` (its range of keys), the number of ids and ``ids`` as little-endian 32-bit integers."""
    lengths = {row["id"]: row["length"] for row in spark.read.parquet(f"{folder}/code").collect()}

    @F.arrow_udf("BINARY")
    def unpacked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        code = Code(lengths)
        for batch in batches:
            counts = batch.field("n").to_numpy()
            cuts = [0, *np.flatnonzero(np.diff(np.cumsum(counts) // DECODED_AT_ONCE)) + 1, len(batch)]
            yield pa.concat_arrays([_decoded(code, batch.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if b > a] or [pa.array([], pa.binary())])

    stored = spark.read.parquet(f"{folder}/blocks")
    return stored.select("key", "part", "n", unpacked(F.struct("n", "offsets", "bits")).alias("ids"))


def _decoded(code: Code, rows: pa.StructArray) -> pa.Array:
    counts = rows.field("n").to_numpy()
    data, starts = binary(rows.field("bits"))
    offsets, _ = binary(rows.field("offsets"))
    lanes = -(-counts // STEP)
    lane = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    left = np.minimum(np.repeat(counts, lanes) - lane * STEP, STEP)
    at = np.frombuffer(offsets.tobytes(), "<u4").astype(np.int64) + 8 * np.repeat(starts[:-1], lanes)
    ids = code.decode(data, at, left).astype("<u4").tobytes()
    ends = 4 * np.cumsum(counts)
    return pa.array([ids[b - 4 * n : b] for n, b in zip(counts, ends)], pa.binary())


def store_summary(store: DataFrame) -> DataFrame:
    """For each row of a decoded store: the ids of all rows before it, their number and their checksum."""
    rows = stage(store.select("key", "part", "n", F.crc32("ids").alias("ids_crc32")), "token-counts")
    return running_totals(rows, "n", "part", ["key"], name="start").select("key", "start", F.col("n").alias("n_tokens"), "ids_crc32")
