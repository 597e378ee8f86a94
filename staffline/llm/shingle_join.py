"""Links documents whose sets of word shingles are alike, and groups what is linked.

Similar sets share a token near the front of any common order; here rare tokens
come before common ones, so what many texts have in common, such as a shared
passage or the body of a much edited text, seldom gets to the front. Counts of
hashed cells tell how common a token is. A token that few sets have at their front is an index
entry by itself. For sets that start with a frequent token the prefix is extended
until two tokens next to each other must be common to both sets with nothing
between them, and each such pair of neighbours is an entry. Entries therefore
grow with the text, never with the square of a group.

Sets that share an entry are compared with the entry's hub: the set with the fewest
rarer tokens, which among edited copies is the one with the fewest edits of its own,
and so the one that most of the others are like. Those that are alike join its group. Sets of one entry that are still in different groups
may yet be alike. They all meet once at the group of the entry's hub, however many entries
they have in common, so no link between groups is missed. A comparison first looks at the
parities of the sets, a few bytes that tell how much two sets differ at least; sets that
meet at a group are joined only if their parities allow it. It takes the whole sets of the
few pairs that are left. Documents with equal sets are one node from the start.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.components import components
from staffline.llm.memory import small_batches
from staffline.llm.words import blocks
from staffline.session import stage

# A token is frequent if more than this many documents have it in their prefix.
FREQUENT = 64
# Cells in which tokens are counted, and the parts in which the counts are added up. Every task holds a byte per cell.
CELLS = 1 << 20
PARTS = 64
# A token counts as frequent without being looked up if its cell has more than 2 ** HOT_BITS
# occurrences, and 2 ** HOT_FACTOR times as many as the median cell.
HOT_BITS, HOT_FACTOR = 16, 6
# 64-bit numbers of parities by which a hub is first compared with the sets of its entries.
MARKS = 4


def commonness(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """For each cell of tokens, the bits of the number of times that all texts have them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for block in blocks(batch.column(0), fold_case=True):
                np.add.at(total, (block.ngrams(words)[1] % np.uint64(CELLS)).astype(np.int64), 1)
        parts = [zlib.compress(part.tobytes(), 1) for part in np.split(total, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.uint32).astype(np.int64)
        bits = [np.frexp(n.astype(float))[1].astype(np.uint8).tobytes() for n in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(bits, pa.binary())], ["part", "counts"])

    schema = "part INT, counts BINARY"
    found = docs.select(text).mapInArrow(counted, schema).repartition(PARTS, "part").mapInArrow(added, schema).collect()
    bits = np.zeros((PARTS, CELLS // PARTS), np.uint8)
    for part, counts in found:
        bits[part] = np.frombuffer(counts, np.uint8)
    return bits.ravel()


def rare_first(tokens: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The tokens in order of how common they are, each with that in its upper 6 bits."""
    common = bits[(tokens % np.uint64(CELLS)).astype(np.int64)].astype(np.uint64)
    return np.sort((common << np.uint64(58)) | (tokens >> np.uint64(6)))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``words`` words, A-Z read as a-z.

    A text with fewer words has one run, all of them; one without words has none.
    """
    for block in blocks(texts, fold_case=True):
        first, hashes = block.ngrams(words)
        cuts = np.searchsorted(first, block.word_offsets)
        for k, n in enumerate(block.n_words):
            if 0 < n < words:
                own = block.word_hashes[block.word_offsets[k] : block.word_offsets[k + 1]]
                yield np.frombuffer(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), np.uint64)
            else:
                yield np.unique(hashes[cuts[k] : cuts[k + 1]])


def _extended_length(n: int, percent: int) -> int:
    """Tokens among which two alike sets have two common neighbours.

    Alike sets differ in ``d`` tokens at most, so one of the first ``d + 1`` gaps
    between common tokens holds no other token.
    """
    return 2 * (n * (100 - percent) // percent) + 2


def parities(tokens: np.ndarray) -> bytes:
    """For each of a power of two of cells, whether an odd number of tokens fall into it.

    Two sets differ in at least as many tokens as their parities differ in cells.
    There are 64 cells or more, and more than tokens in the set, so that few of the
    tokens that differ share a cell and hide each other.
    """
    cells = 1 << max(6, len(tokens).bit_length())
    counts = np.bincount((tokens & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(bool), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """How many tokens are in only one of two sets, at least."""
    a, b = sorted((a, b), key=len)
    longer = np.frombuffer(b, np.uint8).reshape(-1, len(a))  # cells of the shorter one, several times
    return int.from_bytes((np.bitwise_xor.reduce(longer, axis=0) ^ np.frombuffer(a, np.uint8)).tobytes(), "little").bit_count()


def mark(tokens: np.ndarray) -> np.ndarray:
    """The parities of a set over 64 * ``MARKS`` cells, as signed 64-bit numbers."""
    cells = 64 * MARKS
    counts = np.bincount((tokens % np.uint64(cells)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(bool), bitorder="little").view(np.int64)


def _sets_of(docs: DataFrame, key: str, text: str, words: int, percent: int, commonness: np.ndarray) -> DataFrame:
    """For each row its set's size, hash (``node``), parities, and first tokens; the latter once per batch and set."""
    bits = docs.sparkSession.sparkContext.broadcast(commonness)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, odd, marks, fronts, seen = [], [], [], [], [], set()
            for tokens in shingle_sets(batch.column("text"), words):
                node = int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)
                new = len(tokens) and node not in seen
                seen.add(node)
                sizes.append(len(tokens))
                nodes.append(node)
                odd.append(parities(tokens) if new else None)
                marks.append(mark(tokens) if new else None)
                fronts.append(rare_first(tokens, bits.value)[: _extended_length(len(tokens), percent)].view(np.int64) if new else None)
            arrays = [batch.column("key"), batch.column("row"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(odd, pa.binary()), *(pa.array(x, pa.list_(pa.int64())) for x in (marks, fronts))]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "row", "n", "node", "odd", "mark", "front"])

    return _identified(docs, key, text).mapInArrow(rows, "key BIGINT, row BIGINT, n BIGINT, node BIGINT, odd BINARY, mark ARRAY<BIGINT>, front ARRAY<BIGINT>")


def _identified(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).cast("bigint").alias("key"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))


def _entries(rows: DataFrame, percent: int, hot: int) -> DataFrame:
    """Index entries that at least two nodes have: ``entry``, ``node``, and the entry's ``hub``.

    Tokens with ``hot`` or more in their upper 6 bits are taken as frequent.
    """
    fronts = rows.filter("front IS NOT NULL").select("node", "n", "front")
    # Among so many tokens two alike sets have one in common.
    short = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    start = F.slice("front", F.lit(1), short.cast("int"))
    common = lambda token: F.shiftrightunsigned(token, 58) >= hot
    singles = _shared(fronts.select("node", F.posexplode(F.filter(start, lambda t: ~common(t))).alias("at", "entry")))
    singles = stage(singles, "shingle-singles")
    frequent = singles.filter("frequent").select("node").unionByName(fronts.filter(F.exists(start, common)).select("node"))
    frequent = stage(frequent.distinct(), "shingle-extended")
    extended = fronts.join(frequent, "node", "left_semi").filter(F.size("front") > 1)
    neighbours = F.transform(F.sequence(F.lit(1), F.size("front") - 1), lambda k: F.xxhash64(F.get("front", k - 1), F.get("front", k)))
    pairs = _shared(extended.select("node", F.posexplode(neighbours).alias("at", "entry")))
    return singles.filter("NOT frequent").unionByName(pairs).drop("frequent")


def _shared(entries: DataFrame) -> DataFrame:
    """The entries of at least two nodes, whether more than ``FREQUENT`` have them, and their hubs: the node that has it nearest to the front."""
    in_order = entries.repartition("entry").sortWithinPartitions("entry", "at", "node").select("entry", "node")
    return in_order.mapInArrow(_with_hubs(FREQUENT), "entry BIGINT, node BIGINT, hub BIGINT, frequent BOOLEAN")


def _with_hubs(limit: int):
    """Makes a function that reads entries in order; those of more than ``limit`` nodes are frequent.

    Of an entry that may go on in the next batch, ``limit`` nodes are held at most.
    Columns of whole numbers after ``entry`` and ``node`` stay with their rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = names = None
        hub = None  # of the held entry, once it has proved frequent and its first nodes are written
        for batch in batches:
            names = batch.schema.names
            rows = np.stack([column.to_numpy() for column in batch.columns])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            # Copies of a set in several batches stand next to each other.
            rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))] if rows.shape[1] else rows
            if not rows.shape[1]:
                continue
            last = int(np.searchsorted(rows[0], rows[0, -1]))
            starts = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
            hubs = rows[1, starts]
            if hub is not None:
                hubs[0] = hub
            sizes = np.diff(np.append(starts, rows.shape[1]))
            frequent = sizes > limit
            frequent[0] |= hub is not None
            done = last
            if frequent[-1]:  # written as it comes, up to the last node, by which the next batch is told to go on
                done = rows.shape[1] - 1
            hub = hubs[-1] if frequent[-1] else None
            kept = np.repeat((sizes > 1) | frequent, sizes)[:done]
            yield _hubbed(names, rows[:, :done][:, kept], np.repeat(hubs, sizes)[:done][kept], np.repeat(frequent, sizes)[:done][kept])
            held = rows[:, done:]
        n = 0 if held is None else held.shape[1]
        if n > 1 or hub is not None:
            yield _hubbed(names, held, np.full(n, held[1, 0] if hub is None else hub), np.full(n, hub is not None))

    return read


def _hubbed(names: list[str], rows: np.ndarray, hubs: np.ndarray, frequent: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(hubs), pa.array(frequent)], [*names, "hub", "frequent"])


class _Verifier:
    """Tells which pairs of nodes are alike; reads each document's whole set once."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, words: int, percent: int):
        self.docs, self.nodes, self.words, self.percent = docs, nodes, words, percent
        self.sets: DataFrame | None = None

    def alike(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` whose sets reach the similarity."""
        close = _joined(pairs, self.nodes.select("node", F.struct("n", "odd").alias("set")))
        close = stage(close.filter(self._may_be_alike()("left", "right")).select("a", "b"), "shingle-close")
        wanted = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        if self.sets is not None:
            wanted = wanted.join(self.sets.select("node"), "node", "left_anti")
        wanted = stage(self.nodes.select("node", "row").join(wanted, "node", "left_semi"), "shingle-wanted")
        new = stage(self._whole_sets(wanted), "shingle-sets")
        self.sets = new if self.sets is None else self.sets.unionByName(new)
        return _joined(close, self.sets).filter(self._are_alike()("left", "right")).select("a", "b")

    def _whole_sets(self, wanted: DataFrame) -> DataFrame:
        words = self.words

        @F.arrow_udf("BINARY")
        def whole(texts: pa.Array) -> pa.Array:
            return pa.array([tokens.tobytes() for tokens in shingle_sets(texts, words)], pa.binary())

        return self.docs.join(wanted, "row").select("node", whole("text").alias("set"))

    def _may_be_alike(self):
        percent = self.percent

        @F.arrow_udf("BOOLEAN")
        def close(left: pa.Array, right: pa.Array) -> pa.Array:
            sizes = left.field("n").to_numpy() + right.field("n").to_numpy()
            differ = [least_difference(x.as_py(), y.as_py()) for x, y in zip(left.field("odd"), right.field("odd"))]
            return pa.array(np.array(differ, np.int64) * (100 + percent) <= (100 - percent) * sizes)

        return close

    def _are_alike(self):
        percent = self.percent

        @F.arrow_udf("BOOLEAN")
        def alike(left: pa.Array, right: pa.Array) -> pa.Array:
            out = []
            for x, y in zip(left, right):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * common >= percent * (len(x) + len(y) - common))
            return pa.array(out, pa.bool_())

        return alike


def _joined(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each pair with the sets of both; ``b`` comes first, as many pairs have the same ``a``."""
    right = sets.select(F.col("node").alias("b"), F.col("set").alias("right"))
    left = sets.select(F.col("node").alias("a"), F.col("set").alias("left"))
    return pairs.join(right, "b").join(left, "a")


def group_alike(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its ``key``, the size ``n_shingles`` of its set, and ``component``, the smallest key it is linked to.

    Documents link if their sets have at least ``percent`` of their union in
    common; links carry over. Texts without words are linked to nothing. Rows
    with equal keys are taken as one document. A null key is linked by its text,
    and has a null component if no other key is in its group.
    """
    return _grouped(docs, words, percent, key, text).drop("row")


def _grouped(docs: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    """As ``group_alike``, with the hash ``row`` of each row's key and text."""
    # Whole sets go to Python workers in pairs.
    with small_batches(docs.sparkSession):
        return _linked_groups(docs, words, percent, key, text)


def _linked_groups(docs: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    bits = commonness(docs, text, words)
    hot = max(HOT_BITS, int(np.median(bits)) + HOT_FACTOR) + 1
    rows = stage(_sets_of(docs, key, text, words, percent, bits), "shingle-fronts")
    nodes = stage(rows.filter("n > 0").groupBy("node").agg(F.min("key").alias("key"), F.min("row").alias("row"), F.max("n").alias("n"), F.max("odd").alias("odd"), F.max("mark").alias("mark")), "shingle-nodes")
    entries = stage(_entries(rows, percent, hot), "shingle-entries")
    verify = _Verifier(_identified(docs, key, text), nodes, words, percent)

    hubs = nodes.select(F.col("node").alias("a"), F.col("n").alias("m"), F.col("mark").alias("other"))
    stars = entries.filter("node != hub").select(F.col("hub").alias("a"), "node").distinct().join(nodes.select("node", "n", "mark"), "node")
    stars = stars.join(hubs, "a").filter(_marks_allow(percent)).select("a", F.col("node").alias("b"))
    linked = stage(verify.alike(stars), "shingle-links")
    groups = stage(components(linked), "shingle-groups")

    cross = _between_groups(entries, groups, nodes, percent)
    linked = linked.unionByName(verify.alike(cross))

    same_key = nodes.groupBy("key").agg(F.min("node").alias("a"), F.collect_set("node").alias("all")).filter(F.col("key").isNotNull() & (F.size("all") > 1))
    linked = linked.unionByName(same_key.select("a", F.explode("all").alias("b")).filter("a != b"))
    groups = components(linked).join(nodes.select("node", "key"), "node")
    least = groups.groupBy("component").agg(F.min("key").alias("least"))
    groups = groups.join(least, "component").select("node", "least")
    firsts = nodes.select("node", F.col("key").alias("first"))
    found = rows.select("key", "row", "n", "node").join(firsts, "node", "left").join(groups, "node", "left")
    return found.select("key", "row", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("least", "first")).otherwise(F.col("key")).alias("component"))


def _between_groups(entries: DataFrame, groups: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups that share an entry and whose parities allow them to be alike.

    Nodes meet at the group of an entry's hub (``at``), once for all entries with hubs in that group.
    """
    grouped = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    met = entries.select("node", "hub").distinct().join(grouped("node"), "node", "left").join(grouped("hub"), "hub", "left")
    met = met.select("node", F.coalesce("node_group", "node").alias("own"), F.coalesce("hub_group", "hub").alias("at")).distinct()
    met = stage(met, "shingle-meetings")
    strangers = met.filter("own != at")
    met = met.join(strangers.select("at").distinct(), "at", "left_semi")
    sized = nodes.join(met.select("node").distinct(), "node", "left_semi").select("node", "n", _folded(percent)("odd").alias("folds"))
    sized = sized.select("node", "n", F.posexplode("folds").alias("fold", "odd")).withColumn("cells", F.size("odd"))
    sized = stage(sized, "shingle-parities")
    left = strangers.join(sized, "node").select("at", "cells", F.col("node").alias("a"), F.col("own").alias("a_own"), F.col("n").alias("m"), F.col("fold").alias("a_fold"), F.col("odd").alias("other"))
    pairs = left.join(met.join(sized, "node"), ["at", "cells"])
    # The parities of one set at least are taken as they are, and two strangers in one order only.
    pairs = pairs.filter("own != a_own AND (own = at OR a < node) AND (fold = 0 OR a_fold = 0)")
    differ = F.aggregate(F.zip_with("odd", "other", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return pairs.filter(_can_be_alike(differ, percent)).select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()


def _folded(percent: int):
    """Makes a function that gives parities as 64-bit numbers, then over half the cells, as far down as alike sets can have them."""
    times = (-(-100 // percent) - 1).bit_length()

    @F.arrow_udf("ARRAY<ARRAY<BIGINT>>")
    def folded(odd: pa.Array) -> pa.Array:
        out = []
        for one in odd:
            folds = [np.frombuffer(one.as_py(), np.int64)]
            while len(folds) <= times and len(folds[-1]) > 1:
                folds.append(np.bitwise_xor(*np.split(folds[-1], 2)))
            out.append(folds)
        return pa.array(out, pa.list_(pa.list_(pa.int64())))

    return folded


def _marks_allow(percent: int):
    """Whether sets of ``n`` and ``m`` tokens with the parities ``mark`` and ``other`` can be alike at all."""
    return _can_be_alike(sum(F.bit_count(F.get("mark", F.lit(k)).bitwiseXOR(F.get("other", F.lit(k)))) for k in range(MARKS)), percent)


def _can_be_alike(differ, percent: int):
    """Whether sets of ``n`` and ``m`` tokens that differ in ``differ`` or more can be alike."""
    sizes = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    return sizes & (differ * (100 + percent) <= (100 - percent) * (F.col("n") + F.col("m")))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest key, with its own columns.

    Rows with equal keys are one document and stay together; a row with a null key
    is known by its text, and stays if its group has no other key.
    """
    groups = _grouped(docs, words, percent, key, text)
    of_null = F.when(F.col("key").isNull(), F.col("row"))
    kept = groups.filter(F.col("key").eqNullSafe(F.col("component"))).select(F.col("key").alias("__key"), of_null.alias("__row")).distinct()
    row = F.when(docs[key].isNull(), F.xxhash64(docs[key], docs[text]))
    return docs.join(kept, docs[key].cast("bigint").eqNullSafe(F.col("__key")) & row.eqNullSafe(F.col("__row")), "left_semi")
