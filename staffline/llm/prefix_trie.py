"""A trie of conversations: which openings are shared, by how many, and what sharing them saves.

A node is a distinct sequence of first turns, from the root, which has none. Each
prefix of a conversation has a digest that chains the one before it. A count-min
sketch of the digests screens them: an estimate of one proves that no other
conversation has the prefix, so from there on the conversation is a branch by itself,
whose nodes are written where it lies. Only prefixes that may be shared are shuffled
and counted exactly; a wrong guess of the sketch costs a few rows, never a result.

Figures of a node's subtree come from its members: every node is charged to its
smallest member, whose other prefixes are the node's ancestors.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.session import stage

# The sketch has so many cells for each prefix, within these powers of two, in each of ``ROWS`` rows.
CELLS_PER_PREFIX = 8
CELL_BITS = (16, 25)
ROWS = 2
# The sketch is added up in so many parts.
PARTS = 16
# Members that end at a node are hashed in runs of up to 2 ** RUN_BITS neighbouring ids.
RUN_BITS = 16


def conversation_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each conversation: its ``key``, and ``turns`` with ``role`` and ``text``, by turn number.

    A missing number comes first, a missing role or text is empty; turns with one
    number are ordered by role and text. Turns without a key belong to no conversation.
    """
    row = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(row))
    return turns.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation the digests of all its prefixes, the empty one first, and the bytes of their last texts."""
    for batch in batches:
        digests, sizes = [], []
        for turns in batch.column("turns").to_pylist():
            chain, lengths = [bytes(16)], [0]
            for turn in turns or ():
                role, text = turn["role"].encode(), turn["text"].encode()
                chain.append(hashlib.blake2b(b"%b%d:%b%b" % (chain[-1], len(role), role, text), digest_size=16).digest())
                lengths.append(len(text))
            digests.append(chain)
            sizes.append(lengths)
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(digests, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))], ["key", "digests", "sizes"])


def _cells(digests: pa.Array, bits: int) -> list[np.ndarray]:
    """The cell of each digest in each row of the sketch."""
    whole = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, ROWS)
    return [(whole[:, row] >> np.uint64(64 - bits)).astype(np.int64) for row in range(ROWS)]


def shared_cells(chains: DataFrame, bits: int) -> np.ndarray:
    """For each row of the sketch, one bit for each cell: whether it counted more than one prefix."""
    size = (1 << bits) // PARTS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ROWS, 1 << bits), np.uint8)  # 0, 1, or 2 for more
        for batch in batches:
            for row, cells in enumerate(_cells(batch.column(0).flatten(), bits)):
                cells, n = np.unique(cells, return_counts=True)
                total[row, cells] = np.minimum(total[row, cells] + n, 2)
        yield _packed(dict(enumerate(total.reshape(ROWS, PARTS, size).swapaxes(0, 1))))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[part] = np.minimum(total.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.uint8), 2)
        yield _packed({part: np.packbits(counts > 1, bitorder="little") for part, counts in total.items()})

    schema = "part INT, counts BINARY"
    found = chains.select("digests").mapInArrow(counted, schema).repartition(PARTS, "part").mapInArrow(added, schema).collect()
    out = np.zeros((PARTS, ROWS, size // 8), np.uint8)
    for part, counts in found:
        out[part] = np.frombuffer(zlib.decompress(counts), np.uint8).reshape(ROWS, -1)
    return out.swapaxes(0, 1).reshape(ROWS, -1)


def _packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array([zlib.compress(p.tobytes(), 1) for p in parts.values()], pa.binary())], ["part", "counts"])


def _screened(chains: DataFrame) -> DataFrame:
    """Adds ``last``, the depth of each conversation's last prefix that may be shared."""
    n = chains.agg(F.sum(F.size("digests"))).first()[0] or 0
    bits = min(max((CELLS_PER_PREFIX * n).bit_length(), CELL_BITS[0]), CELL_BITS[1])
    sketch = chains.sparkSession.sparkContext.broadcast(shared_cells(chains, bits))

    @F.arrow_udf("INT")
    def last(digests: pa.Array) -> pa.Array:
        prefixes = digests.flatten()
        shared = np.ones(len(prefixes), bool)
        for row, cells in enumerate(_cells(prefixes, bits)):
            shared &= (sketch.value[row, cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
        starts = digests.offsets.to_numpy() - digests.offsets[0].as_py()
        shared[starts[:-1]] = True  # the root belongs to all
        alone = np.flatnonzero(np.append(~shared, True))
        ends = np.minimum(alone[np.searchsorted(alone, starts[:-1])], starts[1:])
        return pa.array(ends - starts[:-1] - 1, pa.int32())

    return chains.withColumn("last", last("digests"))


def _ends_hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's run texts, which come in order; one state at a time is in memory."""
    node, state = None, None
    for batch in batches:
        done = []
        for digest, run in zip(batch.column("digest").to_pylist(), batch.column("ids").to_pylist()):
            if digest == node:
                state.update(b"," + run.encode())
                continue
            if node is not None:
                done.append((node, state.hexdigest()))
            node, state = digest, hashlib.sha256(run.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], ["digest", "ends"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["digest", "ends"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations`` (``key``, ``turns`` of ``role`` and ``text``; keys are distinct).

    For each node: ``key``, its smallest member; ``depth``; ``parent``, the smallest
    member of its parent (null for the root); the members ``n_convs``; ``n_children``;
    ``n_leaves``, nodes without children in its subtree, itself included;
    ``saved_bytes``, the bytes of last texts in the subtree that members after the
    first need not store again; ``ends``, the SHA-256 of the ascending, comma-joined
    keys of members that end there. No conversations give no nodes.
    """
    chains = stage(conversations.select(F.col("key").cast("bigint").alias("key"), "turns").mapInArrow(_chained, "key BIGINT, digests ARRAY<BINARY>, sizes ARRAY<BIGINT>"), "trie-chains")
    rows = stage(_screened(chains).select("key", "last", (F.size("digests") - 1).alias("depth"), F.slice("digests", F.lit(1), F.col("last") + 1).alias("digests"), F.slice("sizes", F.lit(1), F.col("last") + 1).alias("sizes")), "trie-screened")

    members = rows.select("key", "last", F.col("depth").alias("end"), "digests", F.posexplode("digests").alias("depth", "digest"), "sizes")
    members = members.select("key", "depth", "digest", F.when(F.col("depth") > 0, F.get("digests", F.col("depth") - 1)).alias("parent"), F.get("sizes", F.col("depth")).alias("size"), (F.col("end") == F.col("depth")).alias("ends"), (F.col("end") > F.col("last")).alias("branches"), (F.col("depth") == F.col("last")).alias("deepest"))
    nodes = members.groupBy("digest", "parent", "depth", "size").agg(
        F.min("key").alias("key"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if("ends").alias("n_ends"),
        F.count_if("branches").alias("branch_leaves"),
        F.count_if(F.col("branches") & F.col("deepest")).alias("branch_children"),
    )
    nodes = stage(nodes, "trie-nodes")

    ends_here = F.sha2(F.col("key").cast("string").cast("binary"), 256)
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    figures = _below(members, nodes).unionByName(_ends(members), allowMissingColumns=True)
    figures = figures.groupBy("digest").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("children", "leaves", "saved")), F.max("ends").alias("ends"))
    known = nodes.join(figures, "digest").select(
        "parent", "key", "depth", F.col("depth").alias("end"), "n_convs",
        (F.col("branch_children") + F.col("children")).alias("n_children"),
        (F.col("branch_leaves") + F.col("leaves")).alias("n_leaves"),
        F.col("saved").alias("saved_bytes"), F.coalesce("ends", nothing).alias("ends"),
    )
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    branches = rows.filter("depth > last").select(
        F.get("digests", F.col("last")).alias("parent"), "key", (F.col("last") + 1).alias("depth"), F.col("depth").alias("end"),
        one.alias("n_convs"), none.alias("n_children"), one.alias("n_leaves"), none.alias("saved_bytes"), ends_here.alias("ends"),
    )
    above = nodes.select(F.col("digest").alias("parent"), F.col("key").alias("above"))
    placed = known.unionByName(branches).join(above, "parent", "left")
    # A branch is written out here, down to its end; other nodes have one step.
    steps = placed.withColumn("at", F.explode(F.sequence("depth", "end")))
    alone = F.col("end") > F.col("at")
    return steps.select(
        "key", F.col("at").cast("bigint").alias("depth"), F.when(F.col("at") > F.col("depth"), F.col("key")).otherwise(F.col("above")).alias("parent"),
        "n_convs", F.when(alone, 1).otherwise(F.col("n_children")).alias("n_children"), "n_leaves", "saved_bytes", F.when(alone, nothing).otherwise(F.col("ends")).alias("ends"),
    )


def _below(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """What every shared node's subtree holds in shared nodes, as parts to be added up: ``children``, ``leaves``, ``saved``."""
    charged = nodes.select(
        "key", "depth", F.lit(None).cast("binary").alias("digest"), F.lit(1).alias("node"),
        (F.col("n_ends") == F.col("n_convs")).cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saving"),
    )
    paths = members.select("key", "depth", "digest", F.lit(0).alias("node"), F.lit(0).cast("bigint").alias("leaf"), F.lit(0).cast("bigint").alias("saving"))
    upwards = Window.partitionBy("key").orderBy(F.desc("depth"))
    below = upwards.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = charged.unionByName(paths).select(
        "digest", F.sum("node").over(upwards.rangeBetween(-1, -1)).alias("children"), F.sum("leaf").over(below).alias("leaves"), F.sum("saving").over(below).alias("saved"),
    )
    return summed.filter("digest IS NOT NULL")


def _ends(members: DataFrame) -> DataFrame:
    """For each shared node at which conversations end, the hash of their keys."""
    run = F.shiftright("key", RUN_BITS)
    runs = members.filter("ends").groupBy("digest", run.alias("run")).agg(F.array_join(F.transform(F.array_sort(F.collect_list("key")), lambda k: k.cast("string")), ",").alias("ids"))
    return runs.repartition("digest").sortWithinPartitions("digest", "run").select("digest", "ids").mapInArrow(_ends_hashed, "digest BINARY, ends STRING")
