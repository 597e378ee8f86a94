"""Shards of equal bytes whose rows lie close together in their metadata.

A k-d tree over metadata: each node is cut at the weighted median of its widest
dimension until every leaf holds the target size. Medians come from histograms
that Spark sums for all nodes of a level at once, so no node is sorted or
gathered, and only cut points reach the driver.

Rows with equal texts form one unit and stay together. Texts whose copies weigh
more than ``1 / UNIT_SHARE`` of a shard are cut into several units, because they
would otherwise make shards uneven or fill one alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.ordering import ROWS_PER_RANGE, running_totals
from staffline.session import stage

CELLS = 1 << 16
UNIT_SHARE = 10


def _lookup(node: Column, values: dict[int, int]) -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for pair in values.items() for x in pair)), node)


def _crossings(units: DataFrame, cell: Column, goal: dict[int, int]) -> dict[int, tuple[int, int, int]]:
    """For each node, the cell in which the running weight reaches its goal, and the weight before and up to that cell."""
    sums = units.groupBy("node", cell.alias("cell")).agg(F.sum("weight").alias("weight"))
    upto = Window.partitionBy("node").orderBy("cell")
    sums = sums.withColumn("upto", F.sum("weight").over(upto)).withColumn("goal", _lookup(F.col("node"), goal))
    found = sums.filter("upto >= goal AND upto - weight < goal").select("node", "cell", "weight", "upto")
    return {row["node"]: (row["cell"], row["upto"] - row["weight"], row["upto"]) for row in found.collect()}


def kd_leaves(units: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` to units of ``weight`` bytes at ``cells``, an array of grid positions.

    Units that share the median's cell are told apart by ``tie``, a hash, so that
    one source or language holding most rows is cut as evenly as any other.
    """
    units = stage(units.withColumn("node", F.lit(0)), "shard-units")
    leaves = {0: (0, shards)}  # node: its first shard and how many shards it becomes
    while any(n > 1 for _, n in leaves.values()):
        dims = len(units.select("cells").first()["cells"])
        spans = [F.max(F.get("cells", F.lit(d))) - F.min(F.get("cells", F.lit(d))) for d in range(dims)]
        rows = units.groupBy("node").agg(F.sum("weight").alias("weight"), F.array(*spans).alias("spans")).collect()
        rows = [r for r in rows if leaves[r["node"]][1] > 1]
        widest = {r["node"]: max(range(dims), key=lambda d, r=r: r["spans"][d]) for r in rows}
        goal = {r["node"]: r["weight"] * (leaves[r["node"]][1] // 2) // leaves[r["node"]][1] for r in rows}
        split = units.filter(F.col("node").isin([*goal]))
        at = F.get("cells", _lookup(F.col("node"), widest))
        cuts = _crossings(split, at, goal)
        median = {node: cell for node, (cell, _, _) in cuts.items()}
        rest = {node: goal[node] - before for node, (_, before, _) in cuts.items()}
        ties = _crossings(split.filter(at == _lookup(F.col("node"), median)), F.col("tie"), rest)
        # The last cell goes to the side that it unbalances less.
        tie = {node: cell - (upto - rest[node] > rest[node] - before) for node, (cell, before, upto) in ties.items()}

        left = (at < _lookup(F.col("node"), median)) | ((at == _lookup(F.col("node"), median)) & (F.col("tie") <= _lookup(F.col("node"), tie)))
        children, number = {}, {}
        for node, (first, n) in leaves.items():
            number[node] = 2 * len(number)
            if n > 1:
                children[number[node]] = (first, n // 2)
                children[number[node] + 1] = (first + n // 2, n - n // 2)
            else:
                children[number[node]] = (first, n)
        right = F.when(F.col("node").isin([*goal]), F.when(left, 0).otherwise(1)).otherwise(0)
        units = stage(units.withColumn("node", _lookup(F.col("node"), number) + right), "shard-units")
        leaves = children
    return units.withColumn("shard", _lookup(F.col("node"), {node: first for node, (first, _) in leaves.items()}))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", metadata: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """The key, size, text checksum, shard and gapless slot of every row.

    A row's size is the UTF-8 length of its text (0 for a null) plus 1. The
    tree's dimensions are the key, the text's length on a log scale, and the
    given columns. Null keys and metadata take the first place of their
    dimension. Repeated rows are sharded like any others.
    """
    content, size = F.coalesce(F.col(text), F.lit("")), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")
    named = [F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit(""))), 48).alias(f"m{k}") for k, c in enumerate(metadata)]
    rows = docs.select(F.col(key).alias("key"), size.alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("digest"), *named)
    rows = stage(rows, "shard-rows")

    same = ["digest", "text_crc32", "size"]
    total, least, most, longest = rows.agg(F.sum("size"), F.min("key"), F.max("key"), F.max("size")).first()
    limit = max((total or 0) // (shards * UNIT_SHARE), 1)
    heavy = rows.groupBy(*same).agg(F.sum("size").alias("weight")).filter(F.col("weight") > limit)
    # At most shards * UNIT_SHARE texts weigh more than the limit.
    heavy = F.broadcast(heavy.select(*same, F.ceil(F.col("weight") / limit).alias("parts")))
    mark = F.xxhash64("key", "digest")
    rows = rows.join(heavy, same, "left").withColumn("part", F.pmod(mark, F.coalesce("parts", F.lit(1)))).drop("parts")

    unit = [*same, "part"]
    span = max((most or 0) - (least or 0), 1)
    spread = F.coalesce(((F.min("key") - F.lit(least or 0)) / span * (CELLS - 1)).cast("int"), F.lit(0))
    length = (F.log2("size") / F.log2(F.lit((longest or 1) + 1)) * (CELLS - 1)).cast("int")
    units = rows.groupBy(*unit).agg(F.sum("size").alias("weight"), spread.alias("at"), *(F.min(f"m{k}").cast("int").alias(f"m{k}") for k in range(len(metadata))))
    units = units.select(*unit, "weight", F.array("at", length, *(f"m{k}" for k in range(len(metadata)))).alias("cells"), F.shiftrightunsigned(F.xxhash64(*unit), 40).alias("tie"))
    placed = kd_leaves(units, shards).select(*unit, "shard") if total else units.select(*unit, F.lit(0).alias("shard"))

    n_buckets = rows.count() // ROWS_PER_RANGE + 1
    place = F.pmod(mark, F.lit(1 << 30))
    rows = rows.join(placed, unit).select("key", "size", "text_crc32", "shard", place.alias("place"), F.lit(1).alias("one"))
    rows = stage(rows.withColumn("bucket", (F.col("place") * n_buckets / (1 << 30)).cast("int")), "shard-places")
    return running_totals(rows, "one", "bucket", ["place", "key", "text_crc32"], ["shard"], "slot").select("key", "size", "text_crc32", "shard", "slot")
