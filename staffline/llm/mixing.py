"""Mixes sources to target weights by word budgets.

Every document gets a random but repeatable key. In key order, each source hands
out words until its budget is spent: whole passes first, then the documents at
the front of one more pass, the last of them in part. The order is a hash, so
ranges of equal width hold equal shares of a source, and a source with most of
the rows is ranked in as many ranges as it needs.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.ordering import ROWS_PER_RANGE, running_totals
from staffline.llm.words import blocks
from staffline.session import stage

SPREAD = 1 << 40


def word_count(text: Column | str) -> Column:
    """The number of words in each text; 0 for a null."""

    @F.arrow_udf("BIGINT")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(b.n_words for b in blocks(texts))]), pa.int64())

    return counted(text)


def budgets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most_passes: float) -> dict[str | None, float]:
    """Words to take from each source: by weight, at most ``most_passes`` times its size, the excess shared out again.

    Sources take the weights in turn, in code-point order with null last.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, cycle(weights)))
    targets: dict[str | None, float] = {}
    left, open_sources = share * sum(sizes.values()), set(order)
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] >= most_passes * sizes[s]}
        for s in full or open_sources:
            targets[s] = most_passes * sizes[s] if full else unit * weight[s]
        left -= sum(targets[s] for s in full)
        open_sources = open_sources - full if full else set()
    return targets


def mix(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_passes: float = 2.0, seed: int = 7) -> DataFrame:
    """Adds to rows of ``key``, ``source`` and ``size`` their source's size and target, and the words ``taken`` from each.

    ``taken`` counts repeats and sums to each source's target, rounded down to
    whole words. Rows without words give none. Null sources form one source.
    Repeated rows are taken like any others. ``passes`` is how often the source
    is taken whole, and ``place`` the row's place in its order.
    """
    rows = stage(rows.select("key", F.col("source").cast("string").alias("source"), "size"), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")).collect()
    # One row per source, as many as the corpus has names for its parts.
    targets = budgets({r["source"]: r["source_size"] for r in sizes}, weights, share, most_passes)
    plan = [(r["source"], r["source_size"], float(targets[r["source"]]), r["n"] // ROWS_PER_RANGE + 1) for r in sizes]
    plan = rows.sparkSession.createDataFrame(plan, "name STRING, source_size BIGINT, target DOUBLE, ranges BIGINT")

    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("place", place("key", seed))
    rows = rows.withColumn("range", (F.col("place") * F.col("ranges") / SPREAD).cast("int"))
    ranked = running_totals(rows, "size", "range", ["place", "key", "size"], ["source"])
    passes = F.when(F.col("source_size") > 0, F.floor(F.floor("target") / F.col("source_size"))).otherwise(0)
    last_pass = F.floor("target") - F.col("passes") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), last_pass - F.col("before")))
    taken = (F.col("passes") * F.col("size") + part).alias("taken")
    return ranked.withColumn("passes", passes).select("key", "source", "size", "source_size", "target", taken, "passes", "place")


def place(key: Column | str, seed: int) -> Column:
    """A document's random but repeatable place in the order of its source."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(SPREAD))


def mix_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 7, **shares) -> DataFrame:
    """Whole documents in the target weights, each as many times as the mix takes it.

    The last pass over a source ends at a place in its order. One such place per
    source decides for every document, so the texts are not shuffled. A document
    that the end cuts is taken if at least half of it lies before the end.
    Documents without words are taken in whole passes only.
    """
    mixed = mix(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size")), seed=seed, **shares)
    in_last_pass = (F.col("size") > 0) & (2 * (F.col("taken") - F.col("passes") * F.col("size")) >= F.col("size"))
    ends = mixed.groupBy(F.col("source").alias("__source")).agg(F.first("passes").alias("__passes"), F.max(F.when(in_last_pass, F.col("place"))).alias("__end"))
    copies = F.col("__passes") + F.coalesce(place(key, seed) <= F.col("__end"), F.lit(False)).cast("int")
    chosen = docs.join(stage(ends, "mix-ends"), F.col(source).cast("string").eqNullSafe(F.col("__source")))
    chosen = chosen.withColumn("__copies", copies.cast("int")).filter("__copies > 0")
    return chosen.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)
