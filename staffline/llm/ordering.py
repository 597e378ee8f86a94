"""Positions in a global order without passing all rows through one task.

Rows are dealt into ranges; each range is summed first, the few range sums are
added up, and rows are then numbered within their range only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 10_000
# Ranges of a key have boundaries that every task holds, so there are fewer of them.
ROWS_PER_KEY_RANGE = 500_000


def range_count(docs: DataFrame, n_rows: int) -> int:
    """Ranges of up to about ``ROWS_PER_KEY_RANGE`` rows, and enough of them to keep every core busy."""
    return max(n_rows // ROWS_PER_KEY_RANGE + 1, 2 * docs.sparkSession.sparkContext.defaultParallelism)


def range_starts(docs: DataFrame, key: str) -> list[int]:
    """Distinct values of an integer key that cut the rows into ranges of similar size; the smallest value comes first."""
    known = docs.select(key).filter(F.col(key).isNotNull())
    n_rows, least = known.agg(F.count(F.lit(1)), F.min(key)).first()
    if not n_rows:
        return []
    n = range_count(docs, n_rows)
    cuts = known.approxQuantile(key, [k / n for k in range(1, n)], 0.1 / n)
    return sorted({least, *map(int, cuts)})


def range_of(key: Column, starts: list[int]) -> Column:
    """The number of the range that holds a key, from 0; keys that are null come before all ranges, in -1."""
    if not starts:
        return F.lit(-1)
    spread = F.lit(starts).cast("array<bigint>")
    return F.coalesce(_search(key, spread, len(starts)), F.lit(-1))


def _search(key: Column, starts: Column, n: int) -> Column:
    """Binary search: each step adds the next smaller power of two while the range there starts at or below the key."""
    steps = [1 << k for k in reversed(range(n.bit_length()))]
    step = lambda at, size: F.when(F.get(starts, at + size) <= key, at + size).otherwise(at)
    found = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)
    return F.when(key.isNotNull(), found)


def running_totals(rows: DataFrame, value: str, bucket: str, order: list[str], groups: list[str] = (), name: str = "before") -> DataFrame:
    """Adds the sum of ``value`` over all earlier rows of the group.

    ``rows`` is read twice: store it first if it is costly to compute.
    ``bucket`` must rise with ``order`` within each group, and split every group
    into parts that one task can sort.
    """
    keys = [*groups, bucket]
    sums = rows.groupBy(*(F.col(c).alias(f"__{c}") for c in keys)).agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(*(f"__{c}" for c in groups)).orderBy(f"__{bucket}").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("__offset", F.coalesce(F.sum("__sum").over(earlier), F.lit(0))).drop("__sum")
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.withColumn("__within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys])
    return numbered.join(sums, same).select(*rows.columns, (F.col("__within") + F.col("__offset")).alias(name))
