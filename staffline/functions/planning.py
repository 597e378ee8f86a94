"""Plan shaping for wide classification expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str], computed: list[Column]) -> DataFrame:
    """``keep`` columns plus ``computed`` (aliased) expressions, evaluated exactly once per row.

    The expressions are produced by a one-element ``inline`` generator. The
    optimizer can neither merge a generator into the projections above it nor
    push a filter on its outputs below it, so a later ``where(reason IS NULL)``
    reads the computed column instead of re-inlining the whole classification
    into the filter (which would evaluate it twice and can exceed the 64 KB
    limit of a generated method).
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))
