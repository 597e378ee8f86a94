"""Helpers shared by the writing plans: load tokens and the reject/receipt layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REJECTS = "rejects"
# Columns kept beside an entity's own columns on rows ingested from requests;
# entity readers never see them.
LINEAGE = ("batch_id", "pos")
RECEIPTS = "receipts"

REJECTS_DDL = (
    "entity STRING, source STRING, reason STRING, file_name STRING, line_no BIGINT, "
    "batch_id BIGINT, pos INT, record STRING"
)
RECEIPTS_DDL = "batch_id BIGINT, entity STRING, status INT, added BIGINT, rejected BIGINT, message STRING"


def rows_of_all(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all entity tables in one frame; ``name`` is a hire's name, a department or a job."""
    frames = []
    for entity, rows in tables.items():
        label = [c for c in ("department", "job", "name") if c in rows.columns][0]
        others = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in (("datetime", "string"), ("department_id", "bigint"), ("job_id", "bigint"))]
        frames.append(rows.select(F.lit(entity).alias("entity"), "id", F.col(label).alias("name"), *others))
    return reduce(DataFrame.unionByName, frames)


def content_token(df: DataFrame, cols: list[str], prefix: str) -> str:
    """A load id that depends only on the set of key values in ``df``.

    Rerunning a load over the same input gives the same token, so its output
    overwrites the earlier attempt instead of adding to it. The hash sum is an
    order-independent aggregate computed map-side.
    """
    row = df.select(F.xxhash64(*cols).alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("s")
    ).first()
    n, s = row["n"], row["s"] or 0
    return f"{prefix}-{n}-{int(s) % (1 << 48):012x}"
