"""Historical load: headerless CSV landing lines into typed entity tables.

One pass classifies every line of every entity; the classified frame is persisted
and feeds all outputs. Each entity table is replaced with its accepted rows, and the
entity's rejected lines, with file, line number and reason, replace those of its load
before. Readers see all of that at once, or the previous tables if the job fails.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.entities import ENTITIES, Entity
from staffline.functions.csv_fields import MISSING_TOKENS
from staffline.operators.landing import accepted_rows, classify_lines, load_summary, rejected_lines
from staffline.plans.common import REJECTS
from staffline.sources.tables import Warehouse

SUMMARY_DDL = "entity STRING, lines BIGINT, loaded BIGINT, rejected BIGINT"


def rejects_load(ent: Entity) -> str:
    """The load that holds an entity's rejected lines."""
    return f"csv-{ent.name}"


def is_csv_load(load_id: str) -> bool:
    return load_id in {rejects_load(ent) for ent in ENTITIES.values()}


def load_historical(
    spark: SparkSession,
    lines: DataFrame,
    warehouse: Warehouse,
    entities: list[Entity] | None = None,
    tokens=MISSING_TOKENS,
) -> DataFrame:
    """Loads the landing lines of ``entities`` and returns the per-entity summary.

    By default every entity that has lines is loaded; one that is named and has none
    gets an empty table.
    """
    named = entities is not None
    entities = entities or list(ENTITIES.values())
    names = [e.name for e in entities]
    scoped = lines.where(F.col("entity").isin(names))
    classified = classify_lines(scoped, tokens).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One pass materialises the classification, counts it and derives the load id.
        stats = (
            load_summary(classified, F.sum(F.xxhash64("file_name", "line_no").cast("decimal(38,0)")).alias("h"))
            .collect()
        )
        summary = [(r["entity"], r["lines"], r["loaded"], r["rejected"]) for r in stats]
        lines_seen = sum(r["lines"] for r in stats)
        token = f"csv-{lines_seen}-{int(sum(r['h'] or 0 for r in stats)) % (1 << 48):012x}"
        present = {r[0] for r in summary}
        with warehouse.changes() as changes:
            for ent in entities:
                if named or ent.name in present:
                    changes.replace(ent.name, accepted_rows(classified, ent, keep_position=False), token)
                    rejects = rejected_lines(classified).where(F.col("entity") == ent.name)
                    changes.append(REJECTS, rejects, rejects_load(ent))
    finally:
        classified.unpersist()
    return spark.createDataFrame(summary, SUMMARY_DDL)
