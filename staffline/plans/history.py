"""What the hires table said at earlier times: versions of each record, and differences between copies of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.entities import HIRED_EMPLOYEES, Entity
from staffline.operators.batches import MAX_RECORDS, accepted_records, classify_batches
from staffline.session import stage


def version_history(hires: DataFrame, batches: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Every version of every hire record with ``valid_from`` and ``valid_to``.

    Rows of the hires table come first and have no ``valid_from``; each accepted request
    record that differs from the one before it starts a version, and ends the earlier
    ones of its id. The last version has no ``valid_to``. Records of an id apply in order
    of arrival, then batch, then position.
    """
    columns = HIRED_EMPLOYEES.column_names
    classified = classify_batches(batches.where(F.col("entity") == HIRED_EMPLOYEES.name), max_records)
    records = accepted_records(classified, HIRED_EMPLOYEES, extra=("received_at", "batch_id", "pos"))
    in_order = Window.partitionBy("id").orderBy("received_at", "batch_id", "pos")
    record = F.struct(*columns)
    changed = records.withColumn("same", record.eqNullSafe(F.lag(record).over(in_order))).where(~F.col("same"))
    versions = stage(changed.select(*columns, F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to")), "hire-versions")
    corrected = versions.groupBy("id").agg(F.min("valid_from").alias("valid_to"))
    before = hires.select(*columns).distinct().join(corrected, "id", "left")
    return before.select(*columns, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to").unionByName(versions)


def differing_copies(before: DataFrame, after: DataFrame, ent: Entity, names: tuple[str, str]) -> DataFrame:
    """Each distinct row that two tables hold in different numbers, with both numbers, named by ``names``."""
    left, right = (F.sum(F.when(F.col("side") == side, 1).otherwise(0)).alias(name) for side, name in enumerate(names))
    rows = before.select(*ent.column_names, F.lit(0).alias("side")).unionByName(after.select(*ent.column_names, F.lit(1).alias("side")))
    return rows.groupBy(*ent.column_names).agg(left, right).where(F.col(names[0]) != F.col(names[1]))
