"""Backup of the entity tables to Avro snapshots, and restore from them.

Tables are copied one after another with no cross-table consistency, as the
original jobs did. A restore reads the snapshot, checks its column names and
types against the entity before touching the target, and then replaces the
target table (a managed Parquet table or a JDBC table) with exactly the
snapshot's rows. A missing snapshot raises before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.entities import ENTITIES, Entity
from staffline.plans.history import differing_copies
from staffline.sources import avro, jdbc
from staffline.sources.tables import Warehouse

BACKUP_DDL = "entity STRING, row_count BIGINT"


class SnapshotSchemaError(ValueError):
    """The snapshot's columns do not match the entity."""


def backup_entities(spark: SparkSession, tables: dict[str, DataFrame], snapshot_root: str) -> DataFrame:
    """Snapshots each table in turn; returns the rows written per entity."""
    counts = [(name, avro.write_snapshot(df, snapshot_root, name)) for name, df in tables.items()]
    return spark.createDataFrame(counts, BACKUP_DDL)


def backup_from_jdbc(
    spark: SparkSession,
    url: str,
    snapshot_root: str,
    tables: dict[str, str] | None = None,
    num_partitions: int = 8,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Snapshots database tables (entity name to table name, upper-case names by default).

    Each table is read in parallel id ranges and cast to its entity's declared
    columns, so the snapshot schema does not depend on the database's types.
    """
    tables = tables or {name: name.upper() for name in ENTITIES}
    frames = {}
    for name, table in tables.items():
        ent = ENTITIES[name]
        raw = jdbc.read_table(spark, url, table, partition_column="id", num_partitions=num_partitions, options=options)
        frames[name] = raw.select([raw[c].cast(t).alias(c) for c, t in ent.columns])
    return backup_entities(spark, frames, snapshot_root)


def read_snapshot(spark: SparkSession, snapshot_root: str, ent: Entity) -> DataFrame:
    """The entity's latest snapshot, checked against the entity's declared columns."""
    snap = avro.avro_scan(spark, avro.snapshot_folder(snapshot_root, ent.name))
    got = [(f.name, f.dataType.simpleString()) for f in snap.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in ent.schema.fields]
    if got != want:
        raise SnapshotSchemaError(f"snapshot of {ent.name} has columns {got}, expected {want}")
    return snap


def restore_to_warehouse(
    spark: SparkSession, snapshot_root: str, warehouse: Warehouse, ent: Entity, load_id: str = "restore"
) -> DataFrame:
    """Replaces the managed table of ``ent`` with its snapshot; returns the restored table."""
    snap = read_snapshot(spark, snapshot_root, ent)
    warehouse.replace(ent.name, snap, load_id)
    return warehouse.read_entity(ent)


def restore_all(spark: SparkSession, snapshot_root: str, warehouse: Warehouse, load_id: str = "restore") -> None:
    """Replaces all three managed tables with their snapshots in one step; all are checked before any is written."""
    found = {ent.name: read_snapshot(spark, snapshot_root, ent) for ent in ENTITIES.values()}
    with warehouse.changes() as changes:
        for name, rows in found.items():
            changes.replace(name, rows, load_id)


def restore_preview(spark: SparkSession, snapshot_root: str, warehouse: Warehouse, ent: Entity) -> DataFrame:
    """Rows that a restore would remove or bring back: their copies in the snapshot and in the live table, where those differ."""
    live = warehouse.read_entity(ent)
    return differing_copies(read_snapshot(spark, snapshot_root, ent), live, ent, ("snapshot_copies", "live_copies"))


def restore_to_jdbc(
    spark: SparkSession, snapshot_root: str, url: str, table: str, ent: Entity, options: dict[str, str] | None = None
) -> None:
    """Replaces a database table with the entity's snapshot."""
    jdbc.overwrite_table(read_snapshot(spark, snapshot_root, ent), url, table, options=options)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both frames have the same columns, types and row multiset; each is read once."""
    if [(f.name, f.dataType) for f in a.schema.fields] != [(f.name, f.dataType) for f in b.schema.fields]:
        return False
    columns = [f"c{i}" for i in range(len(a.columns))]
    sides = a.toDF(*columns).withColumn("copies", F.lit(1)).unionAll(b.toDF(*columns).withColumn("copies", F.lit(-1)))
    return sides.groupBy(*columns).agg(F.sum("copies").alias("surplus")).where(F.col("surplus") != 0).isEmpty()


def entities_by_name(names: list[str] | None = None) -> list[Entity]:
    return [ENTITIES[n] for n in (names or list(ENTITIES))]
