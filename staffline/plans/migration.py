"""The whole move of the hiring data: history, requests, backup, restore, and returns to an earlier moment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.entities import ENTITIES
from staffline.plans import snapshots
from staffline.plans.common import RECEIPTS, REJECTS
from staffline.plans.ingest import ingest_batches
from staffline.plans.loads import is_csv_load, load_historical
from staffline.sources.tables import Warehouse


def rebuild(spark: SparkSession, lines: DataFrame, batches: DataFrame, warehouse: Warehouse) -> None:
    """Makes the accepted lines, followed by the accepted request records, all that the entity tables hold."""
    with warehouse.changes():
        load_historical(spark, lines, warehouse, list(ENTITIES.values()))
        # The tables start anew, so requests that an earlier run has receipts for are added again.
        _reset_requests(warehouse)
        ingest_batches(spark, batches, warehouse, skip_ingested=False)


def migrate(spark: SparkSession, lines: DataFrame, batches: DataFrame, warehouse: Warehouse, snapshot_root: str) -> None:
    """Rebuilds all tables, backs them up, and restores them from the backup, which proves that it can be read."""
    rebuild(spark, lines, batches, warehouse)
    snapshots.backup_entities(spark, {name: warehouse.read_entity(ent) for name, ent in ENTITIES.items()}, snapshot_root)
    snapshots.restore_all(spark, snapshot_root, warehouse)


def restore_to_moment(spark: SparkSession, snapshot_root: str, batches: DataFrame, warehouse: Warehouse, moment: datetime) -> None:
    """Brings all tables back to their backup, then adds the requests received up to and including ``moment``.

    The backup must be older than all of ``batches``. Requests received later have no
    receipt afterwards, so the next ingest takes them.
    """
    with warehouse.changes():
        snapshots.restore_all(spark, snapshot_root, warehouse)
        _reset_requests(warehouse)
        ingest_batches(spark, batches.where(F.col("received_at") <= F.lit(moment)), warehouse, skip_ingested=False)


def _reset_requests(warehouse: Warehouse) -> None:
    """Forgets all receipts and the rejects of requests."""
    with warehouse.changes() as changes:
        changes.keep(RECEIPTS, lambda load_id: False)
        changes.keep(REJECTS, is_csv_load)
