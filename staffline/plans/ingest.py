"""Request ingest: validated JSON batches appended to the entity tables.

The batches are deduplicated on ``batch_id``, gated on size, exploded and
classified once; the classified frame is persisted and feeds every output:
accepted rows per entity, rejected elements with their reason, and one receipt
per batch. All outputs are published in one step, so a request with a receipt is
done and one without has left no trace. A payload resent under a new batch id is
added again, as the service always did.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffline.entities import ENTITIES, HIRED_EMPLOYEES, Entity
from staffline.operators.batches import MAX_RECORDS, accepted_records, classify_batches, receipts, rejected_records
from staffline.plans.common import LINEAGE, RECEIPTS, RECEIPTS_DDL, REJECTS, content_token
from staffline.session import stage
from staffline.sources.tables import Warehouse


@dataclass
class IngestResult:
    load_id: str
    classified: DataFrame

    def accepted(self, ent: Entity) -> DataFrame:
        """Accepted elements of ``ent`` with batch_id and pos."""
        return accepted_records(self.classified, ent)

    def rejects(self) -> DataFrame:
        return rejected_records(self.classified)

    def receipts(self, max_records: int = MAX_RECORDS) -> DataFrame:
        return receipts(self.classified, max_records)


def write_ingest_outputs(
    classified: DataFrame, warehouse: Warehouse, load_id: str, entities: list[Entity], max_records: int
) -> None:
    """Appends accepted rows, rejects and receipts of a classified frame as load ``load_id``, all at once."""
    with warehouse.changes() as changes:
        for ent in entities:
            changes.append(ent.name, accepted_records(classified, ent, extra=LINEAGE), load_id)
        changes.append(REJECTS, rejected_records(classified), load_id)
        changes.append(RECEIPTS, receipts(classified, max_records), load_id)


def receipted(warehouse: Warehouse, without: str | None = None) -> DataFrame | None:
    """Ids of the requests that have a receipt from any load but the one named in ``without``; None if there are no loads."""
    if not set(warehouse.loads(RECEIPTS)) - {without}:
        return None
    return warehouse.read(RECEIPTS, StructType.fromDDL(RECEIPTS_DDL), without).select("batch_id")


def ingest_batches(
    spark: SparkSession,
    batches: DataFrame,
    warehouse: Warehouse,
    entities: list[Entity] | None = None,
    max_records: int = MAX_RECORDS,
    load_id: str | None = None,
    skip_ingested: bool = True,
) -> IngestResult:
    """Validates the batches of ``entities`` (all by default) and appends their records.

    With ``skip_ingested`` the warehouse's receipts act as a ledger: batch ids
    that already have a receipt are left out, so ingesting a superset of
    earlier requests adds only the new ones. Rows, rejects and receipts are
    published together: a run that dies has done nothing, and the next one may
    take its requests along with others.
    """
    entities = entities or list(ENTITIES.values())
    scoped = batches.where(F.col("entity").isin([e.name for e in entities]))
    classified = classify_batches(scoped, max_records, exclude=receipted(warehouse) if skip_ingested else None)
    # Stored, as every output reads it.
    classified = stage(classified, "ingest")
    load_id = load_id or content_token(classified, ["batch_id", "pos"], "json")
    write_ingest_outputs(classified, warehouse, load_id, entities, max_records)
    return IngestResult(load_id, classified)


def daily_totals(receipts: DataFrame, requests: DataFrame, rows_before: DataFrame) -> DataFrame:
    """What each day's requests came to, by entity and UTC day of arrival.

    ``requests`` tells when each ``batch_id`` was ``received_at``; ``rows_before`` how
    many ``rows`` an ``entity``'s table held before any of them. ``table_rows`` is what it
    holds once the day's requests are in.
    """
    utc = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    days = requests.groupBy("batch_id").agg(F.min(utc).alias("day"))
    daily = receipts.join(days, "batch_id").groupBy("entity", "day").agg(
        F.count(F.lit(1)).alias("batches"), F.count_if(F.col("status") == 400).alias("refused"), F.sum("added").alias("added"), F.sum("rejected").alias("rejected")
    )
    so_far = F.sum("added").over(Window.partitionBy("entity").orderBy("day"))
    return daily.join(rows_before, "entity").select(*daily.columns, (F.col("rows") + so_far).alias("table_rows"))


def latest_per_id(updates: DataFrame, ent: Entity = HIRED_EMPLOYEES) -> DataFrame:
    """For each id, the accepted record received last (then higher batch_id, then higher pos).

    ``max_by`` over an ordering struct aggregates map-side, so an id repeated
    across many batches never gathers in one task.
    """
    cols = ent.column_names
    order = F.struct("received_at", "batch_id", "pos")
    return updates.groupBy("id").agg(F.max_by(F.struct(*cols), order).alias("r")).select("r.*")


def latest_updates(batches: DataFrame, ent: Entity = HIRED_EMPLOYEES, max_records: int = MAX_RECORDS) -> DataFrame:
    """The latest accepted record of every id that the requests name, stored so that it can be read again."""
    classified = classify_batches(batches.where(F.col("entity") == ent.name), max_records)
    return stage(latest_per_id(accepted_records(classified, ent, extra=("batch_id", "pos", "received_at")), ent), "latest-updates")


def upsert_by_id(base: DataFrame, updates: DataFrame, ent: Entity = HIRED_EMPLOYEES) -> DataFrame:
    """``base`` with every id that has an update replaced by its latest update."""
    # Read twice below, so the payloads behind it are parsed once only.
    latest = stage(latest_per_id(updates, ent), "upsert-latest")
    kept = base.join(latest.select("id"), "id", "left_anti")
    return kept.select(*ent.column_names).unionByName(latest.select(*ent.column_names))


def upsert_table(
    spark: SparkSession, warehouse: Warehouse, batches: DataFrame, ent: Entity = HIRED_EMPLOYEES,
    max_records: int = MAX_RECORDS,
) -> DataFrame:
    """Merges accepted request records into the managed ``ent`` table by id, in place.

    The table stays readable meanwhile, and as it was if the merge fails.
    """
    scoped = batches.where(F.col("entity") == ent.name)
    classified = classify_batches(scoped, max_records)
    updates = accepted_records(classified, ent, extra=("batch_id", "pos", "received_at"))
    merged = upsert_by_id(warehouse.read_entity(ent), updates, ent)
    warehouse.replace(ent.name, merged, content_token(scoped, ["batch_id"], "upsert"))
    return warehouse.read_entity(ent)
