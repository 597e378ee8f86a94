"""Historical CSV load and request ingest jobs.

Each writing job works in a warehouse folder: the one given, or a fresh one
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffline.entities import DEPARTMENTS, ENTITIES, HIRED_EMPLOYEES, JOBS, Entity
from staffline.operators import batches as batch_ops
from staffline.operators import landing
from staffline.operators import requests as request_ops
from staffline.plans import ingest, loads
from staffline.plans.common import RECEIPTS, RECEIPTS_DDL, REJECTS, REJECTS_DDL, rows_of_all
from staffline.session import fresh_folder
from staffline.sources.landing_files import read_landing_files
from staffline.sources.tables import Warehouse, read_entity, read_source


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or fresh_folder(spark, "warehouse"))


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "landing_lines")


def _batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "api_batches")


# Pure scans and filters over the landing lines.

def csv_typed_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.csv_typed_scan(_lines(spark, source_dir))


def normalize_na_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.normalize_na_tokens(_lines(spark, source_dir))


def rows_with_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.rows_with_nulls(_lines(spark, source_dir))


def drop_null_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.drop_null_rows(_lines(spark, source_dir))


def duplicate_landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.duplicate_landing_lines(_lines(spark, source_dir))


# Historical load.

def load_historical(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Loads every entity's landing lines; returns lines, loaded and rejected per entity."""
    return loads.load_historical(spark, _lines(spark, source_dir), _warehouse(spark, warehouse_root))


def _load_one(spark: SparkSession, source_dir: str, ent: Entity, warehouse_root: str | None) -> DataFrame:
    lines = _lines(spark, source_dir)
    loads.load_historical(spark, lines, _warehouse(spark, warehouse_root), [ent])
    classified = landing.classify_lines(lines.where(F.col("entity") == ent.name))
    return landing.accepted_rows(classified, ent)


def load_historical_hired_employees(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return _load_one(spark, source_dir, HIRED_EMPLOYEES, warehouse_root)


def load_historical_departments(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return _load_one(spark, source_dir, DEPARTMENTS, warehouse_root)


def load_historical_jobs(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return _load_one(spark, source_dir, JOBS, warehouse_root)


# Request batches: pure views.

def json_batch_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch_ops.json_batch_scan(_batches(spark, source_dir))


def batch_size_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch_ops.batch_size_gate(_batches(spark, source_dir))


def required_keys_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch_ops.required_keys_filter(_batches(spark, source_dir))


def empty_value_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch_ops.empty_value_filter(_batches(spark, source_dir))


def project_entity_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch_ops.project_entity_columns(_batches(spark, source_dir))


def batch_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    classified = batch_ops.classify_batches(_batches(spark, source_dir))
    return batch_ops.receipts(classified).select("batch_id", "status", "added", "message")


def redelivered_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return request_ops.redelivered_batches(_batches(spark, source_dir))


def replayed_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return request_ops.replayed_batches(_batches(spark, source_dir))


def late_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return request_ops.late_batches(_batches(spark, source_dir))


def batch_lag_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return request_ops.batch_lag_percentiles(_batches(spark, source_dir))


def reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected CSV lines and JSON elements counted per entity, source and reason."""
    csv = landing.rejected_lines(landing.classify_lines(_lines(spark, source_dir)))
    json = batch_ops.rejected_records(batch_ops.classify_batches(_batches(spark, source_dir)))
    return (
        csv.unionByName(json)
        .groupBy("entity", "source", "reason")
        .agg(F.count(F.lit(1)).alias("rejects"))
    )


def accepted_orphan_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted hire request records whose department or job id matches no dimension row."""
    classified = batch_ops.classify_batches(_batches(spark, source_dir).where(F.col("entity") == HIRED_EMPLOYEES.name))
    accepted = batch_ops.accepted_records(classified, HIRED_EMPLOYEES)
    d_ids = read_entity(spark, source_dir, DEPARTMENTS).select(F.col("id").alias("department_id")).distinct()
    j_ids = read_entity(spark, source_dir, JOBS).select(F.col("id").alias("job_id")).distinct()
    flagged = (
        accepted.join(d_ids.withColumn("d_hit", F.lit(True)), "department_id", "left")
        .join(j_ids.withColumn("j_hit", F.lit(True)), "job_id", "left")
        .select(
            "batch_id", "pos", "id", "department_id", "job_id",
            F.col("d_hit").isNull().alias("department_orphan"),
            F.col("j_hit").isNull().alias("job_orphan"),
        )
    )
    return flagged.where(F.col("department_orphan") | F.col("job_orphan"))


# Request ingest: writing jobs.

def _ingest_one(spark: SparkSession, source_dir: str, ent: Entity, warehouse_root: str | None) -> DataFrame:
    wh = _warehouse(spark, warehouse_root)
    ingest.ingest_batches(spark, _batches(spark, source_dir), wh, [ent])
    return wh.read_ingested(ent)


def ingest_hired_employees(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return _ingest_one(spark, source_dir, HIRED_EMPLOYEES, warehouse_root)


def ingest_departments(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return _ingest_one(spark, source_dir, DEPARTMENTS, warehouse_root)


def ingest_jobs(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return _ingest_one(spark, source_dir, JOBS, warehouse_root)


def ingest_all_batches(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Ingests every batch into its entity's table; returns the receipts as written."""
    wh = _warehouse(spark, warehouse_root)
    ingest.ingest_batches(spark, _batches(spark, source_dir), wh)
    return wh.read(RECEIPTS, StructType.fromDDL(RECEIPTS_DDL))


def reject_sink(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Loads the landing lines and ingests the batches into one warehouse; returns its reject table."""
    wh = _warehouse(spark, warehouse_root)
    loads.load_historical(spark, _lines(spark, source_dir), wh)
    ingest.ingest_batches(spark, _batches(spark, source_dir), wh)
    return wh.read(REJECTS, StructType.fromDDL(REJECTS_DDL))


def upsert_hired_employees(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Copies the hires table into the warehouse, then merges accepted hire requests into it by id."""
    wh = _warehouse(spark, warehouse_root)
    wh.replace(HIRED_EMPLOYEES.name, read_entity(spark, source_dir, HIRED_EMPLOYEES), "initial")
    return ingest.upsert_table(spark, wh, _batches(spark, source_dir), HIRED_EMPLOYEES)


def rebuild_hired_employees(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuilds the hires table: historical CSV load, then every accepted hire request appended."""
    wh = _warehouse(spark, warehouse_root)
    with wh.changes():
        loads.load_historical(spark, _lines(spark, source_dir), wh, [HIRED_EMPLOYEES])
        # A rebuild re-appends every request, including those an earlier run already receipted.
        ingest.ingest_batches(spark, _batches(spark, source_dir), wh, [HIRED_EMPLOYEES], skip_ingested=False)
    return wh.read_entity(HIRED_EMPLOYEES)


def dedup_hired_employees(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Copies the hires table into the warehouse and replaces it with its distinct rows."""
    from staffline.operators.audits import dedup_rows

    wh = _warehouse(spark, warehouse_root)
    wh.replace(HIRED_EMPLOYEES.name, read_entity(spark, source_dir, HIRED_EMPLOYEES), "initial")
    wh.replace(HIRED_EMPLOYEES.name, dedup_rows(wh.read_entity(HIRED_EMPLOYEES)), "dedup")
    return wh.read_entity(HIRED_EMPLOYEES)


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) stating what the request audits and line audits above return.

REDELIVERED_BATCHES_SQL = """
SELECT batch_id, count(*) AS copies, count(DISTINCT (entity, sent_at, received_at, payload)) = 1 AS identical
FROM api_batches GROUP BY batch_id HAVING count(*) >= 2
"""

LATE_BATCHES_SQL = """
SELECT DISTINCT batch_id, entity, sent_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM api_batches
WHERE floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000) > 3600
"""

REPLAYED_BATCHES_SQL = """
WITH b AS (SELECT DISTINCT batch_id, entity, received_at, payload FROM api_batches),
f AS (
  SELECT *, first_value(batch_id) OVER w AS first_batch_id, first_value(received_at) OVER w AS first_received
  FROM b WINDOW w AS (PARTITION BY entity, payload ORDER BY received_at, batch_id))
SELECT batch_id, entity, first_batch_id,
       CAST(floor((epoch_us(received_at) - epoch_us(first_received)) / 1000000) AS BIGINT) AS lag_seconds
FROM f WHERE batch_id <> first_batch_id
"""

BATCH_SIZE_GATE_SQL = """
WITH b AS (SELECT DISTINCT batch_id, entity, payload FROM api_batches),
j AS (SELECT batch_id, entity, CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY'
                                    THEN CAST(json_array_length(payload) AS INT) END AS n FROM b)
SELECT batch_id, entity, n, coalesce(n BETWEEN 1 AND 1000, false) AS accepted FROM j
"""

DUPLICATE_LANDING_LINES_SQL = """
SELECT file_name, line, count(*) AS copies, min(line_no) AS first_line_no
FROM landing_lines WHERE NOT regexp_matches(line, '^[ \\t]*$')
GROUP BY file_name, line HAVING count(*) >= 2
"""


def inserted_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records each request batch would add: accepted elements per batch (0 when refused)."""
    classified = batch_ops.classify_batches(_batches(spark, source_dir))
    return batch_ops.receipts(classified).select("batch_id", "added")


def reject_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected landing lines per entity."""
    return landing.reject_count(landing.classify_lines(_lines(spark, source_dir)))


def load_csv_files(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Loads all files of ``<source_dir>/<entity>/`` into the entity tables, and returns the rows of all three.

    A missing folder raises before any table is touched; an empty one empties its table.
    """
    wh = _warehouse(spark, warehouse_root)
    loads.load_historical(spark, read_landing_files(spark, source_dir), wh, list(ENTITIES.values()))
    return rows_of_all({name: wh.read_entity(ent) for name, ent in ENTITIES.items()})
