"""Jobs that migrate the hiring data as a whole, and clean and check what was migrated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.entities import DEPARTMENTS, ENTITIES, HIRED_EMPLOYEES, JOBS
from staffline.jobs import storage
from staffline.plans import checks, dimensions, history, ingest, migration, reports
from staffline.session import fresh_folder
from staffline.sources.tables import Warehouse, read_entity, read_source


def migration_end_to_end(
    spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR, warehouse_root: str | None = None,
    snapshot_root: str | None = None, export_root: str | None = None,
) -> DataFrame:
    """Loads the CSV history and the requests, backs up and restores the tables, and exports both reports; returns the quarterly one."""
    root = warehouse_root or fresh_folder(spark, "warehouse")
    lines, batches = (read_source(spark, source_dir, t) for t in ("landing_lines", "api_batches"))
    migration.migrate(spark, lines, batches, Warehouse(spark, root), snapshot_root or fresh_folder(spark, "snapshots"))
    return storage.export_reports(spark, root, export_root, year).drop("position")


def hire_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every hire record said, from when and until when."""
    return history.version_history(read_entity(spark, source_dir, HIRED_EMPLOYEES), read_source(spark, source_dir, "api_batches"))


def consolidate_dimensions(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Merges departments and jobs stored under several ids; returns the hires, which point at the kept ids."""
    wh = Warehouse(spark, warehouse_root or fresh_folder(spark, "warehouse"))
    dimensions.consolidate(*(read_entity(spark, source_dir, e) for e in (HIRED_EMPLOYEES, DEPARTMENTS, JOBS)), wh)
    return wh.read_entity(HIRED_EMPLOYEES)


def repair_hire_dates(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Rewrites date-times of other year-first forms in the hires table; returns its rows and which of them were repaired."""
    wh = Warehouse(spark, warehouse_root or fresh_folder(spark, "warehouse"))
    rows = checks.repair_hire_dates(read_entity(spark, source_dir, HIRED_EMPLOYEES))
    wh.replace(HIRED_EMPLOYEES.name, rows.drop("repaired"), "repaired-dates")
    return rows


def quarterly_report_bridge(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """New hires and corrections by which merging the requests changes the quarterly report."""
    hires, deps, jobs = (read_entity(spark, source_dir, e) for e in (HIRED_EMPLOYEES, DEPARTMENTS, JOBS))
    return reports.quarterly_bridge(hires, ingest.latest_updates(read_source(spark, source_dir, "api_batches")), deps, jobs, year)


def records_never_loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids that a file or request names but that never reached a table."""
    tables = {name: read_entity(spark, source_dir, ent) for name, ent in ENTITIES.items()}
    return checks.records_never_loaded(tables, read_source(spark, source_dir, "landing_lines"), read_source(spark, source_dir, "api_batches"))


def people_entered_twice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of hire ids that probably stand for one person."""
    return checks.people_entered_twice(read_entity(spark, source_dir, HIRED_EMPLOYEES))
