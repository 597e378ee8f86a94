"""Departments and jobs that are stored under several ids, merged into one id each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.entities import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from staffline.functions.labels import label_key, shown_label
from staffline.sources.tables import Warehouse


def kept_ids(dimension: DataFrame, label: str) -> DataFrame:
    """For each ``id`` the one that is ``kept`` for it: the smallest that carries the same set of labels.

    Labels compare ignoring case and accents. An id with conflicting labels merges only
    with ids that carry exactly those.
    """
    known = dimension.where(F.col("id").isNotNull())
    # In a struct, so that a missing label counts as one.
    labels = known.groupBy("id").agg(F.sort_array(F.collect_set(F.struct(label_key(label).alias("label")))).alias("labels"))
    kept = labels.groupBy("labels").agg(F.min("id").alias("kept"))
    return labels.join(kept, "labels").select("id", "kept")


def consolidated_dimension(dimension: DataFrame, label: str, kept: DataFrame) -> DataFrame:
    """One row for each kept id and label, with the label's smallest spelling."""
    rows = dimension.join(kept, "id", "left").groupBy(F.coalesce("kept", "id").alias("id"), label_key(label).alias("same"))
    return rows.agg(shown_label(label).alias(label)).select("id", label)


def repointed_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """All hires with their keys replaced by the ids kept for them, which ``departments`` and ``jobs`` tell; other keys stay."""
    for key, kept in (("department_id", departments), ("job_id", jobs)):
        hires = hires.join(kept.select(F.col("id").alias(key), "kept"), key, "left").withColumn(key, F.coalesce("kept", key)).drop("kept")
    return hires.select(*HIRED_EMPLOYEES.column_names)


def consolidate(hires: DataFrame, departments: DataFrame, jobs: DataFrame, warehouse: Warehouse, load_id: str = "consolidated") -> None:
    """Writes all three tables with duplicate ids merged, in one step. A second run changes nothing."""
    of_departments, of_jobs = kept_ids(departments, "department"), kept_ids(jobs, "job")
    with warehouse.changes() as changes:
        changes.replace(HIRED_EMPLOYEES.name, repointed_hires(hires, of_departments, of_jobs), load_id)
        changes.replace(DEPARTMENTS.name, consolidated_dimension(departments, "department", of_departments), load_id)
        changes.replace(JOBS.name, consolidated_dimension(jobs, "job", of_jobs), load_id)
