"""Data-quality audits: the dirt that silently changes report results.

Each audit is a scan plus at most two aggregations. Duplicate detection
aggregates whole rows first and ids second, so a hot id or a row repeated a
million times collapses map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.entities import HIRED_EMPLOYEES
from staffline.functions.datetimes import hire_time
from staffline.functions.labels import label_key, shown_label

# Texts that stand for a missing value when stored as data (compared trimmed, ignoring case).
PLACEHOLDERS = ("", "none", "null", "na", "n/a", "nan")


def orphan_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hire rows whose department or job id is NULL or matches no dimension row."""
    d_ids = departments.select(F.col("id").alias("department_id")).distinct().withColumn("d_hit", F.lit(True))
    j_ids = jobs.select(F.col("id").alias("job_id")).distinct().withColumn("j_hit", F.lit(True))
    flagged = (
        hires.join(d_ids, "department_id", "left")
        .join(j_ids, "job_id", "left")
        .select(
            *HIRED_EMPLOYEES.column_names,
            F.col("d_hit").isNull().alias("department_orphan"),
            F.col("j_hit").isNull().alias("job_orphan"),
        )
    )
    return flagged.where(F.col("department_orphan") | F.col("job_orphan"))


def unparseable_hire_dates(hires: DataFrame) -> DataFrame:
    """Hire rows whose date-time text is not a valid time."""
    return hires.where(hire_time("datetime").isNull()).select(*HIRED_EMPLOYEES.column_names)


def _row_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def exact_duplicate_hires(hires: DataFrame) -> DataFrame:
    """Distinct hire rows stored two or more times, with their number of copies."""
    cols = HIRED_EMPLOYEES.column_names
    return _row_counts(hires, cols).where(F.col("copies") >= 2).select(*cols, "copies")


def duplicate_hire_ids(hires: DataFrame) -> DataFrame:
    """Ids held by two or more rows: how many rows and how many distinct versions."""
    per_row = _row_counts(hires, HIRED_EMPLOYEES.column_names)
    return (
        per_row.groupBy("id")
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("row_count") >= 2)
    )


def dedup_rows(hires: DataFrame) -> DataFrame:
    """Distinct hire rows; conflicting versions of an id all stay."""
    return hires.select(*HIRED_EMPLOYEES.column_names).distinct()


def _labels_of(dim: DataFrame, entity: str, label: str) -> DataFrame:
    return dim.select(F.lit(entity).alias("entity"), "id", F.col(label).alias("label"))


def duplicate_labels(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Merged labels held by two or more distinct ids, per dimension."""
    labels = _labels_of(departments, "departments", "department").unionByName(_labels_of(jobs, "jobs", "job"))
    return (
        labels.groupBy("entity", label_key("label").alias("k"))
        .agg(
            shown_label("label").alias("label"),
            F.count_distinct("id").alias("ids"),
            F.count_distinct("label").alias("spellings"),
        )
        .where(F.col("ids") >= 2)
        .select("entity", "label", "ids", "spellings")
    )


def dimension_id_conflicts(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Dimension ids held by two or more rows, with the number of distinct exact labels."""
    labels = _labels_of(departments, "departments", "department").unionByName(_labels_of(jobs, "jobs", "job"))
    return (
        labels.groupBy("entity", "id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("label").alias("labels"))
        .where(F.col("row_count") >= 2)
    )


def is_placeholder(value: Column | str, placeholders=PLACEHOLDERS) -> Column:
    """Whether a text stands for a missing value: trimmed and ignoring case, it is one of ``placeholders``."""
    return F.lower(F.trim(value)).isin(list(placeholders))


def placeholder_values(hires: DataFrame, placeholders=PLACEHOLDERS) -> DataFrame:
    """One row per hire and field (name, datetime) holding a missing-value placeholder as data."""
    fields = F.array(
        F.struct(F.lit("name").alias("field"), F.col("name").alias("value")),
        F.struct(F.lit("datetime").alias("field"), F.col("datetime").alias("value")),
    )
    exploded = hires.select("id", F.inline(fields))
    return exploded.where(is_placeholder("value", placeholders))
