"""Report and audit jobs over the hires table and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.entities import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from staffline.operators import audits
from staffline.plans import reports
from staffline.sources.tables import read_entity


def _tables(spark: SparkSession, source_dir: str):
    return (
        read_entity(spark, source_dir, HIRED_EMPLOYEES),
        read_entity(spark, source_dir, DEPARTMENTS),
        read_entity(spark, source_dir, JOBS),
    )


def hires_by_quarter(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    h, d, j = _tables(spark, source_dir)
    return reports.hires_by_quarter(h, d, j, year)


def hires_by_quarter_all_years(spark: SparkSession, source_dir: str) -> DataFrame:
    h, d, j = _tables(spark, source_dir)
    return reports.hires_by_quarter_all_years(h, d, j)


def departments_above_mean(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    h, d, _ = _tables(spark, source_dir)
    return reports.departments_above_mean(h, d, year)


def departments_above_mean_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    h, d, _ = _tables(spark, source_dir)
    return reports.departments_above_mean_by_year(h, d)


def jobs_above_mean(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    h, _, j = _tables(spark, source_dir)
    return reports.jobs_above_mean(h, j, year)


def filter_year(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    return reports.filter_year(read_entity(spark, source_dir, HIRED_EMPLOYEES), year)


def text_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.text_date_parts(read_entity(spark, source_dir, HIRED_EMPLOYEES))


def count_by_department(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    h, d, _ = _tables(spark, source_dir)
    return reports.count_by_department(h, d, year)


def count_by_job(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    h, _, j = _tables(spark, source_dir)
    return reports.count_by_job(h, j, year)


def count_by_foreign_key(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    return reports.count_by_foreign_key(read_entity(spark, source_dir, HIRED_EMPLOYEES), year)


def hiring_mean_threshold(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    return reports.hiring_mean_threshold(read_entity(spark, source_dir, HIRED_EMPLOYEES), year)


def hires_with_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    h, d, j = _tables(spark, source_dir)
    return reports.hires_with_labels(h, d, j)


def hires_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    h, d, _ = _tables(spark, source_dir)
    return reports.hires_by_month(h, d)


def running_hires_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    h, d, _ = _tables(spark, source_dir)
    return reports.running_hires_by_department(h, d)


def department_hiring_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    h, d, _ = _tables(spark, source_dir)
    return reports.department_hiring_rank(h, d)


def job_hiring_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    h, _, j = _tables(spark, source_dir)
    return reports.job_hiring_rank(h, j)


def approx_distinct_hires_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    h, d, _ = _tables(spark, source_dir)
    return reports.approx_distinct_hires_by_department(h, d)


def departments_without_hires(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    h, d, _ = _tables(spark, source_dir)
    return reports.departments_without_hires(h, d, year)


def orphan_hires(spark: SparkSession, source_dir: str) -> DataFrame:
    h, d, j = _tables(spark, source_dir)
    return audits.orphan_hires(h, d, j)


def unparseable_hire_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.unparseable_hire_dates(read_entity(spark, source_dir, HIRED_EMPLOYEES))


def duplicate_hire_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_hire_ids(read_entity(spark, source_dir, HIRED_EMPLOYEES))


def exact_duplicate_hires(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.exact_duplicate_hires(read_entity(spark, source_dir, HIRED_EMPLOYEES))


def duplicate_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    _, d, j = _tables(spark, source_dir)
    return audits.duplicate_labels(d, j)


def dimension_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    _, d, j = _tables(spark, source_dir)
    return audits.dimension_id_conflicts(d, j)


def placeholder_values_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.placeholder_values(read_entity(spark, source_dir, HIRED_EMPLOYEES))


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) stating what each job above returns; the tests compare them.

# The parsed local time of a hire's text, NULL unless it is a real date-time.
HIRE_TIME_SQL = (
    r"TRY_CAST(regexp_extract(datetime, '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$', 1)"
    " AS TIMESTAMP)"
)
TIMED_HIRES_SQL = f"SELECT *, {HIRE_TIME_SQL} AS ts FROM hired_employees"

FILTER_YEAR_SQL = f"SELECT id, name, datetime, department_id, job_id FROM ({TIMED_HIRES_SQL}) WHERE year(ts) = 2021"

TEXT_DATE_PARTS_SQL = f"""
SELECT id, datetime, ts, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
       CAST(quarter(ts) AS INT) AS quarter
FROM ({TIMED_HIRES_SQL})
"""

COUNT_BY_FOREIGN_KEY_SQL = f"""
SELECT department_id, count(*) AS n FROM ({TIMED_HIRES_SQL}) WHERE year(ts) = 2021 GROUP BY department_id
"""

HIRING_MEAN_THRESHOLD_SQL = f"""
SELECT 2021 AS year, count(*) AS groups, avg(n) AS mean, CAST(round(avg(n), 0) AS BIGINT) AS threshold
FROM ({COUNT_BY_FOREIGN_KEY_SQL})
"""

COUNT_BY_DEPARTMENT_SQL = f"""
SELECT h.department_id AS id, min(d.department) AS department, count(*) AS hired
FROM ({TIMED_HIRES_SQL}) h JOIN departments d ON h.department_id = d.id
WHERE year(h.ts) = 2021
GROUP BY h.department_id, lower(strip_accents(d.department))
"""

COUNT_BY_JOB_SQL = f"""
SELECT h.job_id AS id, min(j.job) AS job, count(*) AS hired
FROM ({TIMED_HIRES_SQL}) h JOIN jobs j ON h.job_id = j.id
WHERE year(h.ts) = 2021
GROUP BY h.job_id, lower(strip_accents(j.job))
"""

DEPARTMENTS_ABOVE_MEAN_SQL = f"""
SELECT * FROM ({COUNT_BY_DEPARTMENT_SQL})
WHERE hired > (SELECT round(avg(n), 0) FROM ({COUNT_BY_FOREIGN_KEY_SQL}))
ORDER BY hired DESC, id, department
"""

JOBS_ABOVE_MEAN_SQL = f"""
SELECT * FROM ({COUNT_BY_JOB_SQL})
WHERE hired > (SELECT round(avg(n), 0) FROM (
    SELECT job_id, count(*) AS n FROM ({TIMED_HIRES_SQL}) WHERE year(ts) = 2021 GROUP BY job_id))
"""

DEPARTMENTS_ABOVE_MEAN_BY_YEAR_SQL = f"""
WITH h AS ({TIMED_HIRES_SQL}),
c AS (SELECT year(ts) AS year, department_id, count(*) AS n FROM h WHERE ts IS NOT NULL GROUP BY 1, 2),
t AS (SELECT year, round(avg(n), 0) AS threshold FROM c GROUP BY year),
g AS (
  SELECT year(h.ts) AS year, h.department_id AS id, min(d.department) AS department, count(*) AS hired
  FROM h JOIN departments d ON h.department_id = d.id
  WHERE h.ts IS NOT NULL
  GROUP BY 1, 2, lower(strip_accents(d.department)))
SELECT CAST(g.year AS INT) AS year, id, department, hired FROM g JOIN t USING (year) WHERE hired > threshold
"""

HIRES_BY_QUARTER_ALL_YEARS_SQL = f"""
SELECT CAST(year(h.ts) AS INT) AS year, min(d.department) AS department, min(j.job) AS job,
       count(*) FILTER (WHERE quarter(h.ts) = 1) AS q1, count(*) FILTER (WHERE quarter(h.ts) = 2) AS q2,
       count(*) FILTER (WHERE quarter(h.ts) = 3) AS q3, count(*) FILTER (WHERE quarter(h.ts) = 4) AS q4
FROM ({TIMED_HIRES_SQL}) h JOIN departments d ON h.department_id = d.id JOIN jobs j ON h.job_id = j.id
WHERE h.ts IS NOT NULL
GROUP BY year(h.ts), lower(strip_accents(d.department)), lower(strip_accents(j.job))
"""

HIRES_BY_QUARTER_SQL = f"""
SELECT department, job, q1, q2, q3, q4 FROM ({HIRES_BY_QUARTER_ALL_YEARS_SQL}) WHERE year = 2021
ORDER BY department, job
"""

HIRES_BY_MONTH_SQL = f"""
SELECT CAST(year(h.ts) AS INT) AS year, CAST(month(h.ts) AS INT) AS month, min(d.department) AS department,
       count(*) AS hired
FROM ({TIMED_HIRES_SQL}) h JOIN departments d ON h.department_id = d.id
WHERE h.ts IS NOT NULL
GROUP BY year(h.ts), month(h.ts), lower(strip_accents(d.department))
"""

RUNNING_HIRES_BY_DEPARTMENT_SQL = f"""
WITH m AS (
  SELECT year(h.ts) AS year, month(h.ts) AS month, lower(strip_accents(d.department)) AS k,
         min(d.department) AS department, count(*) AS hired
  FROM ({TIMED_HIRES_SQL}) h JOIN departments d ON h.department_id = d.id
  WHERE h.ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT department, CAST(year AS INT) AS year, CAST(month AS INT) AS month, hired,
       CAST(sum(hired) OVER (PARTITION BY k ORDER BY year, month) AS BIGINT) AS cumulative
FROM m
"""

DEPARTMENT_HIRING_RANK_SQL = f"""
WITH y AS (
  SELECT year(h.ts) AS year, min(d.department) AS department, count(*) AS hired
  FROM ({TIMED_HIRES_SQL}) h JOIN departments d ON h.department_id = d.id
  WHERE h.ts IS NOT NULL GROUP BY 1, lower(strip_accents(d.department)))
SELECT CAST(year AS INT) AS year, department, hired,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY hired DESC) AS INT) AS rank
FROM y
"""

DEPARTMENTS_WITHOUT_HIRES_SQL = f"""
SELECT DISTINCT id, department FROM departments
WHERE id NOT IN (SELECT department_id FROM ({TIMED_HIRES_SQL}) WHERE year(ts) = 2021 AND department_id IS NOT NULL)
"""

HIRES_WITH_LABELS_SQL = """
SELECT h.id, h.name, h.datetime, h.department_id, h.job_id, d.department, j.job
FROM hired_employees h JOIN departments d ON h.department_id = d.id JOIN jobs j ON h.job_id = j.id
"""

ORPHAN_HIRES_SQL = """
SELECT * FROM (
  SELECT h.*,
         h.department_id IS NULL OR h.department_id NOT IN (SELECT id FROM departments) AS department_orphan,
         h.job_id IS NULL OR h.job_id NOT IN (SELECT id FROM jobs) AS job_orphan
  FROM hired_employees h)
WHERE department_orphan OR job_orphan
"""

UNPARSEABLE_HIRE_DATES_SQL = f"""
SELECT id, name, datetime, department_id, job_id FROM ({TIMED_HIRES_SQL}) WHERE ts IS NULL
"""

EXACT_DUPLICATE_HIRES_SQL = """
SELECT id, name, datetime, department_id, job_id, count(*) AS copies
FROM hired_employees GROUP BY ALL HAVING count(*) >= 2
"""

DUPLICATE_HIRE_IDS_SQL = """
SELECT id, count(*) AS row_count,
       count(DISTINCT (id, name, datetime, department_id, job_id)) AS versions
FROM hired_employees GROUP BY id HAVING count(*) >= 2
"""

DUPLICATE_LABELS_SQL = """
WITH l AS (
  SELECT 'departments' AS entity, id, department AS label FROM departments
  UNION ALL SELECT 'jobs', id, job FROM jobs)
SELECT entity, min(label) AS label, count(DISTINCT id) AS ids, count(DISTINCT label) AS spellings
FROM l GROUP BY entity, lower(strip_accents(label)) HAVING count(DISTINCT id) >= 2
"""

DIMENSION_ID_CONFLICTS_SQL = """
WITH l AS (
  SELECT 'departments' AS entity, id, department AS label FROM departments
  UNION ALL SELECT 'jobs', id, job FROM jobs)
SELECT entity, id, count(*) AS row_count, count(DISTINCT label) AS labels
FROM l GROUP BY entity, id HAVING count(*) >= 2
"""

PLACEHOLDER_VALUES_AUDIT_SQL = """
SELECT id, 'name' AS field, name AS value FROM hired_employees
WHERE lower(trim(name, ' ')) IN ('', 'none', 'null', 'na', 'n/a', 'nan')
UNION ALL
SELECT id, 'datetime', datetime FROM hired_employees
WHERE lower(trim(datetime, ' ')) IN ('', 'none', 'null', 'na', 'n/a', 'nan')
"""


def join_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    h, d, _ = _tables(spark, source_dir)
    return reports.join_departments(h, d)


def quarter_flags(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    return reports.quarter_flags(read_entity(spark, source_dir, HIRED_EMPLOYEES), year)


def having_above_scalar(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Department groups of ``year`` whose hires exceed the rounded mean, kept by a scalar subquery."""
    h, d, _ = _tables(spark, source_dir)
    threshold = reports.hiring_mean_threshold(h, year).select("threshold")
    return reports.above_scalar(reports.count_by_department(h, d, year), "hired", threshold)


JOIN_DEPARTMENTS_SQL = """
SELECT h.id, h.name, h.datetime, h.department_id, h.job_id, d.department
FROM hired_employees h JOIN departments d ON h.department_id = d.id
"""

QUARTER_FLAGS_SQL = f"""
SELECT id, CAST(month(ts) BETWEEN 1 AND 3 AS INT) AS q1, CAST(month(ts) BETWEEN 4 AND 6 AS INT) AS q2,
       CAST(month(ts) BETWEEN 7 AND 9 AS INT) AS q3, CAST(month(ts) BETWEEN 10 AND 12 AS INT) AS q4
FROM ({TIMED_HIRES_SQL}) WHERE year(ts) = 2021
"""

JOB_HIRING_RANK_SQL = f"""
WITH y AS (
  SELECT year(h.ts) AS year, min(j.job) AS job, count(*) AS hired
  FROM ({TIMED_HIRES_SQL}) h JOIN jobs j ON h.job_id = j.id
  WHERE h.ts IS NOT NULL GROUP BY 1, lower(strip_accents(j.job)))
SELECT CAST(year AS INT) AS year, job, hired,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY hired DESC) AS INT) AS rank
FROM y
"""
