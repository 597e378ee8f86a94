"""Hiring reports over the hires table and its two dimensions.

Every report aggregates the large hires table by ids first (partial
aggregation runs map-side, so a department holding a tenth of all hires sends
one row per task), then joins the small per-id counts to the dimensions and
only then merges labels. The joins therefore touch a
number of rows bounded by the distinct ids, never the fact table, and Spark's
size-checked broadcast applies to them on its own.

Join semantics follow the inner equi-join of the original reports: a hire with
an unmatched or NULL key drops out, and a dimension id held by two rows counts
the hire twice. Counts per label pair are summed, which keeps that
multiplication exact after the early aggregation. Reports by both labels take equal
labels of an id as one with a number of rows, since its department rows times its job
rows may be far more than there are hires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.entities import HIRED_EMPLOYEES
from staffline.functions.datetimes import hire_time, in_year_prefix
from staffline.functions.planning import evaluate_once
from staffline.functions.labels import label_key, shown_label

DEFAULT_YEAR = 2021
# lg(K) of the HLL sketches: about 0.8% relative standard error, exact in
# coupon mode for small groups.
HLL_LG_K = 14


def timed_hires(hires: DataFrame, *cols: str, year: int | None = None) -> DataFrame:
    """Hires with a valid time, with ``year``, ``month`` and ``quarter`` added to ``cols``.

    The time is parsed once per row (see :func:`evaluate_once`). With ``year``
    only that year's hires are kept, after a prefix test that skips the
    parsing for other years and can be pushed to the Parquet scan.
    """
    narrow = hires.select(*dict.fromkeys([*cols, "datetime"]))
    narrow = narrow if year is None else narrow.where(in_year_prefix("datetime", year))
    timed = evaluate_once(narrow, list(cols), [hire_time("datetime").alias("ts")]).where(F.col("ts").isNotNull())
    out = timed.select(*cols, F.year("ts").alias("year"), F.month("ts").alias("month"), F.quarter("ts").alias("quarter"))
    return out if year is None else out.where(F.col("year") == year)


def filter_year(hires: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hire rows whose date-time is valid and falls in ``year``, columns unchanged."""
    cols = HIRED_EMPLOYEES.column_names
    return timed_hires(hires, *cols, year=year).select(*cols)


def text_date_parts(hires: DataFrame) -> DataFrame:
    """Each hire's parsed time and its year, month and quarter (all NULL when not a time)."""
    ts = hire_time("datetime")
    return hires.select(
        "id",
        "datetime",
        ts.alias("ts"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.quarter(ts).alias("quarter"),
    )


def _dimension(dim: DataFrame, key: str, label: str) -> DataFrame:
    return dim.where(F.col("id").isNotNull()).select(F.col("id").alias(key), F.col(label))


def _join_counts(counts: DataFrame, dim: DataFrame, key: str, label: str) -> DataFrame:
    """Per-id counts paired with every dimension row of equal id.

    The null-safe comparison (the dimension side has no NULL ids) keeps the
    optimizer from adding a NOT NULL filter under the count, so the count's
    shuffle is one plan node shared with the mean threshold's subquery.
    """
    d = _dimension(dim, f"{key}_dim", label)
    return counts.join(d, counts[key].eqNullSafe(d[f"{key}_dim"])).drop(f"{key}_dim")


def _with_both_labels(counts: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Counts per department and job id, once for each two labels of these; ``pairs`` tells how many pairs of dimension rows have them."""
    for dim, label in ((departments, "department"), (jobs, "job")):
        rows = _dimension(dim, f"{label}_id", label).groupBy(f"{label}_id", label_key(label).alias(f"{label}_key"))
        counts = counts.join(rows.agg(shown_label(label).alias(label), F.count(F.lit(1)).alias(f"{label}_rows")), f"{label}_id")
    return counts.withColumn("pairs", F.col("department_rows") * F.col("job_rows"))


def count_by_foreign_key(hires: DataFrame, year: int = DEFAULT_YEAR, key: str = "department_id") -> DataFrame:
    """Hire rows per foreign-key value in ``year``, with no join: orphans and NULL form groups."""
    return timed_hires(hires, key, year=year).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def hiring_mean_threshold(hires: DataFrame, year: int = DEFAULT_YEAR, key: str = "department_id") -> DataFrame:
    """One row: groups, the mean hires per group and that mean rounded half away from zero."""
    counts = count_by_foreign_key(hires, year, key)
    mean = F.avg("n")
    return counts.agg(
        F.lit(year).cast("int").alias("year"),
        F.count(F.lit(1)).alias("groups"),
        mean.cast("double").alias("mean"),
        F.round(mean, 0).cast("bigint").alias("threshold"),
    )


def _count_by_label(
    hires: DataFrame, dim: DataFrame, key: str, label: str, year: int
) -> DataFrame:
    """(id, label_key, label, hired) for one year: per-id counts joined to the dimension."""
    counts = count_by_foreign_key(hires, year, key)
    pairs = _join_counts(counts, dim, key, label)
    return pairs.groupBy(F.col(key).alias("id"), label_key(label).alias("label_key")).agg(
        shown_label(label).alias(label), F.sum("n").alias("hired")
    )


def count_by_department(
    hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Hire-department pairs per department id and label in ``year``."""
    return _count_by_label(hires, departments, "department_id", "department", year).select(
        "id", "department", "hired"
    )


def count_by_job(
    hires: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Hire-job pairs per job id and title in ``year``."""
    return _count_by_label(hires, jobs, "job_id", "job", year).select("id", "job", "hired")


def _above_mean(
    hires: DataFrame, dim: DataFrame, key: str, label: str, year: int
) -> DataFrame:
    grouped = _count_by_label(hires, dim, key, label, year)
    threshold = hiring_mean_threshold(hires, year, key).select("threshold")
    return (
        grouped.where(F.col("hired") > threshold.scalar())
        .select("id", label, "hired")
        .orderBy(F.desc("hired"), F.asc("id"), F.asc(label))
    )


def departments_above_mean(
    hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Departments whose ``year`` hires exceed the rounded mean hires per department id.

    The mean covers every department_id with a hire that year, orphans and
    NULL included; the output covers joined departments only. Sorted by hired
    descending, then id.
    """
    return _above_mean(hires, departments, "department_id", "department", year)


def jobs_above_mean(
    hires: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Jobs whose ``year`` hires exceed the rounded mean hires per job id."""
    return _above_mean(hires, jobs, "job_id", "job", year)


def departments_above_mean_by_year(
    hires: DataFrame, departments: DataFrame
) -> DataFrame:
    """The above-mean department report for every year with valid hires."""
    counts = (
        timed_hires(hires, "department_id")
        .groupBy("year", "department_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    thresholds = counts.groupBy("year").agg(F.round(F.avg("n"), 0).cast("bigint").alias("threshold"))
    grouped = (
        counts.join(_dimension(departments, "department_id", "department"), "department_id")
        .groupBy("year", F.col("department_id").alias("id"), label_key("department").alias("k"))
        .agg(shown_label("department").alias("department"), F.sum("n").alias("hired"))
    )
    return (
        grouped.join(thresholds, "year")
        .where(F.col("hired") > F.col("threshold"))
        .select("year", "id", "department", "hired")
    )


def _quarter_counts(df: DataFrame) -> list:
    return [F.count_if(F.col("quarter") == q).alias(f"q{q}") for q in (1, 2, 3, 4)]


def hires_by_quarter_all_years(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame,
    year: int | None = None,
) -> DataFrame:
    """Per year, department label and job label: pair counts in each calendar quarter."""
    timed = timed_hires(hires, "department_id", "job_id", year=year)
    by_ids = timed.groupBy("year", "department_id", "job_id").agg(*_quarter_counts(timed))
    return _with_both_labels(by_ids, departments, jobs).groupBy("year", "department_key", "job_key").agg(
        shown_label("department").alias("department"),
        shown_label("job").alias("job"),
        *[F.sum(F.col(f"q{q}") * F.col("pairs")).cast("bigint").alias(f"q{q}") for q in (1, 2, 3, 4)],
    ).select("year", "department", "job", "q1", "q2", "q3", "q4")


def hires_by_quarter(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR,
) -> DataFrame:
    """One year's hires per department and job label, split into the four quarters.

    Sorted by department, then job.
    """
    return (
        hires_by_quarter_all_years(hires, departments, jobs, year=year)
        .drop("year")
        .orderBy("department", "job")
    )


def quarterly_bridge(
    hires: DataFrame, latest: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """How the quarterly report changes when the ``latest`` record of each id is merged into the hires table.

    Per label pair and quarter: the hires ``before`` and ``after``, those ``added`` under
    ids that the table did not have, and what is left as ``corrected``, which may be
    negative. Rows in which nothing changed are left out. ``latest`` is read twice.
    """
    replaced = latest.select("id", F.lit(0).alias("stays"))
    old = hires.join(replaced, "id", "left").select("department_id", "job_id", "datetime", F.lit(1).alias("before"), F.coalesce("stays", F.lit(1)).alias("after"), F.lit(0).alias("added"))
    known = hires.join(latest.select("id"), "id", "left_semi").select("id", F.lit(0).alias("is_new")).distinct()
    new = latest.join(known, "id", "left").select("department_id", "job_id", "datetime", F.lit(0).alias("before"), F.lit(1).alias("after"), F.coalesce("is_new", F.lit(1)).alias("added"))
    figures = ("before", "after", "added")
    timed = timed_hires(old.unionByName(new), "department_id", "job_id", *figures, year=year)
    by_ids = timed.groupBy("department_id", "job_id", "quarter").agg(*[F.sum(c).alias(c) for c in figures])
    merged = _with_both_labels(by_ids, departments, jobs).groupBy("department_key", "job_key", "quarter").agg(
        shown_label("department").alias("department"), shown_label("job").alias("job"), *[F.sum(F.col(c) * F.col("pairs")).alias(c) for c in figures]
    )
    corrected = F.col("after") - F.col("before") - F.col("added")
    changed = merged.withColumn("corrected", corrected).where("added != 0 OR corrected != 0")
    return changed.select("department", "job", "quarter", "before", "added", "corrected", "after")


def _monthly_by_label(hires: DataFrame, departments: DataFrame) -> DataFrame:
    by_ids = (
        timed_hires(hires, "department_id")
        .groupBy("year", "month", "department_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        by_ids.join(_dimension(departments, "department_id", "department"), "department_id")
        .groupBy("year", "month", label_key("department").alias("dk"))
        .agg(shown_label("department").alias("department"), F.sum("n").alias("hired"))
    )


def hires_by_month(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Hire-department pairs per year, month and department label; months without hires give no row."""
    return _monthly_by_label(hires, departments).select("year", "month", "department", "hired")


def running_hires_by_department(
    hires: DataFrame, departments: DataFrame
) -> DataFrame:
    """Monthly hires per department label with the running total over that label's months."""
    monthly = _monthly_by_label(hires, departments)
    w = Window.partitionBy("dk").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "department", "year", "month", "hired", F.sum("hired").over(w).cast("bigint").alias("cumulative")
    )


def _hiring_rank(hires: DataFrame, dim: DataFrame, key: str, label: str) -> DataFrame:
    by_ids = timed_hires(hires, key).groupBy("year", key).agg(F.count(F.lit(1)).alias("n"))
    yearly = (
        _join_counts(by_ids, dim, key, label)
        .groupBy("year", label_key(label).alias("k"))
        .agg(shown_label(label).alias(label), F.sum("n").alias("hired"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("hired"))
    return yearly.select("year", label, "hired", F.dense_rank().over(w).cast("int").alias("rank"))


def department_hiring_rank(
    hires: DataFrame, departments: DataFrame
) -> DataFrame:
    """Department labels ranked by hires within each year; ties share a rank, ranks have no gaps."""
    return _hiring_rank(hires, departments, "department_id", "department")


def job_hiring_rank(hires: DataFrame, jobs: DataFrame) -> DataFrame:
    """Job titles ranked by hires within each year; ties share a rank, ranks have no gaps."""
    return _hiring_rank(hires, jobs, "job_id", "job")


def approx_distinct_hires_by_department(
    hires: DataFrame, departments: DataFrame, lg_k: int = HLL_LG_K
) -> DataFrame:
    """Estimated distinct hire ids per year and department label.

    HLL sketches are built per (year, department_id) on the hires table, where
    partial aggregation keeps the shuffle to one small sketch per group and
    task, then unioned per label after the join. Small groups stay in the
    sketch's exact coupon mode.
    """
    sketches = (
        timed_hires(hires, "id", "department_id")
        .groupBy("year", "department_id")
        .agg(F.hll_sketch_agg("id", lg_k).alias("sketch"))
    )
    return (
        sketches.join(_dimension(departments, "department_id", "department"), "department_id")
        .groupBy("year", label_key("department").alias("dk"))
        .agg(shown_label("department").alias("department"), F.hll_union_agg("sketch", True).alias("sketch"))
        .select("year", "department", F.hll_sketch_estimate("sketch").cast("bigint").alias("distinct_ids"))
    )


def departments_without_hires(hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct department rows with no hire of ``year`` pointing at their id."""
    hired_ids = count_by_foreign_key(hires, year).select(F.col("department_id").alias("id"))
    return departments.select("id", "department").distinct().join(hired_ids, "id", "left_anti")


def hires_with_labels(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every hire joined to its department and job labels; unmatched keys drop out."""
    return (
        hires.join(_dimension(departments, "department_id", "department"), "department_id")
        .join(_dimension(jobs, "job_id", "job"), "job_id")
        .select(*HIRED_EMPLOYEES.column_names, "department", "job")
    )


def join_departments(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Every hire paired with every department row of equal id; orphans drop, repeated ids multiply."""
    return hires.join(_dimension(departments, "department_id", "department"), "department_id").select(
        *HIRED_EMPLOYEES.column_names, "department"
    )


def above_scalar(groups: DataFrame, column: str, scalar: DataFrame) -> DataFrame:
    """Rows of ``groups`` whose ``column`` is strictly above the one-value frame ``scalar``.

    ``scalar`` runs once as an uncorrelated scalar subquery; no join is built.
    """
    return groups.where(F.col(column) > scalar.scalar())


def quarter_flags(hires: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per hire of ``year``: one 0/1 flag per calendar quarter (inclusive month ranges)."""
    timed = timed_hires(hires, "id", year=year)
    bounds = {1: (1, 3), 2: (4, 6), 3: (7, 9), 4: (10, 12)}
    return timed.select(
        "id",
        *[F.when(F.col("month").between(lo, hi), 1).otherwise(0).alias(f"q{q}") for q, (lo, hi) in bounds.items()],
    )
