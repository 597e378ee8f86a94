"""Physical-plan properties and the accuracy of the approximate aggregates."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from staffline.operators.batches import unique_batches
from staffline.jobs import loads as load_jobs
from staffline.jobs import reports as report_jobs
from staffline.operators import requests


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns_and_push_the_year_prefix(spark, small):
    plan = _plan(report_jobs.hires_by_quarter(spark, small))
    assert "StringStartsWith(datetime,2021-)" in plan
    assert "ReadSchema: struct<datetime:string,department_id:bigint,job_id:bigint>" in plan or (
        "struct<datetime:string,department_id:bigint,job_id:bigint>" in plan
    )


@pytest.mark.parametrize("job", [
    report_jobs.hires_by_quarter, report_jobs.departments_above_mean, load_jobs.ingest_all_batches,
    load_jobs.csv_typed_scan, report_jobs.approx_distinct_hires_by_department,
])
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_distinct_estimates_within_bounds(spark, medium):
    from staffline.functions.datetimes import hire_time
    got = {(r["year"], r["department"]): r["distinct_ids"] for r in report_jobs.approx_distinct_hires_by_department(spark, medium).collect()}
    hires = spark.read.parquet(f"{medium}/hired_employees.parquet")
    deps = spark.read.parquet(f"{medium}/departments.parquet")
    exact = (
        hires.select("id", "department_id", F.year(hire_time("datetime")).alias("year")).where("year IS NOT NULL")
        .join(deps.withColumnRenamed("id", "department_id"), "department_id")
        .groupBy("year", F.collate("department", "UNICODE_CI_AI").alias("k"))
        .agg(F.min("department").alias("department"), F.count_distinct("id").alias("n"))
        .collect()
    )
    want = {(r["year"], r["department"]): r["n"] for r in exact}
    assert got.keys() == want.keys()
    within = sum(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
    assert within >= 0.95 * len(want)
    assert all(got[k] == n for k, n in want.items() if n <= 100)


def test_lag_percentiles_are_observed_values_near_exact_ranks(spark, data_root):
    src = spark.read.parquet(f"{data_root}/sf0.1/api_batches.parquet")
    got = {r["day"]: r for r in requests.batch_lag_percentiles(src).collect()}
    per_day = {}
    for r in src.dropDuplicates(["batch_id"]).select(
        F.unix_micros("received_at").alias("r"), F.unix_micros("sent_at").alias("s")
    ).collect():
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["r"])).date()
        per_day.setdefault(day, []).append((r["r"] - r["s"]) / 1e6)
    lags = [{"day": d, "lags": sorted(v)} for d, v in per_day.items()]
    for r in lags:
        values, g = r["lags"], got[r["day"]]
        assert g["batches"] == len(values)
        tolerance = max(1, math.ceil(0.01 * len(values)))
        for q, est in ((0.5, g["p50"]), (0.95, g["p95"])):
            assert est in values
            target = q * len(values)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert min(abs(rk - target) for rk in ranks) <= tolerance + 1


def test_repeated_requests_are_dropped_without_moving_payloads(spark, small):
    requests = spark.read.parquet(f"{small}/api_batches.parquet")
    done = requests.select("batch_id").limit(3)
    for found in (unique_batches(requests), unique_batches(requests, done), unique_batches(requests, requests.select("batch_id").where("batch_id % 5 > 0"))):
        plan = found._jdf.queryExecution().executedPlan()
        exchanges = [line for line in plan.toString().splitlines() if "Exchange" in line]
        assert exchanges and all("BroadcastExchange" in line for line in exchanges)
        assert "payload" in found.columns and found.columns == requests.columns


def test_repeated_requests_are_dropped(spark, small):
    requests = spark.read.parquet(f"{small}/api_batches.parquet")
    ids = {r.batch_id for r in requests.select("batch_id").collect()}
    for done in (None, set(list(ids)[:3]), set(list(ids)[3:])):
        exclude = None if done is None else spark.createDataFrame([(k,) for k in [*done, *done]], "batch_id BIGINT")
        for source in (requests, spark.createDataFrame(requests.collect(), requests.schema)):
            found = [r.batch_id for r in unique_batches(source, exclude).collect()]
            assert sorted(found) == sorted(ids - (done or set()))
