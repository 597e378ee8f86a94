"""Upsert by id, JDBC restore and rebuild reruns."""

from pyspark.sql import functions as F

from staffline.entities import HIRED_EMPLOYEES
from staffline.jobs import loads as load_jobs
from staffline.plans import ingest
from staffline.sources.tables import Warehouse

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}


def test_latest_record_wins_and_other_rows_stay(spark):
    # Made-up table rows and request records.
    base = spark.createDataFrame(
        [(1, "a", "t", 1, 1), (1, "a", "t", 1, 1), (2, "b", "t", 2, 2), (None, "n", "t", 3, 3)], HIRED_EMPLOYEES.ddl
    )
    updates = spark.createDataFrame(
        [
            (10, 0, "2023-01-01 00:00:00", 1, "old", "t", 1, 1),
            (11, 5, "2023-01-02 00:00:00", 1, "new", "t", 9, 9),
            (12, 0, "2023-01-02 00:00:00", 1, "higher-batch", "t", 9, 9),
            (11, 2, "2023-01-02 00:00:00", 1, "lower-pos", "t", 9, 9),
            (13, 0, "2023-01-01 00:00:00", 3, "fresh", "t", 4, 4),
        ],
        "batch_id BIGINT, pos INT, received_at STRING, id BIGINT, name STRING, datetime STRING, department_id BIGINT, job_id BIGINT",
    ).withColumn("received_at", F.col("received_at").cast("timestamp"))
    merged = {(r["id"], r["name"]) for r in ingest.upsert_by_id(base, updates).collect()}
    rows = ingest.upsert_by_id(base, updates).collect()
    assert len(rows) == 4
    assert merged == {(1, "higher-batch"), (2, "b"), (None, "n"), (3, "fresh")}


def test_upsert_rerun_changes_nothing(spark, tmp_path, small):
    wh = Warehouse(spark, str(tmp_path))
    wh.replace("hired_employees", spark.read.parquet(f"{small}/hired_employees.parquet"), "initial")
    batches = spark.read.parquet(f"{small}/api_batches.parquet")
    once = ingest.upsert_table(spark, wh, batches)
    first = sorted(map(tuple, once.collect()), key=repr)
    twice = ingest.upsert_table(spark, wh, batches)
    assert sorted(map(tuple, twice.collect()), key=repr) == first


def test_rebuild_rerun_gives_the_same_table(spark, tmp_path, small):
    root = str(tmp_path)
    first = sorted(map(tuple, load_jobs.rebuild_hired_employees(spark, small, root).collect()), key=repr)
    second = sorted(map(tuple, load_jobs.rebuild_hired_employees(spark, small, root).collect()), key=repr)
    assert first == second and len(first) > 0
