"""The ingest stream gives the batch ingest result, across micro-batches and restarts."""

import os
import shutil

from pyspark.sql import functions as F

from staffline.entities import ENTITIES, HIRED_EMPLOYEES
from staffline.plans import ingest
from staffline.sources.tables import Warehouse


def _inbox_files(spark, folder, staging, parts=4):
    spark.read.parquet(f"{folder}/api_batches.parquet").repartitionByRange(parts, "received_at").write.parquet(staging)
    return sorted(f for f in os.listdir(staging) if f.startswith("part-"))


def test_rerunning_batch_ingest_does_not_duplicate(spark, tmp_path, small):
    wh = Warehouse(spark, str(tmp_path))
    src = spark.read.parquet(f"{small}/api_batches.parquet")
    ingest.ingest_batches(spark, src, wh, [HIRED_EMPLOYEES])
    first = wh.read_entity(HIRED_EMPLOYEES).count()
    ingest.ingest_batches(spark, src, wh, [HIRED_EMPLOYEES])
    assert wh.read_entity(HIRED_EMPLOYEES).count() == first > 0


def test_ingesting_a_superset_adds_only_new_batches(spark, tmp_path, small):
    src = spark.read.parquet(f"{small}/api_batches.parquet")
    first_half = src.where(F.col("received_at") < src.agg(F.percentile_approx("received_at", 0.5)).first()[0])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ingest.ingest_batches(spark, first_half, wh)
    ingest.ingest_batches(spark, src, wh)
    once = Warehouse(spark, str(tmp_path / "once"))
    ingest.ingest_batches(spark, src, once)
    for ent in ENTITIES.values():
        assert sorted(map(tuple, wh.read_ingested(ent).collect())) == sorted(map(tuple, once.read_ingested(ent).collect()))
