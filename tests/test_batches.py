"""JSON batch ingest checked against a plain-Python statement of the rules."""

import pytest
from brute import DECLARED, classify_batches, rows
from pyspark.sql import functions as F

from staffline.entities import ENTITIES
from staffline.operators import batches as ops


@pytest.fixture(scope="module", params=["small", "medium", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_classification_matches_rules(spark, folder):
    src = spark.read.parquet(f"{folder}/api_batches.parquet")
    exp_receipts, exp_accepted, exp_rejects = classify_batches(rows(f"{folder}/api_batches.parquet"))
    classified = ops.classify_batches(src).cache()
    got_rejects = {
        tuple(r) for r in classified.where(F.col("reason").isNotNull()).select("batch_id", "pos", "entity", "reason").collect()
    }
    assert got_rejects == set(exp_rejects)
    got_accepted = set()
    for name, ent in ENTITIES.items():
        for r in ops.accepted_records(classified, ent).collect():
            got_accepted.add((r["batch_id"], r["pos"], name) + tuple(r[c] for c in DECLARED[name]))
    assert got_accepted == set(exp_accepted)
    got_receipts = {
        r["batch_id"]: (r["entity"], r["status"], r["added"], r["rejected"])
        for r in ops.receipts(classified).collect()
    }
    assert got_receipts == {k: v[:4] for k, v in exp_receipts.items()}
    classified.unpersist()


def test_size_gate_counts_before_record_checks(spark, folder):
    exp, _, _ = classify_batches(rows(f"{folder}/api_batches.parquet"))
    got = {r["batch_id"]: (r["n"], r["accepted"]) for r in ops.batch_size_gate(spark.read.parquet(f"{folder}/api_batches.parquet")).collect()}
    assert got == {k: (v[4], v[1] == 200) for k, v in exp.items()}


def test_edge_payloads(spark):
    # Made-up request bodies covering each rule.
    payloads = [
        (1, "jobs", "[]"),
        (2, "jobs", '[{"id":1}]'),
        (3, "jobs", '[{"id":1,"job":""}]'),
        (4, "jobs", '[{"id":""}]'),
        (5, "jobs", '[{"id":0,"job":" "},{"id":1,"job":"NA"}]'),
        (6, "jobs", '[{"id":"7","job":"x","extra":1}]'),
        (7, "jobs", '[{"id":1,"job":null}]'),
        (8, "jobs", '[{"id":"abc","job":"x"}]'),
        (9, "jobs", "[5]"),
        (10, "jobs", '{"id":1,"job":"x"}'),
        (11, "jobs", '[{"id":1,"job":"Chef d\'atelier"}]'),
        (12, "jobs", '[{"id":12.5,"job":"x"},{"id":1e3,"job":"x"},{"id":99999999999999999999,"job":"x"},{"id":true,"job":"x"}]'),
        (13, "jobs", '[{"id":"-4","job":"Dr\\u00e9"},{"id":" 4","job":"x"},{"id":5,"job":7}]'),
        (14, "jobs", '[{"id":1,"job":"x"'),
        (15, "jobs", "null"),
    ]
    src = spark.createDataFrame(payloads, "batch_id BIGINT, entity STRING, payload STRING")
    classified = ops.classify_batches(src)
    got = {(r["batch_id"], r["pos"]): r["reason"] for r in classified.where(F.col("pos").isNotNull()).collect()}
    assert got == {
        (2, 0): "missing_key", (3, 0): "empty_value", (4, 0): "missing_key",
        (5, 0): None, (5, 1): None, (6, 0): None, (7, 0): "null_value", (8, 0): "bad_type",
        (9, 0): "malformed", (11, 0): None,
        (12, 0): "bad_type", (12, 1): "bad_type", (12, 2): "bad_type", (12, 3): "bad_type",
        (13, 0): None, (13, 1): "bad_type", (13, 2): "bad_type",
    }
    accepted = {(r["batch_id"], r["pos"]): (r["id"], r["job"]) for r in ops.accepted_records(classified, ENTITIES["jobs"]).collect()}
    assert accepted[(6, 0)] == (7, "x")
    assert accepted[(11, 0)] == (1, "Chef d'atelier")
    assert accepted[(13, 0)] == (-4, "Dré")
    status = {r["batch_id"]: (r["status"], r["added"]) for r in ops.receipts(classified).collect()}
    assert status[1] == (400, 0) and status[10] == (400, 0) and status[14] == (400, 0) and status[15] == (400, 0)
    assert status[8] == (200, 0) and status[5] == (200, 2)
