"""Property tests: generated CSV lines and JSON records against the plain-Python rules,
and report invariants."""

import json

from brute import DECLARED, element_reason
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staffline.entities import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from staffline.functions.csv_fields import field_at, split_fields
from staffline.operators import batches as ops
from staffline.plans import reports

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

field_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n"), max_size=12)


def _encode(field: str) -> str:
    if "," in field or '"' in field:
        return '"' + field.replace('"', '""') + '"'
    return field


@SLOW
@given(st.lists(st.lists(field_text, min_size=1, max_size=6), min_size=1, max_size=40))
def test_csv_fields_round_trip(spark, lines):
    rows = [(i, ",".join(_encode(f) for f in fields)) for i, fields in enumerate(lines)]
    df = spark.createDataFrame(rows, "i INT, line STRING").withColumn("fields", split_fields("line"))
    got = df.select("i", F.size("fields").alias("n"), *[field_at(F.col("fields"), k).alias(f"f{k}") for k in range(6)]).collect()
    for r in got:
        fields = lines[r["i"]]
        assert r["n"] == len(fields)
        assert [r[f"f{k}"] for k in range(len(fields))] == fields


json_value = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**70), max_value=2**70), st.floats(allow_nan=False, allow_infinity=False),
    st.sampled_from(["", " ", "NA", "7", "-12", "+3", "1.5", "x", "99999999999999999999", "Dré"]),
    st.lists(st.integers(), max_size=2), st.dictionaries(st.sampled_from(["a", "b"]), st.integers(), max_size=2),
)
record = st.one_of(
    st.dictionaries(st.sampled_from(["id", "name", "datetime", "department_id", "job_id", "department", "job", "extra"]), json_value),
    json_value,
)


@SLOW
@given(st.lists(st.tuples(st.sampled_from(sorted(DECLARED)), st.lists(record, max_size=6)), min_size=1, max_size=12))
def test_json_reasons_match_rules(spark, batches):
    rows = [(i, entity, json.dumps(elements)) for i, (entity, elements) in enumerate(batches)]
    src = spark.createDataFrame(rows, "batch_id BIGINT, entity STRING, payload STRING")
    got = {(r["batch_id"], r["pos"]): r["reason"] for r in ops.classify_batches(src).where(F.col("pos").isNotNull()).collect()}
    want = {
        (i, pos): element_reason(entity, json.loads(json.dumps(el)))
        for i, (entity, elements) in enumerate(batches)
        if 1 <= len(elements) <= 1000
        for pos, el in enumerate(elements)
    }
    assert got == want


def _tables(spark, folder):
    return (spark.read.parquet(f"{folder}/{e.name}.parquet").select(*e.column_names) for e in (HIRED_EMPLOYEES, DEPARTMENTS, JOBS))


def test_quarters_sum_to_joined_pairs(spark, medium):
    h, d, j = _tables(spark, medium)
    total = reports.hires_by_quarter(h, d, j).agg(F.sum(F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4"))).first()[0]
    assert total == reports.hires_with_labels(reports.filter_year(h), d, j).count()


def test_reports_do_not_depend_on_partitioning(spark, medium):
    h, d, j = _tables(spark, medium)
    one = [tuple(r) for r in reports.hires_by_quarter(h.coalesce(1), d, j).collect()]
    many = [tuple(r) for r in reports.hires_by_quarter(h.repartition(13), d.repartition(3), j.repartition(5)).collect()]
    assert one == many
    a = sorted(map(tuple, reports.departments_above_mean_by_year(h.coalesce(1), d).collect()))
    b = sorted(map(tuple, reports.departments_above_mean_by_year(h.repartition(11), d).collect()))
    assert a == b
