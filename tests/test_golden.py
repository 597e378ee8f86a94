"""A hand-checked case where each likely misreading of the reports changes the answer."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffline.entities import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from staffline.plans import loads, reports
from staffline.plans.common import REJECTS, REJECTS_DDL
from staffline.sources.tables import Warehouse

# Made-up landing files: ids 1 and 3 share a label; 4 and 5 hire nobody in 2021.
DEPARTMENT_LINES = ["1,Sales", "2,Legal", "3,Sales", "4,Support", "5,Training"]
JOB_LINES = ["1,Analyst", "2,Engineer"]
HIRE_LINES = [
    "1,Ana,2021-01-01T00:00:00Z,1,1",
    "2,Bo,2021-03-31T23:59:59Z,1,1",
    "3,Cy,2021-04-01T00:00:00Z,1,1",
    "4,Di,2021-09-30T12:00:00Z,1,2",
    "5,Ed,2021-12-31T23:59:59Z,1,2",
    "6,Flo,2021-06-30T08:00:00Z,2,1",
    "7,Gus,2021-07-01T08:00:00Z,2,1",
    '8,"O\'Hara, Hal",2021-10-01T08:00:00Z,2,2',
    "9,Ivy,2021-05-05T08:00:00Z,2,99",
    "10,Jo,2021-02-02T08:00:00Z,3,1",
    "11,Kai,2021-08-08T08:00:00Z,3,1",
    "12,Lu,2021-11-11T08:00:00Z,3,2",
    "13,Mo,2021-01-15T08:00:00Z,97,1",
    "14,Ned,2021-01-15T08:00:00Z,98,1",
    "15,Oz,2021-01-15T08:00:00Z,99,1",
    "16,Pia,2020-12-31T23:59:59Z,3,1",
    "17,Quin,2022-01-01T00:00:00Z,4,1",
    "18,Rae,not-a-date,3,1",
    "19,,2021-01-15T08:00:00Z,3,1",
    "20,NA,2021-01-15T08:00:00Z,3,1",
    "21,Sam,2021-01-15T08:00:00Z,3,",
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    rows = []
    for entity, lines in (("departments", DEPARTMENT_LINES), ("jobs", JOB_LINES), ("hired_employees", HIRE_LINES)):
        rows += [(entity, f"{entity}/{entity}.csv", i + 1, line) for i, line in enumerate(lines)]
    landing = spark.createDataFrame(rows, "entity STRING, file_name STRING, line_no BIGINT, line STRING")
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("golden")))
    summary = {r["entity"]: (r["lines"], r["loaded"], r["rejected"]) for r in loads.load_historical(spark, landing, wh).collect()}
    return wh, summary


def test_load_rejects_incomplete_rows(loaded):
    wh, summary = loaded
    assert summary["hired_employees"] == (21, 18, 3)
    ids = {r["id"] for r in wh.read_entity(HIRED_EMPLOYEES).collect()}
    assert ids == set(range(1, 19))
    rejects = {r["record"].split(",")[0] for r in wh.read(REJECTS, StructType.fromDDL(REJECTS_DDL)).collect()}
    assert rejects == {"19", "20", "21"}


def test_quarterly_report(loaded):
    wh, _ = loaded
    got = [tuple(r) for r in reports.hires_by_quarter(
        wh.read_entity(HIRED_EMPLOYEES), wh.read_entity(DEPARTMENTS), wh.read_entity(JOBS)).collect()]
    assert got == [
        ("Legal", "Analyst", 0, 1, 1, 0),
        ("Legal", "Engineer", 0, 0, 0, 1),
        ("Sales", "Analyst", 3, 1, 1, 0),
        ("Sales", "Engineer", 0, 0, 1, 2),
    ]


def test_above_mean_report(loaded):
    wh, _ = loaded
    hires, deps = wh.read_entity(HIRED_EMPLOYEES), wh.read_entity(DEPARTMENTS)
    got = [tuple(r) for r in reports.departments_above_mean(hires, deps).collect()]
    assert got == [(1, "Sales", 5), (2, "Legal", 4)]
    threshold = reports.hiring_mean_threshold(hires).first()
    assert (threshold["groups"], threshold["mean"], threshold["threshold"]) == (6, 2.5, 3)


def test_no_hires_in_year_gives_no_rows(loaded):
    wh, _ = loaded
    hires, deps = wh.read_entity(HIRED_EMPLOYEES), wh.read_entity(DEPARTMENTS)
    assert reports.departments_above_mean(hires, deps, year=1999).count() == 0
    empty = reports.hiring_mean_threshold(hires, year=1999).first()
    assert (empty["groups"], empty["mean"], empty["threshold"]) == (0, None, None)


def test_labels_merge_ignoring_case_and_accents_not_spaces(spark):
    # Made-up dimension rows with case, accent and trailing-space variants.
    deps = spark.createDataFrame(
        [(1, "Ingeniería"), (2, "INGENIERÍA"), (3, "Support"), (4, "Support "), (5, "sales"), (6, "Sales")], "id BIGINT, department STRING"
    )
    hires = spark.createDataFrame(
        [(i, "x", "2021-05-01 10:00:00", d, 1) for i, d in enumerate([1, 2, 3, 4, 5, 6, 6])], HIRED_EMPLOYEES.ddl
    )
    got = {r["department"]: r["hired"] for r in reports.hires_by_month(hires, deps).collect()}
    assert got == {"INGENIERÍA": 2, "Support": 1, "Support ": 1, "Sales": 3}


def test_datetime_forms(spark):
    # Made-up date-time texts: valid forms and junk.
    texts = {
        "2021-03-04T10:00:00Z": (2021, 3, 1), "2021-03-04 10:00:00": (2021, 3, 1),
        "2021-12-31T23:30:00+09:00": (2021, 12, 4), "2021-07-01T00:00:00.123456789Z": (2021, 7, 3),
        "2021-02-29T10:00:00Z": None, "2021-07-15T25:61:00Z": None, "2021/03/04 10:00:00": None,
        "04-03-2021": None, "20210304": None, "None": None, " ": None, "2021-03-04T10:00:00.": None,
        "2021-03-04": None,
    }
    df = spark.createDataFrame([(i, "n", t, 1, 1) for i, t in enumerate(texts)], HIRED_EMPLOYEES.ddl)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = {r["datetime"]: (None if r["year"] is None else (r["year"], r["month"], r["quarter"]))
               for r in reports.text_date_parts(df).collect()}
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == texts


def test_failed_load_keeps_previous_tables(spark, loaded):
    wh, _ = loaded
    before = sorted(map(tuple, wh.read_entity(HIRED_EMPLOYEES).collect()))
    lines = spark.createDataFrame(
        [("hired_employees", "hired_employees/h.csv", i, f"{i},X,2021-01-01T00:00:00Z,1,1") for i in range(1, 50)],
        "entity STRING, file_name STRING, line_no BIGINT, line STRING",
    )
    # An input that breaks while it is being read, after part of it was seen.
    broken = lines.withColumn(
        "line", F.when(F.col("line_no") == 37, F.raise_error(F.lit("unreadable input"))).otherwise(F.col("line"))
    )
    with pytest.raises(Exception, match="unreadable input"):
        loads.load_historical(spark, broken, wh)
    assert sorted(map(tuple, wh.read_entity(HIRED_EMPLOYEES).collect())) == before


@pytest.mark.parametrize(
    "labels",
    [
        ("Level 2", "Level ²"), ("a b", "a\u00a0b"), ("a b", "a\u2007b"), ("Grade II", "Grade Ⅱ"), ("Straße", "Strasse"), ("co-op", "co\u00adop"),
        ("Support", "Support "), ("か", "が"), ("ﬁnance", "finance"), ("A1", "A１"),
    ],
)
def test_labels_that_differ_otherwise_stay_apart(spark, labels):
    assert _labels_by_month(spark, labels) == {label: 1 for label in labels}


@pytest.mark.parametrize("labels", [("Ingeniería", "INGENIERIA"), ("Sales", "SALES"), ("é", "e\u0301", "É", "E"), ("ΟΔΟΣ", "οδός"), ("Ёлка", "елка"), ("Ṩ", "s")])
def test_labels_merge_across_case_and_accents(spark, labels):
    assert _labels_by_month(spark, labels) == {min(labels): len(labels)}


def _labels_by_month(spark, labels):
    """Hires of one month by label, for made-up departments with one hire each."""
    deps = spark.createDataFrame(list(enumerate(labels)), "id BIGINT, department STRING")
    hires = spark.createDataFrame([(k, "x", "2020-05-01 10:00:00", k, 1) for k in range(len(labels))], HIRED_EMPLOYEES.ddl)
    return {r["department"]: r["hired"] for r in reports.hires_by_month(hires, deps).collect()}
