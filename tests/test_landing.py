"""CSV landing-line classification checked against a plain-Python statement of the rules."""

import pytest
from brute import DECLARED, classify_line, is_blank, rows, split_csv
from pyspark.sql import functions as F

from staffline.functions.csv_fields import field_at, split_fields
from staffline.operators import landing


@pytest.fixture(scope="module", params=["small", "medium", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_classification_matches_rules(spark, folder):
    lines = rows(f"{folder}/landing_lines.parquet")
    expected = {}
    for r in lines:
        if is_blank(r["line"]):
            continue
        reason, typed = classify_line(r["entity"], r["line"])
        expected[(r["file_name"], r["line_no"])] = (r["entity"], reason, tuple(typed))
    got = {}
    classified = landing.classify_lines(spark.read.parquet(f"{folder}/landing_lines.parquet"))
    for r in classified.collect():
        got[(r["file_name"], r["line_no"])] = (r["entity"], r["reason"], tuple(r[c] for c in DECLARED[r["entity"]]))
    assert got == expected


def test_rows_with_nulls_and_drop_null_rows_partition_lines(spark, folder):
    src = spark.read.parquet(f"{folder}/landing_lines.parquet")
    non_blank = src.where((F.col("entity") == "hired_employees") & ~F.col("line").rlike(r"^[ \t]*$")).count()
    with_nulls = landing.rows_with_nulls(src).select("file_name", "line_no")
    without = landing.drop_null_rows(src).select("file_name", "line_no")
    assert with_nulls.count() + without.count() == non_blank
    assert with_nulls.intersect(without).count() == 0


# Made-up hire lines: complete, short, empty, with missing tokens, quoted, too long, blank and absent.
HIRE_LINES = [
    ("1,Ann,2021-01-01T00:00:00Z,2,3", 0), ("2,Bo,2021-01-01T00:00:00Z,,3", 1), ("3,NA,null,4", 3), (",,,,", 5), ("x", 4),
    ('4,"Doe, ""Jo""",2021-01-01T00:00:00Z,2,3', 0), ('5,"",2021-01-01T00:00:00Z,"NaN",3', 2), ("6,a,b,2,3,", 0), ("7, ,na,2,3,NA", 0),
    ("", None), (" \t", None), (None, None),
]


def _hire_lines(spark):
    """Each made-up line twice, once without a position, and an empty one of another entity and of none."""
    found = [("hired_employees", f, n, line) for i, (line, _) in enumerate(HIRE_LINES) for f, n in (("h.csv", i), (None, None))]
    other = [("jobs", "j.csv", 1, ",,,,"), (None, "n.csv", 1, ",,,,")]
    return spark.createDataFrame(found + other, "entity STRING, file_name STRING, line_no BIGINT, line STRING")


def _splits_of_a_line(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all")


def test_rows_with_nulls_counts_each_line_once(spark):
    found = landing.rows_with_nulls(_hire_lines(spark))
    assert found.dtypes == [("file_name", "string"), ("line_no", "bigint"), ("nulls", "int"), ("line", "string")]
    want = [(f, n, nulls, line) for i, (line, nulls) in enumerate(HIRE_LINES) if nulls for f, n in (("h.csv", i), (None, None))]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert _splits_of_a_line(found) == 1


def test_drop_null_rows_counts_each_line_once(spark):
    found = landing.drop_null_rows(_hire_lines(spark))
    assert found.dtypes == [("file_name", "string"), ("line_no", "bigint"), ("line", "string")]
    want = [(f, n, line) for i, (line, nulls) in enumerate(HIRE_LINES) if nulls == 0 for f, n in (("h.csv", i), (None, None))]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert _splits_of_a_line(found) == 1


def test_only_lines_with_quotes_are_matched_against_the_field_pattern(spark):
    # Made-up lines: without quotes, quoted, and with quotes out of place.
    lines = ["", ",", ",a", "a,,", "a\nb,\tc ", "Zoë,x", '"a,b",c', '"a"",",b', '"', '""', 'a"b,"c"', '"a"b,c', 'a,"']
    df = spark.createDataFrame([(line,) for line in [*lines, None]], "line STRING").select("line", split_fields("line").alias("fields"))
    got = {r["line"]: r["texts"] for r in df.select("line", F.array(*[field_at(F.col("fields"), i) for i in range(4)]).alias("texts")).collect()}
    assert got == {line: (split_csv(line) + [None] * 4)[:4] for line in lines} | {None: [None] * 4}
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert 'CASE WHEN Contains(line' in plan and "ELSE split(line" in plan


def test_golden_lines(spark):
    # Made-up CSV lines for the jobs entity, one per rule.
    lines = [
        ("2,NA", "null_value"), ('3,""', "null_value"), ("5", "null_value"), ("4, ", None),
        ("6.0,b", None), (" 7,c", None), ("zz,b", "bad_type"), ("1.5,a", "bad_type"),
        ("id,job", "bad_type"), ("2,b,c", "malformed"), ('8,"Chef, ""head"""', None), ("1e3,x", "bad_type"),
    ]
    src = spark.createDataFrame(
        [("jobs", "jobs/j.csv", i + 1, line) for i, (line, _) in enumerate(lines)] + [("jobs", "jobs/j.csv", 99, "")],
        "entity STRING, file_name STRING, line_no BIGINT, line STRING",
    )
    got = {r["line_no"]: (r["reason"], r["id"], r["job"]) for r in landing.classify_lines(src).collect()}
    assert 99 not in got
    assert [got[i + 1][0] for i in range(len(lines))] == [reason for _, reason in lines]
    assert got[6] == (None, 7, "c") and got[5] == (None, 6, "b")
    assert got[11] == (None, 8, 'Chef, "head"')
