"""Snapshot round trips, replacement and restore safety."""

import pytest
from pyspark.sql.utils import AnalysisException

from staffline.entities import DEPARTMENTS, HIRED_EMPLOYEES
from staffline.plans import snapshots
from staffline.sources import avro
from staffline.sources.tables import Warehouse

# Made-up rows: NULL versus empty text, repeats, non-ASCII and 64-bit extremes.
EDGE_ROWS = [
    (9223372036854775807, "Zoë", "2021-01-01T00:00:00Z", -9223372036854775808, 0),
    (1, "", "", None, None),
    (1, "", "", None, None),
    (2, None, "NA", 5, 6),
    (3, "O'Brien \"Jr\"", "x" * 500, 1, 1),
]


def test_round_trip_keeps_schema_and_rows(spark, tmp_path):
    df = spark.createDataFrame(EDGE_ROWS, HIRED_EMPLOYEES.ddl)
    assert avro.write_snapshot(df, str(tmp_path), "hired_employees") == len(EDGE_ROWS)
    back = avro.avro_scan(spark, avro.snapshot_folder(str(tmp_path), "hired_employees"))
    assert snapshots.same_rows(back, df)


@pytest.mark.parametrize("other, same", [
    (EDGE_ROWS[::-1], True),
    (EDGE_ROWS[1:], False),
    ([*EDGE_ROWS, EDGE_ROWS[3]], False),
    ([*EDGE_ROWS[:2], EDGE_ROWS[3], *EDGE_ROWS[3:]], False),  # as many rows, but other numbers of copies
    ([*EDGE_ROWS[:3], (2, "", "NA", 5, 6), EDGE_ROWS[4]], False),  # empty text is not NULL
    ([], False),
])
def test_same_rows_compares_copies_both_ways(spark, other, same):
    a, b = (spark.createDataFrame(rows, HIRED_EMPLOYEES.ddl) for rows in (EDGE_ROWS, other))
    assert snapshots.same_rows(a, b) is snapshots.same_rows(b, a) is same


def test_same_rows_of_empty_tables_and_of_other_columns(spark):
    a, b, c = (spark.createDataFrame([], ddl) for ddl in (DEPARTMENTS.ddl, DEPARTMENTS.ddl, "id BIGINT, job STRING"))
    assert snapshots.same_rows(a, b) and not snapshots.same_rows(a, c)
    copies = spark.createDataFrame([(1, 2, 3)], "copies INT, `a.b` INT, c0 INT")
    assert snapshots.same_rows(copies, copies) and not snapshots.same_rows(copies, copies.unionAll(copies))


def test_same_rows_reads_each_table_once(spark):
    reads = [spark.sparkContext.accumulator(0) for _ in range(2)]

    def counted(read):
        def seen(row):
            read.add(1)
            return row
        return spark.createDataFrame(spark.sparkContext.parallelize(EDGE_ROWS, 2).map(seen), HIRED_EMPLOYEES.ddl)

    assert snapshots.same_rows(*map(counted, reads))
    assert [read.value for read in reads] == [len(EDGE_ROWS)] * 2


def test_second_backup_replaces_first_and_empty_table_keeps_columns(spark, tmp_path):
    root = str(tmp_path)
    df = spark.createDataFrame(EDGE_ROWS, HIRED_EMPLOYEES.ddl)
    avro.write_snapshot(df, root, "hired_employees")
    avro.write_snapshot(df.limit(2), root, "hired_employees")
    assert avro.avro_scan(spark, avro.snapshot_folder(root, "hired_employees")).count() == 2
    avro.write_snapshot(spark.createDataFrame([], HIRED_EMPLOYEES.schema), root, "hired_employees")
    empty = avro.avro_scan(spark, avro.snapshot_folder(root, "hired_employees"))
    assert empty.count() == 0 and empty.columns == HIRED_EMPLOYEES.column_names


def test_restore_discards_later_changes_and_touches_one_entity(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    deps = spark.createDataFrame([(1, "Sales"), (1, "Sales"), (2, "Légal")], DEPARTMENTS.ddl)
    hires = spark.createDataFrame(EDGE_ROWS, HIRED_EMPLOYEES.ddl)
    wh.replace("departments", deps, "a")
    wh.replace("hired_employees", hires, "a")
    snapshots.backup_entities(spark, {"departments": wh.read_entity(DEPARTMENTS)}, str(tmp_path / "snap"))
    wh.append("departments", spark.createDataFrame([(9, "New")], DEPARTMENTS.ddl), "later")
    restored = snapshots.restore_to_warehouse(spark, str(tmp_path / "snap"), wh, DEPARTMENTS)
    assert snapshots.same_rows(restored, deps)
    assert snapshots.same_rows(wh.read_entity(HIRED_EMPLOYEES), hires)


def test_missing_snapshot_raises_and_leaves_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    deps = spark.createDataFrame([(1, "Sales")], DEPARTMENTS.ddl)
    wh.replace("departments", deps, "a")
    with pytest.raises(AnalysisException):
        snapshots.restore_to_warehouse(spark, str(tmp_path / "nowhere"), wh, DEPARTMENTS)
    assert snapshots.same_rows(wh.read_entity(DEPARTMENTS), deps)


def test_wrong_schema_is_refused_before_writing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    deps = spark.createDataFrame([(1, "Sales")], DEPARTMENTS.ddl)
    wh.replace("departments", deps, "a")
    avro.write_snapshot(spark.createDataFrame([(1, 2)], "id BIGINT, department BIGINT"), str(tmp_path / "snap"), "departments")
    with pytest.raises(snapshots.SnapshotSchemaError):
        snapshots.restore_to_warehouse(spark, str(tmp_path / "snap"), wh, DEPARTMENTS)
    assert snapshots.same_rows(wh.read_entity(DEPARTMENTS), deps)


def test_failed_backup_keeps_previous_snapshot(spark, tmp_path):
    from pyspark.sql import functions as F

    root = str(tmp_path)
    good = spark.createDataFrame(EDGE_ROWS, HIRED_EMPLOYEES.ddl)
    avro.write_snapshot(good, root, "hired_employees")
    # A table whose read breaks part-way through the backup.
    broken = spark.range(0, 1000, numPartitions=4).select(
        F.when(F.col("id") == 900, F.raise_error(F.lit("lost table"))).otherwise(F.col("id")).alias("id"),
        F.lit("n").alias("name"), F.lit("t").alias("datetime"), F.lit(1).cast("bigint").alias("department_id"),
        F.lit(1).cast("bigint").alias("job_id"),
    )
    with pytest.raises(Exception, match="lost table"):
        avro.write_snapshot(broken, root, "hired_employees")
    assert snapshots.same_rows(avro.avro_scan(spark, avro.snapshot_folder(root, "hired_employees")), good)
