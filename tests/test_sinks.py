"""Managed-table appends and replaces, JDBC round trips and positioned exports."""

from staffline.entities import DEPARTMENTS, HIRED_EMPLOYEES
from staffline.plans import snapshots
from staffline.sources.tables import Warehouse

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}


def test_append_is_a_separate_load_and_a_retry_replaces_itself(spark, tmp_path, small):
    wh = Warehouse(spark, str(tmp_path))
    hires = spark.read.parquet(f"{small}/hired_employees.parquet")
    wh.append("hired_employees", hires, "one")
    wh.append("hired_employees", hires, "two")
    wh.append("hired_employees", hires, "two")
    assert snapshots.same_rows(wh.read_entity(HIRED_EMPLOYEES), hires.unionAll(hires))


def test_replace_drops_every_earlier_load_whatever_the_session_mode(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    # Made-up department rows.
    old = spark.createDataFrame([(7, "Old")], DEPARTMENTS.ddl)
    new = spark.createDataFrame([(1, "Sales"), (1, "Sales"), (2, "Legal ")], DEPARTMENTS.ddl)
    wh.append("departments", old, "a")
    wh.append("departments", old, "b")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        wh.replace("departments", new, "c")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    back = wh.read_entity(DEPARTMENTS)
    assert back.columns == ["id", "department"]
    assert snapshots.same_rows(back, new)


def test_compaction_keeps_rows_and_leaves_one_load(spark, tmp_path, small):
    wh = Warehouse(spark, str(tmp_path))
    hires = spark.read.parquet(f"{small}/hired_employees.parquet")
    for i in range(3):
        wh.append("hired_employees", hires, f"load-{i}")
    wh.compact("hired_employees", HIRED_EMPLOYEES.schema, "compacted", files=2)
    assert snapshots.same_rows(wh.read_entity(HIRED_EMPLOYEES), hires.unionAll(hires).unionAll(hires))
    assert wh.loads("hired_employees") == ["compacted"]
    assert len(wh.unused_folders()) == 3
