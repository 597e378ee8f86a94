"""A repeated historical load leaves one copy of its rejects."""

from pyspark.sql.types import StructType

from staffline.plans.common import REJECTS, REJECTS_DDL
from staffline.plans.loads import load_historical
from staffline.sources.tables import Warehouse


def test_rejects_follow_the_latest_load(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def rejects_after(*lines):
        rows = [(entity, f"{entity}/a.csv", k, line) for k, (entity, line) in enumerate(lines, 1)]
        load_historical(spark, spark.createDataFrame(rows, "entity STRING, file_name STRING, line_no BIGINT, line STRING"), warehouse)
        return sorted(r["record"] for r in warehouse.read(REJECTS, StructType.fromDDL(REJECTS_DDL)).collect())

    bad, other = ("departments", "x,Sales"), ("jobs", "y,Clerk")
    assert rejects_after(bad, other) == ["x,Sales", "y,Clerk"]
    assert rejects_after(bad, other, ("departments", "2,Legal")) == ["x,Sales", "y,Clerk"]
    assert rejects_after(("departments", "2,Legal")) == ["y,Clerk"]
