"""Loads, ingests and restores that die at any write leave whole tables, and can be run again."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from staffline.entities import ENTITIES
from staffline.plans import snapshots
from staffline.plans.common import RECEIPTS, RECEIPTS_DDL, REJECTS, REJECTS_DDL
from staffline.plans.ingest import ingest_batches
from staffline.plans.loads import load_historical
from staffline.sources.tables import Warehouse

LINES = "entity STRING, file_name STRING, line_no BIGINT, line STRING"
REQUESTS = "batch_id BIGINT, entity STRING, payload STRING"


class Died(Exception):
    """Stands for a job that is killed."""


@pytest.fixture
def dies_at(monkeypatch):
    """Lets all writes to a warehouse pass up to a given one, which fails after it has written its rows."""

    def set_up(number):
        write, seen = DataFrameWriter.parquet, []

        def failing(writer, path, *args, **kwargs):
            write(writer, path, *args, **kwargs)
            if "/warehouse/" in path:
                seen.append(path)
                if len(seen) == number:
                    raise Died(path)

        monkeypatch.setattr(DataFrameWriter, "parquet", failing)
        return monkeypatch.undo

    return set_up


def contents(warehouse):
    tables = {e.name: e.schema for e in ENTITIES.values()} | {REJECTS: StructType.fromDDL(REJECTS_DDL), RECEIPTS: StructType.fromDDL(RECEIPTS_DDL)}
    return {name: Counter(map(tuple, warehouse.read(name, schema).collect())) for name, schema in tables.items()}


def lines(spark, *texts):
    rows = [("departments", "departments/a.csv", k, t) for k, t in enumerate(texts)] + [("jobs", "jobs/a.csv", 1, "1,Clerk")]
    return spark.createDataFrame(rows, LINES)


def requests(spark, *ids):
    """Made-up requests with a good record and a bad one each."""
    return spark.createDataFrame([(k, "jobs", f'[{{"id": {k}, "job": "j{k}"}}, {{"id": {k}}}]') for k in ids], REQUESTS)


@pytest.mark.parametrize("number", range(1, 5))
def test_load_dies(spark, tmp_path, dies_at, number):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load_historical(spark, lines(spark, "1,Sales", "x,Bad"), warehouse)
    before = contents(warehouse)
    revive = dies_at(number)
    with pytest.raises(Died):
        load_historical(spark, lines(spark, "2,Legal"), warehouse)
    assert contents(warehouse) == before
    revive()
    load_historical(spark, lines(spark, "2,Legal"), warehouse)
    assert contents(warehouse)["departments"] == Counter([(2, "Legal")])


@pytest.mark.parametrize("number", range(1, 6))
def test_ingest_dies_and_the_next_takes_more_requests(spark, tmp_path, dies_at, number):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    ingest_batches(spark, requests(spark, 1), warehouse)
    before = contents(warehouse)
    revive = dies_at(number)
    with pytest.raises(Died):
        ingest_batches(spark, requests(spark, 1, 2), warehouse)
    assert contents(warehouse) == before
    revive()
    ingest_batches(spark, requests(spark, 1, 2, 3), warehouse)
    ingest_batches(spark, requests(spark, 3, 2, 1), warehouse)
    once = Warehouse(spark, str(tmp_path / "once"))
    ingest_batches(spark, requests(spark, 1, 2, 3), once)
    assert contents(warehouse) == contents(once)


@pytest.mark.parametrize("number", range(1, 4))
def test_restore_dies(spark, tmp_path, dies_at, number):
    warehouse, root = Warehouse(spark, str(tmp_path / "warehouse")), str(tmp_path / "snapshots")
    load_historical(spark, lines(spark, "1,Sales"), warehouse)
    snapshots.backup_entities(spark, {e.name: warehouse.read_entity(e) for e in ENTITIES.values()}, root)
    saved = contents(warehouse)
    load_historical(spark, lines(spark, "2,Legal"), warehouse)
    changed = contents(warehouse)
    revive = dies_at(number)
    with pytest.raises(Died):
        snapshots.restore_all(spark, root, warehouse)
    assert contents(warehouse) == changed
    revive()
    snapshots.restore_all(spark, root, warehouse)
    assert contents(warehouse) == saved


def test_writers_at_once_keep_each_others_loads(spark, tmp_path):
    one, other = (Warehouse(spark, str(tmp_path / "warehouse")) for _ in range(2))
    row = spark.createDataFrame([(1, "a")], "id BIGINT, job STRING")
    latest = one.log._latest()
    one.append("jobs", row, "one")
    # The other writer still holds the record from before.
    stale = iter([latest])
    fresh = other.log._latest
    other.log._latest = lambda: next(stale, None) or fresh()
    other.append("jobs", row, "other")
    assert one.loads("jobs") == ["one", "other"]
