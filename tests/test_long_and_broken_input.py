"""Input that is long, broken off or followed by more: fields, payloads, ids, times, exports and damaged snapshots."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffline.entities import JOBS
from staffline.functions.csv_fields import field_at, split_fields
from staffline.functions.datetimes import hire_time
from staffline.operators.batches import accepted_records, batch_size_gate, classify_batches
from staffline.plans.common import RECEIPTS, RECEIPTS_DDL
from staffline.plans.ingest import ingest_batches
from staffline.sources.tables import Warehouse

REQUESTS = "batch_id BIGINT, entity STRING, payload STRING"


@pytest.mark.parametrize("text", ["x," * 500_000, '"' * 100_000])
def test_long_quoted_field(spark, text):
    line = '1,"' + text.replace('"', '""') + '",end'
    fields = split_fields("line")
    row = spark.createDataFrame([(line,)], "line STRING").select(F.size(fields), field_at(fields, 1), field_at(fields, 2)).first()
    assert tuple(row) == (3, text, "end")


@pytest.mark.parametrize("payload, n", [
    ('[{"id": 1, "job": "a"}]', 1),
    (' [1, 2] \n', 2),
    ('[{"id": 1, "id": 2, "job": "a"}]', 1),
    ('[1] junk', None), ('[1]]', None), ('[1][2]', None), ('[1]}', None), ('[1], "x": [2]', None), ('[1', None), ("", None), ("{}", None), ("null", None),
])
def test_payload_is_one_whole_array(spark, payload, n):
    row = batch_size_gate(spark.createDataFrame([(1, "jobs", payload)], REQUESTS)).first()
    assert (row.n, row.accepted) == (n, n is not None)


def test_ids_and_times_end_where_they_end(spark):
    requests = spark.createDataFrame([(1, "jobs", '[{"id": "12\\n", "job": "a"}, {"id": "12", "job": "b"}, {"id": 1, "id": 3, "job": "c"}]')], REQUESTS)
    assert [(r.id, r.job) for r in accepted_records(classify_batches(requests), JOBS).orderBy("pos").collect()] == [(12, "b"), (3, "c")]
    times = spark.createDataFrame([("2021-03-04T10:00:00Z\n",), ("2021-03-04T10:00:00Z",)], "t STRING").select(hire_time("t").isNull()).collect()
    assert [r[0] for r in times] == [True, False]


def test_table_outlives_a_source_that_cannot_be_read(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    row = spark.createDataFrame([(1, "a")], JOBS.schema)
    warehouse.replace(JOBS.name, row, "first")
    damaged = row.withColumn("job", F.raise_error(F.lit("damaged")).cast("string"))
    with pytest.raises(Exception, match="damaged"):
        warehouse.replace(JOBS.name, damaged, "second")
    assert warehouse.read_entity(JOBS).count() == 1


def test_results_stay_after_the_next_ingest(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    first = ingest_batches(spark, spark.createDataFrame([(1, "jobs", '[{"id": 1, "job": "a"}]')], REQUESTS), warehouse)
    ingest_batches(spark, spark.createDataFrame([(2, "jobs", '[{"id": 2, "job": "b"}]')], REQUESTS), warehouse)
    assert first.receipts().count() == 1
    assert warehouse.read(RECEIPTS, StructType.fromDDL(RECEIPTS_DDL)).count() == 2
