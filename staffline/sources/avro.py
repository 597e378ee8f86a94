"""Avro snapshots of entity tables.

Spark's Avro file format ships inside the ``spark-sql`` jar; naming its class
works even where the ``avro`` short name is not registered.

A snapshot root holds one folder per entity, ``<root>/entity=<name>``. Writing
uses dynamic partition overwrite: Spark writes the new snapshot into a staging
folder beside the old one and swaps it in only when the whole job commits, so a
failed backup leaves the previous snapshot in place and a finished one leaves
only the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
PARTITION = "entity"


def snapshot_folder(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/{PARTITION}={entity}"


def avro_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Reads an Avro folder with the schema embedded in its files; a missing folder raises."""
    return spark.read.format(AVRO).load(folder)


def write_snapshot(df: DataFrame, root: str, entity: str) -> int:
    """Writes ``df`` as the entity's snapshot under ``root``, replacing the previous one on success.

    Returns the number of rows written, observed during the write itself.
    """
    obs = Observation(f"snapshot_{entity}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.withColumn(PARTITION, F.lit(entity))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .format(AVRO)
        .save(root)
    )
    rows = int(obs.get["rows"])
    if rows == 0:
        # An empty frame writes no partition, so the old snapshot would stay;
        # write an empty, schema-only snapshot in its place.
        df.write.mode("overwrite").format(AVRO).save(snapshot_folder(root, entity))
    return rows
