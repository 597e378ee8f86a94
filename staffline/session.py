"""Where jobs put the files they write when the caller names no location.

On a cluster ``spark.checkpoint.dir`` names a shared folder that every executor
can reach; scratch output goes below it, in a fresh folder per run. Only when
the setting is absent (a local session, a test) is a local temporary folder
created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only if none is configured."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="staffline-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root, named for its purpose."""
    return f"{checkpoint_root(spark)}/staffline/{purpose}-{uuid.uuid4().hex[:12]}"


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def stage(df, purpose: str):
    """Writes ``df`` as Parquet to a fresh folder under the checkpoint root and reads it back.

    This cuts the lineage before a table is rewritten from its own contents
    (Spark cannot overwrite a path it is reading) and keeps the staged copy on
    the shared checkpoint storage, so a lost executor does not lose it.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
