"""Historical CSV landing files read as numbered lines.

The files sit in one folder per entity, ``<root>/<entity>/``; all of them count,
whatever their names. Each line becomes one row with its entity, ``<entity>/<file>``
name and 1-based line number, the layout the historical load classifies. A line ends
at a line feed, a carriage return, or both, even inside quotes. Files are split across
tasks like any large input; a line's number is its index within its split plus the line
count of the file's earlier splits, taken from a table with one row per split, so no
file is ever funnelled through one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.entities import ENTITIES
from staffline.session import fresh_folder
from staffline.sources.tables import LANDING_LINES_DDL


def list_landing_files(spark: SparkSession, root: str, entities: list[str]) -> list[tuple[str, str, str]]:
    """``(entity, file_name, path)`` for every file; a missing folder raises.

    Spark's readers pass over names that start with a dot or an underscore, so such
    files are read from a copy.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    found, copies = [], fresh_folder(spark, "landing-copies")
    for entity in entities:
        folder = hadoop.Path(f"{root.rstrip('/')}/{entity}")
        files = folder.getFileSystem(conf)
        if not files.exists(folder):
            raise FileNotFoundError(f"no landing folder {folder.toString()}")
        for status in files.listStatus(folder):
            path, name = status.getPath(), status.getPath().getName()
            if not status.isFile():
                continue
            if name.startswith((".", "_")):
                copy = hadoop.Path(f"{copies}/{len(found)}{name.lstrip('._')}")
                hadoop.FileUtil.copy(files, path, copy.getFileSystem(conf), copy, False, conf)
                path = copy.getFileSystem(conf).makeQualified(copy)
            found.append((entity, f"{entity}/{name}", path))
    return found


def read_landing_files(spark: SparkSession, root: str, entities: list[str] | None = None) -> DataFrame:
    """Rows ``(entity, file_name, line_no, line)`` for every line of the entities' files; all entities by default."""
    files = list_landing_files(spark, root, entities or list(ENTITIES))
    if not files:
        return spark.createDataFrame([], LANDING_LINES_DDL)
    # Signs that stand for other characters in a pattern of paths are taken as they are.
    text = spark.read.text([re.sub(r"([{}\[\]*?\\])", r"\\\1", path.toString()) for _, _, path in files])
    # A local path is written with one slash or three.
    names = spark.createDataFrame([(re.sub("^(\\w+:)///", r"\1/", path.toUri().toString()), entity, name) for entity, name, path in files], "path STRING, entity STRING, file_name STRING")
    lines = text.select(
        F.regexp_replace("_metadata.file_path", r"^(\w+:)///", "$1/").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row_id")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "path", "block", "first_row_id", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")
    )
    return lines.join(offsets.join(names, "path"), ["path", "block"]).select(
        "entity", "file_name", (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"), "line"
    )
