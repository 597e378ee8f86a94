"""The given source tables and the managed tables the jobs write.

Source tables are single Parquet datasets named ``<dir>/<table>.parquet``.
Managed tables live under a warehouse folder as ``<warehouse>/<table>/``. Every load
is written to a folder of its own, and readers see the loads that the latest commit
record names (see :mod:`staffline.sources.commits`). Writing therefore never touches
what is being read: a job that fails anywhere leaves all tables as they were, and a
table can be replaced by rows computed from itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffline.entities import Entity
from staffline.sources.commits import CommitLog, State

API_BATCHES_DDL = "batch_id BIGINT, entity STRING, sent_at TIMESTAMP, received_at TIMESTAMP, payload STRING"
LANDING_LINES_DDL = "entity STRING, file_name STRING, line_no BIGINT, line STRING"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One given table, ``<source_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def read_entity(spark: SparkSession, source_dir: str, ent: Entity) -> DataFrame:
    """An entity table with its declared columns and types, from given tables or from a warehouse that jobs have written."""
    warehouse = Warehouse(spark, source_dir)
    if warehouse.log.read():
        return warehouse.read_entity(ent)
    df = read_source(spark, source_dir, ent.name)
    return df.select([F.col(f.name).cast(f.dataType) for f in ent.schema.fields])


class Changes:
    """Loads that are written but not yet seen, and what is to become of earlier ones."""

    def __init__(self, root: str):
        self.root = root
        self._steps: list[tuple[str, Callable[[dict[str, str]], dict[str, str]]]] = []

    def append(self, table: str, df: DataFrame, load_id: str) -> None:
        """Adds ``df`` as load ``load_id``, in place of what an earlier load of that id holds."""
        folder = self._written(table, df, load_id)
        self._steps.append((table, lambda loads: {k: f for k, f in loads.items() if k != load_id} | {load_id: folder}))

    def replace(self, table: str, df: DataFrame, load_id: str) -> None:
        """Makes ``df`` the whole table."""
        folder = self._written(table, df, load_id)
        self._steps.append((table, lambda loads: {load_id: folder}))

    def keep(self, table: str, wanted: Callable[[str], bool]) -> None:
        """Leaves out all earlier loads but those whose ids are ``wanted``."""
        self._steps.append((table, lambda loads: {k: f for k, f in loads.items() if wanted(k)}))

    def _written(self, table: str, df: DataFrame, load_id: str) -> str:
        folder = f"{table}/{load_id}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def applied(self, state: State) -> State:
        state = dict(state)
        for table, step in self._steps:
            state[table] = step(state.get(table, {}))
        return state


class Warehouse:
    """Managed Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, self.root)
        self._open: Changes | None = None

    @contextmanager
    def changes(self) -> Iterator[Changes]:
        """Collects writes to any tables and publishes them together at the end; none is seen if the block fails.

        A block within another one belongs to it, so jobs can be joined to one step. Reads
        see what was published before the block.
        """
        if self._open:
            yield self._open
            return
        self._open = Changes(self.root)
        try:
            yield self._open
            self.log.publish(self._open.applied)
        finally:
            self._open = None

    def loads(self, table: str) -> list[str]:
        """Ids of the loads that make up a table."""
        return list(self.log.read().get(table, {}))

    def read(self, table: str, schema: StructType, without: str | None = None) -> DataFrame:
        """All loads of a table but the one named in ``without``; an absent table reads as empty with ``schema``."""
        folders = [f"{self.root}/{folder}" for load_id, folder in self.log.read().get(table, {}).items() if load_id != without]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def append(self, table: str, df: DataFrame, load_id: str) -> None:
        """Adds ``df`` as load ``load_id``; writing the same load again replaces it."""
        with self.changes() as changes:
            changes.append(table, df, load_id)

    def replace(self, table: str, df: DataFrame, load_id: str) -> None:
        """Makes ``df`` the whole table, dropping every earlier load."""
        with self.changes() as changes:
            changes.replace(table, df, load_id)

    def compact(self, table: str, schema: StructType, load_id: str, files: int | None = None) -> None:
        """Rewrites every load of ``table`` as the single load ``load_id``.

        Frequent small appends leave many small files. Lineage columns written beside the
        entity's columns are kept only if ``schema`` names them.
        """
        rows = self.read(table, schema)
        self.replace(table, rows.coalesce(files) if files else rows, load_id)

    def unused_folders(self) -> list[str]:
        """Folders of loads that no reader sees any more, or that a job is writing now; their removal is the operator's."""
        seen = {folder for loads in self.log.read().values() for folder in loads.values()}
        return [f"{self.root}/{folder}" for folder in self.log.written() if folder not in seen]

    def read_entity(self, ent: Entity) -> DataFrame:
        """The entity's declared columns only."""
        return self.read(ent.name, ent.schema)

    def read_ingested(self, ent: Entity) -> DataFrame:
        """Rows that came from requests, with their ``batch_id`` and ``pos``."""
        schema = StructType.fromDDL(f"batch_id BIGINT, pos INT, {ent.ddl}")
        return self.read(ent.name, schema).where(F.col("batch_id").isNotNull())
