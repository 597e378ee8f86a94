"""Commit records: which loads of which tables a reader may see.

A record is a small JSON file, ``<root>/_commits/<number>``, that lists the folder of
every visible load. It is written aside and renamed into place, which fails if the
number is taken, so a set of changes to any number of tables is seen whole or not at
all, and of two writers at once the later one adds its changes to the other's record.
This needs a file system with atomic renames, such as HDFS or a local disk.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# For each table its loads, each by its id with its folder, in the order in which they came.
State = dict[str, dict[str, str]]


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._gateway = spark.sparkContext._gateway
        self.folder = f"{root}/_commits"
        self._fs = self._path(self.folder).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _latest(self) -> tuple[int, State]:
        folder = self._path(self.folder)
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, {}
        stream = self._fs.open(self._path(f"{self.folder}/{number:012d}"))
        try:
            return number, json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self) -> State:
        return self._latest()[1]

    def written(self) -> list[str]:
        """Every load's folder, ``<table>/<load>``, seen or not."""
        found = self._fs.globStatus(self._path(f"{self.folder}/../[!_]*/*"))
        return ["/".join(s.getPath().toString().split("/")[-2:]) for s in found or []]

    def publish(self, change: Callable[[State], State]) -> None:
        """Applies ``change`` to the latest record and makes the result the next one."""
        while True:
            number, state = self._latest()
            aside = self._path(f"{self.folder}/.{uuid.uuid4().hex}")
            stream = self._fs.create(aside, False)
            try:
                stream.write(bytearray(json.dumps(change(state), indent=1).encode()))
            finally:
                stream.close()
            if self._renamed(aside, self._path(f"{self.folder}/{number + 1:012d}")):
                return

    def _renamed(self, aside, place) -> bool:
        """Whether the record took its place; if another writer was first, the written one is removed."""
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(aside.toUri(), self._conf)
        try:
            files.rename(aside, place, self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0))
            return True
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
                raise
            self._fs.delete(aside, False)
            return False
