"""What a Python worker holds: answers that it keeps between rows and tasks, and batches of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

REMEMBERED = 650_000


class Remembered(dict):
    """A function's answers by question; starts afresh when it holds ``most`` of them."""

    def __init__(self, answer: Callable, most: int = REMEMBERED):
        super().__init__()
        self.answer, self.most = answer, most

    def __missing__(self, question):
        if len(self) >= self.most:
            self.clear()
        found = self[question] = self.answer(question)
        return found


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Sends rows to Python workers in batches of about ``size`` for jobs that start within the block."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)
