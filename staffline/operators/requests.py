"""Audits of the request log itself: redeliveries, resent payloads and delivery lag.

Payloads can be large, so the audits shuffle a SHA-256 digest of the payload
instead of its text; grouping by digest and length is equality of the text for
all practical purposes. Redelivered copies are identical rows, so deduplicating
the narrow projection equals deduplicating the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000


def _lag_micros() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("sent_at")


def narrow_batches(batches: DataFrame) -> DataFrame:
    """One row per batch_id with its times and the payload's digest instead of its text."""
    return batches.select(
        "batch_id",
        "entity",
        "sent_at",
        "received_at",
        F.sha2("payload", 256).alias("digest"),
        F.length("payload").alias("payload_length"),
    ).dropDuplicates(["batch_id"])


def redelivered_batches(batches: DataFrame) -> DataFrame:
    """Batch ids delivered two or more times, and whether all copies are identical rows."""
    versions = batches.select(
        "batch_id", "entity", "sent_at", "received_at", F.sha2("payload", 256).alias("digest"),
        F.length("payload").alias("payload_length"),
    ).groupBy("batch_id", "entity", "sent_at", "received_at", "digest", "payload_length").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        versions.groupBy("batch_id")
        .agg(F.sum("copies").alias("copies"), (F.count(F.lit(1)) == 1).alias("identical"))
        .where(F.col("copies") >= 2)
    )


def replayed_batches(batches: DataFrame) -> DataFrame:
    """Later requests repeating an earlier request's payload within the same entity.

    The first request of a payload is the earliest received, ties to the lower
    batch_id. The per-payload minimum is an aggregation (skew-safe map-side),
    and the join back on the digest leaves hot payloads such as ``[]`` to
    adaptive skew-join splitting.
    """
    keyed = narrow_batches(batches)
    first = keyed.groupBy("entity", "digest", "payload_length").agg(
        F.min(F.struct("received_at", "batch_id")).alias("first")
    )
    joined = keyed.join(first, ["entity", "digest", "payload_length"])
    return joined.where(F.col("batch_id") != F.col("first.batch_id")).select(
        "batch_id",
        "entity",
        F.col("first.batch_id").alias("first_batch_id"),
        F.floor((F.unix_micros("received_at") - F.unix_micros(F.col("first.received_at"))) / MICROS)
        .cast("bigint")
        .alias("lag_seconds"),
    )


def late_batches(batches: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Requests received more than ``max_lag_seconds`` after they were sent."""
    lag = F.floor(_lag_micros() / MICROS).cast("bigint")
    return (
        narrow_batches(batches)
        .select("batch_id", "entity", "sent_at", "received_at", lag.alias("lag_seconds"))
        .where(F.col("lag_seconds") > max_lag_seconds)
    )


def batch_lag_percentiles(batches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC arrival day: batches, and the median and 95th percentile of delivery lag in seconds.

    ``percentile_approx`` returns observed values with a rank error of at most
    1/``accuracy`` of the day's count, from mergeable per-task sketches. The
    day comes from epoch arithmetic, so the session time zone does not matter.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / (86400 * MICROS)).cast("int"))
    lag = _lag_micros() / F.lit(float(MICROS))
    return (
        narrow_batches(batches)
        .select(day.alias("day"), lag.alias("lag"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("batches"), F.percentile_approx("lag", [0.5, 0.95], accuracy).alias("p"))
        .select("day", "batches", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"))
    )
