"""Validating JSON request batches record by record.

A request carries a payload meant to be a JSON array of objects keyed by the
target entity's column names. The rules:

* a batch is refused (status 400, adds nothing) unless its payload is a JSON
  array of 1 to ``max_records`` elements, counted before any record check;
* each element of an accepted batch gets the first reason that fits:
  ``malformed`` (not an object), ``missing_key`` (a declared key absent),
  ``empty_value`` (a declared value is exactly ``""``), ``null_value`` (a
  declared value is JSON null), ``bad_type`` (an id that is neither a JSON
  integer nor a string of optional sign and digits within 64 bits, or another
  declared value that is not a string);
* the rest are accepted with the declared keys only, text unescaped and
  untrimmed;
* rows repeating a ``batch_id`` are redeliveries of one request and count once.

Everything is built-in Spark: the payload is parsed once into a VARIANT, the
array is exploded with its positions, and one CASE per entity assigns the
reason. All outputs (accepted rows, rejects, receipts) derive from one
classified frame, and receipts come from a per-batch aggregation that
collapses map-side because a batch's elements share one input row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from staffline.entities import ENTITIES, Entity
from staffline.functions.planning import evaluate_once
from staffline.functions.json_values import as_array, as_object, json_string, json_text, json_type, parse_json_text, repeated_keys_allowed
from staffline.session import stage

MAX_RECORDS = 1000

_ALL_COLUMNS: list[tuple[str, str]] = list(
    dict.fromkeys(col for e in ENTITIES.values() for col in e.columns)
)


# Up to so many requests, of 16 bytes each, are listed to every task to drop repeats; Spark decides how to join longer lists.
LISTED = 8_000_000


def with_place(batches: DataFrame) -> DataFrame:
    """Adds ``place``, by which a row of Parquet files is known from all others."""
    return batches.withColumn("place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def unique_batches(batches: DataFrame, exclude: DataFrame | None = None) -> DataFrame:
    """One row per batch_id that is not in ``exclude``; redelivered copies are identical rows.

    Payloads stay where they were read: the ids alone tell which rows are repeats, by
    their places, and only a list of those is joined, or of the rows to keep if that is
    shorter. Rows that do not come from Parquet files have no place; their copies are
    combined before the shuffle, so one redelivered very often sends one copy per task.
    """
    if "place" not in batches.columns:
        try:
            batches = with_place(batches)
        except AnalysisException:
            unique = batches.dropDuplicates(["batch_id"])
            return unique if exclude is None else unique.join(exclude, "batch_id", "left_anti")
    ids = batches.groupBy("batch_id").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("copies"))
    if exclude is None:
        settled = stage(ids.where("copies > 1").select("batch_id", F.col("place").alias("kept")), "repeated-requests")
    else:
        ids = stage(ids.join(exclude.select("batch_id", F.lit(True).alias("done")).distinct(), "batch_id", "left"), "requests")
        new, old = ids.select(F.count_if(F.col("done").isNull()), F.count_if(F.col("done") | (F.col("copies") > 1))).first()
        if new < old:
            wanted = stage(ids.where("done IS NULL").select("place"), "new-requests")
            return batches.join(_listed(wanted, new), "place", "left_semi").drop("place")
        settled = stage(ids.where("done OR copies > 1").select("batch_id", F.when(F.col("done").isNull(), F.col("place")).alias("kept")), "known-requests")
    settled = _listed(settled, settled.count()).select(F.col("batch_id").alias("settled"), "kept", F.lit(True).alias("known"))
    joined = batches.join(settled, F.col("batch_id").eqNullSafe(F.col("settled")), "left")
    return joined.where(F.col("known").isNull() | (F.col("kept") == F.col("place"))).select(*(c for c in batches.columns if c != "place"))


def _listed(rows: DataFrame, n: int) -> DataFrame:
    return F.broadcast(rows) if n <= LISTED else rows


def gate_batches(batches: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Adds ``elements`` (the payload's array, NULL if not an array), ``n`` and ``accepted``."""
    with repeated_keys_allowed(batches.sparkSession):
        parsed = batches.withColumn("elements", as_array(parse_json_text("payload")))
    return parsed.withColumn("n", F.array_size("elements")).withColumn(
        "accepted", F.coalesce(F.col("n").between(1, max_records), F.lit(False))
    )


def explode_elements(gated: DataFrame, only_accepted: bool = True, keep_empty: bool = False) -> DataFrame:
    """One row per array element with its 0-based ``pos`` and the element as ``el``.

    With ``keep_empty`` every batch keeps at least one row (``pos`` NULL when
    it contributes no element), which lets per-batch counts be aggregated
    without joining back to the batches.
    """
    arr = F.when(F.col("accepted"), F.col("elements")) if only_accepted else F.col("elements")
    gen = F.posexplode_outer(arr) if keep_empty else F.posexplode(arr)
    cols = [c for c in gated.columns if c not in ("elements", "payload")]
    return gated.select(*cols, gen.alias("pos", "el"))


# Reasons in the order they are tested; a record gets the first that fits.
REASONS = ("malformed", "missing_key", "empty_value", "null_value", "bad_type")


def _value_columns(df: DataFrame) -> DataFrame:
    """Per declared key: presence, JSON type, string text and a status code.

    The status is 0 for a good value, else the index in :data:`REASONS` of the
    first reason the value alone gives. It does not depend on the entity,
    because every key name has one type across all entities.
    """
    out = df.withColumn("obj", as_object(F.col("el")))
    kinds = dict(_ALL_COLUMNS)
    for col, _ in _ALL_COLUMNS:
        v = F.try_element_at(F.col("obj"), F.lit(col))
        out = out.withColumn(f"has_{col}", F.map_contains_key("obj", F.lit(col))).withColumn(f"v_{col}", v)
        out = out.withColumn(f"t_{col}", json_type(F.col(f"v_{col}"))).withColumn(
            f"s_{col}", F.when(F.col(f"t_{col}") == "STRING", json_string(F.col(f"v_{col}")))
        )
    statuses = []
    for col, kind in kinds.items():
        good = _id_ok(col) if kind == "bigint" else (F.col(f"t_{col}") == "STRING")
        status = (
            F.when(~F.col(f"has_{col}"), 1)
            .when(F.col(f"s_{col}") == "", 2)
            .when(F.col(f"t_{col}") == "VOID", 3)
            .when(~good, 4)
            .otherwise(0)
        )
        statuses.append(status.alias(f"st_{col}"))
    return out.select("*", *statuses)


def _id_ok(col: str) -> Column:
    t, s = F.col(f"t_{col}"), F.col(f"s_{col}")
    digits = s.rlike(r"^[+-]?[0-9]+\z") & s.try_cast("bigint").isNotNull()
    return (t == "BIGINT") | ((t == "STRING") & F.coalesce(digits, F.lit(False)))


def _any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _reason_code(ent: Entity) -> Column:
    """Index in :data:`REASONS` of the element's first reason, NULL when accepted."""
    worst = F.least(*[F.nullif(F.col(f"st_{c}"), F.lit(0)) for c in ent.column_names])
    return F.when(F.col("obj").isNull(), 0).otherwise(worst)


def classify_elements(elements: DataFrame) -> DataFrame:
    """Replaces the element with ``reason`` (NULL when accepted), the typed declared
    columns and ``record``, the element's JSON text when it is rejected.

    Rows with a NULL ``pos`` (batches contributing no element) keep a NULL
    reason and are neither accepted nor rejected.
    """
    df = _value_columns(elements)
    code = None
    for name, ent in ENTITIES.items():
        cond = F.col("entity") == name
        code = F.when(cond, _reason_code(ent)) if code is None else code.when(cond, _reason_code(ent))
    df = df.withColumn("reason_code", code)
    reason = None
    for i, name in enumerate(REASONS):
        hit = F.col("reason_code") == i
        reason = F.when(hit, F.lit(name)) if reason is None else reason.when(hit, F.lit(name))
    reason = F.when(F.col("pos").isNull(), F.lit(None)).otherwise(
        F.when(F.col("entity").isin(list(ENTITIES)), reason).otherwise(F.lit("unknown_entity"))
    )
    typed = []
    for col, kind in _ALL_COLUMNS:
        if kind == "bigint":
            value = F.when(F.col(f"t_{col}") == "BIGINT", F.try_variant_get(F.col(f"v_{col}"), "$", "bigint")).when(
                F.col(f"s_{col}").rlike(r"^[+-]?[0-9]+\z"), F.col(f"s_{col}").try_cast("bigint")
            )
        else:
            value = F.col(f"s_{col}")
        typed.append(value.alias(col))
    df = df.withColumn("reason", reason)
    keep = [c for c in elements.columns if c != "el"]
    record = F.when(F.col("reason").isNotNull(), json_text(F.col("el")))
    return evaluate_once(df, keep, [F.col("reason").alias("reason"), *typed, record.alias("record")])


def accepted_records(classified: DataFrame, ent: Entity, extra: tuple[str, ...] = ("batch_id", "pos")) -> DataFrame:
    """Accepted elements of the entity's batches, typed, with ``extra`` columns first."""
    ok = classified.where(
        (F.col("entity") == ent.name) & F.col("pos").isNotNull() & F.col("reason").isNull()
    )
    return ok.select(*extra, *ent.column_names)


def rejected_records(classified: DataFrame) -> DataFrame:
    """Rejected elements in the common reject layout (source ``json``)."""
    return classified.where(F.col("reason").isNotNull()).select(
        "entity",
        F.lit("json").alias("source"),
        "reason",
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        "batch_id",
        F.col("pos").cast("int").alias("pos"),
        "record",
    )


def receipts(classified_all: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """One receipt per batch from a frame built with ``keep_empty=True`` over all batches."""
    counts = classified_all.groupBy("batch_id", "entity", "accepted", "n").agg(
        F.count_if(F.col("pos").isNotNull() & F.col("reason").isNull()).alias("added"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    status = F.when(F.col("accepted"), F.lit(200)).otherwise(F.lit(400))
    message = F.when(
        F.col("accepted"),
        F.format_string("Added %d of %d records; %d rejected", "added", "n", "rejected"),
    ).otherwise(
        F.when(
            F.col("n").isNull(),
            F.lit("Refused: the payload is not a JSON array"),
        ).otherwise(
            F.format_string(f"Refused: a request must hold 1 to {max_records} records, not %d", "n")
        )
    )
    return counts.select(
        "batch_id",
        "entity",
        status.alias("status"),
        F.col("added").cast("bigint").alias("added"),
        F.col("rejected").cast("bigint").alias("rejected"),
        message.alias("message"),
    )


def classify_batches(batches: DataFrame, max_records: int = MAX_RECORDS, exclude: DataFrame | None = None) -> DataFrame:
    """Deduplicated, gated and exploded batches with every element classified.

    Every batch keeps at least one row so :func:`receipts` can count it.
    Batch ids listed in ``exclude`` (a ``batch_id`` column) are left out.
    """
    gated = gate_batches(unique_batches(batches, exclude), max_records)
    return classify_elements(explode_elements(gated, only_accepted=True, keep_empty=True))


def json_batch_scan(batches: DataFrame) -> DataFrame:
    """One row per element of every payload that is a JSON array, with no size limit or record check."""
    gated = gate_batches(unique_batches(batches))
    el = explode_elements(gated, only_accepted=False)
    return el.select(
        "batch_id",
        "entity",
        F.col("pos").cast("int").alias("pos"),
        F.col("n").cast("int").alias("n"),
        as_object(F.col("el")).isNotNull().alias("is_object"),
        json_text(F.col("el")).alias("element"),
    )


def batch_size_gate(batches: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Per batch: its element count when the payload is a JSON array, and whether it may be processed."""
    gated = gate_batches(unique_batches(batches), max_records)
    return gated.select("batch_id", "entity", F.col("n").cast("int").alias("n"), "accepted")


def _accepted_elements(batches: DataFrame, max_records: int) -> DataFrame:
    gated = gate_batches(unique_batches(batches), max_records)
    return _value_columns(explode_elements(gated, only_accepted=True))


def required_keys_filter(batches: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Object elements of accepted batches lacking declared keys, with the missing keys listed."""
    df = _accepted_elements(batches, max_records)
    missing = None
    for name, ent in ENTITIES.items():
        listed = F.concat_ws(",", *[F.when(~F.col(f"has_{c}"), F.lit(c)) for c in ent.column_names])
        cond = F.col("entity") == name
        missing = F.when(cond, listed) if missing is None else missing.when(cond, listed)
    out = df.where(F.col("obj").isNotNull()).select(
        "batch_id", F.col("pos").cast("int").alias("pos"), "entity", missing.alias("missing")
    )
    return out.where(F.col("missing") != "")


def empty_value_filter(batches: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Object elements with every declared key where some declared value is exactly the empty string."""
    df = _accepted_elements(batches, max_records)
    cond = None
    for name, ent in ENTITIES.items():
        complete = reduce(lambda a, b: a & b, [F.col(f"has_{c}") for c in ent.column_names])
        empty = _any_of([F.coalesce(F.col(f"s_{c}") == "", F.lit(False)) for c in ent.column_names])
        this = (F.col("entity") == name) & complete & empty
        cond = this if cond is None else cond | this
    return df.where(F.col("obj").isNotNull() & cond).select(
        "batch_id", F.col("pos").cast("int").alias("pos"), "entity"
    )


def project_entity_columns(batches: DataFrame, ent: Entity | None = None, max_records: int = MAX_RECORDS) -> DataFrame:
    """Complete object elements (every key present, none ``""`` or null) as typed rows.

    Ids come from a JSON integer or a string of optional sign and digits, else
    NULL; text columns keep a JSON string, else NULL. Extra keys are dropped.
    """
    ent = ent or ENTITIES["hired_employees"]
    df = _accepted_elements(batches.where(F.col("entity") == ent.name), max_records)
    complete = reduce(
        lambda a, b: a & b,
        [
            F.col(f"has_{c}") & (F.col(f"t_{c}") != "VOID") & F.coalesce(F.col(f"s_{c}") != "", F.lit(True))
            for c in ent.column_names
        ],
    )
    typed = []
    for c in ent.column_names:
        if c in ent.id_columns:
            typed.append(
                F.when(_id_ok(c), F.coalesce(F.try_variant_get(F.col(f"v_{c}"), "$", "bigint"), F.col(f"s_{c}").try_cast("bigint")))
                .alias(c)
            )
        else:
            typed.append(F.col(f"s_{c}").alias(c))
    return df.where(F.col("obj").isNotNull() & complete).select(
        "batch_id", F.col("pos").cast("int").alias("pos"), *typed
    )
