"""Classifying historical CSV landing lines.

``landing_lines`` holds one row per physical line of the headerless CSV files,
one folder per entity. Each non-blank line is split into fields by position,
missing tokens become NULL, integer fields are parsed, and the line gets the
first reason that applies:

* ``null_value`` - a declared field is NULL (absent trailing fields included);
* ``malformed`` - the line has more fields than the entity declares;
* ``bad_type`` - an integer field is not an integer.

A bad line is rejected alone; the rest of its file still loads. All three
entities are classified in one pass over the lines, so the scan runs once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.entities import ENTITIES, Entity
from staffline.functions.planning import evaluate_once
from staffline.functions.csv_fields import (
    MISSING_TOKENS,
    field_at,
    integer_from_text,
    is_blank_line,
    null_if_missing,
    split_fields,
)

# Every column any entity declares, and the position it takes in that entity's lines.
_POSITIONS: dict[str, dict[str, int]] = {
    e.name: {c: i for i, c in enumerate(e.column_names)} for e in ENTITIES.values()
}
_ALL_COLUMNS: list[tuple[str, str]] = list(
    dict.fromkeys(col for e in ENTITIES.values() for col in e.columns)
)
_WIDEST = max(len(e.columns) for e in ENTITIES.values())


def _by_entity(per_entity: dict[str, Column]) -> Column:
    """CASE over the line's entity."""
    expr = None
    for name, value in per_entity.items():
        expr = F.when(F.col("entity") == name, value) if expr is None else expr.when(F.col("entity") == name, value)
    return expr


def split_lines(lines: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Non-blank lines with ``n_fields`` and ``raw_<col>``: each declared field's text after NA handling.

    The line is split once; each position is unquoted and checked for missing
    tokens once, and the entity only decides which position feeds which column.
    """
    split = lines.where(~is_blank_line("line")).withColumn("fields", split_fields("line"))
    positional = split.select(
        *lines.columns,
        F.size("fields").alias("n_fields"),
        *[null_if_missing(field_at(F.col("fields"), i), tokens).alias(f"f{i}") for i in range(_WIDEST)],
    )
    raw = []
    for col, _ in _ALL_COLUMNS:
        owners = {name: pos[col] for name, pos in _POSITIONS.items() if col in pos}
        if len(owners) == len(_POSITIONS) and len(set(owners.values())) == 1:
            value = F.col(f"f{next(iter(owners.values()))}")
        else:
            value = _by_entity({name: F.col(f"f{i}") for name, i in owners.items()})
        raw.append(value.alias(f"raw_{col}"))
    return positional.select(*lines.columns, "n_fields", *raw)


def classify_lines(lines: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Each non-blank line with its typed entity columns and ``reason`` (NULL when accepted).

    Output columns: entity, file_name, line_no, line, n_fields, reason, then
    every declared column of every entity (NULL where the entity lacks it).
    """
    split = split_lines(lines, tokens)
    typed = split.select(
        "entity", "file_name", "line_no", "line", "n_fields",
        *[F.col(f"raw_{c}") for c, _ in _ALL_COLUMNS],
        *[
            (integer_from_text(F.col(f"raw_{c}")) if kind == "bigint" else F.col(f"raw_{c}")).alias(c)
            for c, kind in _ALL_COLUMNS
        ],
    )

    def reason_for(ent: Entity) -> Column:
        nulls = reduce(lambda a, b: a | b, [F.col(f"raw_{c}").isNull() for c in ent.column_names])
        extra = F.col("n_fields") > len(ent.columns)
        bad = reduce(
            lambda a, b: a | b,
            [F.col(c).isNull() for c in ent.id_columns],
            F.lit(False),
        )
        return (
            F.when(nulls, "null_value").when(extra, "malformed").when(bad, "bad_type")
        )

    reason = _by_entity({name: reason_for(e) for name, e in ENTITIES.items()})
    reason = F.when(F.col("entity").isin(list(ENTITIES)), reason).otherwise(F.lit("unknown_entity"))
    cols = [c for c, _ in _ALL_COLUMNS]
    return evaluate_once(
        typed, ["entity", "file_name", "line_no", "line", "n_fields"], [reason.alias("reason"), *[F.col(c) for c in cols]]
    )


def accepted_rows(classified: DataFrame, ent: Entity, keep_position: bool = True) -> DataFrame:
    """The entity's accepted lines as typed rows, optionally with file_name and line_no."""
    rows = classified.where((F.col("entity") == ent.name) & F.col("reason").isNull())
    lead = ["file_name", "line_no"] if keep_position else []
    return rows.select(*lead, *ent.column_names)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines in the common reject layout (source ``csv``)."""
    return classified.where(F.col("reason").isNotNull()).select(
        "entity",
        F.lit("csv").alias("source"),
        "reason",
        "file_name",
        "line_no",
        F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("int").alias("pos"),
        F.col("line").alias("record"),
    )


def load_summary(classified: DataFrame, *extra: Column) -> DataFrame:
    """Per entity: non-blank lines, loaded lines and rejected lines (plus any ``extra`` aggregates)."""
    return classified.groupBy("entity").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        *extra,
    )


def _hire_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("entity") == "hired_employees")


def normalize_na_tokens(lines: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Hire lines as five text fields with empty fields and missing tokens turned into NULL."""
    split = split_lines(_hire_lines(lines), tokens)
    return split.select(
        "file_name", "line_no", *[F.col(f"raw_{c}").alias(c) for c in ENTITIES["hired_employees"].column_names]
    )


def _null_count(cols: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.col(f"raw_{c}").isNull().cast("int") for c in cols])


def _hire_lines_with_null_count(lines: DataFrame, tokens) -> DataFrame:
    """Non-blank hire lines with ``nulls``: how many declared fields are missing, counted once also where it is filtered on."""
    nulls = _null_count(ENTITIES["hired_employees"].column_names).alias("nulls")
    return evaluate_once(split_lines(_hire_lines(lines), tokens), ["file_name", "line_no", "line"], [nulls])


def rows_with_nulls(lines: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Hire lines with a missing value in any declared field, and how many are missing."""
    counted = _hire_lines_with_null_count(lines, tokens)
    return counted.where(F.col("nulls") > 0).select("file_name", "line_no", "nulls", "line")


def drop_null_rows(lines: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Hire lines with every declared field present: the complement of :func:`rows_with_nulls`."""
    counted = _hire_lines_with_null_count(lines, tokens)
    return counted.where(F.col("nulls") == 0).select("file_name", "line_no", "line")


def csv_typed_scan(lines: DataFrame, ent: Entity | None = None, tokens=MISSING_TOKENS) -> DataFrame:
    """Every non-blank line of the entity's files read by position into typed columns.

    Nothing is dropped: missing fields and integers that do not parse are NULL,
    extra fields are ignored.
    """
    ent = ent or ENTITIES["hired_employees"]
    classified = classify_lines(lines.where(F.col("entity") == ent.name), tokens)
    return classified.select("file_name", "line_no", *ent.column_names)


def duplicate_landing_lines(lines: DataFrame) -> DataFrame:
    """Lines whose exact text occurs two or more times within one landing file."""
    return (
        lines.where(~is_blank_line("line"))
        .groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("copies") >= 2)
    )


def reject_count(classified: DataFrame) -> DataFrame:
    """Per entity: how many lines were rejected, so a load can tell whether it had bad input."""
    return classified.groupBy("entity").agg(F.count_if(F.col("reason").isNotNull()).alias("rejected"))
