"""Splitting headerless CSV lines into fields, missing-value tokens and integer text.

Lines are split on commas; a field wrapped in double quotes may hold commas
and writes a quote as ``""``. A field is missing when it is empty or exactly
one of the tokens pandas' CSV reader treats as NA by default, so the loader
accepts the same files the original single-machine loader did.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# pandas' default NA tokens (read_csv with no NA options), matched exactly,
# case-sensitive and untrimmed.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# One field per match, each preceded by its comma (the line gets a leading
# comma, so no match is ever empty): a complete quoted field followed by a
# comma or the end, else any run of non-comma characters. Group 1 is the text.
# The quantifiers never give back what they took, so long fields need no deep stack.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_QUOTED = r'^"(?:[^"]++|"")*+"\z'


def split_fields(line: Column | str) -> Column:
    """The raw (still quoted) fields of a CSV line, as an array of strings; only quotes need the pattern."""
    c = F.col(line) if isinstance(line, str) else line
    quoted = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD), 1)
    return F.when(c.contains('"'), quoted).otherwise(F.split(c, ","))


def unquote(field: Column) -> Column:
    """Removes enclosing double quotes and turns ``""`` back into ``"``."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"') & field.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_at(fields: Column, index: int) -> Column:
    """The unquoted field at 0-based ``index``; NULL when the line is shorter."""
    return unquote(F.get(fields, index))


def null_if_missing(field: Column, tokens=MISSING_TOKENS) -> Column:
    """NULL for an empty field or an exact missing-value token, otherwise the text unchanged."""
    return F.when(field.isin(["", *tokens]), F.lit(None).cast("string")).otherwise(field)


def integer_from_text(field: Column) -> Column:
    """A 64-bit integer read from CSV text, or NULL.

    The text is trimmed and loses a trailing point followed only by zeros
    (``6.0`` reads as 6); it must then be an optional sign and digits that fit
    in 64 bits. Fractions, exponents and other text give NULL.
    """
    cleaned = F.regexp_replace(F.trim(field), r"\.0*$", "")
    return F.when(cleaned.rlike(r"^[+-]?[0-9]+\z"), cleaned.try_cast("bigint"))


def is_blank_line(line: Column | str) -> Column:
    """Lines holding nothing but spaces or tabs, which CSV readers skip."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^[ \t]*$")
