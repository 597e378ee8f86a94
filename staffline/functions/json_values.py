"""Typed access to JSON request values held as Spark ``VARIANT``.

A request payload is parsed once with ``try_parse_json``; elements and object
values stay variants, so a JSON string, number, null, object or array can be
told apart exactly (a map of strings could not tell ``5`` from ``"5"``, nor a
missing key from a null).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Lets JSON expressions built inside take objects that repeat a key; the last value wins."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def parse_json_text(text: Column | str) -> Column:
    """VARIANT of the JSON text, NULL when the text is not one complete JSON value.

    The parser stops at the end of the first value and ignores what follows. The
    text is therefore parsed as a member of an object, before a second member; it
    is complete if the object then has exactly these two. Their names come from
    the text's own hash, so the text cannot name them itself.
    """
    c = F.col(text) if isinstance(text, str) else text
    first = F.sha2(c, 256)
    whole = F.try_parse_json(F.concat(F.lit('{"'), first, F.lit('":'), c, F.lit(',"'), first, F.lit('-end":0}')))
    members = F.try_variant_get(whole, "$", "map<string,variant>")
    return F.when(F.size(members) == 2, F.try_element_at(members, first))


def as_array(doc: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL for any other JSON value."""
    return F.try_variant_get(doc, "$", "array<variant>")


def as_object(value: Column) -> Column:
    """A JSON object as ``map<string, variant>``; NULL for anything that is not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def json_type(value: Column) -> Column:
    """Spark's name for the variant's type: ``BIGINT`` for any JSON integer within
    64 bits, ``STRING``, ``VOID`` for JSON null, ``DECIMAL``/``DOUBLE`` for other
    numbers, ``OBJECT<...>``, ``ARRAY<...>`` or ``BOOLEAN``."""
    return F.schema_of_variant(value)


def json_string(value: Column) -> Column:
    """The unescaped text of a JSON string (callers check the type first)."""
    return F.try_variant_get(value, "$", "string")


def json_text(value: Column) -> Column:
    """The value written back as JSON text."""
    return F.to_json(value)
