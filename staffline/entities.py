"""The three entities of the hiring model and their declared columns.

One registry drives every reader, validator and writer, so the CSV loader, the
JSON ingest and the snapshot jobs agree on names, order and types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

_TYPES: dict[str, DataType] = {"bigint": LongType(), "string": StringType()}


@dataclass(frozen=True)
class Entity:
    """A table of the hiring model: its name and its columns in declared order."""

    name: str
    columns: tuple[tuple[str, str], ...]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def id_columns(self) -> list[str]:
        """Columns holding 64-bit integer ids."""
        return [c for c, t in self.columns if t == "bigint"]

    @property
    def text_columns(self) -> list[str]:
        return [c for c, t in self.columns if t == "string"]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, _TYPES[t], True) for c, t in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t.upper()}" for c, t in self.columns)


DEPARTMENTS = Entity("departments", (("id", "bigint"), ("department", "string")))
JOBS = Entity("jobs", (("id", "bigint"), ("job", "string")))
HIRED_EMPLOYEES = Entity(
    "hired_employees",
    (
        ("id", "bigint"),
        ("name", "string"),
        ("datetime", "string"),
        ("department_id", "bigint"),
        ("job_id", "bigint"),
    ),
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (HIRED_EMPLOYEES, DEPARTMENTS, JOBS)}


def entity(name: str) -> Entity:
    try:
        return ENTITIES[name]
    except KeyError:
        raise ValueError(f"unknown entity {name!r}; expected one of {sorted(ENTITIES)}") from None
