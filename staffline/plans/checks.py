"""Checks on a finished migration: who was never loaded, who was entered twice, and which dates can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.entities import ENTITIES, HIRED_EMPLOYEES
from staffline.functions.datetimes import hire_time, repaired_time
from staffline.functions.labels import label_key
from staffline.functions.planning import evaluate_once
from staffline.operators.audits import is_placeholder
from staffline.operators.batches import MAX_RECORDS, classify_elements, explode_elements, gate_batches, unique_batches
from staffline.operators.landing import classify_lines
from staffline.session import stage

# More pieces make fewer people meet whose names differ by more than one edit, and cost a row each for every person, twice.
PIECES = 4


def records_never_loaded(tables: dict[str, DataFrame], lines: DataFrame, batches: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Ids that a line or request names but that no table, accepted line or accepted record has.

    Requests of any size count, also those refused for it; ``csv_lines`` and
    ``json_elements`` tell how many lines and elements name the id.
    """
    known = F.col("entity").isin(list(ENTITIES))
    csv = classify_lines(lines.where(known)).select("entity", "id", F.lit(1).alias("csv"), F.lit(0).alias("json"), F.col("reason").isNull().alias("loaded"))
    gated = gate_batches(unique_batches(batches.where(known)), max_records)
    elements = classify_elements(explode_elements(gated, only_accepted=False))
    json = elements.select("entity", "id", F.lit(0).alias("csv"), F.lit(1).alias("json"), (F.col("accepted") & F.col("reason").isNull()).alias("loaded"))
    named = csv.unionByName(json)
    for entity, rows in tables.items():
        named = named.unionByName(rows.select(F.lit(entity).alias("entity"), "id", F.lit(0).alias("csv"), F.lit(0).alias("json"), F.lit(True).alias("loaded")))
    counted = named.where(F.col("id").isNotNull()).groupBy("entity", "id").agg(
        F.sum("csv").alias("csv_lines"), F.sum("json").alias("json_elements"), F.max("loaded").alias("loaded")
    )
    return counted.where(~F.col("loaded")).drop("loaded")


def people_entered_twice(hires: DataFrame) -> DataFrame:
    """Pairs of hire ids with the same date and names that are equal or one character apart, with the least ``edits``.

    Names compare ignoring case, accents and surplus spaces. One edit changes one piece of
    a name only, so people meet by what their names are without one of their ``PIECES``,
    and every pair that meets is then checked.
    """
    name = F.regexp_replace(F.trim(label_key("name")), " +", " ")
    named = hires.where(F.col("id").isNotNull() & F.col("name").isNotNull() & ~is_placeholder("name"))
    people = evaluate_once(named, ["id"], [F.to_date(hire_time("datetime")).alias("day"), name.alias("name")]).where(F.col("day").isNotNull()).distinct()
    # Most people meet nobody, and are left out before the join.
    met = _without_pieces(people).withColumn("people", F.count(F.lit(1)).over(Window.partitionBy("form"))).where("people > 1").drop("people")
    a = stage(met, "similar-names").withColumnsRenamed({"id": "id_a", "name": "name_a"})
    b = a.withColumnsRenamed({"id_a": "id_b", "name_a": "name_b"})
    pairs = a.join(b, ["form", "day"]).where("id_a < id_b")
    edits = F.levenshtein("name_a", "name_b", 1)
    return pairs.withColumn("edits", edits).where(F.col("edits") >= 0).groupBy("id_a", "id_b").agg(F.min("edits").cast("int").alias("edits"))


def _without_pieces(people: DataFrame) -> DataFrame:
    """For each of ``people``, hashes ``form`` of the day and of all but one piece of the name.

    The name is cut as one of its own length, and as one with a character ``more``, of which
    it may be the rest: then the piece left out is a character shorter.
    """
    cuts = F.array(*(F.struct(F.lit(more).alias("more"), F.lit(k).alias("k")) for more in (0, 1) for k in range(PIECES)))
    cut = people.select("*", F.inline(cuts)).withColumn("n", F.length("name") + F.col("more"))
    start, end = ((F.col("n") * k / PIECES).cast("int") for k in (F.col("k"), F.col("k") + 1))
    form = F.xxhash64("day", "n", "k", F.left("name", start), F.right("name", F.col("n") - end))
    return cut.where((start < end) | (F.col("n") == 0)).select(*people.columns, form.alias("form"))


def repair_hire_dates(hires: DataFrame) -> DataFrame:
    """All hires, with date-times of other year-first forms rewritten to the standard one, and whether they were ``repaired``."""
    columns = HIRED_EMPLOYEES.column_names
    found = F.when(hire_time("datetime").isNull(), repaired_time("datetime"))
    repaired = evaluate_once(hires, columns, [found.alias("found")])
    standard = F.coalesce("found", "datetime").alias("datetime")
    return repaired.select(*(standard if c == "datetime" else c for c in columns), F.col("found").isNotNull().alias("repaired"))
