"""Finds licence phrases and licence notices in documents by diagonal voting.

Every run of three words of a document is joined with the places where templates have
it. The difference of the two places is a diagonal: an unchanged copy of a template
has all its runs on one, and a word put in or left out moves the rest to a diagonal
beside it. Votes are counted for each diagonal, those with enough of them are merged
with their neighbours, and the words of each merged span are compared with the
template's. Only runs that a template has are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.license_texts import BASE_PHRASES, NOTICES, PHRASES
from staffline.llm.words import BLOCK_BYTES, Block, blocks

RUN = 3
# Templates with fewer words must be found whole and unchanged.
PHRASE_WORDS = 20
# Longer ones need this likeness: twice the words in common by those of both.
LIKENESS = 0.8
# Runs of words that one row carries, so that a very long text becomes several rows.
RUNS_PER_ROW = 1 << 16


class TermBlock(Block):
    """Words of digits, letters A to Z, which are read as small ones, and characters outside ASCII."""

    separator = np.array([not (chr(b).isalnum() and b < 128 or b >= 128) for b in range(256)])


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    base: bool = False

    @property
    def whole(self) -> bool:
        return len(self.words) < PHRASE_WORDS

    @property
    def votes(self) -> int:
        """Runs that one diagonal must have to count."""
        return len(self.words) - RUN + 1 if self.whole else max(2, len(self.words) // 25)

    @property
    def slack(self) -> int:
        """How far apart diagonals of one copy may lie."""
        return 0 if self.whole else len(self.words) // 10


def template(text: str, label: str, base: bool = False) -> Template:
    """A template of at least three words."""
    (block,) = _blocks(pa.array([text]))
    if len(block.starts) < RUN:
        raise ValueError(f"a licence template needs {RUN} words or more: {text!r}")
    return Template(label, tuple(_words(block, 0, len(block.starts))), base)


def default_templates() -> list[Template]:
    found = [template(text, label, base=True) for text, label in BASE_PHRASES.items()]
    return found + [template(text, label) for text, label in [*PHRASES.items(), *((text, label) for label, text in NOTICES.items())]]


def _blocks(texts: pa.Array) -> Iterator[TermBlock]:
    return blocks(texts, fold_case=True, block_bytes=BLOCK_BYTES, kind=TermBlock)


def _words(block: Block, first: int, last: int) -> list[bytes]:
    return [block.data[a:b].tobytes().lower() for a, b in zip(block.starts[first:last], block.ends[first:last])]


def _index(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """Each template's runs with their places; as small as the list of templates."""
    rows = []
    for number, one in enumerate(templates):
        (block,) = _blocks(pa.array([b" ".join(one.words).decode()]))
        rows += [(int(run), place, number, one.votes, one.slack) for place, run in enumerate(block.ngrams(RUN)[1].view(np.int64))]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64(), *[pa.int32()] * 4])]
    return spark.createDataFrame(pa.table(columns, ["run", "place", "template", "needed", "slack"]))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each text's runs of words, in rows of ``RUNS_PER_ROW``."""
    for batch in batches:
        for block in _blocks(batch.column("text")):
            first, runs = block.ngrams(RUN)
            cuts = np.searchsorted(first, block.word_offsets)
            starts = [np.arange(a, b, RUNS_PER_ROW) for a, b in zip(cuts[:-1], cuts[1:])]
            texts = np.repeat(np.arange(len(block)), [len(s) for s in starts])
            starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
            if not len(starts):
                continue
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(runs)), pa.int32()), pa.array(runs.view(np.int64)))
            rows = pa.array(texts + block.first)
            before = pa.array(starts - cuts[texts])
            yield pa.RecordBatch.from_arrays([batch.column("key").take(rows), batch.column("row").take(rows), before, lists], ["key", "row", "before", "runs"])


def _identified(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``row``, which together tell a row from all that differ from it, and ``text``."""
    return docs.select(F.col(key).cast("bigint").alias("key"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))


def vote(docs: DataFrame, templates: list[Template], key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row with a span that may be a template: ``key``, ``row``, and ``spans`` of ``template``, ``low`` and ``high`` diagonal."""
    rolled = _identified(docs, key, text).mapInArrow(_runs, "key BIGINT, row BIGINT, before BIGINT, runs ARRAY<BIGINT>")
    placed = rolled.select("key", "row", "before", F.posexplode("runs").alias("at", "run"))
    hits = placed.join(F.broadcast(_index(docs.sparkSession, templates)), "run")
    hits = hits.select("key", "row", "template", "needed", "slack", "place", (F.col("before") + F.col("at") - F.col("place")).alias("diagonal"))
    of_copy = ["key", "row", "template", "slack"]
    # Counting places, not hits, makes repeated rows vote once.
    votes = hits.groupBy(*of_copy, "needed", "diagonal").agg(F.count_distinct("place").alias("votes")).filter("votes >= needed")
    in_order = Window.partitionBy(*of_copy).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > F.col("slack"), F.lit(True))
    bands = votes.withColumn("apart", apart.cast("int")).withColumn("band", F.sum("apart").over(in_order))
    spans = bands.groupBy(*of_copy, "band").agg(F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
    return spans.groupBy("key", "row").agg(F.collect_list(F.struct("template", "low", "high")).alias("spans"))


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, one bit of an integer for each word of ``a``."""
    places: dict[bytes, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    left = full
    for word in b:
        same = left & places.get(word, 0)
        left = ((left + same) | (left - same)) & full
    return len(a) - left.bit_count()


def _likeness(one: Template, words: list[bytes]) -> float:
    if one.whole:
        return float(tuple(words) == one.words)
    return 2 * common_words(list(one.words), words) / (len(one.words) + len(words))


def scan_licenses(docs: DataFrame, templates: list[Template] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences that each row's text names or contains.

    For each row: its ``key``; ``n_words``; ``found``, the verified spans in order of
    ``start``, each with its ``label``, ``end``, ``likeness`` and whether it is one of the
    ``base`` phrases. Null and empty texts have no words and no spans. Equal rows get
    equal results; rows with equal or null keys are kept apart by their texts.
    """
    templates = default_templates() if templates is None else templates
    span = pa.struct({"start": pa.int64(), "end": pa.int64(), "label": pa.string(), "base": pa.bool_(), "likeness": pa.float64()})

    @F.arrow_udf("n_words BIGINT, found ARRAY<STRUCT<start: BIGINT, end: BIGINT, label: STRING, base: BOOLEAN, likeness: DOUBLE>>")
    def verify(texts: pa.Array, spans: pa.Array) -> pa.Array:
        n_words, found = [], []
        for block in _blocks(texts):
            for k, n in enumerate(block.n_words.tolist()):
                first, kept = int(block.word_offsets[k]), []
                for one in spans[block.first + k].as_py() or ():
                    wanted = templates[one["template"]]
                    start, end = max(one["low"], 0), min(one["high"] + len(wanted.words), n)
                    likeness = _likeness(wanted, _words(block, first + start, first + end))
                    if likeness >= LIKENESS:
                        kept.append({"start": start, "end": end, "label": wanted.label, "base": wanted.base, "likeness": likeness})
                n_words.append(n)
                found.append(sorted(kept, key=lambda s: (s["start"], s["end"], s["label"])))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(found, pa.list_(span))], ["n_words", "found"])

    rows = _identified(docs, key, text)
    spans = vote(docs, templates, key, text).select(F.col("key").alias("__key"), F.col("row").alias("__row"), "spans")
    joined = rows.join(spans, rows["key"].eqNullSafe(F.col("__key")) & (rows["row"] == F.col("__row")), "left")
    # Not deterministic, so that it runs once for all columns taken from it.
    return joined.select("key", verify.asNondeterministic()("text", "spans").alias("all")).select("key", "all.*")


def license_summary(scanned: DataFrame) -> DataFrame:
    """For each scanned row the places and labels of base phrases, all labels, and the likeness of the best span."""
    base = F.filter("found", lambda s: s["base"])
    starts = F.transform(base, lambda s: s["start"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return scanned.select(
        "key",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["likeness"])), F.lit(0.0)).alias("score"),
    )
