"""Turns documents into token ids: quality rules, one of each group of near copies, no secrets, mixed sources, encoding.

Each stage reads what the one before it kept, from Parquet files in the session's
shared scratch folder, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.llm.credentials import redact
from staffline.llm.jobs import documents, vocabulary
from staffline.llm.mixing import mix_documents
from staffline.llm.pieces import encode_pieces
from staffline.llm.repetition import keep_varied
from staffline.llm.shingle_join import keep_one_of_each
from staffline.session import stage


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that are short or repeat themselves."""
    return keep_varied(docs)


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group with 80 % of their 5-word shingles in common."""
    return keep_one_of_each(docs, words=5, percent=80)


def secret_scan(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Blanks secrets; every document stays."""
    return redact(docs)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeats or leaves out whole documents until the sources have their weights."""
    return mix_documents(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, with their number and digests."""
    found = encode_pieces("text", vocabulary("piece_bpe_32k.model"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("secrets", secret_scan),
    ("source mix", source_mix),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = documents(spark, source_dir)
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
