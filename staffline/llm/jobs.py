"""Runnable jobs over ``documents`` and ``pages``: each takes a session and the folder with the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.collocations import collocations
from staffline.llm.credentials import scan
from staffline.llm.digests import compare_with_edits
from staffline.llm.licenses import license_summary, scan_licenses
from staffline.llm.mixing import mix, word_count
from staffline.llm.pieces import encode_pieces
from staffline.llm.prefix_trie import conversation_turns, prefix_trie
from staffline.llm.repeats import remove_repeats
from staffline.llm.repetition import repetition
from staffline.llm.sharding import shard_documents as shard
from staffline.llm.shingle_join import group_alike
from staffline.llm.templates import extract_main_text
from staffline.llm.token_store import read_store, store_summary, tokenize, write_store
from staffline.session import fresh_folder

# Ends every document in a token store.
END_OF_DOCUMENT = 1
SHARDS = 16


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    """A vocabulary file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edit of it, and how near they are to each other and to the next document's."""
    return compare_with_edits(documents(spark, source_dir)).withColumnRenamed("key", "doc_id")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    return documents(spark, source_dir).select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and its slot there; shards hold nearly equal bytes."""
    placed = shard(documents(spark, source_dir), SHARDS)
    return placed.select(F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, source_dir: str, store: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes every document's token ids to a store, in a fresh folder unless one is named, and sums up what it reads back."""
    folder = store or fresh_folder(spark, "token-store")
    ids = tokenize("text", vocabulary("word_bpe_49k.json", tokenizer_dir), END_OF_DOCUMENT)
    write_store(documents(spark, source_dir).select("doc_id", ids.alias("ids")), folder, "doc_id", "ids")
    return store_summary(read_store(spark, folder)).withColumnRenamed("key", "doc_id")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies, at 90 % of common 3-word shingles."""
    groups = group_alike(documents(spark, source_dir), words=3, percent=90)
    return groups.withColumnsRenamed({"key": "doc_id", "component": "component_id"})


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition measures and the verdict for every document."""
    return documents(spark, source_dir).select("doc_id", repetition("text").alias("found")).select("doc_id", "found.*")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    rows = documents(spark, source_dir).select(F.col("doc_id").alias("key"), "source", word_count("text").alias("size"))
    return mix(rows).select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return remove_repeats(documents(spark, source_dir), keep_text=False).withColumnRenamed("key", "doc_id")


def document_pieces(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids and the text that they decode to, as digests."""
    found = encode_pieces("text", vocabulary("piece_bpe_32k.model", tokenizer_dir), keep_ids=False)
    return documents(spark, source_dir).select("doc_id", found.alias("found")).select("doc_id", "found.n_tokens", "found.ids_sha256", "found.decoded_sha256")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence phrases and notices in every document."""
    return license_summary(scan_licenses(documents(spark, source_dir))).withColumnRenamed("key", "doc_id")


def conversation_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trie of all conversations' openings, a row for each distinct sequence of first turns."""
    return prefix_trie(conversation_turns(spark.read.parquet(f"{source_dir}/conversations.parquet")))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's 2,000 most cohesive phrases."""
    return collocations(documents(spark, source_dir))
