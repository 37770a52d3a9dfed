"""Jobs over a folder of input tables, one per operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    licenses,
    line_dedup,
    lm_selection,
    packing,
    quality,
    repeated_strings,
    sentencepiece_bpe,
    simhash,
    spelling,
    token_counts,
    whitening,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality features and verdict of every document."""
    return quality.judge_documents(_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier document has."""
    return line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def selection_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document is like the well-rated ones than like all documents."""
    return lm_selection.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    encoded = sentencepiece_bpe.encode_documents(
        _table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"), decode=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of every document's pieces in sequences of 2048 tokens."""
    pieces = packing.pack_sequences(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps when strings of 200 bytes that stand more than once are cut."""
    cut = repeated_strings.cut_repeated_strings(_table(spark, tables_dir, "documents"), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their sixteen strongest directions, with unit variance."""
    whitened = whitening.whiten(_table(spark, tables_dir, "embeddings"), components=16)
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the documents with its more usual spelling."""
    return spelling.group_spellings(_table(spark, tables_dir, "documents"))
