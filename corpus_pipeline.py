"""Prepare a collection of documents for training: filter, clean, de-duplicate and pack it.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.batches import stored
from shelfcast.llm.line_dedup import drop_repeated_lines
from shelfcast.llm.packing import pack_sequences
from shelfcast.llm.quality import keep_good_documents
from shelfcast.llm.simhash import keep_one_per_group


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without runs of lines that an earlier one has."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs, shingle_words=3, max_bits=2)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality_rules", quality_rules), ("line_dedup", line_dedup), ("near_dedup", near_dedup), ("pack", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
