"""Near-duplicate documents by SimHash fingerprints.

Close fingerprints are found by the pigeonhole principle: 64 bits are split
into two more blocks than the bits that may differ, so two close fingerprints
agree on at least two whole blocks.  Fingerprints are joined on every pair of
blocks and then held against each other bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_batches, stored
from shelfcast.llm.components import connected_components

#: Fingerprints that may share a bucket and still be compared one with another.
#: Fuller buckets are linked through shared neighbours instead, just as exactly.
BUCKET_PAIRS = 64


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles.

    A to Z are lowered and words are split at ASCII white space.  A bit is set
    if more than half of the shingles' XXH64 hashes (seed 42) have it, repeats
    included.  Fewer words than a shingle make one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[k:k + 65_536].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the SimHash of ``text`` as the long ``simhash``, per row."""
    def run(batch):
        texts = batch.column("text").to_pylist()
        return {"doc_id": batch.column("doc_id"), "simhash": [simhash(text, shingle_words) for text in texts]}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, simhash long")


def _bits(mask: int) -> int:
    """The mask as a signed long."""
    return mask - (1 << 64) if mask >> 63 else mask


def _buckets(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint and pair of blocks: ``simhash``, ``blocks``, ``value``."""
    count = max_bits + 2
    edges = [64 * k // count for k in range(count + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    keys = [F.struct(F.lit(k).alias("blocks"), F.col("simhash").bitwiseAND(F.lit(_bits(a | b))).alias("value"))
            for k, (a, b) in enumerate(combinations(masks, 2))]
    return prints.select("simhash", F.inline(F.array(*keys)))


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``simhash`` values within ``max_bits`` bits.

    Buckets of up to ``BUCKET_PAIRS`` values are joined with themselves and
    verified.  In a fuller bucket each value also names the 64 values one bit
    away: two values differ by one or two bits just if one names the other or
    both name a third, so links through named values lose none, and their
    number stays in proportion to the values.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    buckets = _buckets(prints, max_bits)
    sizes = buckets.groupBy("blocks", "value").agg(F.count("*").alias("members")).filter("members > 1")
    shared = stored(buckets.join(sizes, ["blocks", "value"]))

    small = shared.filter(F.col("members") <= BUCKET_PAIRS).groupBy("blocks", "value").agg(
        F.sort_array(F.collect_list("simhash")).alias("own"))
    near = small.select(F.explode("own").alias("a"), "own").select("a", F.explode(F.filter(
        "own", lambda b: (b > F.col("a")) & (_distance(b, F.col("a")) <= max_bits))).alias("b"))

    full = shared.filter(F.col("members") > BUCKET_PAIRS).select("simhash").distinct()
    masks = F.array(*[F.lit(_bits(1 << k)) for k in range(64)], F.lit(0))
    named = full.select("simhash", F.explode(masks).alias("flip")).select(
        F.col("simhash").bitwiseXOR(F.col("flip")).alias("named"), "simhash")
    meeting = named.groupBy("named").agg(F.collect_set("simhash").alias("own")).filter(F.size("own") > 1)
    if max_bits == 1:
        meeting = meeting.filter(F.array_contains("own", F.col("named")))
        through = meeting.select(F.col("named").alias("a"), F.explode("own").alias("b"))
    else:
        through = meeting.select(F.array_min("own").alias("a"), F.explode("own").alias("b"))
    return near.unionByName(through.filter("a <> b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of close pairs.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns for
    every row ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group.  Texts without a word
    (null, empty, white space) have fingerprint zero and are linked like any
    others.  Repeated rows come back repeated; a row without an id belongs to
    its group, whose ``component_id`` is null if no member has an id.
    """
    marked = stored(fingerprint_documents(docs, shingle_words))
    prints = stored(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    labels = connected_components(close_fingerprints(prints.select("simhash"), max_bits))
    labelled = prints.join(labels.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash"))
    ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(ids, "component").select("simhash", "component_id")
    return marked.join(groups, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates: the smallest id of each group stays, once.

    All columns are kept.  Rows without an id cannot be told apart and stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    known = docs.filter("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.unionByName(docs.filter("doc_id is null")).select(docs.columns)
