"""Document fingerprints: Merkle trees over sections, paragraphs and sentences.

A node's digest covers the digests below it, so equal roots mean equal texts
and a comparison need only follow the branches that differ.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import ship_package

#: Sentences with the white space after them; lines are split before.
SENTENCE = re.compile(r".+?(?:[.!?]\s+|$)", re.DOTALL)
#: One paragraph in so many ends a section; its own digest decides, so sections survive edits elsewhere.
SECTION_PARAGRAPHS = 4

TREE = ("struct<root:string,sections:array<bigint>,section_paragraphs:array<int>,paragraphs:array<bigint>,"
        "paragraph_sentences:array<int>,sentences:array<bigint>,sentence_chars:array<int>>")


def _digest(data: bytes) -> int:
    return int.from_bytes(xxhash.xxh64_digest(data), "little", signed=True)


def _join(digests: list[int]) -> int:
    return _digest(b"".join(one.to_bytes(8, "little", signed=True) for one in digests))


def build_tree(text: str) -> tuple:
    """The fields of ``TREE``.  The root covers the text's bytes along with the sections."""
    sections, counts, paragraphs, sizes, sentences, chars = [], [], [], [], [], []
    begun = 0
    for line in text.splitlines(keepends=True):
        own = SENTENCE.findall(line)
        sentences += [_digest(one.encode()) for one in own]
        chars += map(len, own)
        sizes.append(len(own))
        paragraphs.append(_join(sentences[-len(own):]))
        if paragraphs[-1] % SECTION_PARAGRAPHS == 0:
            sections.append(_join(paragraphs[begun:]))
            counts.append(len(paragraphs) - begun)
            begun = len(paragraphs)
    if begun < len(paragraphs):
        sections.append(_join(paragraphs[begun:]))
        counts.append(len(paragraphs) - begun)
    root = blake2b(text.encode(), digest_size=16, key=_join(sections).to_bytes(8, "little", signed=True)).hexdigest()
    return root, sections, counts, paragraphs, sizes, sentences, chars


def compare_trees(one: dict, other: dict) -> tuple[float, list[int]]:
    """Likeness of two texts, from 0 to 1, and the paragraphs of ``other`` that ``one`` lacks.

    Likeness is the share of both texts' characters in sentences that both
    have.  Sections that both have are taken whole.
    """
    if one["root"] == other["root"]:
        return 1.0, []
    known = Counter(one["sections"])
    left = {name: Counter() for name in ("paragraphs", "sentences")}
    rest, shared, changed = [], 0, []

    def walk(tree: dict):
        paragraph = sentence = 0
        for section, count in zip(tree["sections"], tree["section_paragraphs"]):
            below = []
            for k in range(paragraph, paragraph + count):
                size = tree["paragraph_sentences"][k]
                below.append((k, sentence, sentence + size))
                sentence += size
            paragraph += count
            yield section, below

    whole = known & Counter(other["sections"])
    taken = Counter(whole)
    for section, below in walk(one):
        if taken[section]:
            taken[section] -= 1
            shared += sum(one["sentence_chars"][below[0][1]:below[-1][2]])
            continue
        left["paragraphs"].update(one["paragraphs"][k] for k, _, _ in below)
        left["sentences"].update(one["sentences"][below[0][1]:below[-1][2]])
    for section, below in walk(other):
        if whole[section]:
            whole[section] -= 1
        else:
            rest += below
    for k, start, end in rest:
        if left["paragraphs"][other["paragraphs"][k]]:
            left["paragraphs"][other["paragraphs"][k]] -= 1
        else:
            changed.append(k)
        for sentence, size in zip(other["sentences"][start:end], other["sentence_chars"][start:end]):
            if left["sentences"][sentence]:
                left["sentences"][sentence] -= 1
                shared += size
    return 2 * shared / (sum(one["sentence_chars"]) + sum(other["sentence_chars"])), changed


def tree_of(spark: SparkSession, text: Column) -> Column:
    """The Merkle tree of each text (see ``TREE``); ``root`` is its fingerprint.  Null counts as empty."""
    ship_package(spark)

    @F.arrow_udf(TREE)
    def trees(texts: pa.Array) -> pa.Array:
        names = re.findall(r"(\w+):", TREE)
        kinds = [pa.string(), *[pa.list_(pa.int64()), pa.list_(pa.int32())] * 3]
        columns = [*zip(*(build_tree(one or "") for one in texts.to_pylist()))] or [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    return trees(text)


def comparison(spark: SparkSession, one: Column, other: Column) -> Column:
    """``likeness`` of two trees and ``changed``, the numbers of ``other``'s paragraphs that ``one`` lacks."""
    ship_package(spark)

    @F.arrow_udf("struct<likeness:double,changed:array<int>>")
    def compared(ones: pa.Array, others: pa.Array) -> pa.Array:
        found = [compare_trees(a.as_py(), b.as_py()) for a, b in zip(ones, others)]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.float64()),
                                           pa.array([x[1] for x in found], pa.list_(pa.int32()))], ["likeness", "changed"])

    return compared(one, other)
