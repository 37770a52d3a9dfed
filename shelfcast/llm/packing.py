"""Pack tokenised documents into sequences of one fixed length, without gaps.

All documents' tokens are thought of as one long row, cut every ``length``
tokens.  Where a document stands in that row follows from two passes: its
place in its own partition, then the totals of the partitions before.
"""

from __future__ import annotations

from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import slices, stored
from shelfcast.llm.tokenizers import PartCache, part_cache, read_definition
from shelfcast.session import ship_package

#: Text whose words are laid out at once, in bytes.
BATCH_BYTES = 4_000_000


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def encode_batch(cache: PartCache, texts: pa.Array, end: bytes) -> pa.Array:
    """The packed ids of every text, each followed by ``end``.

    Every distinct word is looked up once; Arrow then strings the words' ids
    together.
    """
    words = cache.words(texts.fill_null(""))
    stops = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
    coded = words.flatten().dictionary_encode()
    pieces = [*map(cache.split, coded.dictionary.to_numpy(zero_copy_only=False).tolist())]
    known = cache.learn({*chain.from_iterable(pieces)})
    ids = pa.array([*(known[own[0]] if len(own) == 1 else b"".join(map(known.__getitem__, own)) for own in pieces), end],
                   pa.binary())
    strung = ids.take(pa.array(np.insert(coded.indices.to_numpy(), stops, len(pieces))))
    _, offsets, data = strung.buffers()
    ends = np.frombuffer(offsets, np.int32)[np.append(0, stops + np.arange(1, len(stops) + 1))]
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), data])


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Token ids of every document, the end id last, and where it stands in its partition.

    Returns ``doc_id``, ``ids`` (little-endian, 32 bits each), ``part`` and
    ``before``, the tokens of the partition's earlier documents.
    """
    definition = read_definition(tokenizer_file)
    ship_package(docs.sparkSession)
    end = _packed([end_id])

    def run(batches):
        cache, total = part_cache(definition, _packed), 0
        for batch in slices(batches, BATCH_BYTES):
            ids = encode_batch(cache, batch.column("text"), end)
            sums = total + np.cumsum(pc.binary_length(ids).to_numpy() // 4, dtype=np.int64)
            before, total = np.append(total, sums[:-1]), int(sums[-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(before)], ["doc_id", "ids", "before"])

    encoded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, before long")
    return encoded.withColumn("part", F.spark_partition_id())


def pack_sequences(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the documents' tokens into sequences of ``length``; only the last may be shorter.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per piece, that is per document and sequence it reaches into: ``doc_id``,
    ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``
    (little-endian, 32 bits each).  A null or empty text is its end id alone.
    One row per partition is all that the prefix sums bring together.
    """
    encoded = stored(encode_documents(docs, tokenizer_file, end_id))
    tokens = (F.octet_length("ids") / 4).cast("long")
    totals = encoded.groupBy("part").agg(F.max(F.col("before") + tokens).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = encoded.join(F.broadcast(bases), "part").select(
        "doc_id", "ids", (F.col("base") + F.col("before")).alias("at"), tokens.alias("doc_tokens"))
    reached = placed.withColumn("sequence_id", F.explode(F.sequence(
        F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length))))
    start = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("at"))
    stop = F.least("doc_tokens", (F.col("sequence_id") + 1) * length - F.col("at"))
    pieces = reached.withColumns({"start": start, "length": stop - start})
    return pieces.select("doc_id", "start", "length", "doc_tokens", "sequence_id",
                         (F.col("at") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
                         F.substring("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int")).alias("ids"))
