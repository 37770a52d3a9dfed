"""Choose training documents by the difference of two language models' losses.

One model is counted on documents known to be good, one on all documents.
Both have the same form, the same smoothing and one vocabulary: every word and
word pair of the collection.

Texts become word numbers once, in chunks of a few megabytes.  A chunk sends
each of its distinct words and pairs with its own counts to the task that adds
up that range of keys, and gets the sums over all chunks back in the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_batches, stored, texts_of

#: Weight of the pair's own frequency against the word's, and of a word's against an even spread.
PAIR_SHARE, WORD_SHARE = 0.6, 0.95
#: Stands before a text's first word.
START = 0
#: Stands for any word after a given one.
ANY = 1
#: Keys that one task adds up at once, about.
RANGE_KEYS = 2_000_000


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, those of equal weight side by side."""
    return pa.compress(np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpack(packed: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers given to :func:`pack`."""
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.uint64).ravel()


def _mix(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """An even 64-bit hash of two hashes in this order; the last bit is 0."""
    mixed = np.zeros(1, np.uint64)
    for column in (before, word):
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed = mixed ^ mixed >> np.uint64(29)
    return mixed & ~np.uint64(1)


def number_words(docs: DataFrame) -> DataFrame:
    """One row per chunk of documents: their ids and lengths, their words as numbers, and each number's hash.

    Words are in lower case and split at white space.
    """
    def run(batch):
        split = [text.lower().split() for text in texts_of(batch)]
        words = pa.array([word for words in split for word in words], pa.large_string()).dictionary_encode()
        numbers = words.indices.to_numpy()
        # The most frequent words get the smallest numbers, which compress best.
        order = np.argsort(-np.bincount(numbers, minlength=len(words.dictionary)), kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        hashes = np.array([xxhash.xxh64_intdigest(word) for word in words.dictionary.to_pylist()], np.uint64)[order]
        ids = batch.column("doc_id")
        return {"doc_ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), "lengths": [list(map(len, split))],
                "n_words": [len(numbers)], "words": [pack(rank[numbers])], "n_hashes": [len(hashes)], "hashes": [pack(hashes)]}

    chunks = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, (
        "doc_ids array<long>, lengths array<int>, n_words long, words binary, n_hashes long, hashes binary"))
    return stored(chunks.withColumn("chunk", F.monotonically_increasing_id()))


class Chunk:
    """The words of a chunk with the keys under which the collection counts them.

    ``keys`` has each distinct pair, word and word that stands before another,
    in rising order; ``pair``, ``word`` and ``before`` are every word's places there,
    as 32-bit numbers, since a task holds several numbers for each word at once.
    """

    def __init__(self, row: dict):
        self.lengths = np.array(row["lengths"], np.int64)
        words, hashes = unpack(row["words"], row["n_words"]).astype(np.int32), unpack(row["hashes"], row["n_hashes"])
        self.owners = np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)
        before = np.append(np.int32(len(hashes)), words[:-1])[:len(words)]
        before[(np.cumsum(self.lengths) - self.lengths)[self.lengths > 0]] = len(hashes)
        hashes = np.append(hashes, np.uint64(START))
        pairs, places = np.unique(_mix(hashes[before], hashes[words]), return_inverse=True)
        places = places.astype(np.int32)
        follow = _mix(hashes, np.array([ANY], np.uint64))
        keys = np.concatenate([pairs, hashes[:-1] | np.uint64(1), follow])
        self.keys, at = np.unique(keys, return_inverse=True)
        at = at.astype(np.int32)
        self.pair, self.word, self.before = at[places], at[len(pairs) + words], at[len(pairs) + len(hashes) - 1 + before]

    def count(self, wanted: np.ndarray) -> np.ndarray:
        """How often each key occurs in the documents marked in ``wanted``."""
        chosen = wanted[self.owners]
        return sum(np.bincount(places[chosen], minlength=len(self.keys)) for places in (self.pair, self.word, self.before))


def count_keys(chunks: DataFrame, good: DataFrame) -> DataFrame:
    """For every chunk and range of keys, how often all documents (``n``) and the good ones (``n_target``) have each key.

    The first row of a range also tells its number of distinct words and how
    often these occur (``vocabulary``, ``total``, ``total_target``).
    """
    size = chunks.agg(F.sum("n_words")).first()[0] or 0
    ranges = size // RANGE_KEYS + 1
    bounds = np.array([k * 2**64 // ranges for k in range(1, ranges)], np.uint64)
    targets = chunks.select("chunk", F.posexplode("doc_ids").alias("place", "doc_id")).join(good, "doc_id").groupBy(
        "chunk").agg(F.collect_list("place").alias("targets"))

    def ask(batch):
        found = []
        for row in batch.to_pylist():
            chunk = Chunk(row)
            target = np.zeros(len(chunk.lengths), bool)
            target[row["targets"] or []] = True
            n, n_target = chunk.count(np.ones(len(target), bool)), chunk.count(target)
            ends = [0, *np.searchsorted(chunk.keys, bounds), len(chunk.keys)]
            for k, (start, end) in enumerate(zip(ends, ends[1:])):
                if end > start:
                    steps = np.diff(chunk.keys[start:end], prepend=np.uint64(0))
                    found.append((row["chunk"], k, end - start, pack(steps), pack(n[start:end]), pack(n_target[start:end])))
        return {name: [piece[k] for piece in found] for k, name in enumerate(("chunk", "range", "size", "steps", "n", "n_target"))}

    def add(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_pylist()
        keys, places = np.unique(np.concatenate([np.cumsum(unpack(steps, size), dtype=np.uint64) for steps, size in zip(
            table["steps"].to_pylist(), sizes)]), return_inverse=True)
        words, ends, columns, totals = keys % np.uint64(2) == 1, np.cumsum(sizes)[:-1], {}, []
        for name in ("n", "n_target"):
            own = np.concatenate([unpack(packed, size) for packed, size in zip(table[name].to_pylist(), sizes)])
            sums = np.bincount(places, own, len(keys)).astype(np.int64)
            columns[name] = [pack(part) for part in np.split(sums[places], ends)]
            totals.append(int(sums[words].sum()))
        first = dict(zip(("vocabulary", "total", "total_target"), (int(words.sum()), *totals)))
        return pa.table({"chunk": table["chunk"], "range": table["range"], "size": table["size"]} | {
            name: pa.array(values, pa.binary()) for name, values in columns.items()} | {
            name: pa.array([value] + [0] * (len(sizes) - 1), pa.int64()) for name, value in first.items()})

    asked = map_batches(chunks.join(targets, "chunk", "left"), ask, (
        "chunk long, range int, size long, steps binary, n binary, n_target binary"))
    return stored(asked.groupBy("range").applyInArrow(add, (
        "chunk long, range int, size long, n binary, n_target binary, vocabulary long, total long, total_target long")))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Cross-entropy difference of every document: the lower, the more it is like the good ones.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic`` for some documents, of which those with quality
    1 and not toxic are the target.  Other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_words``, ``target_loss``,
    ``background_loss`` and ``difference``.  Texts without words score 0.  If
    no document is a target, its model expects all words alike.
    """
    good = labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long")).distinct()
    chunks = number_words(docs)
    counts = count_keys(chunks, good)
    vocabulary, total, total_target = (value or 1 for value in counts.agg(
        F.sum("vocabulary"), F.sum("total"), F.sum("total_target")).first())

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        row, answers = own.to_pylist()[0], answers.sort_by("range").to_pylist()
        chunk, losses = Chunk(row), {}
        for name, column, size in (("target_loss", "n_target", total_target), ("background_loss", "n", total)):
            n = np.concatenate([np.zeros(0), *(unpack(answer[column], answer["size"]) for answer in answers)])
            by_pair = n[chunk.pair] / np.maximum(n[chunk.before], 1)
            by_word = WORD_SHARE * n[chunk.word] / size + (1 - WORD_SHARE) / vocabulary
            loss = -np.log(PAIR_SHARE * by_pair + (1 - PAIR_SHARE) * by_word)
            losses[name] = np.bincount(chunk.owners, loss, len(chunk.lengths)) / np.maximum(chunk.lengths, 1)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_words": chunk.lengths, **losses,
                         "difference": losses["target_loss"] - losses["background_loss"]})

    return chunks.groupBy("chunk").cogroup(counts.select("chunk", "range", "size", "n", "n_target").groupBy("chunk")).applyInArrow(
        score, "doc_id long, n_words long, target_loss double, background_loss double, difference double")
