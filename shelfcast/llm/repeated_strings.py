"""Find and cut byte strings that stand more than once in a text collection.

Any string of the length in question is anchored at the 32 bytes in it whose
hash is smallest.  Equal strings have equal anchors, so only texts around
equal anchors need comparing.  There, the suffixes at the anchor are sorted,
and the Burrows-Wheeler column, the bytes before them, extends all intervals of
equal strings backwards at once, one byte a step.  With each step the common
prefixes in an interval grow by one; intervals that can't reach the length in
question any more are dropped, and those that reach it are repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_batches, slices, stored

#: Bytes of an anchor; they are read as words of eight.
ANCHOR = 32
#: Strings compared at once by one task, and contexts of one anchor that are compared in one place.
COMPARED, FULL_GROUP = 50_000, 100_000
#: Starts whose anchors are searched at once.
BLOCK = 1 << 20
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes one after the other, and where each begins and the last ends."""
    column = column.fill_null("") if column.null_count else column
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes the place of its anchor, and the hash at each place."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel()
    places = len(data) - ANCHOR + 1
    hashes = sum(words[8 * k:8 * k + places] * MIX[k] for k in range(4))
    hashes = (hashes ^ hashes >> np.uint64(32)) * MIX[0]
    # The smallest hash in reach, the leftmost of equal ones: the place takes the low bits.
    reach = length - ANCHOR + 1
    ranked = np.full(-(-places // reach) * reach, np.iinfo(np.uint64).max)
    low = np.uint64((1 << 22) - 1)
    ranked[:places] = hashes & ~low | np.arange(places, dtype=np.uint64)
    rows = ranked.reshape(-1, reach)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = places - reach + 1
    return (np.minimum(after[:starts], before[reach - 1:reach - 1 + starts]) & low).astype(np.int64), hashes.view(np.int64)


def anchored_strings(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of strings with one anchor: ``owner`` (text), ``start`` in it, ``size`` (strings), ``ahead`` (bytes from the
    first to the anchor), the ``anchor`` and a hash of the whole ``context``."""
    sizes = np.diff(bounds)
    whole = np.maximum(sizes - length + 1, 0)
    inside = np.repeat(np.tile([True, False], len(sizes)), np.stack([whole, sizes - whole], 1).ravel())
    found = []
    for first in range(0, max(len(data) - length + 1, 0), BLOCK):
        part = data[first:first + BLOCK + length - 1]
        at, hashes = _anchors(part, length)
        at = np.where(inside[first:first + len(at)], at, -1)
        begins = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        runs = np.diff(np.append(begins, len(at)))
        real = at[begins] >= 0
        begins, runs = begins[real], runs[real]
        found.append((begins + first, runs, at[begins] - begins, hashes[at[begins]]))
    starts, runs, ahead, anchors = map(np.concatenate, zip(*found)) if found else np.zeros((4, 0), np.int64)
    owner = np.searchsorted(bounds, starts, "right") - 1
    view, digest = memoryview(data), xxhash.xxh3_64_intdigest
    contexts = [digest(view[a:b]) for a, b in zip(starts.tolist(), (starts + runs + length - 1).tolist())]
    return {"owner": owner, "start": starts - bounds[owner], "size": runs, "ahead": ahead, "anchor": anchors,
            "context": np.array(contexts, np.uint64).view(np.int64)}


def _common(texts: list[bytes], width: int) -> np.ndarray:
    """Length of the beginning that each text shares with the one before it."""
    rows = np.frombuffer(b"".join(text[:width].ljust(width, b"\0") for text in texts), np.uint8).reshape(-1, width)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    differ = np.append(rows[1:] != rows[:-1], np.ones((len(rows) - 1, 1), bool), axis=1)
    return np.append(0, np.minimum(differ.argmax(1), np.minimum(sizes[1:], sizes[:-1])))


def repeats_at_anchors(groups: list[int], texts: list[bytes], ahead: list[int], sizes: list[int], length: int) -> np.ndarray:
    """Which strings of each text another text of its group has too, at the same place before the anchor.

    A text holds ``size`` strings and its anchor after ``ahead`` bytes.  Row k
    of the result marks them by the bytes from the string to the anchor.
    """
    order = sorted(range(len(texts)), key=lambda k: (groups[k], texts[k][ahead[k]:]))
    group, far = np.array(groups)[order], np.array(ahead)[order]
    near = far - np.array(sizes)[order] + 1
    shared = [_common([texts[k][ahead[k]:] for k in order], length)]
    while 1 << len(shared) <= len(order):  # smallest values of ever longer stretches
        last, step = shared[-1], 1 << len(shared) - 1
        shared.append(np.minimum(last, np.append(last[step:], np.zeros(step, np.int64))))
    shared = np.stack(shared)
    width = int(far.max()) + 1
    before = np.frombuffer(b"".join(texts[k][:ahead[k]][::-1].ljust(width, b"\0") for k in order), np.uint8).reshape(-1, width)
    marks = np.zeros((len(order), width), bool)
    rows, interval = np.arange(len(order)), np.unique(group, return_inverse=True)[1]
    for step in range(width):
        if len(rows) < 2:
            break
        # Common prefix of neighbours in an interval: the least on the way from one to the next.
        first, last = np.minimum(rows[1:], rows[:-1]), np.maximum(rows[1:], rows[:-1])
        level = np.frexp(last - first)[1] - 1
        common = np.minimum(shared[level, first + 1], shared[level, last + 1 - (1 << level)])
        common = np.where(interval[1:] == interval[:-1], common, 0)
        best = np.maximum(np.append(0, common), np.append(common, 0))
        marks[rows, step] = (best + step >= length) & (near[rows] <= step)
        alive = (far[rows] > step) & (best + far[rows] >= length)
        rows, interval = rows[alive], interval[alive]
        extended = interval * 256 + before[rows, step]
        sort = np.argsort(extended, kind="stable")
        rows, interval = rows[sort], np.unique(extended[sort], return_inverse=True)[1]
    result = np.zeros_like(marks)
    result[order] = marks
    return result


def _expand(contexts: DataFrame, length: int) -> DataFrame:
    """Compare the contexts of every anchor; ``strings`` has a bit for each repeated one, from the first on."""
    def compare(rows: list[dict]) -> pa.RecordBatch:
        ahead, sizes = [row["ahead"] for row in rows], [row["size"] for row in rows]
        marks = repeats_at_anchors([row["anchor"] for row in rows], [row["bytes"] for row in rows], ahead, sizes, length)
        bits = [np.packbits(own[far - size + 1:far + 1][::-1]).tobytes() for own, far, size in zip(marks, ahead, sizes)]
        return pa.RecordBatch.from_pydict({"anchor": [row["anchor"] for row in rows], "context": [row["context"] for row in rows],
                                           "strings": pa.array(bits, pa.binary())})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        for batch in slices(batches):
            waiting += batch.to_pylist()
            if len(waiting) >= COMPARED:  # the last anchor may go on
                cut = next((k for k in range(len(waiting), 0, -1) if waiting[k - 1]["anchor"] != waiting[-1]["anchor"]), 0)
                if cut:
                    yield compare(waiting[:cut])
                    waiting = waiting[cut:]
        if waiting:
            yield compare(waiting)

    dealt = contexts.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, "anchor long, context long, strings binary")


def _count_strings(contexts: DataFrame, length: int) -> DataFrame:
    """The same as ``_expand`` for anchors with very many contexts: each string by its own digest, so that no task holds a group."""
    string = F.substring(F.col("bytes"), F.col("place") + 1, F.lit(length))
    each = contexts.select("*", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("place")).select(
        "anchor", "context", "place", F.sha2(string, 256).alias("digest"))
    shared = each.groupBy("digest").agg(F.count("*").alias("times")).filter("times > 1")
    places = each.join(shared, "digest").groupBy("anchor", "context").agg(F.collect_set("place").alias("places"))
    return places.select("anchor", "context", _bits(F.col("places")).alias("strings"))


def _bits(places):
    """Places as the bits of a binary, the first one highest."""
    whole = F.sequence(F.lit(0), F.floor(F.array_max(places) / 8).cast("int"))
    octets = F.transform(whole, lambda octet: F.lpad(F.hex(F.aggregate(
        F.filter(places, lambda place: F.floor(place / 8) == octet), F.lit(0).cast("long"),
        lambda total, place: total + F.pow(F.lit(2), 7 - place % 8).cast("long"))), 2, "0"))
    return F.unhex(F.array_join(octets, ""))


def repeated_strings(docs: DataFrame, length: int = 200, full_group: int = FULL_GROUP) -> tuple[DataFrame, DataFrame]:
    """All places where a string of ``length`` bytes begins that also begins elsewhere.

    Returns the rows of ``docs`` (``doc_id``, ``version``, ``text``) that have
    an anchor in common with others, each once, and per row with repeats ``doc_id``,
    ``version`` and ``runs``: ``start``, ``size`` and ``strings``, the bits of
    the repeated ones among them (null: all).
    """
    def run(batch: pa.RecordBatch) -> dict:
        found = anchored_strings(*text_bytes(batch.column("text")), length)
        owner = pa.array(found.pop("owner"))
        return found | {name: batch.column(name).take(owner) for name in ("doc_id", "version")}

    key = ["doc_id", "version"]
    anchored = stored(map_batches(docs, run, "doc_id long, version long, anchor long, context long, start int, size int, ahead int"))
    # Stored first, so that Spark can split the rows of a very common anchor in the join.
    shared = stored(anchored.groupBy("anchor").agg(F.count("*").alias("times")).filter("times > 1").select("anchor"))
    anchored = stored(anchored.join(shared, "anchor"))
    place = F.struct("doc_id", "version", "start", "size", "ahead")
    contexts = stored(anchored.groupBy("anchor", "context").agg(F.count("*").alias("times"), F.min(place).alias("place")))
    several = contexts.groupBy("anchor").agg(F.count("*").alias("contexts")).filter("contexts > 1")
    known = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("version") == F.col("own_version"))
    texts = stored(docs.join(anchored.select(*[F.col(name).alias(to) for name, to in zip(key, ("own_id", "own_version"))]).distinct(),
                             known, "left_semi").dropDuplicates(key))
    compared = contexts.join(several, "anchor").select("anchor", "context", "contexts", F.col("place.doc_id").alias("own_id"), F.col(
        "place.version").alias("own_version"), "place.start", "place.size", "place.ahead")
    compared = stored(compared.join(texts, known).select("anchor", "context", "contexts", "size", "ahead", F.substring(
        F.col("text").cast("binary"), F.col("start") + 1, F.col("size") + length - 1).alias("bytes")))
    strings = _expand(compared.filter(F.col("contexts") <= full_group), length)
    if compared.filter(F.col("contexts") > full_group).limit(1).count():
        strings = strings.unionByName(_count_strings(compared.filter(F.col("contexts") > full_group), length))
    marked = contexts.select("anchor", "context", "times").join(strings, ["anchor", "context"], "left")
    marked = marked.select("anchor", "context", F.when(F.col("times") == 1, F.col("strings")).alias("strings"), "times").filter(
        "times > 1 or strings is not null").drop("times")
    runs = anchored.join(marked, ["anchor", "context"]).groupBy(key).agg(F.collect_list(F.struct("start", "size", "strings")).alias("runs"))
    return texts, runs


def covered(n_bytes: int, runs: list[dict], length: int) -> np.ndarray:
    """A flag for each byte: whether a repeated string covers it."""
    edges = np.zeros(n_bytes + 1, np.int64)
    for run in runs:
        bits = np.ones(run["size"], bool) if run["strings"] is None else np.unpackbits(
            np.frombuffer(run["strings"], np.uint8), count=run["size"]).view(bool)
        starts = run["start"] + np.flatnonzero(bits)
        edges[starts] += 1
        edges[starts + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def cut_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also begins anywhere else.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Strings are
    compared as UTF-8, overlap freely, may repeat within one text and never
    cross texts.  Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``spans`` (``start`` and ``end`` of each cut), ``kept``, the bytes that are
    left (null where nothing was cut), and their ``kept_sha256``.  Null texts
    count as empty.  All copies of a text are cut alike, repeated rows included.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "version", F.xxhash64("text"))
    texts, runs = repeated_strings(rows.select("doc_id", "version", "text").filter(F.octet_length("text") >= length), length)

    def run(batch: pa.RecordBatch) -> dict:
        spans, kept = [], []
        for text, own in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            data = np.frombuffer(text.encode(), np.uint8)
            gone = covered(len(data), own, length)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
            spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            kept.append(data[~gone].tobytes())
        return {"own_id": batch.column("doc_id"), "own_version": batch.column("version"), "spans": spans, "kept": kept}

    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("version") == F.col("own_version"))
    runs = runs.select(F.col("doc_id").alias("own_id"), F.col("version").alias("own_version"), "runs")
    changed = texts.join(runs, same).select("doc_id", "version", "text", "runs")
    cut = map_batches(changed, run, "own_id long, own_version long, spans array<struct<start:long,end:long>>, kept binary")
    cut = cut.withColumn("digest", F.sha2("kept", 256))
    whole = rows.select("doc_id", "version", F.octet_length("text").cast("long").alias("n_bytes"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("whole_digest"))
    return whole.join(cut, same, "left").select(
        "doc_id", "n_bytes", F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"), "kept",
        F.coalesce("digest", "whole_digest").alias("kept_sha256"))
