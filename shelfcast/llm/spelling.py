"""Group spelling variants of the words in a text collection.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words are found by walking all words through a trie at once.
The trie is a distributed table of edges, and the frontier is a table of
states: a word, the position reached in it, the trie node reached and the edits
made so far.  One join with the edges of a level moves the whole frontier one
level down; a state that reaches a word's end after one edit is a near word.

One edit leaves the first or the second half of a word as it is.  So every word
starts at the node of its first half in a trie of all words, and once more,
reversed, in a trie of all reversed words.  Down there few edges leave a node.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_batches, stored

RUN = re.compile("[a-zÀ-ÿ]+")
#: One run in so many loses a letter.
ALTERED = 97
SHORTEST_WORD, LEAST_OCCURRENCES = 5, 3
#: Longer words are compared by their hashed one-letter deletions, not level by level.
TRIE_LEVELS = 40
#: Bases of the rolling hashes that name the nodes of both tries.
FORWARD, BACKWARD = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def text_words(doc_id: int | None, text: str) -> Counter:
    """Words of one text that are long enough, with their frequencies.

    A to Z are lowered; words are runs of Latin letters up to U+00FF.  A run
    loses one letter if the CRC-32 of ``<doc_id>:<run>`` is divisible by 97.
    """
    words: Counter = Counter()
    salt = zlib.crc32(b"%d:" % doc_id if doc_id is not None else b":")
    for run, times in Counter(RUN.findall(text.encode().lower().decode())).items():
        if len(run) < SHORTEST_WORD:
            continue
        own = zlib.crc32(run.encode(), salt)
        if own % ALTERED == 0:
            place = own % len(run)
            run = run[:place] + run[place + 1:]
            if len(run) < SHORTEST_WORD:
                continue
        words[run] += times
    return words


def count_words(docs: DataFrame, least: int = LEAST_OCCURRENCES) -> DataFrame:
    """``word`` and ``n`` of all words that occur at least ``least`` times in the collection."""
    def run(batch: pa.RecordBatch) -> dict:
        found: dict[str, int] = {}
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            for word, times in text_words(doc_id, text or "").items():
                found[word] = found.get(word, 0) + times
        return {"word": [*found], "n": [*found.values()]}

    counts = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


class Spelled:
    """The letters of many words in one array, with the hash of every beginning."""

    def __init__(self, words: list[str], base: int):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.places = np.arange(len(self.letters)) - np.repeat(self.starts, self.sizes)
        powers = np.full(max(self.sizes, default=0) + 1, base, np.uint64)
        powers[0] = 1
        self.powers = np.cumprod(powers)
        self.sums = np.append(np.uint64(0), np.cumsum(self.letters.astype(np.uint64) * self.powers[self.places]))

    def beginnings(self, sizes: np.ndarray) -> np.ndarray:
        """Hash of each word's first letters, as many as ``sizes`` says."""
        return (self.sums[self.starts + sizes] - self.sums[self.starts]).view(np.int64)

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes before and after every letter."""
        before = np.repeat(self.sums[self.starts], self.sizes)
        return (self.sums[:-1] - before).view(np.int64), (self.sums[1:] - before).view(np.int64)


def _both_ways(words: list[str]) -> list[tuple[list[str], int, int]]:
    """The words with the trie's base and the rounding of a half, forwards and backwards."""
    return [(words, FORWARD, 0), ([word[::-1] for word in words], BACKWARD, 1)]


def trie_edges(words: DataFrame) -> DataFrame:
    """The edges of both tries below the second level, each once.

    ``depth`` is the number of letters above, ``node`` and ``child`` name the
    ends, ``ends`` is 1 if a word ends at the child, and ``follows`` has a bit
    for each letter (modulo 64) that leaves the child.
    """
    def run(batch: pa.RecordBatch) -> dict:
        parts = []
        for own, base, _ in _both_ways(batch.column("word").to_pylist()):
            spelled = Spelled(own, base)
            node, child = spelled.nodes()
            last = spelled.places + 1 == np.repeat(spelled.sizes, spelled.sizes)
            follows = np.where(last, 0, np.int64(1) << np.append(spelled.letters[1:], 0) % 64)
            below = spelled.places > 1
            parts.append([one[below] for one in (spelled.places, node, spelled.letters, child, follows, last.astype(np.int64))])
        return dict(zip(("depth", "node", "letter", "child", "follows", "ends"), map(np.concatenate, zip(*parts))))

    edges = map_batches(words.select("word"), run, "depth int, node long, letter int, child long, follows long, ends int")
    return edges.groupBy("depth", "node", "letter", "child").agg(F.bit_or("follows").alias("follows"), F.max("ends").alias("ends"))


def word_paths(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards: ``spelled``, the ``start`` of its second half, the node there and the ``last`` one."""
    def run(batch: pa.RecordBatch) -> dict:
        parts = []
        for own, base, more in _both_ways(batch.column("word").to_pylist()):
            spelled = Spelled(own, base)
            start = (spelled.sizes + more) // 2
            parts.append([np.array(own, object), start, spelled.beginnings(start), spelled.beginnings(spelled.sizes),
                          np.full(len(own), more)])
        return dict(zip(("spelled", "start", "node", "last", "back"), map(np.concatenate, zip(*parts))))

    return map_batches(words.select("word"), run, "spelled string, start int, node long, last long, back int")


def _one_level(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Move every state down one edge, with or without an edit.

    Deleted letters are left out, since the longer word finds the shorter one's
    insertion, and a letter is replaced by larger ones only; so each pair of
    words is found from one side.
    """
    def letter(place: Column) -> Column:
        return F.ascii(F.substring(F.col("spelled"), place, F.lit(1)))

    def reached(wanted: str) -> Column:
        """The child has the wanted letter below it, or a word ends there as wanted."""
        return F.expr(f"if({wanted} = 0, ends = 1, follows & shiftleft(1L, {wanted} % 64) <> 0)")

    same, fresh = F.col("letter") == F.col("own"), F.col("edits") == 0
    states = frontier.withColumns({"own": letter(F.col("at") + 1), "after": letter(F.col("at") + 2)})
    replaced = fresh & (F.col("own") > 0) & (F.col("letter") > F.col("own")) & reached("after")
    inserted = fresh & ~same & reached("own")
    onwards = same & (fresh | reached("after")) | replaced
    moved = states.join(edges, "node").filter(onwards | inserted)
    step = F.when(onwards, F.struct((F.col("at") + 1).alias("at"), F.when(same, F.col("edits")).otherwise(1).alias("edits")))
    stay = F.when(inserted, F.struct(F.col("at"), F.lit(1).alias("edits")))
    return moved.select("spelled", "back", F.col("child").alias("node"), F.explode(F.array(step, stay)).alias("state")).filter(
        "state is not null").select("spelled", "back", "node", "state.*")


def _trie_pairs(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``other`` of near words up to the trie's depth, each pair at least once."""
    edges = stored(trie_edges(words).sortWithinPartitions("depth"))
    paths = stored(word_paths(words))
    deepest = edges.agg(F.max("depth")).first()[0]
    frontier, ended = None, paths.sparkSession.createDataFrame([], "spelled string, back int, node long")
    for depth in range(2, (deepest or 0) + 1):
        fresh = paths.filter(F.col("start") == depth).select("spelled", "back", "node", F.col("start").alias("at"), F.lit(0).alias("edits"))
        states = fresh if frontier is None else fresh.unionByName(frontier)
        moved = stored(_one_level(states, edges.filter(F.col("depth") == depth).drop("depth")))
        over = (F.col("edits") == 1) & (F.col("at") == F.length("spelled"))
        ended = ended.unionByName(moved.filter(over).select("spelled", "back", "node"))
        frontier = moved.filter(~over)
    found = ended.join(paths.select(F.col("last").alias("node"), F.col("spelled").alias("other")), "node")
    return found.select(*[F.when(F.col("back") == 1, F.reverse(name)).otherwise(F.col(name)).alias(to)
                          for name, to in (("spelled", "word"), ("other", "other"))])


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs of near words of which the longer one passes the trie's depth.

    Such words meet in the hashes of what is left when one letter is deleted.
    """
    def run(batch: pa.RecordBatch) -> dict:
        spelled = Spelled(batch.column("word").to_pylist(), FORWARD)
        before, after = (one.view(np.uint64) for one in spelled.nodes())
        whole = np.repeat(spelled.beginnings(spelled.sizes), spelled.sizes)
        left = before + (whole.view(np.uint64) - after) * np.uint64(pow(FORWARD, -1, 1 << 64))
        return {"whole": np.append(whole, spelled.beginnings(spelled.sizes)),
                "left": np.append(left.view(np.int64), spelled.beginnings(spelled.sizes)),
                "place": np.append(spelled.places, np.full(len(spelled.sizes), -1))}

    left = stored(map_batches(words.select("word"), run, "whole long, left long, place int"))
    # Words that differ in one place only are at most as many as there are letters.
    replaced = left.filter("place >= 0").groupBy("left", "place").agg(F.collect_set("whole").alias("own")).filter(F.size("own") > 1)
    replaced = replaced.select(F.explode("own").alias("a"), "own").select("a", F.explode("own").alias("b")).filter("a < b")
    shorter = left.filter("place < 0").select("left", F.col("whole").alias("a"))
    inserted = left.filter("place >= 0").join(shorter, "left").select("a", F.col("whole").alias("b"))
    names = word_paths(words).filter("back = 0").select("last", "spelled")
    pairs = replaced.unionByName(inserted).distinct()
    return pairs.join(names.toDF("a", "word"), "a").join(names.toDF("b", "other"), "b").select("word", "other")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words among the distinct ``word`` values, both ways round: ``word``, ``other``.

    Words of fewer than four letters are not compared.
    """
    size = F.length("word")
    pairs = _trie_pairs(words.filter((size > 3) & (size <= TRIE_LEVELS)))
    if words.filter(size > TRIE_LEVELS).limit(1).count():
        longer = _long_pairs(words.filter(size >= TRIE_LEVELS))
        pairs = pairs.unionByName(longer.filter(F.greatest(F.length("word"), F.length("other")) > TRIE_LEVELS))
    # Two hashes may agree by chance, so the letters decide.
    pairs = stored(pairs.distinct().filter(F.levenshtein("word", "other", 1) == 1))
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` where its chain of forms ends; each round doubles the steps taken."""
    steps = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col(
            "next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if not moved.filter("moved").limit(1).count():
            return steps


def group_spellings(docs: DataFrame) -> DataFrame:
    """Give every word of the collection its more usual spelling.

    Takes ``doc_id`` and ``text``; other columns are ignored, null and empty
    texts have no words, and repeated rows count again.  Words have at least
    five letters and three occurrences.  A word's ``form`` is its most frequent
    near word (of equally frequent ones the first in code-point order), if that
    is at least twice as frequent as the word itself; else null.  ``root`` is
    the last word on the way from form to form, the word itself if it has none.
    ``n`` and ``form_n`` are the occurrences of the word and its form, ``n_near``
    is the number of near words.  No words give no rows.
    """
    words = stored(count_words(docs))
    near = near_words(words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    joined = words.join(best, "word", "left")
    usual = -F.col("best.n") >= 2 * F.col("n")
    chosen = stored(joined.select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")))
    return chosen.join(_roots(chosen.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
