"""SentencePiece BPE encoding with whole batches of words merged at once.

All distinct words of a batch lie in one flat array of symbols.  In each round
every word merges its best pair, from the left; then the array is compacted.
Rounds end when no word has a pair left that the vocabulary joins.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_batches, texts_of
from shelfcast.llm.tokenizers import REMEMBERED, read_definition

SPACE = "▁"
NEVER = np.iinfo(np.int32).max


class BpeEncoder:
    """A SentencePiece BPE model with byte fallback, as arrays."""

    def __init__(self, definition: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        self.size = model.vocab_size()
        self.pieces = [model.id_to_piece(k) for k in range(self.size)]
        normal = [k for k in range(self.size)
                  if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
        self.ids = {self.pieces[k]: k for k in normal}
        self.bytes = [model.piece_to_id(f"<0x{k:02X}>") for k in range(256)]
        if not all(map(model.is_byte, self.bytes)) or any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self.ids):
            raise ValueError("the model needs byte fallback and pieces that begin at spaces")
        surfaces = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for value, index in enumerate(self.bytes):
            surfaces[index] = bytes([value])
        for index in range(self.size):
            if model.is_control(index):
                surfaces[index] = b""
        self.surface_sizes = np.array([*map(len, surfaces)])
        self.surface_starts = np.cumsum(self.surface_sizes) - self.surface_sizes
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        # A better score merges first; equal scores merge from the left.
        scores = np.array([model.get_score(k) for k in range(self.size)])
        self.ranks = np.append(np.unique(-scores, return_inverse=True)[1], NEVER).astype(np.int32)
        joins = {(self.ids[piece[:cut]] * self.size + self.ids[piece[cut:]]): index
                 for piece, index in self.ids.items() for cut in range(1, len(piece))
                 if piece[:cut] in self.ids and piece[cut:] in self.ids}
        self.pairs = np.array(sorted(joins), np.int64)
        self.merged = np.array([joins[key] for key in self.pairs.tolist()], np.int64)
        # Characters the vocabulary lacks are size plus their code point, until they become bytes.
        self.characters = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, index in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = index
        self.encoded: dict[str, bytes] = {}

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        keys = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def _chosen(self, symbols, words, made, ranks, best) -> np.ndarray:
        """Places to merge in this round: each word's best pair wherever it stands, from the left.

        Pairs that overlap the one chosen before them wait, and so does all
        that follows a merge whose result could merge again at once.
        """
        places = np.flatnonzero((ranks == best) & (ranks < NEVER))
        fresh = np.append(True, np.diff(places) > 1)
        runs = np.arange(len(places)) - np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
        places = places[runs % 2 == 0]
        owners = words[places]
        several = np.append(owners[1:] == owners[:-1], False) | np.append(False, owners[1:] == owners[:-1])
        if not several.any():
            return places
        many, owners = places[several], owners[several]
        pieces, limit = made[many], ranks[many]
        follows = np.append(False, (np.diff(many) == 2) & (owners[1:] == owners[:-1]))
        left = np.where(follows, np.append(0, pieces[:-1]), symbols[np.maximum(many - 1, 0)])
        left_ok = (many > 0) & (words[np.maximum(many - 1, 0)] == owners)
        after = np.minimum(many + 2, len(symbols) - 1)
        right_ok = (many + 2 < len(symbols)) & (words[after] == owners)
        again = (left_ok & (self.ranks[self.join(left, pieces)] <= limit)) | (
            right_ok & (self.ranks[self.join(pieces, symbols[after])] <= limit))
        if not again.any():
            return places
        begins = np.append(True, owners[1:] != owners[:-1])
        before = np.cumsum(again) - again
        stopped = before > before[np.maximum.accumulate(np.where(begins, np.arange(len(many)), 0))]
        return np.sort(np.append(places[~several], many[~stopped]))

    def encode_words(self, texts: list[str]) -> list[bytes]:
        """Ids of every word, 32 bits each."""
        symbols = self.characters[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        words = np.repeat(np.arange(len(texts)), lengths)
        made = np.append(np.where(words[1:] == words[:-1], self.join(symbols[:-1], symbols[1:]), -1), -1)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            ranks = self.ranks[made]
            begins = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            sizes = np.diff(np.append(begins, len(words)))
            best = np.repeat(np.minimum.reduceat(ranks, begins), sizes)
            over = best == NEVER
            if over.any():
                done.append((words[over], symbols[over]))
                symbols, words, made, ranks, best = (one[~over] for one in (symbols, words, made, ranks, best))
                if not len(symbols):
                    break
            places = self._chosen(symbols, words, made, ranks, best)
            symbols[places] = made[places]
            stays = np.ones(len(symbols), bool)
            stays[places + 1] = False
            now = (np.cumsum(stays) - 1)[places]
            symbols, words, made = symbols[stays], words[stays], made[stays]
            touched = np.zeros(len(symbols), bool)
            touched[now] = touched[np.maximum(now - 1, 0)] = True
            changed = np.flatnonzero(touched)
            following = np.minimum(changed + 1, len(symbols) - 1)
            inside = (changed + 1 < len(symbols)) & (words[following] == words[changed])
            made[changed] = np.where(inside, self.join(symbols[changed], symbols[following]), -1)
        owners = np.concatenate([one[0] for one in done])
        order = np.argsort(owners, kind="stable")
        owners, flat = owners[order], np.concatenate([one[1] for one in done])[order]
        lacking = np.flatnonzero(flat >= self.size)
        spelled = [[self.bytes[byte] for byte in chr(symbol - self.size).encode()] for symbol in flat[lacking].tolist()]
        repeats = np.ones(len(flat), np.int64)
        repeats[lacking] = [*map(len, spelled)]
        owners, flat = np.repeat(owners, repeats), np.repeat(flat, repeats)
        flat[flat >= self.size] = [index for own in spelled for index in own]
        ends = 4 * np.cumsum(np.bincount(owners, minlength=len(texts)))
        blob, ends = flat.astype("<i4").tobytes(), ends.tolist()
        return [blob[start:end] for start, end in zip([0, *ends], ends)]

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of all words given, encoding those not seen before."""
        if len(self.encoded) > REMEMBERED:
            self.encoded.clear()
        new = list(words.difference(self.encoded))
        for start in range(0, len(new), 100_000):
            part = new[start:start + 100_000]
            self.encoded.update(zip(part, self.encode_words([word.replace(" ", SPACE) for word in part])))
        return self.encoded

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text, 32 bits each; no begin or end ids."""
        split = [WORD.findall(f" {text.replace(SPACE, ' ')}") if text else [] for text in texts]
        known = self.learn(set().union(*split))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ids that lie one after the other and end at ``ends``.

        The space put before a text's first word is taken away.
        """
        sizes = self.surface_sizes[ids]
        stops = np.cumsum(sizes)
        data = self.surface_bytes[np.arange(sizes.sum()) + np.repeat(self.surface_starts[ids] - stops + sizes, sizes)].tobytes()
        marks, begins = np.append(0, stops)[np.append(0, ends)].tolist(), np.append(0, ends[:-1])
        spaced = [first < end and self.pieces[ids[first]].startswith(SPACE) for first, end in zip(begins, ends)]
        return [data[start + space:stop].decode(errors="replace") for start, stop, space in zip(marks, marks[1:], spaced)]


#: No piece goes on past a word's end or holds a line break, so these parts are encoded on their own.
WORD = re.compile(" *[^ \n]+|\n| +")


@lru_cache(2)
def encoder(definition: bytes) -> BpeEncoder:
    """One encoder per worker process and model."""
    return BpeEncoder(definition)


#: Text encoded at once, in bytes; the flat arrays take many times as much.
PORTION = 4_000_000


def _id_lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(one) // 4 for one in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _decoded(model: BpeEncoder, lists: pa.ListArray) -> list[str]:
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
    return model.decode(lists.flatten().to_numpy(), ends)


def encode_documents(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every document's text.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Null and empty
    texts have no ids.  With ``decode`` the ids are decoded in the same pass,
    into ``decoded``.
    """
    definition = read_definition(model_file)

    def run(batch):
        ids = _id_lists(encoder(definition).encode(texts_of(batch)))
        found = {"doc_id": batch.column("doc_id"), "ids": ids}
        return found | {"decoded": _decoded(encoder(definition), ids)} if decode else found

    schema = "doc_id long, ids array<int>" + ", decoded string" * decode
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, schema, PORTION)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the ``decoded`` text of ``ids``; takes and keeps ``doc_id`` and ``ids``."""
    definition = read_definition(model_file)

    def run(batch):
        return {"doc_id": batch.column("doc_id"), "ids": batch.column("ids"),
                "decoded": _decoded(encoder(definition), batch.column("ids"))}

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids array<int>, decoded string", PORTION)
