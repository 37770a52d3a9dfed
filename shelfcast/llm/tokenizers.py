"""Encode the parts of texts that a tokenizer treats on their own, each once.

The tokenizers served here never join characters across the start of a word,
so a text can be cut there and each distinct part be encoded just once.  Parts
made of characters that all Unicode versions class alike go straight to the
tokenizer's merge model; others take its whole, slower way.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or white space without the last one before a word.
PART = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]")

#: Characters that may be classed or lowered differently by two Unicode versions.
UNSETTLED = re.compile("[^\0-\u024f\u0391-\u03a1\u03a3-\u03ff\u0410-\u044f\u2010-\u2027\u2030-\u205e"
                       "\u20a0-\u20bf\u2190-\u23ff\u3041-\u3096\u30a1-\u30fa\u3400-\u4dbf\u4e00-\u9fef\uac00-\ud7a3]")
#: The tokenizers' own splitting patterns, with and without white space.
BYTE_LEVEL = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: ``WORDS`` with the letters and numbers spelled out for texts of Latin script, where it is the faster pattern.
LATIN_LETTERS, LATIN_NUMBERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u017f", "0-9\xb2\xb3\xb9\xbc-\xbe"
LATIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN_LETTERS}]+|[{LATIN_NUMBERS}]|[^{BLANK}{LATIN_LETTERS}{LATIN_NUMBERS}]+")
NOT_LATIN = re.compile("[^\0-\u017f\u2010-\u2027]")
#: Byte-level vocabularies write bytes as printable characters: themselves, or the next free one from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {byte: 256 + k for k, byte in enumerate(sorted({*range(256)}.difference(PRINTABLE)))}


def byte_characters(piece: str) -> str:
    """The piece as a byte-level vocabulary writes it."""
    return piece if piece.isascii() and piece.isalpha() else piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)


#: Distinct parts that one Python worker remembers before it starts anew.
REMEMBERED = 600_000


class PartCache:
    """The value that a tokenizer's ids give for every part of a text seen so far."""

    def __init__(self, definition: bytes, value: Callable[[list[int]], object]):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.value = value
        special = {token.content: index for index, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.lowers = self.tokenizer.normalizer is not None
        self.pattern, self.merge = WORDS if self.lowers else BYTE_LEVEL, self.tokenizer.model.tokenize
        self.values = {text: value([index]) for text, index in special.items()}
        self.fixed = dict(self.values)

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Each text cut at white space where the tokenizer drops it, else into its parts; ``split`` takes each further."""
        if self.lowers:
            return pc.ascii_split_whitespace(texts)
        return pa.array([self.split(text) for text in texts.to_pylist()], pa.list_(pa.string()))

    def split(self, text: str) -> list[str]:
        """The text's parts in order; special tokens stand alone."""
        if "<|" not in text:
            if self.lowers and not NOT_LATIN.search(text):
                return LATIN_WORDS.findall(text.lower())
            return PART.findall(text)
        return [part for k, own in enumerate(self.special.split(text)) for part in ([own] if k % 2 else PART.findall(own))]

    def ids(self, part: str) -> list[int]:
        """The tokenizer's ids of one part."""
        if self.lowers and (word := part.lower()).isalpha() and not NOT_LATIN.search(word):
            return [token.id for token in self.merge(byte_characters(word))]
        if UNSETTLED.search(part):
            return self.tokenizer.encode(part, add_special_tokens=False).ids
        if self.lowers:
            # Python alone lowers a last sigma differently.
            part = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
        return [token.id for piece in self.pattern.findall(part)
                for token in self.merge(byte_characters(piece))]

    def learn(self, parts: set[str]) -> dict[str, object]:
        """Values of all parts given, computed for those not seen before."""
        if len(self.values) > REMEMBERED:
            self.values = dict(self.fixed)
        for part in parts.difference(self.values):
            self.values[part] = self.value(self.ids(part))
        return self.values


@lru_cache(4)
def part_cache(definition: bytes, value: Callable[[list[int]], object]) -> PartCache:
    """One cache per worker process, tokenizer and kind of value."""
    return PartCache(definition, value)


def read_definition(path: str) -> bytes:
    """The tokenizer file, read on the driver and sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()
