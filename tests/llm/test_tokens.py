"""Token counts, ids and packing against the tokenizers' own libraries."""

import os
import random
from array import array

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.packing import pack_sequences
from shelfcast.llm.sentencepiece_bpe import decode_documents, encode_documents
from shelfcast.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = ["".join(rng.choice(["th", "e", " ", "  ", "\n", "ing", "É", "'s", "12", "!?", "ab"]) for _ in range(60)) for _ in range(150)]
    return made + [
        "", None, " ", "a  b ", "\n\n x", "ab" * 4000, "a" * 3001, "<|endoftext|>", "a  <|endoftext|> b<|startoftext|>",
        "<s> </s> <unk> <0x41>", "▁x ▁▁ y", "你好世界 こんにちは", "é ΑΣ Σ İ ﬁ 🎉", "\x00a\x1c b\x85c　d", "x՘y Ᲊ"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([*enumerate(texts)], SCHEMA).withColumn("ids", F.lit("clashing name"))


def test_counts_equal_the_library(docs, texts):
    path = f"{FOLDER}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    found = {row.doc_id: row for row in count_tokens(docs, path).collect()}
    for k, text in enumerate(texts):
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[k].n_tokens, found[k].n_bytes, found[k].over_limit) == (count, len((text or "").encode()), count > 512)


def test_sentencepiece_ids_and_text_equal_the_library(docs, texts):
    path = f"{FOLDER}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for result in (decode_documents(encode_documents(docs, path), path), encode_documents(docs, path, decode=True)):
        found = {row.doc_id: row for row in result.collect()}
        for k, text in enumerate(texts):
            ids = library.encode(text or "")
            assert (found[k].ids, found[k].decoded) == (ids, library.decode(ids))


def test_packed_pieces_hold_every_id_once(docs, texts):
    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    pieces = pack_sequences(docs.repartition(5), path, length=64).collect()
    by_doc, by_sequence = {}, {}
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length > 0
        by_doc.setdefault(piece.doc_id, []).append(piece)
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for k, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(by_doc[k], key=lambda piece: piece.start)
        assert array("I", b"".join(piece.ids for piece in own)).tolist() == ids
        assert all(piece.doc_tokens == len(ids) for piece in own)
    fill = []
    for number in range(len(by_sequence)):
        at = 0
        for piece in sorted(by_sequence[number], key=lambda piece: piece.offset):
            assert piece.offset == at
            at += piece.length
        fill.append(at)
    assert set(fill[:-1]) == {64} and fill[-1] <= 64


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert count_tokens(empty, f"{FOLDER}/byte_bpe_50k.json").count() == 0
    assert encode_documents(empty, f"{FOLDER}/piece_bpe_32k.model").count() == 0
    assert pack_sequences(empty, f"{FOLDER}/word_bpe_49k.json").count() == 0
