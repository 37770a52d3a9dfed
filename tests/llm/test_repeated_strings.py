"""Repeated byte strings against a count of every string of the texts."""

import hashlib
import random
from collections import Counter

import pytest

from shelfcast.llm.repeated_strings import cut_repeated_strings, repeated_strings

SCHEMA = "doc_id long, text string, version long, start long"


def plain_cut(texts, length):
    """Kept bytes and number of cuts of each text."""
    whole = [(text or "").encode() for text in texts]
    times = Counter(text[k:k + length] for text in whole for k in range(len(text) - length + 1))
    result = []
    for text in whole:
        gone = [False] * len(text)
        for k in range(len(text) - length + 1):
            if times[text[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        runs = sum(own and not before for own, before in zip(gone, [False, *gone]))
        result.append((bytes(byte for byte, out in zip(text, gone) if not out), runs))
    return result


def texts():
    """Made-up texts with shared passages of many lengths, near copies, one-byte runs and accents."""
    rng = random.Random(5)

    def words(count):
        return " ".join("".join(rng.choice("aeionrstlü") for _ in range(rng.randint(2, 9))) for _ in range(count))

    passages = [words(n) for n in (8, 14, 15, 16, 20, 40, 90)]
    found = [None, "", "short", "é" * 300, "x" * 450, words(30) + "x" * 230, "ab" * 120, words(400)]
    for _ in range(60):
        found.append(" ".join(rng.choice([words(rng.randint(1, 30)), rng.choice(passages)]) for _ in range(rng.randint(1, 5))))
    long = found[7]
    found += [long, long[:900] + "#" + long[900:], long[3:1500], long[:500] + long[700:], long[100:] + long[:400]]
    return found


@pytest.mark.parametrize("full_group", [100_000, 2])
def test_equals_counting_every_string(spark, full_group, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.repeated_strings.repeated_strings",
                        lambda docs, length: repeated_strings(docs, length, full_group))
    docs = [*enumerate(texts())]
    docs += [docs[20], docs[20], (None, docs[21][1]), (None, None)]
    result = cut_repeated_strings(spark.createDataFrame([(*row, 7, 7) for row in docs], SCHEMA).coalesce(3)).collect()
    wanted = sorted((-1 if doc_id is None else doc_id, len((text or "").encode()), hashlib.sha256(kept).hexdigest(), runs)
                    for (doc_id, text), (kept, runs) in zip(docs, plain_cut([text for _, text in docs], 200)))
    assert sorted((-1 if row.doc_id is None else row.doc_id, row.n_bytes, row.kept_sha256, len(row.spans)) for row in result) == wanted
    assert all(row.kept is None or hashlib.sha256(row.kept).hexdigest() == row.kept_sha256 for row in result)
    assert sum(runs for *_, runs in wanted) > 30


def test_no_texts(spark):
    assert cut_repeated_strings(spark.createDataFrame([], SCHEMA)).collect() == []
    assert cut_repeated_strings(spark.createDataFrame([(1, None, 0, 0)], SCHEMA)).first().n_bytes == 0
