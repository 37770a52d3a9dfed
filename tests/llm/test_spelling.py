"""Spelling variants against a comparison of every pair of words."""

import zlib
from collections import Counter

from shelfcast.llm.spelling import count_words, group_spellings, near_words

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    k = next((k for k, letter in enumerate(a) if letter != b[k]), len(a))
    return a[k:] == b[k + 1:] or a[k + 1:] == b[k + 1:]


def test_near_words_are_all_pairs_one_edit_apart(spark):
    long = "abcdefghij" * 4
    words = ["aaaaa", "aaaaaa", "aaaaaaa", "aabaa", "baaaa", "aaaab", "abaab", "straße", "strasse", "straßen", "éclair", "eclair",
             "éclairs", "letter", "latter", "later", "lettre", "litter", "better", "bettör", "ÿzzzz", "zzzzÿ", "zzzzz",
             long, long + "x", long[:-1], "x" + long, long + "y", long[:20] + "q" + long[21:], long[:20] + "w" + long[21:] + "x"]
    found = [(row.word, row.other) for row in near_words(spark.createDataFrame([(word,) for word in words], "word string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if one_edit_apart(a, b)}


def test_forms_and_roots(spark):
    texts = ["colour " * 12 + "Colours colours COLOURS coloürs coloürs coloürs", "colors " * 24, "color\tcolor,color" * 2, None, "",
             "été-tiny " * 9, "colour", "colour"]
    rows = [(k, text, "clash", 1) for k, text in enumerate(texts)] + [(None, "colour", "clash", 1), (7, "colour", "clash", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    counts: Counter = Counter()
    for doc_id, text, *_ in rows:
        for run in "".join(c if c.isalpha() else " " for c in (text or "").lower()).split():
            own = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if own % 97 else run[:own % len(run)] + run[own % len(run) + 1:]] += 1
    counts = {word: n for word, n in counts.items() if len(word) > 4 and n > 2}
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other), default=None) for word, others in near.items()}
    form = {word: other if other and counts[other] >= 2 * n else None for (word, n), other in zip(counts.items(), best.values())}

    def root(word):
        return root(form[word]) if form[word] else word

    assert any(form.values()) and len({root(word) for word in counts}) < len(counts)
    assert {tuple(row) for row in group_spellings(docs).collect()} == {
        (word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


def test_one_run_in_97_loses_a_letter(spark):
    runs = {k: zlib.crc32(b"%d:abcdefgh" % k) for k in range(3000)}
    docs = spark.createDataFrame([(k, "Abcdefgh", "", 1) for k in runs], SCHEMA)
    expected = Counter("abcdefgh" if own % 97 else "abcdefgh"[:own % 8] + "abcdefgh"[own % 8 + 1:] for own in runs.values())
    assert dict(count_words(docs, least=1).collect()) == expected


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([(1, None, "", 1), (2, "a b c", "", 1)], SCHEMA)).collect() == []
    assert group_spellings(spark.createDataFrame([], SCHEMA)).collect() == []
