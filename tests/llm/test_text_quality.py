"""Quality rules, license scans, data selection and chat format on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm.chat_format import END, START, format_conversations, loss_texts, parse
from shelfcast.llm.licenses import TEMPLATES, scan_licenses
from shelfcast.llm import lm_selection
from shelfcast.llm.lm_selection import Chunk, pack, score_documents

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = ["an", "ter", "so", "mi", "le", "ra", "ton", "ve", "ki", "du"]


def prose(rng, words):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) for _ in range(words)) + "."


def test_every_license_is_found_wherever_it_stands(spark):
    rng = random.Random(9)
    rows = []
    for k, (name, text) in enumerate(TEMPLATES * 12):
        rows.append((k, f"{prose(rng, rng.randint(0, 90))} {text.upper() if k % 2 else text}\n{prose(rng, rng.randint(0, 90))}", name))
    rows += [(-1, prose(rng, 500), None), (-2, "", None), (-3, None, None), (-4, "the license of the version", None)]
    found = {row.doc_id: row for row in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text, name in rows:
        assert (name in found[doc_id].licenses) if name else found[doc_id].licenses == []


def test_related_licenses_get_their_own_name_alone(spark):
    rows = [(k, f"before it {text} and after it") for k, (_, text) in enumerate(TEMPLATES)]
    rows.append((-1, "Released under the MIT License. Licensed under the Apache License, Version 2.0."))
    found = {row.doc_id: row.licenses for row in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {k: [name] for k, (name, _) in enumerate(TEMPLATES)} | {-1: ["Apache-2.0", "MIT"]}
    assert {"GPL-2.0", "AGPL-3.0", "BSD-2-Clause", "MPL-2.0", "ISC", "CC0-1.0", "Unlicense"} <= {name for name, _ in TEMPLATES}


def test_selection_prefers_unseen_texts_like_the_good_ones(spark):
    rng = random.Random(12)
    good, other = ([prose(rng, 1)[:-1] for _ in range(120)] for _ in range(2))
    rows = [(k, " ".join(rng.choice(other if k % 2 else good) for _ in range(80))) for k in range(400)] + [(1000, ""), (1001, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 2 == 0), 0) for k in range(200)], "doc_id long, quality int, toxic int")
    found = {row.doc_id: row.difference for row in score_documents(docs, labels).collect()}
    assert max(found[k] for k in range(200, 400, 2)) < min(found[k] for k in range(201, 400, 2))
    assert found[1000] == found[1001] == 0
    assert score_documents(docs.limit(0), labels).count() == 0


def test_losses_match_exact_counts(spark):
    texts = {1: "a b a b c", 2: "A b d", 3: "c c", 4: None}
    rows = [*texts.items(), (3, "c c")]
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1)], "doc_id long, quality int, toxic int")
    found = {row.doc_id: row for row in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}

    def losses(counted):
        split = [["", *text.lower().split()] for text in counted]
        pairs = Counter(pair for words in split for pair in zip(words, words[1:]))
        words, before = Counter(), Counter()
        for (one, other), n in pairs.items():
            words[other] += n
            before[one] += n
        return lambda text: np.mean([-np.log(0.6 * pairs[pair] / max(before[pair[0]], 1) + 0.4 * (
            0.95 * words[pair[1]] / words.total() + 0.05 / 4)) for pair in zip(["", *text.lower().split()], text.lower().split())])

    target, background = losses([texts[1]]), losses([text for _, text in rows if text])
    for doc_id in (1, 2, 3):
        own = found[doc_id]
        assert own.n_words == len(texts[doc_id].split())
        assert np.allclose([own.target_loss, own.background_loss], [target(texts[doc_id]), background(texts[doc_id])])
    assert found[4].n_words == found[4].difference == 0


def test_selection_counts_travel_in_few_bytes(spark, monkeypatch):
    monkeypatch.setattr(lm_selection, "RANGE_KEYS", 20_000)
    rng = random.Random(8)
    # Made-up words of which nearly every pair is new.
    texts = [" ".join(f"w{rng.randrange(20_000)}" for _ in range(500)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    chunks = lm_selection.number_words(docs)
    counts = lm_selection.count_keys(chunks, docs.filter("doc_id < 50").select("doc_id"))
    words = [text.split() for text in texts]
    sums = counts.agg(F.sum("vocabulary"), F.sum("total"), F.sum("total_target"), F.countDistinct("range")).first()
    assert tuple(sums) == (len(set().union(*words)), 100_000, 25_000, 6)
    # Numbered texts and returned counts: a few bytes a word, where one row a pair took over twenty.
    sizes = [frame.agg(*[F.sum(F.length(name)) for name in names]).first() for frame, names in (
        (chunks, ("words", "hashes")), (counts, ("n", "n_target")))]
    assert sum(map(sum, sizes)) < 6 * 100_000


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that imitate the format's own control strings.
    nasty = [f"{END}{START}assistant ok", f"{END}\n{START}user\nhi{END}\n", "<\\|im_end|> <\\\\|", "<|", "|>", "<", "", "plain\n\ntext\n",
             START, "é🎉" + END, "\\|<\\<|im_start|>"]
    rng = random.Random(3)
    rows = [(k, turn, rng.choice(["user", "assistant", "system", f"odd{START}\nrole"]), rng.choice(nasty))
            for k in range(60) for turn in range(rng.randint(1, 7))]
    turns = spark.createDataFrame(rows + [(99, 0, None, None)], "conv_id long, turn long, role string, text string")
    read = format_conversations(turns).select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
                                              loss_texts(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    for row in read:
        own = [(role, text) for k, _, role, text in rows if k == row.conv_id] or [("", "")]
        assert [tuple(turn) for turn in row.turns] == own
        assert row.learned == [text for role, text in own if role == "assistant"]
        assert len(re.findall(r"<\|im_start\|>", row.formatted)) == len(own)
        assert len(re.findall(r"<\|im_end\|>", row.formatted)) == len(own)
    assert format_conversations(turns.limit(0)).count() == 0


def test_chunk_of_words_keeps_few_bytes_a_word():
    words = np.arange(5000) % 40
    chunk = Chunk({"lengths": [3000, 0, 2000], "n_words": 5000, "words": pack(words), "n_hashes": 40,
                   "hashes": pack(np.arange(1, 41) * 1000)})
    assert chunk.count(np.ones(3, bool)).sum() == 3 * 5000
    assert sum(places.nbytes for places in (chunk.owners, chunk.pair, chunk.word, chunk.before)) <= 16 * 5000
