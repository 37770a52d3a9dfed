"""Near duplicates, repeated lines and fingerprints against brute force on small made-up texts."""

import random
import time
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import simhash
from shelfcast.llm.components import connected_components
from shelfcast.llm.line_dedup import drop_repeated_lines, repeated_passages
from shelfcast.llm.merkle import build_tree, comparison, tree_of
from shelfcast.llm.simhash import close_fingerprints, keep_one_per_group, near_duplicate_groups

SCHEMA = "doc_id long, text string"


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [word for word in words if word]
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def brute_components(pairs, nodes):
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def texts():
    rng = random.Random(3)
    words = [f"word{k}" for k in range(50)]
    rows = []
    for group in range(12):
        base = [rng.choice(words) for _ in range(150)]
        for _ in range(rng.randint(1, 8)):
            own = base.copy()
            for _ in range(rng.randint(0, 2)):
                own[rng.randrange(len(own))] = rng.choice(words)
            rows.append(" ".join(own))
    return rows + ["", None, "   ", "One", "one", "Two Words", "É A B C", rows[0]]


def test_groups_match_brute_force(spark):
    rows = [(k * 7 % 101, text) for k, text in enumerate(texts())]
    prints = [plain_simhash(text.strip() if text else text) for _, text in rows]
    pairs = [(rows[a][0], rows[b][0]) for a, b in combinations(range(len(rows)), 2)
             if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = brute_components(pairs, [row[0] for row in rows])
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("fingerprint", F.lit("clashing name"))
    found = {row.doc_id: (row.fingerprint, row.component_id) for row in near_duplicate_groups(docs).collect()}
    assert found == {row[0]: (f"{value:016x}", expected[row[0]]) for row, value in zip(rows, prints)}
    kept = keep_one_per_group(docs)
    assert sorted(row.doc_id for row in kept.collect()) == sorted({*expected.values()})
    assert kept.columns == docs.columns


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("bucket_pairs", [2, 64])
def test_full_buckets_lose_no_link(spark, monkeypatch, max_bits, bucket_pairs):
    monkeypatch.setattr(simhash, "BUCKET_PAIRS", bucket_pairs)
    rng = random.Random(5)
    values = {0, -1}
    for _ in range(6):
        base = rng.getrandbits(64)
        for _ in range(25):
            flipped = base
            for _ in range(rng.randint(0, 4)):
                flipped ^= 1 << rng.randrange(64)
            values.add(flipped - (1 << 64) if flipped >> 63 else flipped)
    links = close_fingerprints(spark.createDataFrame([(v,) for v in values], "simhash long"), max_bits)
    found = {row.node: row.component for row in connected_components(links).collect()}
    close = [(a, b) for a, b in combinations(values, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    assert {value: found.get(value, value) for value in values} == brute_components(close, values)


def test_components_of_chains_loops_and_nothing(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100), (7, 3), (60, 50), (60, 50)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == {**{k: 0 for k in range(1, 41)}, 60: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_rows_of_near_duplicates(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (None, "zz yy xx ww vv"), (9, "long " * 60_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((row.doc_id or 0, row.component_id or 0) for row in near_duplicate_groups(docs).collect()) == [
        (0, 0), (0, 5), (5, 5), (5, 5), (9, 9)]
    assert sorted(row.doc_id or 0 for row in keep_one_per_group(docs).collect()) == [0, 0, 5, 9]


def test_repeated_runs_of_lines_go_and_all_else_stays(spark):
    rng = random.Random(8)

    def line():
        return " ".join(rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(9))

    shared = [line() for _ in range(60)]
    rows = {k: [line() for _ in range(rng.randint(1, 9))] for k in range(1, 30)}
    for k in (4, 9, 15):
        rows[k] = rows[k][:2] + shared + rows[k][2:]
    texts = {k: "\n".join(own) for k, own in rows.items()} | {40: "", 41: "\n\n\n", 42: "one line", 43: "one line", 44: texts_copy(rows[3])}
    docs = spark.createDataFrame([(k, text, len(text)) for k, text in texts.items()] + [(45, None, None), (None, texts[9], 1)],
                                 "doc_id long, text string, n_chars long").withColumn("id", F.lit("clashing name"))
    result = drop_repeated_lines(docs)
    assert result.columns == docs.columns and result.count() == docs.count()
    found = {row.doc_id: row.text for row in result.collect()}
    for k, text in texts.items():
        if k not in (9, 15, 44):
            assert found[k] == text
    for k in (9, 15):
        lines = found[k].split("\n")
        assert [own for own in lines if own not in shared] == [own for own in rows[k] if own not in shared]
        assert not [own for own in lines if own in shared]
    assert found[45] is None
    assert all(row.n_chars == len(row.text) for row in result.filter("doc_id < 45").collect())


def texts_copy(lines):
    return "\n".join(lines)


@pytest.mark.parametrize("inside_line", [False, True])
def test_short_repeated_passages_go_to_their_ends(spark, inside_line):
    rng = random.Random(4)

    def sentence(words):
        return " ".join(str(rng.randrange(10**6)) for _ in range(words)) + "."

    rows, expected = [], {}
    for k in range(60):
        n_lines, per_line = k % 5 + 1, 1 + k % 3
        words = -(-rng.randint(50, 100) // (n_lines * per_line))
        passage = "\n".join(" ".join(sentence(words) for _ in range(per_line)) for _ in range(n_lines))
        gap = " " if inside_line else "\n"
        for doc_id in (k, 100 + k):
            before, after = sentence(20), sentence(20)
            rows.append((doc_id, before + gap + passage + gap + after))
            expected[doc_id] = rows[-1][1] if doc_id == k else before + gap + ("\n" if inside_line and n_lines > 1 else "") + after
    # Fewer than fifty words in one line are no passage.
    rows += [(300, "few words. " + sentence(5)), (301, "few words. " + sentence(5))]
    expected |= dict(rows[-2:])
    found = {row.doc_id: row.text for row in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected


def test_a_passage_repeated_within_a_text_stays_once(spark):
    passage = " ".join(f"word{k}" for k in range(60)) + "."
    rows = [(1, "\n".join([passage, "between", passage])), (2, f"start\n{passage}"), (3, "".join(map(chr, range(0x4E00, 0x4E40))) + "。尾"),
            (4, "頭。" + "".join(map(chr, range(0x4E00, 0x4E40))) + "。")]
    found = {row.doc_id: row.text for row in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: f"{passage}\nbetween", 2: "start", 3: rows[2][1], 4: "頭。"}


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(12)
    # Made-up sentences; every text takes stretches of one common story.
    story = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.choice([1, 4, 9, 17, 60]))) + "." for _ in range(150)]
    pieces = {}
    for doc_id in range(40):
        starts = rng.sample(range(0, 150, 15), 4)
        own = [one for start in starts for one in range(start, start + rng.randint(1, 15))]
        line, placed = 0, []
        for one in own:
            line += placed != [] and rng.random() < 0.4
            placed.append((line, one))
        pieces[doc_id] = placed

    def passages(placed):
        """Every run of fifty words, and every two whole lines, by content."""
        lines = [line for line, _ in placed]
        for start in range(len(placed)):
            words = 0
            for end in range(start, len(placed)):
                words += len(story[placed[end][1]].split())
                whole = (start == 0 or lines[start - 1] != lines[start]) and (end + 1 == len(placed) or lines[end + 1] != lines[end])
                if words >= 50 or whole and lines[end] == lines[start] + 1:
                    yield tuple(one for _, one in placed[start:end + 1]), range(start, end + 1)

    known, rows, expected = set(), [], {}
    for doc_id, placed in pieces.items():
        found = list(passages(placed))
        gone = {k for content, places in found if content in known for k in places}
        known |= {content for content, _ in found}
        spaced = [story[one] + (" " if k + 1 < len(placed) and placed[k + 1][0] == line else "") for k, (line, one) in enumerate(placed)]

        def joined(places):
            return "".join(("\n" if n and placed[places[n - 1]][0] != placed[k][0] else "") + spaced[k] for n, k in enumerate(places))

        rows.append((doc_id, joined(range(len(placed)))))
        expected[doc_id] = joined([k for k in range(len(placed)) if k not in gone])
    assert sum(text != expected[doc_id] for doc_id, text in rows) > 20
    assert {row.doc_id: row.text for row in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


def test_repeated_passages_of_nothing_and_of_very_long_texts(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"Sentence {k} has a few words." for k in range(30_000))
    rows = [(1, text), (2, "." * 300_000), (3, "Own start here.\n" + text)]
    found = {row.doc_id: row.text for row in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: text, 2: rows[1][1], 3: "Own start here."}


def test_copies_of_passages_are_matched_without_a_join(spark):
    passage = " ".join(f"word{k}" for k in range(60)) + "."
    texts = spark.createDataFrame([(1, passage), (2, f"Start.\n{passage}"), (3, "alone")], "own long, text string")
    found = repeated_passages(texts)
    assert {(row.own, row.first, row.last, row.kept.own) for row in found.collect()} == {(1, 1, 1, 1), (2, 2, 2, 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Window" in plan


def test_fingerprints_tell_equality_likeness_and_place(spark):
    one = "First paragraph. It has two sentences.\nSecond one.\n" + "".join(f"Line {k} stands here.\n" for k in range(40))
    other = one.replace("Line 20 stands", "Line 20 stood")
    rows = [(1, one, one), (2, one, other), (3, "", None), (4, one, ""), (5, "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string")
    trees = docs.select("doc_id", tree_of(spark, F.col("a")).alias("a"), tree_of(spark, F.col("b")).alias("b"))
    found = {row.doc_id: row for row in trees.select("doc_id", "a.root", comparison(spark, F.col("a"), F.col("b")).alias(
        "c")).collect()}
    assert found[1].c.likeness == found[3].c.likeness == 1 and found[4].c.likeness == found[5].c.likeness == 0
    assert found[2].c.changed == [22] and 0.95 < found[2].c.likeness < 1
    assert found[1].root == found[2].root != build_tree(other)[0]


def test_fingerprints_of_very_long_runs_of_stops_take_linear_time():
    text = "." * 1_000_000
    started = time.monotonic()
    assert build_tree(text)[6] == [len(text)]
    assert time.monotonic() - started < 10
