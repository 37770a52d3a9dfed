"""Remove passages that other documents already have.

A passage is a run of sentences with fifty words or more, or a run of two
lines or more.  Texts are cut where their content says so: a hash rolls over
the hashes of neighbouring lines (long lines count sentence by sentence), and
each shortest passage is cut where that hash is smallest.  So equal passages
are cut alike wherever they stand, and text before them shifts nothing.  Only
passages at cuts that occur more than once are looked up; together they cover
any longer passage to its ends.  What is to go is compared byte by byte
first.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import stored

#: Words from which on a run of sentences is a passage, however few lines it has.
PASSAGE_WORDS = 50
#: Sentences under the rolling hash; shorter passages are hashed whole.
ROLLING = 3
#: A line without a letter or digit belongs to the line before it.
LINE_BREAK = r"\n(?=[^\p{L}\p{N}\n]*+[\p{L}\p{N}])"
#: A sentence ends with one of these.
SENTENCE_ENDS = (". ", "! ", "? ", "。", "！", "？")
#: Stands between sentences while they are split: the last code point, which is no character.
_MARK = "\uffff"
#: Chinese and Japanese characters count as words.
WORD_BREAK = r"\s+|(?<=[぀-ヿ㐀-鿿])"
#: Contents whose words aren't just parted by single spaces.
_ODD_BREAKS = r"[\t-\r぀-ヿ㐀-鿿]|\s\s"
#: Sums of words and their number share one integer.
_ONE = 1 << 32


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def sentences_of(text: Column) -> Column:
    """A text's sentences in order: array of ``content``, ``line`` and ``in_line``.

    ``in_line`` is the number of sentences in the line at its first one, 0 at
    the others.
    """
    def sentences(line: Column, number: Column) -> Column:
        return _let(F.split(line, _MARK), lambda own: F.transform(own, lambda content, k: F.struct(
            content.alias("content"), number.alias("line"), F.when(k == 0, F.size(own)).otherwise(0).alias("in_line"))))

    # Plain replacements take a fraction of a pattern's time.
    for end in SENTENCE_ENDS:
        text = F.replace(text, F.lit(end), F.lit(end + _MARK))
    text = F.rtrim(F.replace(text, F.lit(_MARK + "\n"), F.lit("\n")), F.lit(_MARK))
    return F.flatten(F.transform(F.split(text, LINE_BREAK), sentences))


def count_words(content: Column) -> Column:
    """The number of words in a trimmed sentence."""
    spaces = F.length(content) - F.length(F.replace(content, F.lit(" "), F.lit("")))
    return F.when(content == "", 0).when(content.rlike(_ODD_BREAKS), F.size(F.split(content, WORD_BREAK))).otherwise(spaces + 1)


def _shortest_ends(words: Column) -> Column:
    """For each sentence the last one of the shortest passage from there on; one past the text if there is none."""
    def end(start: Column, reach: int) -> Column:
        summed = F.aggregate(F.slice(words, start, reach), F.lit(0).cast("long"), lambda found, own: F.when(
            found % _ONE >= PASSAGE_WORDS, found).otherwise(found + own + _ONE))
        return _let(summed, lambda found: F.when(
            found % _ONE >= PASSAGE_WORDS, (start + F.floor(found / _ONE) - 1).cast("int")))

    # Few passages have more than eight sentences, none more than one a word.
    return F.transform(words, lambda _, k: F.coalesce(end(k + 1, 8), end(k + 1, PASSAGE_WORDS + 1), F.size(words) + 1))


def content_hash(content: Column) -> Column:
    """A sentence's hash; white space around it makes no difference."""
    return F.xxhash64(F.btrim(content, F.lit(" \t\r\n")))


def outline_of(text: Column) -> Column:
    """A text's sentences by ``hash``, number of ``words`` and ``in_line`` (see ``sentences_of``)."""
    def outlined(one: Column) -> Column:
        return _let(F.btrim(one["content"], F.lit(" \t\r\n")), lambda content: F.struct(
            F.xxhash64(content).alias("hash"),
            count_words(content).alias("words"),
            one["in_line"].alias("in_line")))

    return F.transform(sentences_of(text), outlined)


def runs_of(outline: Column) -> Column:
    """A text's shortest passages: array of ``first`` and ``last`` sentence, counted from 1, ``until`` and ``cut``.

    The passages from ``first`` to any sentence from ``last`` to ``until`` share
    one ``cut``: the smallest rolling hash inside the shortest, and its place.
    """
    def runs(hashes: Column, in_line: Column, ends: Column, rolling: Column) -> Column:
        def run(k: Column, last: Column, until: Column) -> Column:
            whole = F.struct(F.xxhash64(F.slice(hashes, k + 1, last - k)).alias("value"), k.alias("place"))
            cut = F.when(last - k < ROLLING, whole).otherwise(
                F.array_min(F.slice(rolling, k + 1, F.greatest(last - k - ROLLING + 1, F.lit(1)))))
            return F.struct((k + 1).alias("first"), last.alias("last"), until.alias("until"), cut.alias("cut"))

        past = F.size(hashes) + 1
        by_words = F.transform(ends, lambda end, k: F.when(
            end < past, run(k, end, F.greatest(end, F.coalesce(F.get(ends, k + 1), past) - 1))))
        by_lines = F.transform(in_line, lambda own, k: _let(F.get(in_line, k + own), lambda following: F.when(
            (own > 0) & (k + own + following < ends[k]) & (hashes[k] != content_hash(F.lit(""))),
            run(k, k + own + following, k + own + following))))
        return F.concat(*[F.filter(found, lambda one: one.isNotNull()) for found in (by_words, by_lines)])

    # Each array is taken out of the outline once, not once a sentence.
    return _let(outline["hash"], lambda hashes: _let(outline["in_line"], lambda in_line: _let(
        _let(outline["words"], _shortest_ends), lambda ends: _let(F.transform(hashes, lambda _, k: F.struct(
            F.xxhash64(F.slice(hashes, k + 1, ROLLING)).alias("value"), k.alias("place"))), lambda rolling: runs(
                hashes, in_line, ends, rolling)))))


def _places(spans: Column) -> Column:
    """The sentences in ``spans`` (array of ``first`` and ``last``), each once."""
    return F.array_distinct(F.flatten(F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))))


def without_sentences(text: Column, places: Column) -> Column:
    """The text without the sentences at ``places``, counted from 1; lines left empty go as well."""
    def rest(sentences: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(1), F.size(sentences)), places)
        return _let(F.transform(left, lambda place: sentences[place - 1]), lambda kept: F.array_join(F.transform(
            kept, lambda one, k: F.when((k > 0) & (F.get(kept, k - 1)["line"] != one["line"]), F.concat(
                F.lit("\n"), one["content"])).otherwise(one["content"])), ""))

    return _let(sentences_of(text), rest)


def repeated_passages(texts: DataFrame) -> DataFrame:
    """All passages that occur more than once: ``own``, ``first``, ``last`` and ``kept``, the place of the first copy.

    ``texts`` has ``own``, a key that also orders the texts, and ``text``.
    """
    outlined = texts.select("own", outline_of(F.col("text")).alias("outline"))
    known = stored(outlined.select("own", F.col("outline.hash").alias("hashes"), runs_of(F.col("outline")).alias("runs")))
    # Overlapping passages mostly share their cut, which counts once.
    cuts = known.select("own", F.explode(_let(F.sort_array("runs.cut"), lambda cuts: F.filter(cuts, lambda cut, k: (k == 0) | (
        cut != F.get(cuts, k - 1))))).alias("cut")).select("own", F.col("cut.value").alias("cut"))
    common = stored(cuts.groupBy("cut").count().filter("count > 1").select("cut"))
    chosen = stored(cuts.join(common, "cut").groupBy("own").agg(F.collect_set("cut").alias("cuts")))
    runs = known.join(chosen, "own").select("own", "hashes", F.explode(F.filter("runs", lambda run: F.array_contains(
        "cuts", run["cut"]["value"]))).alias("run"))
    passages = runs.select("own", "hashes", F.col("run.first").alias("first"), F.explode(
        F.sequence("run.last", "run.until")).alias("last"))
    content = F.slice("hashes", F.col("first"), F.col("last") - F.col("first") + 1)
    passages = passages.select("own", "first", "last", F.xxhash64(content).alias("digest"), F.xxhash64(F.lit(1), content).alias("check"))
    # One shuffle both counts the copies and tells each of them where the first one is.
    alike = Window.partitionBy("digest", "check")
    return passages.select("own", "first", "last", F.count("*").over(alike).alias("times"), F.min(F.struct("own", "first", "last")).over(
        alike).alias("kept")).filter("times > 1").drop("times")


def ambiguous_sentences(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Sentences in ``passages`` whose hash also stands for other bytes: ``own`` and their ``places``."""
    seen = passages.groupBy("own").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    sentences = texts.join(stored(seen), "own").select("own", F.explode(_let(
        sentences_of(F.col("text")), lambda found: F.transform(_places(F.col("spans")), lambda place: F.struct(
            place.alias("place"), F.btrim(found[place - 1]["content"], F.lit(" \t\r\n")).alias("content"))))).alias("one"))
    sentences = sentences.select("own", "one.*", F.xxhash64("one.content").alias("hash"))
    clashes = stored(sentences.groupBy("hash").agg(F.min("content").alias("low"), F.max("content").alias("high")).filter(
        "low != high").select("hash"))
    if clashes.isEmpty():
        return clashes.select(F.lit(None).cast(texts.schema["own"].dataType).alias("own"), F.array().cast("array<int>").alias("places"))
    return sentences.join(clashes, "hash").groupBy("own").agg(F.collect_set("place").alias("places"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop every passage that has stood earlier in the collection.

    The first document (by ``doc_id``) that has a passage keeps it, once; all
    others lose it.  White space between sentences makes no difference.  Only
    ``text`` changes, and ``n_chars`` where the input has it; all rows and
    columns stay, in documents without repeats to the byte.  A document of
    repeats alone becomes an empty text.  Single lines of fewer than fifty
    words are left alone, null texts stay null.  Rows with the same id and
    text count as one document; those without an id come after all others.
    Texts that lose a passage also lose any U+FFFF, which is no character.
    """
    number = F.col("doc_id").cast("long")
    own = F.struct(number.isNull().alias("unnamed"), number.alias("id"), F.xxhash64("text").alias("version"))
    texts = docs.select(own.alias("own"), "text").filter("text is not null")
    passages = stored(repeated_passages(texts))
    # A passage may overlap its own repeat, of which only the rest goes then.
    first = F.when(F.col("own") == F.col("kept.own"), F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))
    drops = passages.select("own", first.alias("first"), "last").filter("first <= last").groupBy("own").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"))
    unlike = ambiguous_sentences(texts, passages).withColumnRenamed("places", "unlike")
    drops = stored(drops.join(unlike, "own", "left").select(F.col("own").alias("changed"), F.array_except(
        _places(F.col("spans")), F.coalesce("unlike", F.array().cast("array<int>"))).alias("places")))
    rows = docs.select(F.struct("*").alias("row"), own.alias("own"))
    joined = rows.join(drops, F.col("own") == F.col("changed"), "left")
    text = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(without_sentences(F.col("row.text"), F.col("places")))
    changed = joined.withColumn("left_text", text)
    columns = {"text": F.col("left_text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("places").isNull(), F.col("row.n_chars")).otherwise(F.length("left_text"))
    return changed.select(*[columns.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])
