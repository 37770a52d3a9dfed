"""Count a tokenizer's tokens in every document without producing them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_batches, texts_of
from shelfcast.llm.tokenizers import part_cache, read_definition


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document.

    Each batch of documents is reduced to its pre-token frequencies per
    document; the distinct pre-tokens are encoded once, and their numbers of
    pieces are joined back to the frequencies and summed.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` (more
    than ``limit`` tokens).  A null text counts as empty.
    """
    definition = read_definition(tokenizer_file)

    def run(batch):
        cache, texts = part_cache(definition, len), texts_of(batch)
        frequencies = [Counter(cache.split(text)) for text in texts]
        sizes = cache.learn(set().union(*frequencies))
        totals = [sum(map(int.__mul__, own.values(), map(sizes.__getitem__, own))) for own in frequencies]
        return {"doc_id": batch.column("doc_id"), "n_bytes": [len(text.encode()) for text in texts], "n_tokens": totals}

    counted = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
