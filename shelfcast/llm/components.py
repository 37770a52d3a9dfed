"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import stored


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point every neighbour of a node, and the node, at the smallest of them.

    With ``larger_only`` a node re-points just its larger neighbours, else
    just its smaller ones; alternating both shrinks every component to a star.
    """
    if larger_only:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    if larger_only:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node of their component.

    ``edges`` has the long columns ``a`` and ``b``, in any direction, repeats
    and loops allowed.  Returns ``node``, ``component`` for every node that is
    not itself the smallest of its component; no edges give no rows.  Each
    round is written to the checkpoint folder, so a lost executor costs one
    round at most, and the driver sees only a count and a checksum.
    """
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    seen = None
    while True:
        stars = stored(_star(_star(stars, True), False))
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
