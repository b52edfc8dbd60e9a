"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import materialize


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included, from links in both directions."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; direction, repeats, self-links and nulls do not
    matter.  Returns ``node`` and ``component``.  Alternates two rewritings: each node
    hangs its larger neighbours under its smallest one, then its smaller neighbours too.
    Both keep components whole and pull every tree flat in a few passes.  Each pass is a
    join that adaptive execution may split, so a node with very many links is no bottleneck.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(_smallest_neighbour(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = materialize(larger.where("a <> b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")
        )
        links = materialize(small.where("a <> b").distinct(), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
