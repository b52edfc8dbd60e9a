"""Remove lines that many sites share, with built-in DataFrame functions only.

A line is boilerplate if it stands on at least ``min_sites`` distinct sites.  HyperLogLog
sketches of the sites, one per line hash, merge by aggregation; only lines whose estimate
lies near the threshold get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import materialize

MIN_SITES = 5
SKETCH_BITS = 11
#: An estimate is near the threshold within this share of it: over four standard errors.
NEAR = 0.1


def boilerplate_hashes(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines (``line``, ``site``) on at least ``min_sites`` distinct sites."""
    estimates = materialize(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= min_sites - max(1, NEAR * min_sites)),
        "line-sites",
    )
    near = F.abs(F.col("sites") - min_sites) <= max(1, NEAR * min_sites)
    counted = (
        lines.join(estimates.where(near), "line", "left_semi")
        .distinct()
        .groupBy("line")
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return estimates.where(~near).select("line").unionByName(counted.select("line"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Drop boilerplate lines from every document (doc_id, source, text).

    Returns, per row, ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_removed``.  The site is the
    document's source; a null source is no site.  Lines are compared without blanks around
    them; blank lines always stay.  Null texts stay null with no lines.  Rows without an
    id are counted but come back unchanged; rows that share an id share the removed lines.
    """
    docs = docs.select(F.col("doc_id").alias("doc_id"), "source", "text")
    hashed = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(F.trim(line)))
    lines = materialize(
        docs.select("doc_id", F.col("source").alias("site"), F.explode(F.array_distinct(hashed)).alias("line")).where(
            F.col("line") != F.xxhash64(F.lit(""))
        ),
        "lines",
    )
    found = materialize(boilerplate_hashes(lines.select("line", "site"), min_sites), "boilerplate")
    removed = (
        lines.where("doc_id is not null").join(found, "line").groupBy("doc_id").agg(F.collect_set("line").alias("removed"))
    )
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda line: ~F.array_contains("removed", F.xxhash64(F.trim(line))))
    n_lines = F.coalesce(F.size(parts), F.lit(0))
    return (
        docs.join(removed, "doc_id", "left")
        .withColumn("kept", F.when(F.col("removed").isNotNull(), kept))
        .select(
            "doc_id",
            F.coalesce(F.array_join("kept", "\n"), "text").alias("text"),
            F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines"),
            F.when(F.col("kept").isNull(), 0).otherwise(n_lines - F.size("kept")).alias("n_removed"),
        )
    )
