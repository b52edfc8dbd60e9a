"""Turn raw documents into token shards for training, in five stages.

Each stage takes (spark, docs, base_dir), decides about all of ``docs`` and returns what goes
on; every result is written as Parquet in the session's shared folder before the next
stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, mixing, near_duplicates, token_shards, toxicity
from ledgerloom.llm.storage import materialize
from ledgerloom.sources.tables import read_source


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows without an id stay."""
    return docs.join(dropped.select(F.col("doc_id").alias("_dropped")), docs["doc_id"] == F.col("_dropped"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects by their language's threshold."""
    model = toxicity.fit(docs, read_source(spark, base_dir, "labels"))
    scored = toxicity.with_toxicity(docs, model, score_col="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.threshold_of(model)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_duplicates.near_duplicates(docs, shingle_words=5, similarity=0.8).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    found = decontamination.find_contamination(docs, read_source(spark, base_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take from each source the words that its weight asks for, some more than once."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the mix as token ids in training order; returns where each sequence lies."""
    return token_shards.write_token_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``base_dir``."""
    docs = read_source(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
