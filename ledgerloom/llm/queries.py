"""Each operator applied to its whole table below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    boilerplate_lines,
    decontamination,
    html_text,
    mixing,
    repeated_passages,
    subwords,
    token_shards,
    top_k_search,
    warc,
)
from ledgerloom.llm import near_duplicates as near
from ledgerloom.sources.tables import read_source


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents whose four-word shingle sets are at least 80% alike."""
    return near.near_duplicates(read_source(spark, base_dir, "documents"), shingle_words=4, similarity=0.8)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best partners by inner product of every vector whose id is divisible by 20."""
    return top_k_search.top_k(read_source(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which words of every document also stand in benchmark items, ten words in a row or a whole short item."""
    found = decontamination.find_contamination(
        read_source(spark, base_dir, "documents"), read_source(spark, base_dir, "benchmark"), window=10
    )
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated"
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mix = mixing.mix_sources(read_source(spark, base_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to a web archive and list the records read back from it."""
    return warc.archived_pages(read_source(spark, base_dir, "pages")).drop("url")


def token_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token ids in training order."""
    return token_shards.write_token_shards(read_source(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_source(spark, base_dir, "pages"))


def passages_cut(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document already has."""
    return repeated_passages.cut_repeated_passages(read_source(spark, base_dir, "documents"))


def boilerplate_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return boilerplate_lines.remove_boilerplate(read_source(spark, base_dir, "documents"))


def subword_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    encoded = subwords.encode_texts(read_source(spark, base_dir, "documents"))
    decoded = subwords.with_decoded_text(encoded.withColumn("ids_sha256", F.sha2("ids", 256)))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
