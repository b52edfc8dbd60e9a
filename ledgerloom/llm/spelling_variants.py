"""Words that differ by one letter, grouped under the spelling that is used most.

Every word is a path in two tries, one of the words and one of the words reversed.  A node is
numbered by a 64-bit hash of its path, so tasks agree on numbers without sharing a trie.  A
place in a word is then a pair of nodes: what stands before it and what stands after it.
With one letter skipped, words that differ only in that letter share the pair; with none
skipped, a word shares the pair of every word that has one letter more there.

Words that share a pair are near each other, all of them, so they need not be paired up: counts
and minima of the group say everything.  A group has at most one word per letter of the
alphabet, and one without a letter there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import materialize
from ledgerloom.llm.words import mix, span_hashes
from ledgerloom.operators.running import numbered

#: Runs of Latin letters.  Only A-Z count as their small letters.
LETTERS = r"([A-Za-zÀ-ÿ]+)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PIECE_CHARS = 1 << 18

GAP, REPEATED, SKIPPED = 0, 1, 2


def count_words(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word`` and ``n``, its occurrences in all of ``docs``, for words that are long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(1))).alias("run"))
    as_written = runs.where(F.char_length("run") >= least_letters).groupBy("run").agg(F.count("*").alias("n"))
    words = as_written.groupBy(F.translate("run", CAPITALS, SMALL).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


def _pieces(words: list[str]) -> Iterator[tuple[int, int]]:
    """Cut a list of words into runs of about ``PIECE_CHARS`` letters."""
    start = size = 0
    for i, word in enumerate(words):
        size += len(word)
        if size >= PIECE_CHARS or i + 1 == len(words):
            yield start, i + 1
            start, size = i + 1, 0


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node pairs of every place in every word, with a letter skipped and with none."""
    for batch in batches:
        ranks, words = batch["rank"].to_numpy(), batch["word"].to_pylist()
        for first, last in _pieces(words):
            codes = np.frombuffer("".join(words[first:last]).encode("utf-32-le"), np.uint32)
            values = mix(codes.astype(np.uint64) + np.uint64(1))
            sizes = np.array([len(w) for w in words[first:last]])
            ends = np.cumsum(sizes)
            starts = ends - sizes
            # Places before each letter and, for gaps, also after the last one.
            at = np.arange(len(codes))
            own = np.repeat(np.arange(len(sizes)), sizes)
            gap_at, gap_own = np.concatenate([at, ends]), np.concatenate([own, np.arange(len(sizes))])
            # Leaving out any of several equal letters in a row gives the same word: the first counts.
            repeated = np.zeros(len(codes), bool)
            repeated[1:] = codes[1:] == codes[:-1]
            repeated[starts] = False
            word_of = np.concatenate([own, gap_own])
            before = span_hashes(values, starts[word_of], np.concatenate([at, gap_at]))
            after = span_hashes(values, np.concatenate([at + 1, gap_at]), ends[word_of])
            kind = np.concatenate([np.where(repeated, REPEATED, SKIPPED), np.full(len(gap_at), GAP)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(before.view(np.int64)), pa.array(after.view(np.int64)), pa.array(kind.astype(np.int8)),
                 pa.array(ranks[first:last][word_of])],
                names=["before", "after", "kind", "rank"],
            )


def _nearest(words: DataFrame) -> DataFrame:
    """Per word (``rank``), the number of near words and the best (smallest) rank among them."""
    places = words.select("rank", "word").mapInArrow(_places, "before long, after long, kind byte, rank long")
    in_order = Window.partitionBy("before", "after").orderBy(F.col("kind") == GAP, "rank")
    group = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank, gap, counted = F.col("rank"), F.col("kind") == GAP, F.col("kind") == SKIPPED
    grouped = places.select(
        "rank", "kind",
        F.count(F.when(~gap, 1)).over(group).alias("others"),
        F.count(F.when(counted, 1)).over(group).alias("longer"),
        F.min(F.when(~gap, rank)).over(group).alias("best"),
        F.lead(F.when(~gap, rank)).over(in_order).alias("next"),
        F.min(F.when(counted, rank)).over(group).alias("best_longer"),
        F.min(F.when(gap, rank)).over(group).alias("shorter"),
    )
    replaced = F.when(F.col("best") == rank, F.col("next")).otherwise(F.col("best"))
    shorter = F.when(counted, F.col("shorter"))
    near = F.when(gap, F.col("longer")).otherwise(F.col("others") - 1 + shorter.isNotNull().cast("int"))
    best = F.when(gap, F.col("best_longer")).otherwise(F.least(replaced, shorter))
    return grouped.select("rank", near.alias("near"), best.alias("best")).groupBy("rank").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("nearest")
    )


def _followed(links: DataFrame) -> DataFrame:
    """Replace each ``root`` by the last word that following the links leads to.

    Every pass doubles the steps taken.  Counts at least double with each link, so few passes do.
    """
    while True:
        ahead = links.select(F.col("rank").alias("root"), F.col("root").alias("_next"))
        links = materialize(
            links.join(ahead, "root").select("rank", F.col("_next").alias("root"), (F.col("_next") != F.col("root")).alias("moved")),
            "roots",
        )
        if links.where("moved").isEmpty():
            return links.drop("moved")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, least_ratio: int = 2) -> DataFrame:
    """Every frequent word of ``docs`` (text) with the more usual spelling that it is near to.

    Words are near if one letter inserted, deleted or replaced turns one into the other.
    Returns ``word``; ``form``, its near word with the most occurrences (the first in code-point
    order among equals) if they are at least ``least_ratio`` (2 or more) times the word's own, else null; ``root``,
    where forms lead to in the end; ``n``, the word's occurrences; ``n_near``, its near words;
    and ``form_n``, the form's occurrences.  Null texts have no words; an empty table gives
    none.  Other columns are ignored.
    """
    counted = materialize(count_words(docs, least_letters, least_count).withColumn("_rare", -F.col("n")), "words")
    # The smaller a rank, the better a form: most occurrences first, then code-point order.
    words = materialize(numbered(counted, ["_rare", "word"], "rank").select("rank", "word", "n"), "ranked-words")
    other = words.select(F.col("rank").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    usual = F.col("form_n") >= least_ratio * F.col("n")
    formed = materialize(
        words.join(_nearest(words), "rank").join(other, "nearest", "left").select(
            "rank", "word", "n", "n_near", *[F.when(usual, F.col(c)).alias(c) for c in ("nearest", "form", "form_n")]
        ),
        "forms",
    )
    roots = _followed(formed.select("rank", F.coalesce("nearest", "rank").alias("root")))
    named = roots.join(words.select(F.col("rank").alias("root"), F.col("word").alias("_root")), "root")
    return formed.join(named.select("rank", F.col("_root").alias("root")), "rank").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
