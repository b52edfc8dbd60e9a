"""Find benchmark text in training documents by winnowed fingerprints.

Of every ``window`` consecutive words, winnowing keeps the smallest hash of the
``gram``-word runs inside.  Equal windows keep equal hashes, so a document window whose
fingerprint no benchmark window has cannot be a copy, and every shared span of at least
``window`` words is found.  The benchmark's fingerprints go to the tasks as a bitmap of
fixed size; windows that pass it are joined with the benchmark's on the hash of all their
words, and overlapping hits extend to the whole copied span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.bitmaps import bitmap_of, may_contain
from ledgerloom.llm.storage import materialize
from ledgerloom.llm.words import ASCII_NOT_ALPHANUMERIC, gram_hashes, hashed_words

def fingerprints(words: np.ndarray, length: int, window: int, gram: int) -> np.ndarray:
    """The winnowed hash of every run of ``length`` words.

    Runs shorter than ``window`` come from short items and are their own fingerprint.
    """
    if length < window:
        return gram_hashes(words, length)
    grams = gram_hashes(words, gram)
    n = max(0, len(words) - window + 1)
    least = grams[:n].copy()
    for i in range(1, window - gram + 1):
        np.minimum(least, grams[i : i + n], out=least)
    return least


def _item_windows(window: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"], ASCII_NOT_ALPHANUMERIC):
                for i, (start, end) in enumerate(zip(words.splits[:-1], words.splits[1:], strict=True)):
                    length = min(window, end - start)
                    if not length:
                        continue
                    own = words.hashes[start:end]
                    hashes = gram_hashes(own, length).view(np.int64)
                    marks = fingerprints(own, length, window, gram).view(np.int64)
                    ids = pa.array([batch["id"][words.first_row + i].as_py()] * len(hashes), batch["id"].type)
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(np.full(len(hashes), length, np.int32)), pa.array(hashes), pa.array(marks)],
                        names=["item", "length", "hash", "mark"],
                    )

    return run


def ordered(parts: list[np.ndarray], order: np.ndarray, kind: type) -> pa.Array:
    return pa.array(np.concatenate([np.zeros(0, np.int64), *parts])[order].astype(kind))


def _document_windows(bitmap: np.ndarray, lengths: list[int], window: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"], ASCII_NOT_ALPHANUMERIC):
                rows, starts, sizes, hashes = [], [], [], []
                for length in lengths:
                    at = np.flatnonzero(may_contain(bitmap, fingerprints(words.hashes, length, window, gram)))
                    row = np.searchsorted(words.splits, at, "right") - 1
                    inside = at + length <= words.splits[row + 1]
                    at, row = at[inside], row[inside]
                    rows.append(row)
                    starts.append(at - words.splits[row])
                    sizes.append(np.full(len(at), length))
                    hashes.append(gram_hashes(words.hashes, length)[at].view(np.int64))
                n = len(words.splits) - 1
                row = np.concatenate([np.zeros(0, np.int64), *rows])
                order = np.argsort(row, kind="stable")
                windows = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row[order], np.arange(n + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays(
                        [ordered(starts, order, np.int32), ordered(sizes, order, np.int32), ordered(hashes, order, np.int64)],
                        names=["start", "length", "hash"]
                    ),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(words.first_row, n), pa.array(np.diff(words.splits).astype(np.int64)), windows],
                    names=["id", "n_words", "windows"],
                )

    return run


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    gram: int = 5,
) -> DataFrame:
    """Report, for every row of ``docs``, which words also stand in benchmark items.

    A window is ``window`` consecutive words of an item; a shorter item is one window.
    Words are runs of letters and digits (ASCII, case-folded) and non-ASCII characters.
    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside any occurring window),
    ``n_items`` (items with occurring windows), ``items`` (their ids, sorted as strings)
    and ``contaminated``.  Null and empty texts have no words and no hits.  Items without
    an id mark words but are not counted.  An empty benchmark hits nothing.
    """
    windows = materialize(
        items.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).mapInArrow(
            _item_windows(window, gram), "item string, length int, hash long, mark long"
        ),
        "benchmark",
    )
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    known = windows.groupBy("hash", "length").agg(F.collect_set("item").alias("items"))
    found = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(
            _document_windows(bitmap_of(windows, F.col("mark")), lengths, window, gram),
            f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, "
            "windows array<struct<start:int,length:int,hash:long>>",
        )
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "id", "n_words", F.explode_outer("windows").alias("w"))
        .select("row", "id", "n_words", "w.*")
    )
    hit = F.when(F.col("items").isNotNull(), F.struct("start", "length"))
    per_doc = (
        found.join(known, ["hash", "length"], "left")
        .groupBy("row", "id", "n_words")
        .agg(F.collect_set(hit).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    words = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    return per_doc.select(
        F.col("id").alias(id_col),
        "n_words",
        F.size(words).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        "items",
        (F.size("spans") > 0).alias("contaminated"),
    )
