"""Cut passages that repeat across documents, with content-defined chunks.

A chunk ends where a gear rolling hash over the last 16 bytes is the smallest of some window,
so text inserted before a passage does not move the passage's own chunk borders, and
every window of a passage holds one.  Chunks are compared by
digest over the whole corpus; the first document that holds a chunk keeps it.  Runs of
neighbouring repeated chunks are extended, byte by byte, as far as the text around them is
also the same in the first document, and are cut from later documents if long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.bitmaps import bitmap_of, may_contain
from ledgerloom.llm.storage import materialize
from ledgerloom.llm.words import mix, span_hashes, text_pieces

#: Bytes that a chunk border depends on, and the width of the windows that each have a border.
HASHED_BYTES = 16
WINDOW = 64
#: The least length of a repeated passage that is cut.
LEAST_BYTES = 120
#: Shorter chunks would repeat by chance in most documents; their borders are left out.
LEAST_CHUNK = 16
#: Shorter runs of repeated chunks are phrases and not looked at further.
LEAST_INNER = 32
#: How far a run may grow at either end.
EDGE_BYTES = 3 * WINDOW

GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)
VALUES = mix(np.arange(1001, 1257, dtype=np.uint64))


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark the bytes after which a chunk ends, by each document's own text alone.

    With 16-bit arithmetic, a byte is shifted out of the rolling hash after 16 steps; the
    hash of 2n bytes is that of the last n plus that of the n before, shifted by n.
    """
    rolling = GEAR[data]
    for n in (1, 2, 4, 8):
        shifted = np.zeros_like(rolling)
        shifted[n:] = rolling[:-n] << np.uint16(n) if len(rolling) > n else 0
        rolling = rolling + shifted
    rolling = np.maximum(rolling, np.uint16(1))
    # Never inside a character: the next byte must not continue one.
    rolling[:-1][data[1:] & 0xC0 == 0x80] = 0xFFFF
    least = rolling.copy()
    for n in (1, 2, 4, 8, 16, 32):
        least[:-n] = np.minimum(least[:-n], least[n:])
    # Windows that reach into another document, by their bytes or those hashed, choose nothing.
    for i in range(1 - WINDOW, HASHED_BYTES - 1):
        at = offsets + i
        least[at[(at >= 0) & (at < len(data))]] = 0
    for n in (1, 2, 4, 8, 16, 32):
        least[n:] = np.maximum(least[n:], least[:-n])
    ends = (rolling == least) & (rolling < 0xFFFF)
    # A run of one character is not cut up.
    ends[:-1] &= rolling[:-1] != rolling[1:]
    at = np.flatnonzero(ends)
    ends[at[1:][np.diff(at) < LEAST_CHUNK]] = False
    return ends


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_row, offsets, data in text_pieces(batch["text"]):
            ends = chunk_ends(data, offsets)
            ends[offsets[1:][offsets[1:] > 0] - 1] = True
            ends = np.flatnonzero(ends) + 1
            starts = np.concatenate(([0], ends[:-1])).astype(np.int64)[: len(ends)]
            splits = np.searchsorted(ends, offsets[:-1], "right")
            splits = np.append(splits, len(ends)).astype(np.int32)
            digests = span_hashes(VALUES[data], starts, ends).view(np.int64)
            n = len(offsets) - 1
            yield pa.RecordBatch.from_arrays(
                [batch["row"].slice(first_row, n), batch["doc_id"].slice(first_row, n), pa.ListArray.from_arrays(pa.array(splits), pa.array(digests)),
                 pa.ListArray.from_arrays(pa.array(splits), pa.array((ends - starts).astype(np.int32)))],
                names=["row", "doc_id", "digests", "sizes"],
            )


def _in_long_runs(repeated: np.ndarray):
    """The chunks whose digest may be in the bitmap, where such chunks touch over ``LEAST_INNER`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes = batch["digests"], batch["sizes"]
            counts = digests.value_lengths().to_numpy()
            rows = np.repeat(np.arange(len(counts)), counts)
            values, lengths = digests.flatten().to_numpy(), sizes.flatten().to_numpy()
            ends = np.cumsum(lengths, dtype=np.int64)
            before = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(counts)))[:-1]]
            keep = np.flatnonzero(may_contain(repeated, values.view(np.uint64)) & (lengths >= LEAST_CHUNK))
            # A new stretch begins after a chunk left out and with each row.
            new = np.ones(len(keep), bool)
            new[1:] = (np.diff(keep) > 1) | (np.diff(rows[keep]) > 0)
            stretch = np.cumsum(new) - 1
            keep = keep[np.bincount(stretch, lengths[keep])[stretch] >= LEAST_INNER] if len(keep) else keep
            rows, ends = rows[keep], ends[keep] - before[rows[keep]]
            taken = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(taken), batch["doc_id"].take(taken), pa.array(values[keep]), pa.array(ends - lengths[keep]), pa.array(ends)],
                names=["row", "doc_id", "digest", "start", "end"],
            )

    return run


def repeated_runs(places: list[dict], row: int) -> list[dict]:
    """Runs of touching chunks that stand earlier in the corpus.

    ``places`` are the row's shared chunks in text order, each with the ``first`` place that holds it.
    ``head`` and ``tail`` are the places (row, offset) where the first and last chunk of a run
    begin and end in the document that keeps them.
    """
    runs = []
    for p in places:
        first = p["first"]
        if first["row"] == row and first["start"] == p["start"]:
            continue
        if not runs or runs[-1]["end"] != p["start"]:
            runs.append({"start": p["start"], "head": (first["row"], first["start"]), "keepers": set()})
        runs[-1].update(end=p["end"], tail=(first["row"], first["start"] + p["end"] - p["start"]))
        runs[-1]["keepers"].add(first["doc_id"])
    return [r for r in runs if r["end"] - r["start"] >= LEAST_INNER]


EDGE_COLUMNS = "row long, start long, end long, is_head boolean, keepers array<long>, first_row long, at long"


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both ends of every run, with the same place in the first document."""
    kinds = [pa.int64()] * 3 + [pa.bool_(), pa.list_(pa.int64()), pa.int64(), pa.int64()]
    names = [c.split()[0] for c in EDGE_COLUMNS.split(", ")]
    for batch in batches:
        found = []
        for row, places in zip(batch["row"].to_pylist(), batch["places"].to_pylist(), strict=True):
            for r in repeated_runs(places, row):
                span, keepers = (row, r["start"], r["end"]), sorted(r["keepers"])
                found.append((*span, True, keepers, *r["head"]))
                found.append((*span, False, None, *r["tail"]))
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _rows_in(wanted: np.ndarray):
    """Leave out rows whose hash is not in the bitmap, before their texts are moved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["hash"].to_numpy().view(np.uint64)
            yield batch.select(["first_row", "text"]).filter(pa.array(may_contain(wanted, hashes)))

    return run


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before or after each place asked for."""
    for batch in batches:
        out = {"first_row": [], "at": [], "is_head": [], "around": []}
        for row, text, asked in zip(*(batch[c].to_pylist() for c in ("first_row", "text", "asked")), strict=True):
            data = text.encode()
            for place in asked:
                at = place["at"]
                around = data[max(0, at - EDGE_BYTES) : at] if place["is_head"] else data[at : at + EDGE_BYTES]
                for column, value in zip(out.values(), (row, at, place["is_head"], around), strict=True):
                    column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out.values(), kinds, strict=True)], names=list(out))


def _equal_bytes(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common from their beginning."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def passages_of(data: bytes, edges: list[dict]) -> list[tuple[int, int, list[int]]]:
    """The passages to cut from a text, grown to where they stop being shared: (start, end, keepers).

    They may grow into a chunk that this text is the first to hold.  What they take of it
    stands in an earlier text, so every byte that is cut anywhere is kept somewhere.
    """
    grown = {}
    for e in edges:
        start, end, keepers = grown.get((e["start"], e["end"]), (e["start"], e["end"], []))
        if e["is_head"]:
            before = data[max(0, start - EDGE_BYTES) : start]
            at = start - _equal_bytes(before[::-1], e["around"][::-1])
            while at < start and data[at] & 0xC0 == 0x80:
                at += 1
            start, keepers = at, e["keepers"]
        else:
            at = end + _equal_bytes(data[end : end + EDGE_BYTES], e["around"])
            while end < at < len(data) and data[at] & 0xC0 == 0x80:
                at -= 1
            end = at
        grown[e["start"], e["end"]] = start, end, keepers
    passages = []
    for start, end, keepers in sorted(grown.values()):
        if passages and start <= passages[-1][1]:
            first, last, others = passages.pop()
            start, end, keepers = first, max(end, last), [*others, *keepers]
        passages.append((start, end, keepers))
    return [p for p in passages if p[1] - p[0] >= LEAST_BYTES]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, cut_bytes, first_docs = [], [], []
        for text, edges in zip(batch["text"].to_pylist(), batch["edges"].to_pylist(), strict=True):
            passages = []
            if edges:
                data, kept, at = text.encode(), [], 0
                passages = passages_of(data, edges)
                for start, end, _ in passages:
                    kept.append(data[at:start])
                    at = end
                text = b"".join([*kept, data[at:]]).decode()
            texts.append(text)
            cut_bytes.append(sum(end - start for start, end, _ in passages))
            first_docs.append(sorted({doc for _, _, keepers in passages for doc in keepers}))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(texts, pa.string()), pa.array(cut_bytes, pa.int64()), pa.array(first_docs, pa.list_(pa.int64()))],
            names=["doc_id", "text", "cut_bytes", "first_doc_ids"],
        )


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut from each document (doc_id, text) the passages that an earlier one already has.

    Returns, per row, ``doc_id``, the remaining ``text``, ``cut_bytes`` and ``first_doc_ids``
    (the documents that keep the passages; the document itself where it repeats its own
    text).  Earlier means a smaller id.  Passages are cut to their ends.  One chunk inside a
    passage is enough to find it; of random passages of 200 bytes 1 in 200 holds none, of 250
    bytes 1 in 20,000.  Repeated phrases below 120 bytes stay.  Null and empty texts and rows without an id come back as they are.  Rows that repeat
    an id count as one document that repeats itself: the first row that holds a passage keeps it.
    """
    # Written once, so that the row numbers stay the same.
    docs = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"), "texts", "zstd"
    )
    chunks = materialize(
        docs.where("doc_id is not null").mapInArrow(_chunks, "row long, doc_id long, digests array<long>, sizes array<int>"), "chunks"
    )
    repeated = chunks.select(F.explode("digests").alias("digest")).groupBy("digest").count().where("count > 1")
    shared = chunks.mapInArrow(
        _in_long_runs(bitmap_of(repeated, F.col("digest"))), "row long, doc_id long, digest long, start long, end long"
    )
    firsts = (
        shared.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "row", "start")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    edges = materialize(
        shared.drop("doc_id")
        .join(firsts, "digest")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "first"))).alias("places"))
        .mapInArrow(_edges, EDGE_COLUMNS),
        "edges",
    )
    place = ["first_row", "at", "is_head"]
    asked = edges.groupBy("first_row").agg(F.collect_set(F.struct("at", "is_head")).alias("asked"))
    around = (
        docs.select(F.col("row").alias("first_row"), "text", F.xxhash64("row").alias("hash"))
        .mapInArrow(_rows_in(bitmap_of(edges, F.xxhash64("first_row"))), "first_row long, text string")
        .join(asked, "first_row")
        .mapInArrow(_surroundings, "first_row long, at long, is_head boolean, around binary")
    )
    grown = edges.join(around, place).groupBy("row").agg(F.collect_list(F.struct("start", "end", "is_head", "keepers", "around")).alias("edges"))
    return docs.join(grown, "row", "left").mapInArrow(
        _cut, "doc_id long, text string, cut_bytes long, first_doc_ids array<long>"
    )
