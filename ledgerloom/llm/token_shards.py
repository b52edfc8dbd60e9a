"""Write documents as token ids in training order, in binary files of fixed stride.

Texts become token ids, each followed by an end mark, and the stream of ids is cut into
sequences of equal length.  A keyed permutation of the sequence numbers assigns every
sequence its slot in the training order.  A shard file holds a range of slots one after
the other, so slot s lies at byte (s mod slots per shard) * stride of its shard, and a
reader resumes anywhere without an index.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.files import committed_file, open_store
from ledgerloom.llm.storage import materialize
from ledgerloom.llm.words import mix
from ledgerloom.session import new_state_dir

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A byte-level vocabulary for many languages, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
PIECE_CHARS = 1 << 20


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache
def load_tokenizer(vocabulary: bytes) -> tiktoken.Encoding:
    """Byte-level BPE from lines of base64 tokens and their ranks."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0..size-1: a Feistel network with cycle-walking.

    The network permutes the smallest even number of bits that holds ``size``; results
    beyond ``size`` go through it again until they fall inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, half_bits = np.uint64((1 << half) - 1), np.uint64(half)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half_bits, out[todo] & mask
        for i in range(1, 5):
            round_key = np.uint64((key * 4 + i) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right + round_key) & mask)
        out[todo] = left << half_bits | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _encode(vocabulary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(vocabulary)
        end = tokenizer.n_vocab  # the first id that the vocabulary leaves free
        kind = np.uint16 if end < 1 << 16 else np.uint32
        part, at = TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                starts, sizes, blobs = [], [], []
                for text in batch["text"].to_pylist():
                    ids = np.append(tokenizer.encode_to_numpy(text, disallowed_special=()) if text else [], end).astype(kind)
                    starts.append(at)
                    sizes.append(len(ids))
                    blobs.append(ids.tobytes())
                    at += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array([part] * len(sizes), pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(blobs, pa.binary())],
                    names=["doc_id", "part", "start", "n_tokens", "ids"],
                )

    return run


def _place(length: int, sequences: int, key: int, width: int):
    """Cut documents at sequence borders and give each piece its sequence's slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            docs, held, places, counts, blobs = [], [], [], [], []
            for doc, start, n, blob in zip(*(batch[c].to_pylist() for c in ("doc_id", "start", "n_tokens", "ids")), strict=True):
                first, last = start // length, (start + n - 1) // length
                cuts = [max(start, s * length) - start for s in range(first, last + 1)] + [n]
                held += range(first, last + 1)
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    docs.append(doc)
                    places.append((start + a) % length)
                    counts.append(b - a)
                    blobs.append(pack.compress(blob[a * width : b * width]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(permute(np.array(held, np.int64), sequences, key)), pa.array(places, pa.int32()),
                 pa.array(counts, pa.int32()), pa.array(blobs, pa.binary())],
                names=["doc_id", "slot", "place", "n_tokens", "ids"],
            )

    return run


def _write(folder: str, length: int, per_shard: int, sequences: int, end: int, width: int):
    """Write whole shards from pieces sorted by slot; one row per sequence."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("slot", "place", "doc_id", "ids")), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        unpack, kind = zstandard.ZstdDecompressor(), np.dtype(f"<u{width}")
        pieces = rows(batches)
        piece = next(pieces, None)
        while piece is not None:
            shard = piece[0] // per_shard
            name, slots, docs, filled = f"shard-{shard:08d}.bin", [], [], []
            with committed_file(store, f"{root}/{name}") as out:
                while piece is not None and piece[0] // per_shard == shard:
                    slot, sequence, inside, used = piece[0], np.full(length, end, kind), [], 0
                    while piece is not None and piece[0] == slot:
                        ids = np.frombuffer(unpack.decompress(piece[3]), kind)
                        sequence[piece[1] : piece[1] + len(ids)] = ids
                        used += len(ids)
                        inside.append(piece[2])
                        piece = next(pieces, None)
                    out.write(sequence.tobytes())
                    slots.append(slot)
                    docs.append(inside)
                    filled.append(used)
            slots = np.array(slots, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots), pa.array([name] * len(slots)), pa.array(slots % per_shard * length * width),
                 pa.array(filled, pa.int64()), pa.array(docs, pa.list_(pa.int64()))],
                names=["slot", "file", "offset", "n_tokens", "doc_ids"],
            )

    return run


def write_token_shards(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    folder: str | None = None,
    key: int = 1,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and write them to ``folder`` in training order.

    Returns one row per sequence: ``slot``, ``file``, ``offset`` (its first byte there),
    ``n_tokens`` (without padding), ``doc_ids`` (documents inside, in order) and ``folder``.  Ids are little-endian
    unsigned integers of 2 bytes, or 4 if the vocabulary needs them.  A null or empty text
    is an end mark alone; the last sequence is padded with end marks.  An empty table writes
    no file.  Other columns are ignored.  Only the driver reads ``tokenizer_path``; tasks get the
    vocabulary from it.  Without ``folder``, a new one in the session's shared folder is used.
    """
    folder = folder or new_state_dir(docs.sparkSession, "token-shards")
    with open(tokenizer_path or default_vocabulary(), "rb") as file:
        vocabulary = file.read()
    end = load_tokenizer(vocabulary).n_vocab
    width = 2 if end < 1 << 16 else 4
    tokens = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _encode(vocabulary), "doc_id long, part int, start long, n_tokens long, ids binary"
        ),
        "tokens",
        compression="zstd",  # ids of many documents compress better together than one by one
    )
    # Documents are numbered task by task: one row per task says where its ids begin.
    sums = tokens.groupBy("part").agg(F.sum("n_tokens").alias("sum"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    total = sums.agg(F.sum("sum")).first()[0] or 0
    sequences = -(-total // sequence_tokens)
    pieces = (
        tokens.join(F.broadcast(offsets), "part")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
        .mapInArrow(_place(sequence_tokens, sequences, key, width), "doc_id long, slot long, place int, n_tokens int, ids binary")
    )
    shards = max(1, -(-sequences // shard_sequences))
    written = (
        pieces.repartitionById(shards, F.floor(F.col("slot") / shard_sequences).cast("int"))
        .sortWithinPartitions("slot", "place")
        .mapInArrow(
            _write(folder, sequence_tokens, shard_sequences, sequences, end, width),
            "slot long, file string, offset long, n_tokens long, doc_ids array<long>",
        )
    )
    return materialize(written, "token-manifest").withColumn("folder", F.lit(folder))
