"""Byte-pair encoding of whole texts, cut where no token can reach across.

Two neighbouring bytes that stand side by side in no token of the vocabulary are never
merged, so a text may be cut between them and its fragments encoded on their own.  White
space, which is in no token, cuts a text into chunks; equal chunks have equal ids and are
encoded once.  Inside a chunk the table of byte pairs marks the further cuts, so even a
long run of letters without a space is encoded in short pieces.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

#: A byte-level vocabulary with word ends, in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: A chunk ends at white space, or at a full stop or comma that follows a letter or digit.
CHUNK = re.compile(r"[^\x20\x09-\x0D.,]*[A-Za-z0-9](?=[.,])|[^\x20\x09-\x0D]+")
#: Chunks whose ids a task remembers, and the longest of them.
REMEMBERED_CHUNKS, REMEMBERED_CHARS = 1 << 19, 64
BATCH_BYTES = 8 << 20


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class FragmentEncoder:
    """Encodes and decodes texts as the tokenizer definition ``text`` (JSON) says."""

    def __init__(self, text: bytes):
        definition, tokenizer = json.loads(text), Tokenizer.from_str(text.decode())
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        vocab, word_end = definition["model"]["vocab"], definition["model"]["end_of_word_suffix"]
        merges = [tuple(m) for m in definition["model"]["merges"]]
        # Only a word's last fragment carries the mark of a word end.
        self.inner, self.last = BPE(vocab, merges), BPE(vocab, merges, end_of_word_suffix=word_end)
        self.tokens = np.empty(tokenizer.get_vocab_size(), object)
        for token, token_id in tokenizer.get_vocab().items():
            self.tokens[token_id] = token
        self.marks = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.mark_pattern = re.compile("(" + "|".join(map(re.escape, self.marks)) + ")") if self.marks else None
        # Bytes are written as printable characters, one each, so a pair is a string of two.
        plain = [token.removesuffix(word_end) for token in vocab]
        self.joined = {token[i : i + 2] for token in plain for i in range(len(token) - 1)}
        [(blanks, _)] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(" \t\n\v\f\r")
        if any(blank in pair for pair in self.joined for blank in blanks):
            raise ValueError("this vocabulary has tokens with white space inside")
        if any(pair[1] in ".," and pair[0].isascii() and pair[0].isalnum() for pair in self.joined):
            raise ValueError("this vocabulary has tokens that go on after a word")
        self.known: dict[str, bytes] = {}

    def fragments(self, word: str) -> list[str]:
        """``word``, one character a byte, cut between bytes that no token joins."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)] if cuts else [word]

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for part in self.mark_pattern.split(chunk) if self.mark_pattern else [chunk]:
            if part in self.marks:
                ids.append(self.marks[part])
            elif part:
                for word, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(part)):
                    *inner, last = self.fragments(word)
                    for fragment in inner:
                        ids += [t.id for t in self.inner.tokenize(fragment)]
                    ids += [t.id for t in self.last.tokenize(last)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        known, out = self.known, []
        for chunk in CHUNK.findall(text):
            ids = known.get(chunk)
            if ids is None:
                ids = self._encode_chunk(chunk)
                if len(chunk) <= REMEMBERED_CHARS:
                    if len(known) >= REMEMBERED_CHUNKS:
                        known.clear()
                    known[chunk] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens' own text, joined by spaces: this vocabulary has no decoder."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> FragmentEncoder:
    return FragmentEncoder(definition)


def _append(definition: bytes, source: str, name: str, kind: pa.DataType, work):
    """Append the column ``name``, made from ``source``, to whole batches, in slices of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            start, made, size = 0, [], 0
            for i, value in enumerate(batch[source]):
                made.append(work(encoder, value.as_py()))
                size += len(made[-1])
                if size >= BATCH_BYTES or i + 1 == batch.num_rows:
                    yield batch.slice(start, len(made)).append_column(name, pa.array(made, kind))
                    start, made, size = i + 1, [], 0

    return run


def _read(path: str | None) -> bytes:
    with open(path or default_vocabulary(), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The token ids of every document's whole text: ``doc_id``, ``ids`` and ``n_tokens``.

    ``ids`` are little-endian unsigned 32-bit integers.  A null or empty text has none, repeated
    rows are encoded each, other columns are ignored.  Strings of the vocabulary's added
    tokens count as those tokens.  Only the driver reads ``tokenizer_path``.
    """
    texts = docs.select("doc_id", "text")
    encode = _append(_read(tokenizer_path), "text", "ids", pa.binary(), lambda encoder, text: encoder.encode(text or ""))
    encoded = texts.mapInArrow(encode, T.StructType([*texts.schema, T.StructField("ids", T.BinaryType())]))
    return encoded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


def with_decoded_text(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``text``, the text of a row's ``ids`` (empty for null or no ids), replacing an earlier one."""
    encoded = encoded.drop("text")
    decode = _append(_read(tokenizer_path), "ids", "text", pa.string(), lambda encoder, ids: encoder.decode(ids or b""))
    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField("text", T.StringType())]))
