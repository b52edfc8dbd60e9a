"""Fragment-wise encoding compared with the tokenizers library on whole texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from tokenizers import Tokenizer

from ledgerloom.llm import queries, subwords
from ledgerloom.sources.tables import read_source

# Letters of many scripts, combining marks, every kind of blank, and the vocabulary's marks.
PIECES = [*"aAbqxZ'sé́̀ΣİßǅﬁÅ日本한가 \t\n\x1c\x85  　0१½_-!.,,‍🙂", "<|endoftext|>", "<|end", "it's", "don't.", "1.5,", "the ", " of"]


def test_ids_and_texts_equal_the_library(spark):
    pick = random.Random(11)
    texts = ["".join(pick.choice(PIECES) for _ in range(pick.randrange(60))) for _ in range(3000)]
    texts += [None, "", " \n", "q" * 30_000 + "xj" * 20_000, "<|endoftext|>a<|startoftext|> b", "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = subwords.with_decoded_text(subwords.encode_texts(docs)).collect()
    library = Tokenizer.from_file(subwords.default_vocabulary())
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want, texts[r.doc_id]
        assert (r.n_tokens, r.text) == (len(want), library.decode(want, skip_special_tokens=False))


def test_words_are_cut_only_between_bytes_that_no_token_joins():
    encoder = subwords.FragmentEncoder(open(subwords.default_vocabulary(), "rb").read())
    fragments = encoder.fragments("strengthqxjzkvwhile")
    assert "".join(fragments) == "strengthqxjzkvwhile" and len(fragments) > 1
    assert not any(a[-1] + b[0] in encoder.joined for a, b in zip(fragments, fragments[1:], strict=False))


def test_empty_table_and_digests(spark, small_dir):
    docs = read_source(spark, small_dir, "documents")
    assert subwords.encode_texts(docs.limit(0)).count() == 0
    library = Tokenizer.from_file(subwords.default_vocabulary())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = queries.subword_tokens(spark, small_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
