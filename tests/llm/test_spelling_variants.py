"""Spelling variants compared with a search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerloom.llm.spelling_variants import spelling_variants


def are_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts, letters=5, count=3, ratio=2):
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(r.translate(small) for t in texts if t for r in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: c for w, c in n.items() if len(w) >= letters and c >= count}
    near = {w: [v for v in n if are_near(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b is not None and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        while form[w] is not None:
            w = form[w]
        return w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_equals_a_search_over_all_pairs(spark):
    pick = random.Random(5)
    vocabulary = ["".join(pick.choice("abÉé") for _ in range(pick.randrange(3, 8))) for _ in range(600)]
    vocabulary += ["aaaaaa", "aaaaaaa", "Straßen", "strasen", "STRASEN", "straße"]
    texts = [" ".join(pick.choices(vocabulary, weights=[1 / (i % 97 + 1) for i in range(len(vocabulary))], k=40)) for _ in range(300)]
    texts += [None, "", "12 34", "word.word-word word's", "x" * 50_000, "x" * 50_000, "x" * 50_000 + " " + "x" * 49_999, "same same same"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = [tuple(r) for r in spelling_variants(docs).collect()]
    want = expected(texts)
    assert len(got) == len(want) and set(got) == want
    assert sum(form is not None for _, form, *_ in want) > 50


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
