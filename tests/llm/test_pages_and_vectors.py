"""Pages and vectors, against expected texts, exact round trips and brute force.  All rows are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import html_text, top_k_search, warc


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<title>No</title><h1>A &amp; B</h1><p>one\n two<p>three", "A & B\n\none two\n\nthree"),
        ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>x", "- a\n- b\n\n  3. c\n\nx"),
        ("<table><tr><td>a<td>long<tr><td>bcd<td>e</table>", "a    long\nbcd  e"),
        ("a<script>if (a<b) '</p>'</script>b<div hidden>no</div><p style='display: none'>no</p><b>c</b>", "abc"),
        ("<pre>x\n  y</pre>z", "x\n  y\n\nz"),
        ("a<br>b<!-- <p>no</p> -->c", "a\nbc"),
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("", ""),
        ("<div>" * 3000 + "deep", "deep"),
        ("<div>" * 250 + "<div hidden>no<b>no</b></div>" + "</div>" * 250 + "yes", "yes"),
        ("<ul><li>" * 1000 + "<table><td>deep", "- " * 1000 + "deep"),
        ("<table><tr><td colspan=2>head<td>c<tr><td>aa<td>bbb<td>d</table>", "head     c\naa  bbb  d"),
        ("<table><tr><td rowspan='2'>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
        ("<a title='1 > 2'>link</a> <img alt=\"x", "link <img alt=\"x"),
        ('<a href="x"">seen</a><p>more</p><script>var t="</p>";</script>', "seen\n\nmore"),
        ("<p title=it's>one</p><p>don't</p>", "one\n\ndon't"),
    ],
)
def test_page_text(page, text):
    assert html_text.page_text(page) == text


def test_extraction_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "old", None), (2, "old", "<p>new")], "page_id int, text string, html string")
    assert [tuple(r) for r in html_text.extract_text(pages).orderBy("page_id").collect()] == [(1, None), (2, "new")]


def test_archive_round_trip(spark, scratch_dir):
    big = "<p>ü" + "x" * 200
    rows = [(i, f"http://a.example/{i}", f"{big}{i % 5}") for i in range(60)]
    rows += [(70, None, None), (71, "http://b.example/a b\r\nWARC-Type: x", ""), (72, "u", "small"), (73, "u", "small"), (None, "u", big), (74, "u", "y" * 300_000), (74, "u", "other")]
    rows += [(75, "u", f"{big}{i}") for i in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    manifest = warc.write_archive(pages, f"{scratch_dir}/a", shard_bytes=4000, file_bytes=1000)
    got = warc.read_archive(manifest, f"{scratch_dir}/a").collect()
    first = {}
    for i, _, html in rows:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        refers = first.get(html) if i is not None and first.get(html) != i else None
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers))
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=key) == sorted(want, key=key)
    assert manifest.agg(F.sum("records")).first()[0] == len(rows)
    warc.write_archive(pages.repartition(7), f"{scratch_dir}/b", shard_bytes=4000, file_bytes=1000)
    for name in (n for n in os.listdir(f"{scratch_dir}/a") if n.endswith(".gz")):
        with open(f"{scratch_dir}/a/{name}", "rb") as a, open(f"{scratch_dir}/b/{name}", "rb") as b:
            assert a.read() == b.read()
    assert warc.archived_pages(pages.limit(0), f"{scratch_dir}/c").count() == 0


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "BLOCK_VECTORS", 60)
    rng = random.Random(4)
    vectors = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(400)]
    vectors += [(400 + i, vectors[i % 3][1]) for i in range(50)]
    odd = [(500, None), (501, [0.1] * 7 + [None]), (502, [math.nan] * 8), (503, [math.inf] * 8), (None, [1.0] * 8), (520, []), (540, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    whole = {i: [math.floor(64 * x) for x in v] for i, v in ((r.vec_id, r.embedding) for r in table.where("vec_id < 500").collect())}
    want = []
    for q in whole:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)]
    got = [tuple(r) for r in top_k_search.top_k(table, F.col("vec_id") % 20 == 0).collect()]
    assert sorted(got) == sorted(want)
    assert top_k_search.top_k(table.limit(0), F.lit(True)).count() == 0
