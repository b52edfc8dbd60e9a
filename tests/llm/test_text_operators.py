"""Operators on documents, each against a plain per-row restatement.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pytest

from ledgerloom.llm import boilerplate_lines, decontamination, mixing, near_duplicates, repeated_passages, token_shards
from ledgerloom.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, kept string"
WORDS = ["harbor", "Kettle", "straße", "élan", "river", "stone", "violin", "amber", "cloud", "paper", "lantern", "orchard", "naïve", "meadow", "quartz"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(400)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Ordinary texts, copies, edited copies, and odd rows."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(3, 120)) for _ in range(60)]
    base = prose(rng, 200)
    for i in range(30):
        words = base.split(" ")
        for _ in range(i % 8):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), None, "", " \t\n", "one", "One", "two words", prose(rng, 30_000), "\n\n  lead\tin " + texts[1]]
    return [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 4}", 1, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda c: c[0].lower(), text)


def shingles(text: str | None, k: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    return frozenset(tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


def test_near_duplicates_equal_all_pairs_comparison(docs, rows):
    sets = {r[0]: shingles(r[1], 4) for r in rows}
    group = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, shingle_words=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_near_duplicates_in_crowded_bands_far_from_the_hub(spark, monkeypatch):
    """All texts draw on one vocabulary and are about 78% alike; only the pairs of i and 1000 + i reach 80%."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 2)
    rng = random.Random(1)
    vocabulary, sets = [f"w{i}" for i in range(2000)], {}
    for i in range(100):
        sets[i] = set(rng.sample(vocabulary, 1750))
        if i < 40:
            sets[1000 + i] = sets[i] - set(rng.sample(sorted(sets[i]), 135)) | set(rng.sample(sorted(set(vocabulary) - sets[i]), 135))
    alike = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert alike == {(i, 1000 + i) for i in range(40)}
    texts = spark.createDataFrame([(i, " ".join(sorted(s))) for i, s in sets.items()], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(texts, shingle_words=1).collect()}
    assert got == {i: i % 1000 for i in sets}


def test_near_duplicates_of_odd_rows(spark, empty):
    assert near_duplicates.near_duplicates(empty).count() == 0
    odd = spark.createDataFrame([(None, "a b c d e f"), (None, None), (3, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates.near_duplicates(odd).where("doc_id is not null").collect())
    assert got == [(3, 3, True), (3, 3, True)]
    assert near_duplicates.near_duplicates(odd).count() == 4


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 140)] + [(500, 500 + i) for i in range(1, 60)] + [(7, 7), (9, None)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {500 + i: 500 for i in range(60)}


def test_decontamination_equals_word_by_word_search(spark, docs, rows, empty):
    texts = {r[0]: r[1] for r in rows}
    long = texts[98].split(" ")
    items = [(1, " ".join(texts[3].split(" ")[:15])), (2, "ONE"), (3, " ".join(long[20_000:20_012]) + " other end"), (4, None), (5, "..."), (2, "two words"), (None, "lead in"), (6, texts[62])]
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = find(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(item)
    want = {}
    for i, text in texts.items():
        words, hit, found = find(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if ids := windows.get(tuple(words[at : at + n])):
                    hit.update(range(at, at + n))
                    found |= ids
        want[i] = (len(words), len(hit), sorted(str(x) for x in found - {None}), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == want
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_source_targets_share_the_excess(spark):
    sizes = [("a", 100), ("b", 1000), ("c", 10), (None, 890), ("d", 0)]
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(sizes, "source string, size long")).collect()}
    # Weights a 5, b 2, c 1, d 5, null 2: a, c and d stop at three times their size.
    assert got == pytest.approx({"a": 300, "b": 835, "c": 30, "d": 0, None: 835})


def test_shards_draw_their_sources_at_random_and_totals_meet_the_targets(spark):
    sizes = spark.createDataFrame([("a", 64_000), ("b", 640_000), (None, 320_000)], "source string, size long")
    sources = mixing.source_targets(sizes)
    got = Counter((r.source, r.shard) for r in mixing.mix_slots(sources, shards=50).select("source", "shard").collect())
    for source, target in sources.select("source", "target").collect():
        counts = np.array([got[source, shard] for shard in range(50)])
        assert abs(counts.sum() * 64 - target) <= 64
        # Drawn counts spread like a multinomial's: chi-square with 49 degrees of freedom.
        assert 20 < ((counts - counts.mean()) ** 2 / counts.mean()).sum() < 95


def test_mix_is_near_its_targets_and_repeats(docs, rows, empty):
    got = mixing.mix_sources(docs, block_words=16).collect()
    assert len(got) == len(rows)
    taken, target = Counter(), {}
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", rows[r.doc_id][1] or ""))
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.03 * t + 32 for s, t in target.items())
    again = mixing.mix_sources(docs.repartition(2), block_words=16).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in got}
    copies = mixing.mixed_documents(docs, block_words=16)
    assert copies.columns == docs.columns
    words = Counter()
    for r in copies.collect():
        words[r.doc_id] += len(r.text.split())
        assert r.n_chars == len(r.text)
    assert words == Counter({r.doc_id: r.taken for r in got if r.taken})
    assert mixing.mix_sources(empty).count() == 0


def test_drawn_blocks_are_not_broadcast(docs):
    # There are as many as the texts have blocks, though Spark expects as few as there are sources.
    plan = mixing.mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    by_block = [line for line in plan.splitlines() if "Join" in line and "block#" in line]
    assert by_block and all("SortMergeJoin" in line for line in by_block)


def test_mixed_documents_keep_rows_without_an_id_of_their_own(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, n), "s") for i, n in ((None, 300), (None, 200), (1, 400), (1, 10), (2, 100))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # One source alone gives every word once.
    got = sorted((r.doc_id or 0, r.text) for r in mixing.mixed_documents(docs, block_words=10, shards=1).collect())
    assert got == sorted((i or 0, text) for i, text, _ in rows)


def test_token_shards_give_back_every_text(docs, rows, empty, scratch_dir):
    got = token_shards.write_token_shards(docs, folder=scratch_dir, sequence_tokens=64, shard_sequences=100).collect()
    assert sorted(r.slot for r in got) == list(range(len(got)))
    assert sum(r.n_tokens for r in got) % 64 == sum(r.n_tokens for r in got if r.n_tokens < 64) % 64
    stream = {}
    for r in got:
        with open(f"{scratch_dir}/{r.file}", "rb") as file:
            file.seek(r.offset)
            stream[r.slot] = np.frombuffer(file.read(128), np.uint16)
    numbers = token_shards.permute(np.arange(len(got)), len(got), key=1)
    ids = np.concatenate([stream[s] for s in numbers])
    tokenizer = token_shards.load_tokenizer(Path(token_shards.default_vocabulary()).read_bytes())
    end = tokenizer.n_vocab
    texts = [tokenizer.decode(t.tolist()) for t in np.split(ids, np.flatnonzero(ids == end) + 1) for t in [t[t != end]]]
    assert Counter(t for t in texts if t) == Counter(r[1] for r in rows if r[1])
    assert token_shards.write_token_shards(empty).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 100, 1023, 4097])
def test_permutations_hit_every_slot(size):
    assert sorted(token_shards.permute(np.arange(size), size, key=9)) == list(range(size))


def test_native_permutation_hits_every_block(spark):
    from pyspark.sql import functions as F

    for size in (1, 2, 7, 1000):
        got = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit("k"), 3).alias("x")).distinct()
        assert got.count() == size and got.agg(F.max("x")).first()[0] == size - 1


def test_shared_passages_are_cut_from_later_documents(spark):
    rng = random.Random(8)
    passage = prose(rng, 60)
    rows = [(i, f"{prose(rng, 5 * i)} {passage} {prose(rng, 20)}") for i in range(1, 30)] + [(40 + i, prose(rng, 80)) for i in range(20)]
    rows += [(90, None), (91, ""), (None, passage), (92, "é" * 5000)]
    got = {r.doc_id: r for r in repeated_passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        if i is not None and 1 < i < 30:
            assert 1 in got[i].first_doc_ids
            # The words next to the passage may begin or end alike.
            assert len(passage.encode()) <= got[i].cut_bytes <= len(passage.encode()) + 12
            assert got[i].text.startswith(text[: max(0, text.index(passage) - 8)])
        elif i != 92:
            assert got[i].text == text and got[i].cut_bytes == 0


def test_every_passage_of_51_short_words_is_cut_to_its_ends(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.choice((3, 4, 5, 6, 7)))) for _ in range(n))
    rows, left = [], {}
    for i in range(1500):
        passage, before, after = text(51), [text(9), text(12)], [text(9), text(7)]
        rows += [(i + 10_000 * j, f"{before[j]} {passage} {after[j]}") for j in (0, 1)]
        same_end = len(commonprefix([b[::-1] for b in before]))
        same_start = len(commonprefix(after))
        left[i], left[10_000 + i] = rows[-2][1], before[1][: len(before[1]) - same_end] + after[1][same_start:]
    got = repeated_passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == left


def test_rows_that_share_an_id_keep_one_copy_of_their_text(spark):
    rng = random.Random(6)
    once, twice, other = prose(rng, 90), prose(rng, 90), "é" + prose(rng, 70)
    rows = [(1, twice), (1, twice), (2, once), (2, f"{other} {once}"), (3, twice)]
    got = repeated_passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    texts = defaultdict(list)
    for r in got:
        texts[r.doc_id].append(r.text)
    assert sorted(texts[1]) == ["", twice] and texts[3] == [""]
    assert once in texts[2] and any(t.startswith(other[:300]) and len(t) < len(other) + 60 for t in texts[2])


def test_boilerplate_equals_exact_site_counts(spark, empty):
    rng = random.Random(1)
    lines = [f"line {i}" for i in range(40)] + ["", "  "]
    rows = [(i, None if i % 9 == 0 else f"s{rng.randrange(12)}", "\n".join(rng.choices(lines[: 5 + i % 37], k=6))) for i in range(80)]
    rows += [(100, "s1", None), (101, "s1", "")]
    sites = defaultdict(set)
    for _, site, text in rows:
        for line in (text or "").split("\n"):
            sites[line.strip(" ")].add(site)
    bad = {line for line, on in sites.items() if line and len(on - {None}) >= 5}
    got = {r.doc_id: r for r in boilerplate_lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    for i, _, text in rows:
        kept = None if text is None else "\n".join(x for x in text.split("\n") if x.strip(" ") not in bad)
        assert got[i].text == kept
    assert boilerplate_lines.remove_boilerplate(empty).count() == 0
