"""Large families of edited copies: groups equal an exact search, and candidates grow with links."""

from __future__ import annotations

import random

from ledgerloom.llm import near_duplicates as near


def family(copies: int, seed: int) -> list[str]:
    """Copies of one made-up text with words replaced or the end cut off, so that many miss the threshold to it."""
    pick = random.Random(seed)
    words = [f"w{pick.randrange(10**6)}" for _ in range(150)]
    texts = [" ".join(words)]
    for i in range(copies):
        own = list(words)
        for _ in range(pick.randrange(2, 11)):
            own[pick.randrange(len(own))] = f"e{seed}x{i}x{pick.randrange(10**6)}"
        if i % 5 == 0:
            own = own[: pick.randrange(100, 150)]
        if i % 7 == 0:
            texts.append(" ".join([*own[:-1], "again"]))
        texts.append(" ".join(own))
    return texts


def shingles(text: str, k: int = 5) -> set:
    words = text.split()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


def exact_groups(texts: list[str]) -> dict[int, int]:
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in range(len(texts))}


def test_groups_equal_an_exact_search(spark):
    texts = family(300, 1) + family(60, 2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near.near_duplicates(docs).collect()}
    assert got == exact_groups(texts)


def test_candidates_of_the_last_step_do_not_grow_with_the_square(spark, monkeypatch):
    counts = []
    search = near._missed_by_hubs

    def counted(*args):
        found = search(*args)
        counts.append(0 if found is None else found.count())
        return found

    monkeypatch.setattr(near, "_missed_by_hubs", counted)
    for copies in (200, 400):
        docs = spark.createDataFrame(list(enumerate(family(copies, 3))), "doc_id long, text string")
        near.near_duplicates(docs).count()
    assert counts[1] <= 3 * counts[0] + 400
    print(counts)


def test_bands_whose_hubs_meet_are_one_family(spark):
    """Nine crowded bands with a hub each, all of which also meet in the band of text 0."""
    bands = {0: [0, 100]}
    for k in range(1, 10):
        bands[k] = [0, k]
        bands.update({100 * k + i: [k] for i in range(12)})
    bands.update({2000 + i: [100] for i in range(40)})
    bands.update({3000 + i: [0] for i in range(5)})
    members = near._band_members(spark.createDataFrame(list(bands.items()), "id long, bands array<long>"))
    assert sorted(tuple(r) for r in near._families(members).collect()) == [(i, 0) for i in sorted(bands)]
