"""Near-duplicate documents by b-bit MinHash with band candidates and exact confirmation.

Texts whose word-shingle sets have a Jaccard similarity of at least ``similarity`` are
linked; linked texts form groups, and the document with the smallest id of each group is
the one to keep.

1. One pass over the texts gives each document its set size, a digest of the set, the
   hashes of its MinHash bands and the packed low bits of its minima.
2. Documents with equal sets become one class, so copies cost nothing further on.
3. Classes that share a band are candidates.  A crowded band compares its members with
   its hub, the member that meets most others over all bands: the text that the others
   were copied from.  In small bands all members are compared.
4. The packed bits estimate each candidate pair's similarity; clear misses go.
5. What is left is confirmed on the full shingle sets, read again from the texts.
6. Crowded bands whose hubs meet each other form a family around one of these hubs.  Members
   that are not in that hub's group by then are compared with it, and with those that changed
   the same shingles of its text.  Similar texts must have many changes in common, so
   joining the rarest ones misses no link, and texts that each changed something else
   never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.bitmaps import bitmap_of, may_contain
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.storage import materialize
from ledgerloom.llm.words import ASCII_SPACE, gram_hashes, hashed_words, mix

BANDS = 50
ROWS_PER_BAND = 8
HASHES = BANDS * ROWS_PER_BAND
LOW_BITS = 2
#: Standard errors that an estimate may lie below the threshold before its pair is dropped.
MARGIN = 5
SMALL_BUCKET = 12

_seeds = mix(np.arange(1, HASHES + BANDS + 1, dtype=np.uint64))
FACTORS = (_seeds[:HASHES, None] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
BAND_SEEDS = _seeds[HASHES:]


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, sorted; shorter texts are one shingle, empty ones none."""
    for words in hashed_words(texts, ASCII_SPACE):
        grams = gram_hashes(words.hashes, shingle_words)
        for start, end in zip(words.splits[:-1], words.splits[1:], strict=True):
            if end - start >= shingle_words:
                found = np.sort(grams[start : end - shingle_words + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif end > start:
                yield gram_hashes(words.hashes[start:end], end - start)
            else:
                yield np.zeros(0, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of ``HASHES`` hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, (short[None, i : i + 1024] * FACTORS).min(axis=1), out=least)
    return least


def band_hashes(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band for each row of minima."""
    keys = np.tile(BAND_SEEDS, (len(least), 1))
    for i in range(ROWS_PER_BAND):
        keys = mix(keys + least[:, i::ROWS_PER_BAND])
    return keys.view(np.int64)


def packed_low_bits(least: np.ndarray) -> np.ndarray:
    """The ``LOW_BITS`` low bits of each minimum, packed into bytes, for each row of minima."""
    low = (((least ^ (least >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - LOW_BITS)).astype(np.uint8)
    return np.packbits(np.stack([low >> i & 1 for i in range(LOW_BITS)], axis=2).reshape(len(low), -1), axis=1)


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                sizes, digests = np.zeros(batch.num_rows, np.int64), np.zeros((batch.num_rows, 2), np.uint64)
                least = np.zeros((batch.num_rows, HASHES), np.uint32)
                for i, shingles in enumerate(shingle_sets(batch["text"], shingle_words)):
                    sizes[i] = len(shingles)
                    if len(shingles):
                        digests[i] = shingles.sum(), mix(shingles).sum()
                        least[i] = minima(shingles)
                bands = pa.FixedSizeListArray.from_arrays(pa.array(band_hashes(least).ravel()), BANDS).cast(pa.list_(pa.int64()))
                bits = packed_low_bits(least)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(sizes), pa.array([d.tobytes() for d in digests], pa.binary()),
                     bands, pa.array([b.tobytes() for b in bits], pa.binary())],
                    names=["id", "n_shingles", "digest", "bands", "bits"],
                )

    return run


def _similar_bits(similarity: float):
    """Keep candidate pairs whose collision-corrected estimate may reach ``similarity``."""
    chance = 2.0**-LOW_BITS
    expected = similarity + (1 - similarity) * chance
    least = HASHES * expected - MARGIN * (HASHES * expected * (1 - expected)) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("bits_a", "bits_b"))
            differ = np.unpackbits(a ^ b, axis=1).reshape(batch.num_rows, HASHES, LOW_BITS).any(axis=2)
            same = HASHES - differ.sum(axis=1)
            estimate = (same / HASHES - chance) / (1 - chance)
            out = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(estimate)], names=["a", "b", "estimate"])
            yield out.filter(pa.array(same >= least))

    return run


def _full_sets(shingle_words: int, wanted: np.ndarray):
    """Shingle sets of the documents whose id may be in the bitmap ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(wanted, batch["key"].to_numpy().view(np.uint64))))
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"], shingle_words)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    percent = round(100 * similarity)
    return (
        pairs.select("a", "b")
        .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .where(100 * common >= percent * union)
        .select("a", "b")
    )


def _band_members(classes: DataFrame) -> DataFrame:
    """The classes of every band that has several, with their number and the band's hub."""
    keys = classes.select("id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = materialize(keys.join(shared, "band"), "bands")
    weight = members.groupBy("id").agg(F.sum("members").alias("meetings"))
    hubs = members.join(weight, "id").groupBy("band").agg(F.max(F.struct("meetings", -F.col("id"))).alias("most"))
    hubs = hubs.select("band", (-F.col("most.col2")).alias("hub"), F.col("most.meetings").alias("hub_meetings"))
    return materialize(members.join(hubs, "band"), "hubs")


def _families(members: DataFrame) -> DataFrame:
    """Each member of a crowded band with the hub of its family, once.

    A hub that is also in other bands leaves its members to the hub there that meets most others.
    A family of copies then has few hubs, and its members are described once or twice and
    not once for every band.
    """
    crowded = materialize(
        members.where(F.col("members") > SMALL_BUCKET).groupBy("id", "hub").agg(F.max("hub_meetings").alias("meetings")), "crowded"
    )
    heads = crowded.groupBy("id").agg(F.max_by("hub", F.struct("meetings", -F.col("hub"))).alias("head"))
    return crowded.join(heads.withColumnRenamed("id", "hub"), "hub").select("id", F.col("head").alias("hub")).distinct()


def _pairs(met: DataFrame) -> DataFrame:
    """Each pair of ``id`` and ``other`` once, as ``a < b``."""
    return met.where("id <> other").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs of a band's hub and its other members, and all pairs of small bands."""
    small = members.where(F.col("members") <= SMALL_BUCKET)
    mates = small.select("id", "band").join(small.select(F.col("id").alias("other"), "band"), "band").select("id", "other")
    return _pairs(members.select("id", F.col("hub").alias("other")).unionByName(mates.where("id < other")))


def _perhaps_similar(pairs: DataFrame, bits: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose packed bits do not rule them out, with their estimate."""
    return (
        pairs.join(bits.select(F.col("id").alias("a"), F.col("bits").alias("bits_a")), "a")
        .join(bits.select(F.col("id").alias("b"), F.col("bits").alias("bits_b")), "b")
        .select("a", "b", "bits_a", "bits_b")
        .mapInArrow(_similar_bits(similarity), "a long, b long, estimate double")
    )


def _missed_by_hubs(members: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame | None:
    """Candidate pairs of families with a member outside its hub's group; None if there is none.

    A text is described by its changes, the shingles that only it or only its hub has.  Let
    d be their number, n the size of its set, r = (1 - similarity) / (1 + similarity) and
    t = d - r * n.  Two similar texts have at least (t + t') / 2 changes in common, and at
    least one if one of them is not similar to the hub.  With changes ordered from rare to
    common, their first common one then stands among the first d - (t + t') / 2 + 1 of each.
    Only these are joined, for every class of t' that a similar text can have.  Texts that may
    be similar to the hub are paired with it.
    """
    group_of = groups.select(F.col("node").alias("id"), F.col("component").alias("own"))
    hub_group = groups.select(F.col("node").alias("hub"), F.col("component").alias("hubs"))
    placed = materialize(
        _families(members).join(group_of, "id", "left").join(hub_group, "hub", "left").select(
            "id", "hub", F.coalesce("own", "id").alias("own"), (F.coalesce("own", "id") != F.coalesce("hubs", "hub")).alias("outside")
        ),
        "placed",
    )
    families = placed.where("outside").select("hub").distinct()
    if families.isEmpty():
        return None
    r = (1 - similarity) / (1 + similarity)
    changes = (
        placed.join(families, "hub", "left_semi")
        .join(sets.select("id", F.col("shingles").alias("mine")), "id")
        .join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hubs")), "hub")
        .withColumn("changes", F.concat(F.array_except("mine", "hubs"), F.array_except("hubs", "mine")))
        .select("id", "hub", "own", "outside", F.size("mine").alias("n"), F.size("changes").alias("d"),
                F.greatest(F.size("hubs") / 16, F.lit(0.5)).alias("width"), F.explode("changes").alias("change"))
    )
    changes = materialize(changes, "changes")
    # A link needs a change that an outside member has in common with another one.
    common = changes.groupBy("hub", "change").agg(F.count("*").alias("uses"), F.bool_or("outside").alias("asked_for"))
    common = common.where("uses > 1 and asked_for").drop("asked_for")
    member = Window.partitionBy("hub", "id")
    # All other changes count as rarer, so they stand before these.
    place = F.col("d") - F.count("*").over(member) + F.row_number().over(member.orderBy("uses", "change"))
    t = F.col("d") - r * F.col("n")
    # A similar text's t differs by at most twice r times the larger set; half a change is slack for rounding.
    lowest = F.floor((t - 2 * r * F.col("n") / similarity - 0.5) / F.col("width"))
    highest = F.floor(F.least(t + 2 * r * F.col("n"), 2 * (F.col("d") - F.col("place") + 1) - t) / F.col("width") + 0.001)
    keys = materialize(
        changes.join(common, ["hub", "change"])
        .withColumn("place", place)
        .withColumn("size_class", F.floor(t / F.col("width")))
        .where(lowest <= highest)
        .select("id", "hub", "own", "outside", "change", "size_class", F.explode(F.sequence(lowest, highest)).alias("other_class")),
        "change-keys",
    )
    asking = keys.where("outside").drop("outside")
    asked = keys.select(
        F.col("id").alias("other"), F.col("own").alias("others"), "hub", "change",
        F.col("size_class").alias("other_class"), F.col("other_class").alias("size_class"),
    )
    met = asking.join(asked, ["hub", "change", "size_class", "other_class"]).where("own <> others").select("id", "other")
    return _pairs(met.unionByName(placed.where("outside").select("id", F.col("hub").alias("other"))))


def _joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after further links, which mostly join few of them."""
    if links.isEmpty():
        return groups

    def end(c: str) -> DataFrame:
        return groups.select(F.col("node").alias(c), F.col("component").alias(f"group_{c}"))

    between = links.join(end("a"), "a", "left").join(end("b"), "b", "left").select(
        F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")
    )
    merged = materialize(connected_components(between), "merged")
    moved = merged.select(F.col("node").alias("component"), F.col("component").alias("_joined"))
    kept = groups.join(moved, "component", "left").select("node", F.coalesce("_joined", "component").alias("component"))
    return materialize(kept.unionByName(merged.join(groups, "node", "left_anti")), "groups")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents; one row per input row.

    Returns ``id_col``, ``n_shingles`` (size of the document's set), ``component_id`` (the
    smallest id of its group) and ``kept`` (true for that document).  Words are runs of
    characters other than ASCII white space, with A-Z as a-z.  A text with fewer words
    than a shingle is one shingle.  A null, empty or blank text has no shingles and is
    linked with nothing, as is a row without an id, which is kept with a null group.
    Rows that share an id share its group.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(
        texts.mapInArrow(
            _signatures(shingle_words), "id long, n_shingles long, digest binary, bands array<long>, bits binary"
        ),
        "signatures",
    )
    classes = materialize(
        signed.where("id is not null and n_shingles > 0").groupBy("digest").agg(F.min("id").alias("class_id")), "classes"
    )
    heads = signed.join(classes, (signed["id"] == classes["class_id"]) & (signed["digest"] == classes["digest"]), "left_semi")
    bits = heads.select("id", "bits")
    members = _band_members(heads.select("id", "bands"))
    pairs = materialize(_perhaps_similar(_candidates(members), bits, similarity), "pairs")
    crowded = members.where(F.col("members") > SMALL_BUCKET).select("id")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(crowded).distinct()
    wanted = bitmap_of(involved, F.xxhash64("id"))
    sets = materialize(
        texts.where("id is not null")
        .withColumn("key", F.xxhash64("id"))
        .mapInArrow(_full_sets(shingle_words, wanted), "id long, shingles array<long>"),
        "sets",
    )
    # A document's likeliest partner first: most groups are whole after that, and only
    # pairs that still lie in different groups need their sets compared.
    best = Window.partitionBy("b").orderBy(F.desc("estimate"), "a")
    first = pairs.withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
    links = materialize(_confirmed(first, sets, similarity), "confirmed")
    groups = materialize(connected_components(links), "groups")

    def side(c: str) -> DataFrame:
        return groups.select(F.col("node").alias(c), F.col("component").alias(f"group_{c}"))

    apart = (
        pairs.join(first.select("a", "b"), ["a", "b"], "left_anti")
        .join(side("a"), "a", "left")
        .join(side("b"), "b", "left")
        .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
    )
    groups = _joined_groups(groups, materialize(_confirmed(apart, sets, similarity), "confirmed"))
    missed = _missed_by_hubs(members, groups, sets, similarity)
    if missed is not None:
        alike = _perhaps_similar(missed, bits, similarity)
        groups = _joined_groups(groups, materialize(_confirmed(alike, sets, similarity), "confirmed"))
    labels = classes.join(groups, classes["class_id"] == groups["node"], "left").select(
        "digest", F.coalesce("component", "class_id").alias("component_id")
    )
    found = signed.select("id", "n_shingles", "digest").join(labels, "digest", "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
