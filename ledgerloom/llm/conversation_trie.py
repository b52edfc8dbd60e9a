"""The prefix tree of all conversations: which openings they share and how much that saves.

Conversations that begin with the same turns share the nodes of a trie.  A prefix with few
members is the top of a subtree that one task can hold, so conversations are dealt to shards
by the first such prefix of theirs.  A shard numbers its turns densely, packs its trie into
two arrays (the child of node s by turn t is slot BASE[s] + t, and CHECK of that slot is s) and
walks its conversations through them.  Nodes above the subtrees are shared between shards:
each shard reports what lies below them, and the reports are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import materialize
from ledgerloom.llm.words import mix

#: A prefix with more conversations than this is shared between shards.
CROWDED = 10_000
#: Turns in a shard, as far as whole subtrees allow.
SHARD_TURNS = 1 << 17
#: Places tried for a node's children before they go behind all others.
TRIES = 64

TURNS = "array<struct<a: bigint, b: bigint, letters: int>>"
NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def gathered_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation from one per turn (conv_id, turn, role, text): ``conv_id``, ``turns``.

    Turns are in order of ``turn`` (null first), equal ones in order of role and text.  A null role
    or text is empty; rows without a ``conv_id`` are left out.  A turn is kept as two 64-bit
    hashes and its text's length.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"), F.char_length(text).alias("letters")
    )
    place = F.struct(F.col("turn").alias("turn"), role.alias("role"), text.alias("text"), turn.alias("value"))
    listed = rows.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(place)).alias("places")
    )
    return listed.select("conv_id", F.transform("places", lambda p: p["value"]).cast(TURNS).alias("turns"))


def _flat(turns: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All turns of a list column one after the other: sizes, both hashes and lengths."""
    values = turns.flatten()
    sizes = np.diff(turns.offsets.to_numpy())
    a, b, letters = (values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    return sizes, a.view(np.uint64), b.view(np.uint64), letters.astype(np.int64)


def _prefix_keys(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A key for every prefix of every conversation, the empty one included: n + 1 for n turns.

    It adds up one number for each turn and its place, so equal prefixes have equal keys.
    """
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(hashes)) - np.repeat(starts, sizes)
    steps = np.insert(mix(hashes + mix(place.astype(np.uint64) + np.uint64(1))), starts, np.uint64(0))
    sums = np.cumsum(steps)
    first = starts + np.arange(len(sizes))
    return (sums - np.repeat(sums[first], sizes + 1)).view(np.int64)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and prefix, with the keys of the prefix and of the one before."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes, a, b, letters = _flat(batch["turns"])
        first = np.cumsum(sizes + 1) - sizes - 1
        depth = np.arange(len(a) + len(sizes)) - np.repeat(first, sizes + 1)
        keys = [_prefix_keys(sizes, a), _prefix_keys(sizes, b)]
        columns = [
            np.repeat(batch["conv_id"].to_numpy(), sizes + 1), depth.astype(np.int32), *keys, *(np.roll(k, 1) for k in keys),
            np.insert(letters, np.cumsum(sizes) - sizes, 0), depth == np.repeat(sizes, sizes + 1),
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in columns], names=["conv_id", "depth", "a", "b", "parent_a", "parent_b", "letters", "is_end"]
        )


class PackedTrie:
    """A double-array trie of sequences of turn numbers, built level by level."""

    def __init__(self, sizes: np.ndarray, turns: np.ndarray):
        self.starts = np.cumsum(sizes) - sizes
        self.sizes = sizes
        # Turns get their final numbers when they first occur, so siblings lie side by side.
        self.number = np.full(int(turns.max(initial=-1)) + 1, -1)
        self.turns, self.numbered, self.end = turns, 0, 1
        self.base = np.zeros(len(turns) + 2, np.int64)
        self.check = np.full(len(turns) + 2, -1)
        state = np.zeros(len(sizes), np.int64)
        for depth in range(int(sizes.max(initial=0))):
            going = np.flatnonzero(sizes > depth)
            turn = turns[self.starts[going] + depth]
            parent_of, child = np.divmod(np.unique(state[going] * len(self.number) + turn), len(self.number))
            new, at = np.unique(child[self.number[child] < 0], return_index=True)
            self.number[new[np.argsort(at)]] = np.arange(self.numbered, self.numbered + len(new))
            self.numbered += len(new)
            parents, first = np.unique(parent_of, return_index=True)
            for parent, children in zip(parents.tolist(), np.split(self.number[child], first[1:]), strict=True):
                self._place(parent, children)
            state[going] = self.base[state[going]] + self.number[turn]

    def _place(self, parent: int, children: np.ndarray) -> None:
        """Choose the parent's BASE, which may be negative, so that all its children fall on free slots."""
        low, high = int(children.min()), int(children.max())
        behind = self.end - low
        for base in range(self.end - high, min(behind, self.end - high + TRIES)):
            if base + low > 0 and (self.check[base + children[base + children < self.end]] < 0).all():
                break
        else:
            base = behind
        self.end = max(self.end, base + high + 1)
        if self.end > len(self.check):
            more = self.end
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))
        self.base[parent] = base
        self.check[base + children] = parent

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Level by level, the sequences that reach it and the node each is at."""
        state = np.zeros(len(self.sizes), np.int64)
        yield np.arange(len(self.sizes)), state
        for depth in range(int(self.sizes.max(initial=0))):
            going = np.flatnonzero(self.sizes > depth)
            nodes = self.base[state[going]] + self.number[self.turns[self.starts[going] + depth]]
            if (self.check[nodes] != state[going]).any():
                raise AssertionError("a turn leads out of the trie")
            state[going] = nodes
            yield going, nodes


def _ends_digest(conv_ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, np.sort(conv_ids).tolist())).encode()).hexdigest()


def _shard_nodes(conv: np.ndarray, top: np.ndarray, turns: pa.Array) -> pa.RecordBatch:
    """All nodes of a shard.  Those above depth ``top`` are shared and say only what lies below them."""
    sizes, a, b, letters = _flat(turns)
    _, numbers = np.unique(np.stack([a, b], 1), axis=0, return_inverse=True)
    trie = PackedTrie(sizes, numbers.reshape(-1))
    n = trie.end
    members, depth, length, example = (np.zeros(n, np.int64) for _ in range(4))
    smallest, shared = np.full(n, np.iinfo(np.int64).max), np.zeros(n, bool)
    levels = []
    ends: dict[int, str] = {}
    for level, (going, nodes) in enumerate(trie.walk()):
        np.add.at(members, nodes, 1)
        np.minimum.at(smallest, nodes, conv[going])
        depth[nodes], shared[nodes], example[nodes] = level, top[going] > level, going
        if level:
            length[nodes] = letters[trie.starts[going] + level - 1]
        levels.append(np.unique(nodes))
        done = (sizes[going] == level) & ~shared[nodes]
        order = np.argsort(nodes[done], kind="stable")
        at, first = np.unique(nodes[done][order], return_index=True)
        if len(at):
            ends.update(zip(at.tolist(), map(_ends_digest, np.split(conv[going][done][order], first[1:])), strict=True))
    children, leaves = np.zeros(n, np.int64), np.zeros(n, np.int64)
    saved = np.where(shared, 0, (members - 1) * length)
    for nodes in reversed(levels[1:]):
        own = nodes[~shared[nodes]]
        leaves[own] += children[own] == 0
        np.add.at(children, trie.check[own], 1)
        np.add.at(leaves, trie.check[nodes], leaves[nodes])
        np.add.at(saved, trie.check[nodes], saved[nodes])
    nodes = np.concatenate(levels)
    parent = trie.check[nodes]
    # Keys of shared nodes: a shared node's own, or that of the shared parent of a subtree's top.
    keyed = np.where(shared[nodes], nodes, parent)
    prefix = np.cumsum(sizes + 1) - sizes - 1
    at = prefix[example[keyed]] + depth[keyed]
    none = ~(shared[nodes] | shared[parent])
    inner = ~shared[nodes] & ~shared[parent]
    empty = _ends_digest(conv[:0])
    return pa.RecordBatch.from_arrays(
        [pa.array(smallest[nodes]), pa.array(depth[nodes].astype(np.int32)), pa.array(smallest[parent], mask=~inner),
         pa.array(members[nodes]), pa.array(children[nodes]), pa.array(leaves[nodes]), pa.array(saved[nodes]),
         pa.array([ends.get(node, empty) for node in nodes.tolist()]), pa.array(shared[nodes]),
         pa.array(_prefix_keys(sizes, a)[at], mask=none), pa.array(_prefix_keys(sizes, b)[at], mask=none)],
        names=[*(c.split()[0] for c in NODE.split(", ")), "shared", "a", "b"],
    )


def _shards(shard_turns: int):
    """Cut conversations sorted by subtree into shards and list the nodes of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def nodes() -> pa.RecordBatch:
            shard = pa.Table.from_batches(held).combine_chunks()
            return _shard_nodes(shard["conv_id"].to_numpy(), shard["top"].to_numpy(), shard["turns"].combine_chunks())

        for batch in batches:
            if not batch.num_rows:
                continue
            subtrees = batch["subtree"].to_numpy()
            cuts = [0, *(np.flatnonzero(subtrees[1:] != subtrees[:-1]) + 1).tolist(), len(subtrees)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(start, end - start)
                if size >= shard_turns and held[-1]["subtree"][-1] != part["subtree"][0]:
                    yield nodes()
                    held, size = [], 0
                held.append(part)
                size += len(part["turns"].flatten())
        if held:
            yield nodes()

    return run


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the sorted conversation ids of each prefix as they stream by."""
    key, digest = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]]), pa.array([key[1]]), pa.array([digest.hexdigest()])], names=["a", "b", "ends_sha256"]
        )

    for batch in batches:
        for a, b, conv_id in zip(*(batch[c].to_pylist() for c in ("a", "b", "conv_id")), strict=True):
            if key != (a, b):
                if key is not None:
                    yield row()
                key, digest = (a, b), hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
    if key is not None:
        yield row()


def conversation_trie(conversations: DataFrame, crowded: int = CROWDED, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the prefix tree of ``conversations`` (see :func:`gathered_turns`).

    A node at ``depth`` d is a distinct sequence of d first turns; the root has none.  Per node:
    ``conv_id``, the smallest of the ``n_convs`` conversations that begin so (with the depth it
    names the node); ``parent_conv_id``, that of the node above (null for the root);
    ``n_children``; ``n_leaves``, the childless nodes in its subtree, itself included;
    ``saved_tokens``, what storing each node of the subtree once saves: letters of its last
    turn times its conversations less one; and ``ends_sha256``, the SHA-256 of the ids,
    ascending and joined by commas, of conversations that end there.  Conversations
    without turns end at the root.  An empty table has no nodes.  Ids must be unique.  A
    conversation must fit a task's memory at 20 bytes a turn.
    """
    conversations = materialize(conversations.select("conv_id", "turns"), "conversations")
    key = ["a", "b"]
    prefixes = conversations.mapInArrow(
        _prefixes, "conv_id long, depth int, a long, b long, parent_a long, parent_b long, letters long, is_end boolean"
    )
    # Few prefixes are crowded: each has its own share of all conversations at that depth.
    upper = materialize(
        prefixes.groupBy("depth", *key).agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
            *[F.min(c).alias(c) for c in ("parent_a", "parent_b", "letters")],
        ).where((F.col("n_convs") > crowded) | (F.col("depth") == 0)),
        "upper-nodes",
    )
    inside = materialize(prefixes.select("conv_id", "depth", *key, "is_end").join(upper.select("depth", *key), ["depth", *key]), "upper-paths")
    tops = inside.groupBy("conv_id").agg((F.max("depth") + 1).alias("top"), F.max("is_end").alias("_ended"))
    subtree = F.xxhash64(F.slice("turns", F.lit(1), F.col("top")))
    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = conversations.join(tops.where(~F.col("_ended")).drop("_ended"), "conv_id").withColumn("subtree", subtree)
    found = materialize(
        shards.repartition(tasks, "subtree").sortWithinPartitions("subtree").mapInArrow(
            _shards(shard_turns), f"{NODE}, shared boolean, a long, b long"
        ),
        "shard-nodes",
    )

    # What lies below the shared nodes: subtrees, added up over shards, and shared nodes themselves.
    below = found.where("shared").groupBy("depth", *key).agg(
        *[F.sum(c).alias(f"_{c}") for c in ("n_children", "n_leaves", "saved_tokens")]
    )
    shared_children = upper.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")
    ).agg(F.count("*").alias("_shared"))

    def zero(column: str) -> Column:
        return F.coalesce(column, F.lit(0))

    upper = upper.join(below, ["depth", *key], "left").join(shared_children, ["depth", *key], "left").withColumn(
        "n_children", zero("_n_children") + zero("_shared")
    )
    own = upper.select(
        "conv_id", F.col("depth").alias("_depth"), (F.col("n_children") == 0).cast("long").alias("_leaf"),
        ((F.col("n_convs") - 1) * F.col("letters")).alias("_saved"),
    )
    above = inside.join(own, "conv_id").where("depth <= _depth").groupBy("depth", *key).agg(
        F.sum("_leaf").alias("_leaves"), F.sum("_saved").alias("_own_saved")
    )
    ends = inside.where("is_end").select(*key, "conv_id").repartition(*key).sortWithinPartitions(*key, "conv_id").mapInArrow(
        _ends, "a long, b long, ends_sha256 string"
    )
    names = upper.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), (F.col("depth") + 1).alias("depth"),
                         F.col("conv_id").alias("_parent"))
    nodes = upper.join(above, ["depth", *key]).join(ends, key, "left").join(names, ["parent_a", "parent_b", "depth"], "left").select(
        "conv_id", "depth", F.col("_parent").alias("parent_conv_id"), "n_convs", "n_children",
        (zero("_n_leaves") + F.col("_leaves")).alias("n_leaves"), (zero("_saved_tokens") + F.col("_own_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    lower = found.where(~F.col("shared")).join(
        names.withColumnsRenamed({"parent_a": "a", "parent_b": "b"}), [*key, "depth"], "left"
    ).withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
    return nodes.unionByName(lower.select(*nodes.columns)).withColumn("depth", F.col("depth").cast("long"))
