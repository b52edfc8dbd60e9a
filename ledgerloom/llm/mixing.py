"""Mix sources to target weights with built-in DataFrame functions only.

Each source's words, document after document, are cut into blocks of fixed length.
The mix is a sequence of slots, dealt over output shards at random, so that the number of slots
each source gets in a shard is a multinomial draw over the targets.  A source's slots run through
pseudorandom permutations of its block numbers, a new one for every pass over the source,
and are joined with the blocks by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.ordering import with_running_total
from ledgerloom.llm.storage import materialize

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 64
SHARDS = 64
MAX_REPEATS = 3
ROUNDS = 8
#: Slots that one row stands for until the rows are spread over tasks.
RUN_SLOTS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def permuted(index: Column, size: Column, key: Column, seed: int) -> Column:
    """A pseudorandom permutation of 0..size-1 for each key.

    Each round pairs every number with its mirror image around a random point and swaps
    the pair or not by a random bit, so any size works without rejection.
    """

    def swapped(x: Column, i: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(key, F.lit(seed), i), size) - x, size)
        swap = F.pmod(F.xxhash64(key, F.greatest(x, mirror), i), F.lit(2)) == 1
        return F.when(swap, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swapped)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null last, get
    ``weights`` in turn and share the total of all sizes by them.  A target stops at ``max_repeats``
    times its source's size, and the excess is shared by weight among the others.
    Adds ``before`` (words of all earlier sources), ``source_size`` and ``target``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").asc_nulls_last()]
    numbered = with_running_total(totals, order, F.lit(1), "number")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    weighted = materialize(
        with_running_total(numbered.withColumn("weight", weight), order, F.col("source_size"), "before"), "sources"
    )
    limit = F.col("source_size") * max_repeats
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:  # each pass caps at least one more source
        full = limit <= F.col("weight") * F.lit(level)
        row = weighted.agg(
            F.count_if(full).alias("capped"),
            F.sum(F.when(full, limit)).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("weights"),
        ).first()
        if row.capped == capped or not row.weights:
            break
        capped, level = row.capped, (total - (row.taken or 0)) / row.weights
    return weighted.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(float(level))))


def mix_slots(
    sources: DataFrame, shards: int = SHARDS, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS, seed: int = 1
) -> DataFrame:
    """One row per slot of the mix: the shard, the source and the number of the source's block.

    ``sources`` comes from ``source_targets``.  Every slot of a source falls to a random shard, so
    a shard's counts by source follow the multinomial over the targets, given its number of
    slots, while the totals of each source stay at its target.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    # Last blocks are short; the expected words of a slot are those of the source's mean block.
    mean = F.col("target") * F.col("blocks") / F.col("source_size")
    # Rounded up or down at random, so that small sources get their mean number of slots too.
    chance = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    wanted = (
        sources.where("source_size > 0")
        .withColumn("blocks", blocks)
        .withColumn("slots", F.least(F.floor(mean + chance), F.col("blocks") * max_repeats))
        .where("slots > 0")
    )
    runs = wanted.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / RUN_SLOTS))))
    # A fixed number of partitions: runs are few small rows that each become many.
    partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    begin = F.col("run") * RUN_SLOTS
    slots = runs.repartition(partitions, "source", "run").withColumn(
        "slot", F.explode(F.sequence(begin, F.least(begin + RUN_SLOTS, F.col("slots")) - 1))
    )
    epoch = F.floor(F.col("slot") / F.col("blocks"))
    return slots.select(
        F.pmod(F.xxhash64("source", F.lit(seed), "slot"), F.lit(shards)).cast("int").alias("shard"),
        "source",
        permuted(F.pmod("slot", "blocks"), F.col("blocks"), F.xxhash64("source", epoch), seed).alias("block"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 1,
    row_col: str | None = None,
) -> DataFrame:
    """Decide which words of which documents the mix takes, and how often.

    Returns, for every row, ``doc_id``, ``source``, ``size`` (words; 0 for null or empty
    text), ``source_size``, ``target`` (both its source's), ``taken`` (words taken, repeats
    counted) and ``pieces``: an array of (first word, end, times) of the blocks taken, in order.  A null
    source is a source of its own.  Each row has a decision of its own, also where rows
    share an id or have none; ``row_col``, a column that tells such rows apart, is passed through.  Reruns
    give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    row = [] if row_col is None else [row_col]
    sizes = materialize(docs.select("doc_id", "source", size.alias("size"), *row), "sizes")
    sources = materialize(source_targets(sizes, weights, max_repeats), "targets")
    placed = with_running_total(
        sizes,
        [F.col("source").asc_nulls_last(), F.col("doc_id").asc_nulls_last(), F.col("size"), *map(F.col, row)],
        F.col("size"),
        "start",
    )
    same_source = F.col("s.source").eqNullSafe(F.col("d.source"))
    placed = (
        placed.alias("d")
        .join(sources.alias("s"), same_source)
        .select("d.*", "source_size", "target", (F.col("start") - F.col("before")).alias("at"))
        .withColumn("row", F.struct("source", "at", "doc_id", "size"))
    )
    first, last = F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words)
    parts = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("block") * block_words - F.col("at"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("at"), F.col("size"))
    parts = parts.select("doc_id", "source", "block", "at", begin.alias("begin"), end.alias("end"))
    # One row per block drawn, though it comes from a small table: too many to broadcast.
    times = mix_slots(sources, shards, block_words, max_repeats, seed).groupBy("source", "block").agg(F.count("*").alias("times"))
    taken = (
        parts.alias("d")
        .join(times.alias("s").hint("merge"), same_source & (F.col("d.block") == F.col("s.block")))
        .groupBy("d.source", "at", "doc_id")
        .agg(
            F.sum((F.col("end") - F.col("begin")) * F.col("times")).alias("taken"),
            F.array_sort(F.collect_list(F.struct("begin", "end", "times"))).alias("pieces"),
        )
    )
    return (
        placed.alias("d")
        .join(
            taken.alias("s"),
            same_source & (F.col("d.at") == F.col("s.at")) & F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("size") > 0),
            "left",
        )
        .select("d.doc_id", "d.source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "pieces", *row)
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: each text as often as it was drawn, with the columns of ``docs``.

    The k-th copy of a document holds the words of all its blocks that were drawn at least
    k times, with the white space after them; a document without drawn blocks has no copy.  Other columns are
    repeated as they are, but for ``n_chars``, the new text's length.  Rows without an id, or with one that others
    have too, take part like all others.
    """
    repeats = options.get("max_repeats", MAX_REPEATS)
    # Written once, so that the row numbers stay the same.
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    picked = mix_sources(numbered, row_col="_row", **options).where("taken > 0")
    picked = picked.select(F.struct(F.col("_row").alias("id"), "pieces").alias("_mix"))
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    copy = F.explode(F.sequence(F.lit(1), F.lit(repeats)))
    drawn = F.filter("_mix.pieces", lambda p: p["times"] >= F.col("_copy"))
    text = F.array_join(
        F.flatten(F.transform(drawn, lambda p: F.slice("_words", (p["begin"] + 1).cast("int"), (p["end"] - p["begin"]).cast("int")))), ""
    )
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    columns = [new[c].alias(c) if c in new else F.col(c) for c in docs.columns]
    return (
        numbered.join(picked, numbered["_row"] == F.col("_mix.id"))
        .withColumn("_words", words)
        .withColumn("_copy", copy)
        .where(F.size(drawn) > 0)
        .select(*columns)
    )
