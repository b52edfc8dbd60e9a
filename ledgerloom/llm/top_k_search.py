"""Exact top-k inner-product search with vector-approximation files.

Vectors are spread over blocks of bounded size.  Each block keeps, beside the exact
vectors, a file of approximations: every component as the number of a cell.  A query
scans the cells, which bound its score with each vector from both sides, and then reads
exact vectors from the best bound on until no unread bound can reach the k-th best score.
The blocks' answers meet in one final ranking per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import materialize

CELLS = 16
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
QUERIES_AT_ONCE = 128


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def cell_bounds(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of about equal population per dimension: (cell numbers, least and greatest value of each cell)."""
    n, dims = vectors.shape
    edges = np.sort(vectors, axis=0)[(np.arange(1, CELLS) * n) // CELLS]
    cells = np.zeros((n, dims), np.uint8)
    for edge in edges:
        cells += vectors >= edge
    low, high = np.zeros((CELLS, dims)), np.zeros((CELLS, dims))
    for c in range(CELLS):
        here = cells == c
        low[c] = np.where(here, vectors, np.inf).min(axis=0)
        high[c] = np.where(here, vectors, -np.inf).max(axis=0)
    return cells, low, high


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (query id, vector ids, scores) of each query's best ``k`` in one block, the query's own row left out.

    ``ids`` must ascend, so that equal scores go to the smaller id.
    """
    cells, low, high = cell_bounds(vectors)
    column = np.arange(vectors.shape[1])
    least, most = low[cells, column], high[cells, column]
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        part = queries[at : at + QUERIES_AT_ONCE].astype(np.float64)
        up, down = np.maximum(part, 0), np.minimum(part, 0)
        bounds = up @ most.T + down @ least.T
        # Rounding in the bounds must not hide a vector.
        bounds += 1e-9 * (np.abs(part) @ np.maximum(np.abs(most), np.abs(least)).max(axis=0))[:, None]
        for i, bound in enumerate(bounds):
            query, own = queries[at + i], query_ids[at + i]
            read = 4 * (k + 1)
            while True:
                if read >= len(ids):
                    near, rest = np.arange(len(ids)), -np.inf
                else:
                    split = np.argpartition(-bound, read)
                    near, rest = np.sort(split[:read]), bound[split[read]]
                near = near[ids[near] != own]
                scores = vectors[near] @ query
                best = np.lexsort((ids[near], -scores))[:k]
                if rest == -np.inf or (len(best) == k and scores[best[-1]] > rest):
                    break
                read *= 4
            yield own, ids[near[best]], scores[best]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries, vectors = (batch[c][i].values for c in ("queries", "vectors"))
                ids = vectors.field("id").to_numpy()
                order = np.argsort(ids, kind="stable")
                found = list(
                    search_block(
                        _matrix(queries.field("v")), queries.field("id").to_numpy(),
                        _matrix(vectors.field("v"))[order], ids[order], k,
                    )
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([q for q, _, _ in found], [len(v) for _, v, _ in found]).astype(np.int64)),
                        pa.array(np.concatenate([v for _, v, _ in found])),
                        pa.array(np.concatenate([s for _, _, s in found])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    return run


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Pack rows into blocks of about ``size`` vectors of equal dimension, one row per block."""
    counts = vectors.groupBy("dims").agg(F.ceil(F.count("*") / size).alias(f"{name}_blocks"))
    return (
        vectors.join(F.broadcast(counts), "dims")  # one row per dimension that occurs
        .withColumn(f"{name}_block", F.pmod(F.xxhash64("id"), F.col(f"{name}_blocks")))
        .groupBy("dims", f"{name}_block")
        .agg(F.collect_list(F.struct("id", "v")).alias(name))
    )


def top_k(
    vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64
) -> DataFrame:
    """For each row that satisfies ``is_query``, the ``k`` other rows of largest inner product.

    Components count as floor(``scale`` * x).  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and fewer rows come back where
    there are fewer others.  Vectors that are null or empty or hold null or non-finite components, and
    rows without an id, take no part; vectors are compared with those of their own dimension.  Rows
    that repeat an id are candidates each, but never of a query with that id.
    """
    value = F.col(vector_col)
    broken = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = materialize(
        vectors.where(F.col(id_col).isNotNull() & (F.size(value) > 0) & ~broken).select(
            F.col(id_col).cast("long").alias("id"),
            F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("v"),
            F.size(value).alias("dims"),
            is_query.alias("is_query"),
        ),
        "vectors",
    )
    stored = materialize(_blocks(usable.drop("is_query"), BLOCK_VECTORS, "vectors"), "vector-blocks")
    asked = materialize(_blocks(usable.where("is_query").drop("is_query"), BLOCK_QUERIES, "queries"), "query-blocks")
    found = stored.join(asked, "dims").repartition("vectors_block", "queries_block").select("queries", "vectors")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.mapInArrow(_search(k), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
