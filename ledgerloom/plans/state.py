"""Persisted warehouse state: versioned tables and per-layer cursor tables.

Layout under a root folder (on a cluster: inside ``spark.checkpoint.dir``)::

    <table>/batch=<n>/          one version (snapshot tables) or one delta (append tables)
    _cursors/<layer>/load=<workflow>/   append-only log of committed cursors, one row per commit

A load writes its data under the next commit number of its workflow first and saves
its cursor row second.  A reader only ever looks at committed numbers, so a stop
between the two writes leaves an orphan that the rerun overwrites with identical
data.  Plain Parquet and the ordinary writer are enough; nothing here is a table
format.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("workflow_key", T.StringType()),
        T.StructField("commit", T.LongType()),
        T.StructField("last_id", T.LongType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("last_key", T.StringType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("source_commit", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("next_id", T.LongType()),
        T.StructField("upstream_commits", T.LongType()),
        T.StructField("stream_batch", T.StringType()),
    ]
)


@dataclass
class Cursor:
    workflow_key: str
    commit: int = 0
    last_id: int | None = None
    last_ts: _dt.datetime | None = None
    last_key: str | None = None
    last_seq: int | None = None
    source_commit: int = 0
    rows: int = 0
    next_id: int | None = None
    upstream_commits: int = 0
    stream_batch: str | None = None

    def as_row(self) -> tuple:
        return tuple(getattr(self, name) for name in CURSOR_SCHEMA.names)


class StateStore:
    """Tables and cursors of one warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # tables
    def path(self, table: str, commit: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if commit is None else f"{base}/batch={commit}"

    def write(self, table: str, df: DataFrame, commit: int) -> None:
        """Write one version or delta; rewriting the same commit gives the same files."""
        df.write.mode("overwrite").parquet(self.path(table, commit))

    def snapshot(self, table: str, commit: int) -> DataFrame | None:
        """The version written at ``commit`` (None before the first commit)."""
        if commit <= 0:
            return None
        return self.spark.read.parquet(self.path(table, commit))

    def appended(self, table: str, upto: int, after: int = 0) -> DataFrame | None:
        """Rows of the deltas ``after < batch <= upto`` of an append table, with ``batch``.

        With ``after``, only the wanted deltas are listed, so reading a new batch does not
        get slower as the history grows.
        """
        if upto <= after:
            return None
        paths = [self.path(table, n) for n in range(after + 1, upto + 1)] if after else [self.path(table)]
        try:
            df = self.spark.read.option("basePath", self.path(table)).parquet(*paths)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return df.where((F.col("batch") > F.lit(after)) & (F.col("batch") <= F.lit(upto)))

    # cursors
    def commits(self, layer: str) -> DataFrame | None:
        """Every cursor that the loads of a layer saved (None before the first)."""
        try:
            return self.spark.read.schema(CURSOR_SCHEMA).parquet(f"{self.root}/_cursors/{layer}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def cursors(self, layer: str) -> dict[str, Cursor]:
        """The latest committed cursor of every workflow of a layer (a few rows)."""
        if (log := self.commits(layer)) is None:
            return {}
        latest = log.groupBy("workflow_key").agg(F.max_by(F.struct(*CURSOR_SCHEMA.names), "commit").alias("c")).select("c.*")
        return {r["workflow_key"]: Cursor(**r.asDict()) for r in latest.collect()}

    def save_cursor(self, layer: str, cursor: Cursor) -> None:
        """Commit a load: append its cursor row to the layer's cursor table.

        Each load appends to a partition of its own, as loads may commit at the same time.
        """
        values = [F.lit(value).cast(f.dataType).alias(f.name) for f, value in zip(CURSOR_SCHEMA, cursor.as_row(), strict=True)]
        row = self.spark.range(0, 1, 1, 1).select(*values)
        row.write.mode("append").parquet(f"{self.root}/_cursors/{layer}/load={cursor.workflow_key}")
