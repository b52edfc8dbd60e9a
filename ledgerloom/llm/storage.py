"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.session import new_state_dir


def materialize(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    The copy lies below ``spark.checkpoint.dir``, so a lost executor costs a reread and
    not a recomputation, and later steps read only the columns they need.
    """
    path = new_state_dir(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
