"""Readers for the raw export tables, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import SOURCE_SCHEMAS
from ledgerloom.session import new_state_dir


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<base_dir>/<name>.parquet``.

    The project's own sources are read with their declared schema, so a drifting
    export fails loudly instead of silently changing types.
    """
    reader = spark.read
    schema = SOURCE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def write_once(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then read the same rows however often they run, and a lost executor costs a
    reread instead of a recomputation.
    """
    path = new_state_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Sources:
    """The six raw inputs of the warehouse under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return read_source(self.spark, self.base_dir, name)
        raise AttributeError(name)
