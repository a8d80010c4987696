"""Intermediate tables and binary files in the session's shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pitchside.session import scratch_dir


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new table in the working folder and reads it back.

    This cuts lineage, keeps the rows safe from lost executors, and lets Spark see the real
    size of the table, so that a join with it is broadcast only when it is small.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(uri: str):
    """The file system and path behind ``uri`` (local path, file:, s3:, gs:, hdfs: ...)."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri)


def unique_name(prefix: str, suffix: str) -> str:
    """A file name that no other attempt of the same task can write to."""
    return f"{prefix}-{uuid.uuid4().hex}{suffix}"
