"""Batch-keyed output logs for streaming queries, and running a stream to completion.

``foreachBatch`` writes each micro-batch's output into its own folder named by
the batch id, overwriting that folder. A batch replayed after a failure or a
restart therefore replaces its earlier partial output instead of adding to it,
so together with the query checkpoint every change is applied exactly once.

Two read views are provided:

* :func:`latest_rows` keeps, per key, the row of the latest batch (an upsert log);
* :func:`latest_groups` keeps, per group, all rows of the latest batch that wrote
  the group (a group-replacement log), where a group written with no rows holds
  only a marker row and reads as empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "_batch"
MARKER = "_marker"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one batch's rows to ``path/_batch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def write_groups(rows: DataFrame, groups: DataFrame, path: str, batch_id: int) -> None:
    """Writes the new content of each group in ``groups``: its rows plus one marker row,
    so that a group left without rows still replaces its previous content."""
    markers = groups.select(*groups.columns, F.lit(True).alias(MARKER))
    payload = rows.withColumn(MARKER, F.lit(False))
    write_batch(payload.unionByName(markers, allowMissingColumns=True), path, batch_id)


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a batch log with their batch id; empty before the first batch."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    cols = [c for c in log.columns if c not in keys and c != BATCH]
    last = F.max_by(F.struct(*cols), F.col(BATCH))
    return log.groupBy(*keys).agg(last.alias("_r")).select(*keys, "_r.*")


def latest_groups(log: DataFrame, groups: list[str]) -> DataFrame:
    """Per group, the rows of the latest batch that wrote it, without marker rows."""
    newest = log.groupBy(*groups).agg(F.max(BATCH).alias(BATCH))
    rows = log.join(newest, groups + [BATCH], "left_semi")
    return rows.filter(~F.col(MARKER)).drop(MARKER, BATCH)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder that Spark can reach is there."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def run_available(query_builder) -> StreamingQuery:
    """Starts a stream writer with the available-now trigger and waits until every
    available input is processed."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q
