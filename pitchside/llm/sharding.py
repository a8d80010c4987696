"""Deals documents into shards of equal row counts, in a uniformly random order.

Method: rows first lie in hashed source partitions. How many rows each partition sends to each
piece of each shard is drawn exactly: the counts follow the multivariate hypergeometric
distribution that a uniform shuffle of all rows would give, so the rows of a partition and the
sizes of the pieces both come out whole. Every partition permutes its rows and cuts them by these
counts, the rows are exchanged, and every piece is permuted again. No partition, piece or shard is
sorted as a whole, and none depends on a key of the data.

The counts are drawn on the driver: at most ``pieces`` x (``pieces`` + ``shards``) numbers. All
that is done with rows uses built-in functions.

Rows and values: any column may be NULL. Rows that are equal in all columns are dealt separately.
Shard sizes differ by one row at most; a table with fewer rows than shards leaves some empty. If the
input has columns named ``shard`` or ``slot``, the new ones replace them. The order depends only on
``seed`` and the rows.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that a source partition or a piece holds at least, if there are so many.
PIECE_ROWS = 2048


def row_hash(df: DataFrame, seed: int, salt: int) -> Column:
    """A hash of all columns that can be hashed."""
    return F.xxhash64(F.lit(seed), F.lit(salt), *(F.col(f"`{f.name}`") for f in df.schema if not isinstance(f.dataType, T.MapType)))


def hypergeometric(rng: np.random.Generator, good: int, total: int, draws: int) -> int:
    """How many of ``draws`` items are good, taken without replacement from ``total``."""
    low, high = max(0, draws - (total - good)), min(draws, good)
    if low == high:
        return low
    mean = draws * good / total
    reach = 12 * math.sqrt(mean * (1 - good / total)) + 10  # what lies beyond is rarer than 1e-30
    k = np.arange(max(low, int(mean - reach)), min(high, int(mean + reach)) + 1, dtype=float)
    steps = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log(k[1:] * (total - good - draws + k[1:]))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    cumulative = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(cumulative, rng.random() * cumulative[-1], side="right")])


def communication_matrix(sources: list[int], targets: list[int], seed: int) -> list[list[int]]:
    """Row counts from each source to each target whose sums are exactly the given sizes."""
    rng, left, matrix = np.random.default_rng(seed), list(targets), []
    for draws in sources:
        total, row = sum(left), []
        for j, room in enumerate(left):
            sent = hypergeometric(rng, room, total, draws)
            row.append(sent)
            total, draws, left[j] = total - room, draws - sent, room - sent
        matrix.append(row)
    return matrix


def shard_documents(documents: DataFrame, shards: int, seed: int = 0, pieces: int = 1024) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot``, the row's gapless position in its shard."""
    rows = documents.select(F.struct("*").alias("row"), *(row_hash(documents, seed, k).alias(f"h{k}") for k in range(3)))
    total = documents.count()
    partitions = max(1, min(pieces, -(-total // PIECE_ROWS)))
    per_shard = -(-partitions // shards)
    source = F.pmod("h0", F.lit(partitions)).cast("int")
    counts = dict(rows.groupBy(source.alias("source")).count().collect())
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    cuts = [[size * p // per_shard for p in range(per_shard + 1)] for size in sizes]
    matrix = communication_matrix([counts.get(p, 0) for p in range(partitions)],
                                  [b - a for c in cuts for a, b in zip(c, c[1:])], seed)
    # For each source, shard and piece: the first rank that goes beyond it.
    ends = np.cumsum(np.array(matrix, np.int64), axis=1).reshape(partitions, shards, per_shard).tolist()

    table = lambda values, kind: F.from_json(F.lit(json.dumps(values)), kind)
    local = Window.partitionBy("source").orderBy("h1", "h2")
    own = F.col("ends")
    sent = (rows.withColumn("source", source)
            .withColumn("rank", F.row_number().over(local) - 1)
            .withColumn("ends", F.get(table(ends, "array<array<array<bigint>>>"), F.col("source")))
            .withColumn("shard", F.size(F.filter(own, lambda e: F.get(e, F.lit(per_shard - 1)) <= F.col("rank"))))
            .withColumn("piece", F.size(F.filter(F.get(own, F.col("shard")), lambda e: e <= F.col("rank"))))
            .select("row", "h1", "h2", "shard", "piece"))
    again = Window.partitionBy("shard", "piece").orderBy("h2", "h1")
    start = F.get(F.get(table(cuts, "array<array<bigint>>"), F.col("shard")), F.col("piece"))
    slot = (start + F.row_number().over(again) - 1).alias("slot")
    return sent.select(*(F.col("row")[c].alias(c) for c in documents.columns if c not in ("shard", "slot")), "shard", slot)
