"""Exact top-k per group that does not send a hot group to one task.

Rows are first ranked within (group, salt) buckets, where the salt spreads a
group over ``buckets`` tasks; only the best ``k`` of each bucket survive, and
the final ranking runs over at most ``k * buckets`` rows per group. The
result equals a single window over the group, because every row of the
global top ``k`` is in the top ``k`` of its own bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", buckets: int = 64, salt_of: str | None = None) -> DataFrame:
    """The ``k`` first rows of each group by ``order`` (which must be a total order),
    with their 1-based position in ``rank_col``. ``salt_of`` names a column whose hash
    spreads each group; by default all columns of the row are hashed."""
    salt_src = F.col(salt_of) if salt_of else F.struct(*df.columns)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_src), F.lit(buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(w2))
            .filter(F.col(rank_col) <= k).drop("_salt", "_r"))
