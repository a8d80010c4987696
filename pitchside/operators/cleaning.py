"""Deduplication and validation of delivered rows.

Every input table may repeat a row; rows sharing their key are full copies, so
removing identical rows leaves one row per key. A row ``distinct`` is a hash
aggregate keyed by the (projected) row with a map-side partial step, so a key
repeated many times collapses before the shuffle; deduplicating by key alone
would need a sort-based aggregate to carry the string columns along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.scalars import is_played

PLAYED_COLUMNS = ["match_id", "pool", "date", "home_team", "away_team", "home_score", "away_score"]


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key value, for tables whose rows sharing a key are copies.

    The key must be among the columns of ``df``."""
    keys = [key] if isinstance(key, str) else key
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} not selected")
    return df.distinct()


def played_results(results: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Played rows of a results table, each match once.

    The filter runs before the deduplication so that it reaches the Parquet scan.
    """
    cols = columns or PLAYED_COLUMNS
    return distinct_by_key(results.filter(is_played()).select(*cols), "match_id")


def invalid_reason() -> Column:
    """The first failed check of a result row, NULL when the row is valid."""
    h, a = F.col("home_score"), F.col("away_score")
    return (F.when(F.col("date").isNull(), "null_date")
            .when(F.col("home_team").isNull() | F.col("away_team").isNull(), "null_team")
            .when(F.col("home_team") == F.col("away_team"), "same_team")
            .when(h.isNull() | a.isNull(), "unplayed")
            .when((h < 0) | (a < 0), "negative_score"))


def split_valid(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column), each match_id once."""
    tagged = distinct_by_key(results, "match_id").withColumn("reason", invalid_reason())
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantine
