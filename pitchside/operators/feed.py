"""Applying a feed of corrections, deletions and new results to a results table.

The final change of each match is a ``max_by`` over (recorded_at, change_id), so
the outcome does not depend on delivery order, repeated deliveries or how the
feed is split. The merge is one full outer join on match_id; applying the same
feed again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.cleaning import distinct_by_key

# Columns an upsert sets; the others (city, neutral, remarks) keep their snapshot values.
UPSERT_COLUMNS = ["pool", "date", "home_team", "away_team", "home_score", "away_score", "tournament", "recorded_at"]
RESULT_COLUMNS = ["match_id", "pool", "date", "home_team", "away_team", "home_score", "away_score",
                  "tournament", "city", "neutral", "recorded_at", "remarks"]


def final_changes(feed: DataFrame) -> DataFrame:
    """One row per match_id: its last change by (recorded_at, change_id), the op in lower
    case, and the number of distinct changes."""
    changes = distinct_by_key(feed, "change_id").withColumn("op", F.lower("op"))
    last = F.max_by(F.struct("change_id", "op", *UPSERT_COLUMNS), F.struct("recorded_at", "change_id"))
    return (changes.groupBy("match_id")
            .agg(last.alias("c"), F.count(F.lit(1)).alias("changes"))
            .select("match_id", "changes", "c.*"))


def merge_feed(results: DataFrame, feed: DataFrame) -> DataFrame:
    """The current version of every match: the snapshot overridden by each match's final
    change. A delete removes the match; an upsert sets the result columns and keeps the
    snapshot's city, neutral and remarks (NULL for a new match). Both sides are reduced to one
    row per match_id, so the join needs no shuffle of its own."""
    snap = results.select(*RESULT_COLUMNS).dropDuplicates(["match_id"])
    fin = feed.groupBy("match_id").agg(F.max_by(F.struct(F.lower("op").alias("op"), *UPSERT_COLUMNS),
                                                F.struct("recorded_at", "change_id")).alias("c"))
    j = snap.alias("s").join(fin, "match_id", "full")
    changed = F.col("c").isNotNull()
    out = [F.col("match_id")]
    for c in RESULT_COLUMNS[1:]:
        if c in UPSERT_COLUMNS:
            out.append(F.when(changed, F.col(f"c.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.col(f"s.{c}").alias(c))
    return j.filter(~changed | (F.col("c.op") != "delete")).select(*out)


def touched_pools(results: DataFrame, feed: DataFrame) -> DataFrame:
    """Pools whose matches a feed changes: the pool named by a change and the snapshot
    pool of every changed match (a change may move a match between pools)."""
    ids = distinct_by_key(feed.select("match_id"), "match_id")
    from_snapshot = results.join(ids, "match_id", "left_semi").select("pool")
    from_feed = feed.filter(F.col("pool").isNotNull()).select("pool")
    return from_snapshot.union(from_feed).distinct()
