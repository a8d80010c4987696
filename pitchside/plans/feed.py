"""Jobs over the result feed: merging it into the results, summarising the changes
per match, and refreshing the rated matches table after a merge.

A refresh recomputes only the pools the feed touched. Ratings and ranks of one
pool never depend on another pool, so keeping the previous rows of untouched
pools gives the same table as a full rerun while the work grows with the
changed pools only.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.cleaning import distinct_by_key
from pitchside.operators.feed import final_changes, merge_feed, touched_pools
from pitchside.plans.ratings import MIN_YEAR, rate_and_rank, rate_and_rank_sql
from pitchside.session import scratch_dir
from pitchside.sources.schemas import MATCH_RESULTS, MATCHES
from pitchside.sources.tables import read_parquet, read_table, replace_table

log = logging.getLogger(__name__)

FINAL_CHANGES_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY recorded_at DESC, change_id DESC) AS rk,
         count(*) OVER (PARTITION BY match_id) AS changes
  FROM (SELECT DISTINCT change_id, match_id, lower(op) AS op, pool, date, home_team, away_team, home_score,
               away_score, tournament, recorded_at FROM result_feed))
WHERE rk = 1
"""

MERGE_RESULT_FEED_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM match_results), f AS ({FINAL_CHANGES_SQL})
SELECT match_id,
       CASE WHEN f.change_id IS NULL THEN s.pool ELSE f.pool END AS pool,
       CASE WHEN f.change_id IS NULL THEN s.date ELSE f.date END AS date,
       CASE WHEN f.change_id IS NULL THEN s.home_team ELSE f.home_team END AS home_team,
       CASE WHEN f.change_id IS NULL THEN s.away_team ELSE f.away_team END AS away_team,
       CASE WHEN f.change_id IS NULL THEN s.home_score ELSE f.home_score END AS home_score,
       CASE WHEN f.change_id IS NULL THEN s.away_score ELSE f.away_score END AS away_score,
       CASE WHEN f.change_id IS NULL THEN s.tournament ELSE f.tournament END AS tournament,
       s.city, s.neutral,
       CASE WHEN f.change_id IS NULL THEN s.recorded_at ELSE f.recorded_at END AS recorded_at,
       s.remarks
FROM s FULL JOIN f USING (match_id)
WHERE f.change_id IS NULL OR f.op <> 'delete'
"""

FEED_CHANGE_SUMMARY_SQL = f"""
WITH f AS ({FINAL_CHANGES_SQL}), s AS (SELECT DISTINCT match_id, home_score, away_score FROM match_results)
SELECT f.match_id, f.changes, f.op AS final_op,
       CASE WHEN f.op = 'delete' THEN NULL ELSE f.home_score END AS final_home_score,
       CASE WHEN f.op = 'delete' THEN NULL ELSE f.away_score END AS final_away_score,
       s.match_id IS NOT NULL AS in_snapshot,
       coalesce(s.match_id IS NOT NULL AND f.op = 'upsert'
                AND (f.home_score IS DISTINCT FROM s.home_score OR f.away_score IS DISTINCT FROM s.away_score), false)
         AS score_changed
FROM f LEFT JOIN s USING (match_id)
"""

REFRESH_MATCHES_TABLE_SQL = f"""
WITH merged AS ({MERGE_RESULT_FEED_SQL})
SELECT * FROM ({rate_and_rank_sql("merged")})
"""


def _inputs(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "match_results"), read_table(spark, base_dir, "result_feed")


def write_merged_results(results: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Merges ``feed`` into ``results`` and writes the new version of the results table
    at ``path`` (a new location, so the input may be the table's previous version).
    Returns the written table."""
    replace_table(merge_feed(results, feed), path)
    return read_parquet(results.sparkSession, path, MATCH_RESULTS)


def run_merge_result_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    results, feed = _inputs(spark, base_dir)
    return write_merged_results(results, feed, scratch_dir(spark, "results"))


def feed_change_summary(feed: DataFrame, results: DataFrame) -> DataFrame:
    """Per match in the feed: change count, final op and scores, whether the match is in
    the snapshot and whether its final upsert changed the snapshot's score."""
    fin = final_changes(feed)
    snap = distinct_by_key(results.select("match_id", "home_score", "away_score"), "match_id").select(
        "match_id", F.col("home_score").alias("s_home"), F.col("away_score").alias("s_away"),
        F.lit(True).alias("in_snapshot"))
    j = fin.join(snap, "match_id", "left")
    deleted = F.col("op") == "delete"
    in_snap = F.col("in_snapshot").isNotNull()
    differs = ~F.col("home_score").eqNullSafe(F.col("s_home")) | ~F.col("away_score").eqNullSafe(F.col("s_away"))
    return j.select(
        "match_id", "changes", F.col("op").alias("final_op"),
        F.when(~deleted, F.col("home_score")).alias("final_home_score"),
        F.when(~deleted, F.col("away_score")).alias("final_away_score"),
        in_snap.alias("in_snapshot"),
        (in_snap & (F.col("op") == "upsert") & differs).alias("score_changed"))


def run_feed_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    results, feed = _inputs(spark, base_dir)
    return feed_change_summary(feed, results)


def refresh_matches(previous_matches: DataFrame, merged_results: DataFrame, touched: DataFrame,
                    min_year: int = MIN_YEAR) -> DataFrame:
    """The matches table after a merge: untouched pools keep their previous rows, touched
    pools are rated and ranked again from the merged results."""
    kept = previous_matches.join(touched, "pool", "left_anti")
    fresh = rate_and_rank(merged_results.join(touched, "pool", "left_semi"), min_year)
    return kept.select(*MATCHES.fieldNames()).unionByName(fresh.select(*MATCHES.fieldNames()))


def refresh_matches_table(results: DataFrame, feed: DataFrame, previous_matches: DataFrame | None,
                          out_dir: str) -> DataFrame:
    """Merges the feed (writing the new results version), then writes the refreshed
    matches table under ``out_dir``. Without a previous matches table all merged results
    are rated. Returns the written matches table."""
    spark = results.sparkSession
    merged = write_merged_results(results, feed, f"{out_dir}/results")
    if previous_matches is None:
        matches = rate_and_rank(merged)
    else:
        matches = refresh_matches(previous_matches, merged, touched_pools(results, feed))
    replace_table(matches, f"{out_dir}/matches")
    table = read_parquet(spark, f"{out_dir}/matches", MATCHES)
    log.info("refreshed matches table: %d rows -> %s/matches", table.count(), out_dir)
    return table


def run_refresh_matches_table(spark: SparkSession, base_dir: str) -> DataFrame:
    results, feed = _inputs(spark, base_dir)
    return refresh_matches_table(results, feed, None, scratch_dir(spark, "refresh"))
