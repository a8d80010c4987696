"""All versions of every match, each with the time during which it was valid.

The merged results table only has current values. The history also answers what was known at an earlier time, for example
to repeat an old forecast with the results it was made from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.cleaning import distinct_by_key
from pitchside.operators.ordered import running_counts
from pitchside.session import scratch_dir
from pitchside.sources.tables import read_parquet, read_table, replace_table

VERSION_COLUMNS = ["pool", "date", "home_team", "away_team", "home_score", "away_score", "tournament"]


def result_history(results: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per version: the delivered result first, then each upsert of the feed by (recorded_at, change_id). A version
    ends when the next change of its match is recorded; a delete only ends one.

    Versions are numbered over range partitions and find their successor by number, so a match with very many changes is
    spread over tasks."""
    first = distinct_by_key(results.select("match_id", *VERSION_COLUMNS, "recorded_at"), "match_id")
    later = distinct_by_key(feed.select("change_id", "match_id", "op", *VERSION_COLUMNS, "recorded_at"), "change_id")
    steps = (first.withColumns({"is_change": F.lit(0), "change_id": F.lit(0).cast("long"), "op": F.lit("upsert")})
             .unionByName(later.withColumns({"is_change": F.lit(1), "op": F.lower("op")})))
    numbered = running_counts(steps, ["match_id"], ["is_change", "recorded_at", "change_id"],
                              {"step": F.lit(True), "version": F.col("op") != "delete"})
    following = numbered.select("match_id", (F.col("step") - 1).alias("step"), F.col("recorded_at").alias("valid_to"))
    # A result that was recorded after its first correction counts as known when that came.
    begin = F.when(F.col("is_change") == 0, F.least("recorded_at", "valid_to")).otherwise(F.col("recorded_at"))
    return (numbered.where("op <> 'delete'").join(following, ["match_id", "step"], "left")
            .select("match_id", F.col("version").cast("int").alias("version"), *VERSION_COLUMNS, begin.alias("valid_from"), "valid_to"))


def results_at(history: DataFrame, when: dt.datetime) -> DataFrame:
    """The results as they stood at an instant: one row per match that was known and not deleted."""
    at = F.lit(when)
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select("match_id", *VERSION_COLUMNS, F.col("valid_from").alias("recorded_at")))


RESULT_HISTORY_SQL = """
WITH steps AS (
  SELECT DISTINCT match_id, 0 AS is_change, 0 AS change_id, 'upsert' AS op, pool, date, home_team, away_team, home_score, away_score,
         tournament, recorded_at FROM match_results
  UNION ALL
  SELECT DISTINCT match_id, 1, change_id, lower(op), pool, date, home_team, away_team, home_score, away_score,
         tournament, recorded_at FROM result_feed),
n AS (SELECT *, lead(recorded_at) OVER w AS valid_to, CAST(count(*) FILTER (op <> 'delete') OVER w AS INTEGER) AS version
      FROM steps WINDOW w AS (PARTITION BY match_id ORDER BY is_change, recorded_at, change_id))
SELECT match_id, version, pool, date, home_team, away_team, home_score, away_score, tournament,
       CASE WHEN is_change = 0 AND valid_to < recorded_at THEN valid_to ELSE recorded_at END AS valid_from, valid_to
FROM n WHERE op <> 'delete'
"""


def run_build_result_history(spark: SparkSession, base_dir: str) -> DataFrame:
    path = scratch_dir(spark, "result_history")
    replace_table(result_history(read_table(spark, base_dir, "match_results"), read_table(spark, base_dir, "result_feed")), path)
    return read_parquet(spark, path)
