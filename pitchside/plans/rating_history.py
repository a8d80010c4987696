"""Elo ratings that are kept and corrected, not computed anew.

A correction changes the ratings of its pool from the corrected match on, and none before. The history therefore keeps
every team's rating at the end of each year in which it played. An update looks up the first year that the feed touches in
each pool, takes the ratings before that year from there, and rates only the matches from then on.

The history only grows: each update writes a new version with the rows it rated and, last, with the pools and first years
that it replaces. A version without that list doesn't count, so an update that was interrupted can simply be
repeated. ``rated_matches`` reads, for every pool and year, the latest version that covers it.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.scalars import ELO_START
from pitchside.operators.cleaning import played_results
from pitchside.operators.elo import elo_ratings, team_rating_rows
from pitchside.operators.feed import merge_feed
from pitchside.plans.feed import MERGE_RESULT_FEED_SQL
from pitchside.plans.ratings import PLAYED, elo_sql
from pitchside.session import scratch_dir
from pitchside.sources.tables import read_parquet, read_table, replace_table

log = logging.getLogger(__name__)

RATED = [*PLAYED, "home_elo", "away_elo", "home_elo_post", "away_elo_post"]

UPDATE_RATING_HISTORY_SQL = f"WITH merged AS ({MERGE_RESULT_FEED_SQL}) SELECT * FROM ({elo_sql(source='merged')})"


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    """The complete versions: ``pool``, ``first_year``, ``version``."""
    try:
        return read_parquet(spark, f"{path}/spans")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _valid(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Rows of a versioned table that no later version replaces."""
    spans = _versions(spark, path)
    later = spans.select("pool", F.col("version").alias("later"), "first_year")
    until = (spans.select("pool", "version").join(later, "pool", "left").groupBy("pool", "version")
             .agg(F.min(F.when(F.col("later") > F.col("version"), F.col("first_year"))).alias("until")))
    rows = read_parquet(spark, f"{path}/{table}").join(until, ["pool", "version"])
    return rows.where(F.col("until").isNull() | (F.col("year") < F.col("until"))).drop("until", "version")


def _write_version(rated: DataFrame, spans: DataFrame, path: str, version: int) -> None:
    spark = rated.sparkSession
    replace_table(rated.select(*RATED).withColumn("year", F.year("date")), f"{path}/rated/version={version}")
    written = read_parquet(spark, f"{path}/rated/version={version}")
    ends = (team_rating_rows(written).groupBy("pool", "team", F.year("date").alias("year"))
            .agg(F.max_by("rating_after", F.struct("date", "match_id")).alias("rating")))
    replace_table(ends, f"{path}/year_ends/version={version}")
    replace_table(spans.select("pool", "first_year"), f"{path}/spans/version={version}")


def rated_matches(spark: SparkSession, path: str) -> DataFrame:
    """Every played match of the history with both teams' ratings before and after it."""
    return _valid(spark, path, "rated").select(*RATED)


def start_rating_history(results: DataFrame, path: str) -> None:
    """Rates all played matches of ``results`` and writes the first version of the history to the new folder ``path``."""
    played = played_results(results, PLAYED)
    pools = played.groupBy("pool").agg(F.min(F.year("date")).alias("first_year"))
    _write_version(elo_ratings(played), pools, path, 0)


def touched_years(history: DataFrame, feed: DataFrame) -> DataFrame:
    """For each pool in which the feed changes a match, the year of the first one, by its old or new date."""
    old = history.join(feed.select("match_id").distinct(), "match_id", "left_semi").select("pool", "date")
    return (old.union(feed.select("pool", "date")).where(F.col("pool").isNotNull() & F.col("date").isNotNull())
            .groupBy("pool").agg(F.year(F.min("date")).alias("first_year")))


def update_rating_history(results: DataFrame, feed: DataFrame, path: str) -> int:
    """Brings the history at ``path`` up to date with ``results``, into which ``feed`` has been merged since the last
    version. Of ``results``, only matches from the first touched year on are used. Returns the new version."""
    spark = results.sparkSession
    version = _versions(spark, path).agg(F.max("version")).first()[0] + 1
    touched = scratch_dir(spark, "touched-years")
    replace_table(touched_years(rated_matches(spark, path), feed), touched)
    touched = read_parquet(spark, touched)
    first = touched.agg(F.min("first_year")).first()[0]
    if first is None:
        log.info("the feed changes no dated match; version %d stays", version - 1)
        return version - 1
    recent = played_results(results.where(F.col("date") >= F.make_date(F.lit(first), F.lit(1), F.lit(1))), PLAYED)
    recent = recent.join(touched, "pool").where(F.year("date") >= F.col("first_year")).drop("first_year")

    before = (_valid(spark, path, "year_ends").join(touched, "pool").where(F.col("year") < F.col("first_year"))
              .groupBy("pool", "team").agg(F.max_by("rating", "year").alias("rating")))
    for side in ("home", "away"):
        one = before.select("pool", F.col("team").alias(f"{side}_team"), F.col("rating").alias(f"{side}_start"))
        recent = recent.join(one, ["pool", f"{side}_team"], "left").fillna(ELO_START, [f"{side}_start"])
    _write_version(elo_ratings(recent), touched, path, version)
    log.info("version %d rates pools anew from %d on", version, first)
    return version


def run_update_rating_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates the results snapshot, then applies the feed to the stored ratings."""
    results, feed = (read_table(spark, base_dir, name) for name in ("match_results", "result_feed"))
    path = scratch_dir(spark, "rating_history")
    start_rating_history(results, path)
    update_rating_history(merge_feed(results, feed), feed, path)
    return rated_matches(spark, path)
