"""League tables and descriptive statistics over played results.

All of these are one scan of the results, a filter that reaches the Parquet
reader, the match-level deduplication and then a grouped aggregate with a
map-side partial step, so hot pools or teams are pre-aggregated before the
shuffle. Team-level statistics come from the team view of a match (two rows
per match, built with ``inline`` in the same scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.scalars import match_points
from pitchside.operators.cleaning import played_results
from pitchside.sources.tables import read_table

# Played rows of match_results in DuckDB, shared by the DuckDB SQL below.
PLAYED_ROWS_SQL = """
SELECT DISTINCT match_id, pool, date, home_team, away_team, home_score, away_score,
       tournament, neutral
FROM match_results
WHERE date IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
  AND home_score >= 0 AND away_score >= 0 AND home_team <> away_team
"""

TEAM_ROWS_SQL = """
SELECT match_id, pool, date, neutral, tournament, home_team AS team, away_team AS opponent, 1 AS is_home,
       home_score AS goals_for, away_score AS goals_against FROM played
UNION ALL
SELECT match_id, pool, date, neutral, tournament, away_team, home_team, 0,
       away_score, home_score FROM played
"""


def team_rows(played: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each played match as two team rows (home, then the mirrored away view)."""
    keep = ["match_id", "pool", "date"] + (extra or [])
    return played.select(*keep, F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                 F.lit(1).alias("is_home"),
                 F.col("home_score").alias("goals_for"), F.col("away_score").alias("goals_against")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                 F.lit(0).alias("is_home"),
                 F.col("away_score").alias("goals_for"), F.col("home_score").alias("goals_against")),
    )))


def _played(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    cols = ["match_id", "pool", "date", "home_team", "away_team", "home_score", "away_score"] + (extra or [])
    return played_results(read_table(spark, base_dir, "match_results"), cols)


# ---------------------------------------------------------------- league_standings

LEAGUE_STANDINGS_SQL = f"""
WITH played AS ({PLAYED_ROWS_SQL}), t AS ({TEAM_ROWS_SQL}),
agg AS (
  SELECT pool, CAST(year(date) AS INTEGER) AS season, team,
         count(*) AS played,
         sum(CASE WHEN goals_for > goals_against THEN 1 ELSE 0 END) AS won,
         sum(CASE WHEN goals_for = goals_against THEN 1 ELSE 0 END) AS drawn,
         sum(CASE WHEN goals_for < goals_against THEN 1 ELSE 0 END) AS lost,
         sum(goals_for) AS goals_for, sum(goals_against) AS goals_against,
         sum(goals_for - goals_against) AS goal_diff,
         sum(CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END) AS points
  FROM t GROUP BY ALL)
SELECT pool, season, team,
       CAST(row_number() OVER (PARTITION BY pool, season
            ORDER BY points DESC, goal_diff DESC, goals_for DESC, team) AS INTEGER) AS position,
       played, won, drawn, lost, goals_for, goals_against, goal_diff, points
FROM agg
"""


def league_standings(played: DataFrame) -> DataFrame:
    """Per (pool, season = calendar year, team): record, goals, points and table position."""
    t = team_rows(played).withColumn("season", F.year("date"))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    agg = (t.groupBy("pool", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(gf > ga, 1)).alias("won"),
        F.count(F.when(gf == ga, 1)).alias("drawn"),
        F.count(F.when(gf < ga, 1)).alias("lost"),
        F.sum(gf).cast("long").alias("goals_for"),
        F.sum(ga).cast("long").alias("goals_against"),
        F.sum(gf - ga).cast("long").alias("goal_diff"),
        F.sum(match_points(gf, ga)).cast("long").alias("points"),
    ))
    return standings_positions(agg)


def standings_positions(agg: DataFrame) -> DataFrame:
    """Adds the table position within (pool, season): points, goal difference, goals, name."""
    w = Window.partitionBy("pool", "season").orderBy(
        F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.asc("team"))
    return agg.select("pool", "season", "team", F.row_number().over(w).alias("position"),
                      "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points")


def run_league_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    return league_standings(_played(spark, base_dir))


# ---------------------------------------------------------------- head_to_head_record

HEAD_TO_HEAD_RECORD_SQL = f"""
WITH played AS ({PLAYED_ROWS_SQL}),
p AS (SELECT *, least(home_team, away_team) AS team_1, greatest(home_team, away_team) AS team_2,
             CASE WHEN home_team < away_team THEN home_score ELSE away_score END AS g1,
             CASE WHEN home_team < away_team THEN away_score ELSE home_score END AS g2
      FROM played)
SELECT pool, team_1, team_2, count(*) AS matches,
       sum(CASE WHEN g1 > g2 THEN 1 ELSE 0 END) AS team_1_wins,
       sum(CASE WHEN g2 > g1 THEN 1 ELSE 0 END) AS team_2_wins,
       sum(CASE WHEN g1 = g2 THEN 1 ELSE 0 END) AS draws,
       sum(g1) AS team_1_goals, sum(g2) AS team_2_goals,
       min(date) AS first_date, max(date) AS last_date
FROM p GROUP BY pool, team_1, team_2
"""


def head_to_head_record(played: DataFrame) -> DataFrame:
    """Per unordered pair of teams that met: wins each, draws, goals each, first and last date."""
    first_is_home = F.col("home_team") < F.col("away_team")
    p = played.select(
        "pool", "date",
        F.least("home_team", "away_team").alias("team_1"),
        F.greatest("home_team", "away_team").alias("team_2"),
        F.when(first_is_home, F.col("home_score")).otherwise(F.col("away_score")).alias("g1"),
        F.when(first_is_home, F.col("away_score")).otherwise(F.col("home_score")).alias("g2"),
    )
    g1, g2 = F.col("g1"), F.col("g2")
    return p.groupBy("pool", "team_1", "team_2").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(g1 > g2, 1)).alias("team_1_wins"),
        F.count(F.when(g2 > g1, 1)).alias("team_2_wins"),
        F.count(F.when(g1 == g2, 1)).alias("draws"),
        F.sum(g1).cast("long").alias("team_1_goals"),
        F.sum(g2).cast("long").alias("team_2_goals"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def run_head_to_head_record(spark: SparkSession, base_dir: str) -> DataFrame:
    return head_to_head_record(_played(spark, base_dir))


# ---------------------------------------------------------------- home_advantage_by_pool

HOME_ADVANTAGE_BY_POOL_SQL = f"""
WITH played AS ({PLAYED_ROWS_SQL})
SELECT pool, neutral, count(*) AS matches,
       avg(CASE WHEN home_score > away_score THEN 1.0 ELSE 0.0 END) AS home_win_share,
       avg(CASE WHEN home_score = away_score THEN 1.0 ELSE 0.0 END) AS draw_share,
       avg(CASE WHEN home_score < away_score THEN 1.0 ELSE 0.0 END) AS away_win_share,
       avg(home_score) AS mean_home_goals, avg(away_score) AS mean_away_goals
FROM played GROUP BY pool, neutral
"""


def home_advantage_by_pool(played: DataFrame) -> DataFrame:
    """Per (pool, neutral venue or not): outcome shares and mean goals of each side."""
    h, a = F.col("home_score"), F.col("away_score")
    return played.groupBy("pool", "neutral").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(F.when(h > a, 1.0).otherwise(0.0)).alias("home_win_share"),
        F.avg(F.when(h == a, 1.0).otherwise(0.0)).alias("draw_share"),
        F.avg(F.when(h < a, 1.0).otherwise(0.0)).alias("away_win_share"),
        F.avg(h).alias("mean_home_goals"),
        F.avg(a).alias("mean_away_goals"),
    )


def run_home_advantage_by_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    return home_advantage_by_pool(_played(spark, base_dir, ["neutral"]))


# ---------------------------------------------------------------- scoreline_frequencies

SCORELINE_FREQUENCIES_SQL = f"""
WITH played AS ({PLAYED_ROWS_SQL})
SELECT pool, home_score, away_score, count(*) AS matches,
       count(*) / sum(count(*)) OVER (PARTITION BY pool) AS share
FROM played GROUP BY pool, home_score, away_score
"""


def scoreline_frequencies(played: DataFrame) -> DataFrame:
    """Per pool and final score: number of matches and share of the pool's played matches."""
    counts = played.groupBy("pool", "home_score", "away_score").agg(F.count(F.lit(1)).alias("matches"))
    total = F.sum("matches").over(Window.partitionBy("pool"))
    return counts.withColumn("share", F.col("matches") / total)


def run_scoreline_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoreline_frequencies(_played(spark, base_dir))


# ---------------------------------------------------------------- tournament_summary

TOURNAMENT_SUMMARY_SQL = f"""
WITH played AS ({PLAYED_ROWS_SQL}), t AS ({TEAM_ROWS_SQL})
SELECT tournament, count(DISTINCT match_id) AS matches, count(DISTINCT pool) AS pools,
       count(DISTINCT (pool, team)) AS teams, sum(goals_for) AS goals,
       min(date) AS first_date, max(date) AS last_date
FROM t GROUP BY tournament
"""


def tournament_summary(played: DataFrame) -> DataFrame:
    """Per competition name as stored: matches, pools, distinct (pool, team), goals, date span.
    Rows are reduced to one per team of a competition first; a match counts for its home team."""
    teams = team_rows(played, ["tournament"]).groupBy("tournament", "pool", "team").agg(
        F.sum("is_home").alias("matches"), F.sum("goals_for").alias("goals"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return teams.groupBy("tournament").agg(
        F.sum("matches").alias("matches"),
        F.countDistinct("pool").alias("pools"),
        F.count(F.lit(1)).alias("teams"),
        F.sum("goals").alias("goals"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def run_tournament_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return tournament_summary(_played(spark, base_dir, ["tournament"]))


# ---------------------------------------------------------------- points_per_game_by_venue

POINTS_PER_GAME_BY_VENUE_SQL = f"""
WITH played AS ({PLAYED_ROWS_SQL}), t AS ({TEAM_ROWS_SQL}),
v AS (SELECT *, CASE WHEN neutral THEN 'neutral' WHEN is_home = 1 THEN 'home' ELSE 'away' END AS venue,
             CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS pts
      FROM t)
SELECT pool, team, venue, count(*) AS matches, sum(pts) AS points, avg(pts) AS points_per_game,
       sum(goals_for) AS goals_for, sum(goals_against) AS goals_against
FROM v GROUP BY pool, team, venue
"""


def points_per_game_by_venue(played: DataFrame) -> DataFrame:
    """Per (pool, team, venue in home / away / neutral): matches, points and points per game."""
    t = team_rows(played, ["neutral"])
    venue = (F.when(F.col("neutral"), "neutral")
             .when(F.col("is_home") == 1, "home").otherwise("away"))
    pts = match_points("goals_for", "goals_against")
    return (t.withColumn("venue", venue).withColumn("pts", pts)
            .groupBy("pool", "team", "venue").agg(
                F.count(F.lit(1)).alias("matches"),
                F.sum("pts").cast("long").alias("points"),
                F.avg("pts").alias("points_per_game"),
                F.sum("goals_for").cast("long").alias("goals_for"),
                F.sum("goals_against").cast("long").alias("goals_against")))


def run_points_per_game_by_venue(spark: SparkSession, base_dir: str) -> DataFrame:
    return points_per_game_by_venue(_played(spark, base_dir, ["neutral"]))


# ---------------------------------------------------------------- goals_by_year

GOALS_BY_YEAR_SQL = f"""
WITH played AS ({PLAYED_ROWS_SQL})
SELECT pool, CAST(year(date) AS INTEGER) AS year, count(*) AS matches,
       sum(home_score + away_score) AS total_goals,
       avg(home_score + away_score) AS goals_per_match,
       avg(CASE WHEN home_score = 0 OR away_score = 0 THEN 1.0 ELSE 0.0 END) AS clean_sheet_share
FROM played GROUP BY ALL
"""


def goals_by_year(played: DataFrame) -> DataFrame:
    """Per (pool, year): matches, total and mean goals, share of matches with a clean sheet."""
    total = F.col("home_score") + F.col("away_score")
    clean = (F.col("home_score") == 0) | (F.col("away_score") == 0)
    return played.groupBy("pool", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(total).cast("long").alias("total_goals"),
        F.avg(total).alias("goals_per_match"),
        F.avg(F.when(clean, 1.0).otherwise(0.0)).alias("clean_sheet_share"),
    )


def run_goals_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return goals_by_year(_played(spark, base_dir))
