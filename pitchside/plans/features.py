"""Team-level features: the team match log, rolling form, latest form, the
match-level training table, fixture features and point-in-time form.

The log is two rows per match, made in one scan with ``inline``. Rolling form
is a bounded row frame over (pool, team) in (date, match_id) order. Per-team
"latest" values are ``max_by`` aggregates, which combine on the map side.
The training table is re-assembled with one aggregation on match_id instead
of two joins.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.scalars import match_points, outcome_label
from pitchside.operators.cleaning import played_results
from pitchside.operators.ordered import previous_rows_mean, running_counts
from pitchside.operators.topk import top_k_per_group
from pitchside.plans.ratings import (MIN_YEAR, PLAYED, RATE_AND_RANK_MATCHES_SQL, VALID_FIXTURES_SQL,
                                     rate_and_rank, valid_fixtures)
from pitchside.plans.results import PLAYED_ROWS_SQL, team_rows
from pitchside.session import scratch_dir
from pitchside.sources.schemas import MATCHES
from pitchside.sources.tables import read_csv, read_parquet, read_table, replace_table, write_csv

log = logging.getLogger(__name__)

FORM_WINDOW = 5
# Training-time fill for a team without previous matches.
TRAIN_FORM_FILL = 1.0
TRAIN_GOAL_DIFF_FILL = 0.0
# Scoring-time defaults for a team that has no results at all.
UNKNOWN_FORM = 1.5
UNKNOWN_GOAL_DIFF = 0.0
UNKNOWN_RANK = 100

LOG_COLUMNS = ["match_id", "pool", "date", "team", "opponent", "goals_for", "goals_against",
               "team_rank", "opponent_rank", "is_home", "tournament", "points", "goal_diff"]

FEATURES = ["rank_gap", "home_form", "away_form", "home_goal_diff_form", "away_goal_diff_form"]


def team_match_log(matches: DataFrame) -> DataFrame:
    """Two rows per match of the matches table: the home view and the mirrored away view,
    with points (3/1/0) and goal difference from the team's side."""
    def side(team, opp, gf, ga, tr, orank, home):
        return F.struct(
            F.col(team).alias("team"), F.col(opp).alias("opponent"),
            F.col(gf).alias("goals_for"), F.col(ga).alias("goals_against"),
            F.col(tr).alias("team_rank"), F.col(orank).alias("opponent_rank"), F.lit(home).alias("is_home"))

    rows = matches.select(
        "match_id", "pool", "date", "tournament",
        F.inline(F.array(
            side("home_team", "away_team", "home_goals", "away_goals", "home_fifa_rank", "away_fifa_rank", 1),
            side("away_team", "home_team", "away_goals", "home_goals", "away_fifa_rank", "home_fifa_rank", 0))))
    return rows.select(
        "match_id", "pool", "date", "team", "opponent", "goals_for", "goals_against", "team_rank",
        "opponent_rank", "is_home", "tournament",
        match_points("goals_for", "goals_against").alias("points"),
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"))


def with_rolling_form(team_log: DataFrame, n: int = FORM_WINDOW) -> DataFrame:
    """Adds mean points and mean goal difference over the team's ``n`` previous rows
    (both venues, across years, in (date, match_id) order); NULL at a team's first row.

    Equal to a ``rowsBetween(-n, -1)`` window over (pool, team), but computed by an
    ordered scan over range partitions, so a team with a large share of all rows is
    spread over many tasks instead of one."""
    return previous_rows_mean(team_log, ["pool", "team"], ["date", "match_id"],
                              {"points": "form_pts_last5", "goal_diff": "avg_goal_diff_last5"}, n)


def latest_form(form_log: DataFrame) -> DataFrame:
    """Each team's form and rank on its last log row: the values going into its latest
    match, so the newest result is not included."""
    last = F.max_by(F.struct("form_pts_last5", "avg_goal_diff_last5", "team_rank"),
                    F.struct("date", "match_id"))
    return (form_log.groupBy("pool", "team").agg(last.alias("l"))
            .select("pool", "team", "l.form_pts_last5", "l.avg_goal_diff_last5", "l.team_rank"))


def training_table(form_log: DataFrame) -> DataFrame:
    """One row per match: rank gap, both teams' form before the match (NULL filled with
    1.0 and 0.0) and the outcome label (2 home win, 1 draw, 0 away win)."""
    def of(is_home, column):
        return F.max(F.when(F.col("is_home") == is_home, F.col(column)))

    # One aggregate for each number, unlike one over rows, needs no sort.
    g = form_log.groupBy("match_id").agg(
        *[of(1, c).alias(c) for c in ("pool", "date", "team_rank", "opponent_rank", "goals_for", "goals_against")],
        *[of(is_home, c).alias(f"{side}_{c}") for is_home, side in ((1, "home"), (0, "away"))
          for c in ("form_pts_last5", "avg_goal_diff_last5")])
    return g.select(
        "match_id", "pool", "date", (F.col("opponent_rank") - F.col("team_rank")).cast("double").alias("rank_gap"),
        F.coalesce("home_form_pts_last5", F.lit(TRAIN_FORM_FILL)).alias("home_form"),
        F.coalesce("away_form_pts_last5", F.lit(TRAIN_FORM_FILL)).alias("away_form"),
        F.coalesce("home_avg_goal_diff_last5", F.lit(TRAIN_GOAL_DIFF_FILL)).alias("home_goal_diff_form"),
        F.coalesce("away_avg_goal_diff_last5", F.lit(TRAIN_GOAL_DIFF_FILL)).alias("away_goal_diff_form"),
        outcome_label("goals_for", "goals_against").alias("result"))


def form_log_from_results(results: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """The team log with rolling form, without the names of opponents and tournaments, which no feature needs."""
    matches = rate_and_rank(results.withColumn("tournament", F.lit(None).cast("string")), min_year)
    return with_rolling_form(team_match_log(matches).drop("opponent", "tournament"))


def training_table_from_results(results: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    return training_table(form_log_from_results(results, min_year))


def unranked_matches(results: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """The rows of the matches table with NULL ranks, for jobs that report neither ratings
    nor ranks: no match is rated."""
    recent = results.filter(F.col("date") >= F.make_date(F.lit(min_year), F.lit(1), F.lit(1)))
    no_rank = F.lit(None).cast("int")
    return played_results(recent, PLAYED + ["tournament"]).select(
        "match_id", "pool", "date", "home_team", "away_team",
        F.col("home_score").alias("home_goals"), F.col("away_score").alias("away_goals"),
        no_rank.alias("home_fifa_rank"), no_rank.alias("away_fifa_rank"), "tournament")


def _results(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "match_results")


# ---------------------------------------------------------------- DuckDB SQL stating the expected results

TEAM_MATCH_LOG_SQL = f"""
WITH m AS ({RATE_AND_RANK_MATCHES_SQL}),
l AS (
  SELECT match_id, pool, date, home_team AS team, away_team AS opponent, home_goals AS goals_for,
         away_goals AS goals_against, home_fifa_rank AS team_rank, away_fifa_rank AS opponent_rank,
         1 AS is_home, tournament FROM m
  UNION ALL
  SELECT match_id, pool, date, away_team, home_team, away_goals, home_goals, away_fifa_rank,
         home_fifa_rank, 0, tournament FROM m)
SELECT *, CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points,
       goals_for - goals_against AS goal_diff
FROM l
"""

FORM_LOG_SQL = f"""
SELECT *,
  avg(points) OVER (PARTITION BY pool, team ORDER BY date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form_pts_last5,
  avg(goal_diff) OVER (PARTITION BY pool, team ORDER BY date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS avg_goal_diff_last5
FROM ({TEAM_MATCH_LOG_SQL})
"""

ROLLING_FORM_SQL = f"""
SELECT match_id, pool, team, is_home, date, form_pts_last5, avg_goal_diff_last5 FROM ({FORM_LOG_SQL})
"""

BUILD_TEAM_MATCH_FEATURES_SQL = FORM_LOG_SQL

LATEST_FORM_SQL = f"""
SELECT pool, team,
       arg_max_null(form_pts_last5, (date, match_id)) AS form_pts_last5,
       arg_max_null(avg_goal_diff_last5, (date, match_id)) AS avg_goal_diff_last5,
       arg_max_null(team_rank, (date, match_id)) AS team_rank
FROM ({FORM_LOG_SQL}) GROUP BY pool, team
"""

TRAINING_TABLE_SQL = f"""
WITH f AS ({FORM_LOG_SQL})
SELECT h.match_id, h.pool, h.date, CAST(h.opponent_rank - h.team_rank AS DOUBLE) AS rank_gap,
       coalesce(h.form_pts_last5, 1.0) AS home_form, coalesce(a.form_pts_last5, 1.0) AS away_form,
       coalesce(h.avg_goal_diff_last5, 0.0) AS home_goal_diff_form,
       coalesce(a.avg_goal_diff_last5, 0.0) AS away_goal_diff_form,
       CASE WHEN h.goals_for > h.goals_against THEN 2 WHEN h.goals_for = h.goals_against THEN 1 ELSE 0 END AS result
FROM f h JOIN f a ON a.match_id = h.match_id AND a.is_home = 0
WHERE h.is_home = 1
"""

TEAM_LIST_SQL = f"""
SELECT pool, team, CAST(row_number() OVER (PARTITION BY pool ORDER BY team) AS INTEGER) AS position,
       count(*) AS matches
FROM ({TEAM_MATCH_LOG_SQL}) GROUP BY pool, team
"""

RANK_GAP_OUTCOME_TABLE_SQL = f"""
SELECT CAST(floor(rank_gap / 50) * 50 AS BIGINT) AS bucket, count(*) AS matches,
       avg(CASE WHEN result = 2 THEN 1.0 ELSE 0.0 END) AS home_win_share,
       avg(CASE WHEN result = 1 THEN 1.0 ELSE 0.0 END) AS draw_share,
       avg(CASE WHEN result = 0 THEN 1.0 ELSE 0.0 END) AS away_win_share,
       avg(home_form) AS mean_home_form, avg(away_form) AS mean_away_form
FROM ({TRAINING_TABLE_SQL}) GROUP BY 1
"""

FIXTURE_FEATURES_SQL = f"""
WITH lf AS ({LATEST_FORM_SQL}), f AS ({VALID_FIXTURES_SQL}),
j AS (
  SELECT f.fixture_id, f.pool, f.home_team, f.away_team,
         h.team IS NOT NULL AS home_known, a.team IS NOT NULL AS away_known,
         CASE WHEN h.team IS NULL THEN {UNKNOWN_FORM} ELSE coalesce(h.form_pts_last5, 1.0) END AS home_form,
         CASE WHEN a.team IS NULL THEN {UNKNOWN_FORM} ELSE coalesce(a.form_pts_last5, 1.0) END AS away_form,
         CASE WHEN h.team IS NULL THEN {UNKNOWN_GOAL_DIFF} ELSE coalesce(h.avg_goal_diff_last5, 0.0) END AS home_goal_diff_form,
         CASE WHEN a.team IS NULL THEN {UNKNOWN_GOAL_DIFF} ELSE coalesce(a.avg_goal_diff_last5, 0.0) END AS away_goal_diff_form,
         CASE WHEN h.team IS NULL THEN {UNKNOWN_RANK} ELSE h.team_rank END AS home_rank,
         CASE WHEN a.team IS NULL THEN {UNKNOWN_RANK} ELSE a.team_rank END AS away_rank
  FROM f LEFT JOIN lf h ON h.pool = f.pool AND h.team = f.home_team
         LEFT JOIN lf a ON a.pool = f.pool AND a.team = f.away_team)
SELECT fixture_id, pool, home_team, away_team, CAST(away_rank - home_rank AS DOUBLE) AS rank_gap,
       home_form, away_form, home_goal_diff_form, away_goal_diff_form, home_known, away_known
FROM j
"""


# ---------------------------------------------------------------- jobs

def run_team_match_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each match of the rated matches table as a home row and a mirrored away row."""
    return team_match_log(rate_and_rank(_results(spark, base_dir))).select(*LOG_COLUMNS)


def run_rolling_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team row's mean points and goal difference over the team's five rows before it."""
    rows = team_match_log(unranked_matches(_results(spark, base_dir)))
    return with_rolling_form(rows.select("match_id", "pool", "team", "is_home", "date", "points", "goal_diff")).drop(
        "points", "goal_diff")


def write_team_match_features(matches: DataFrame, path: str) -> DataFrame:
    """Builds the team log with rolling form from ``matches``, replaces the table at
    ``path`` and logs its row count. Returns the written table."""
    spark = matches.sparkSession
    replace_table(with_rolling_form(team_match_log(matches)).select(
        *LOG_COLUMNS, "form_pts_last5", "avg_goal_diff_last5"), path)
    written = read_parquet(spark, path)
    log.info("built %d team rows -> %s", written.count(), path)
    return written


def run_build_team_match_features(spark: SparkSession, base_dir: str) -> DataFrame:
    matches = rate_and_rank(_results(spark, base_dir))
    return write_team_match_features(matches, scratch_dir(spark, "team_match_features"))


def run_latest_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_form(form_log_from_results(_results(spark, base_dir)))


def run_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return training_table_from_results(_results(spark, base_dir))


def team_list(team_log: DataFrame) -> DataFrame:
    """Distinct teams of each pool's log in code-point order, with their row counts."""
    counts = team_log.groupBy("pool", "team").agg(F.count(F.lit(1)).alias("matches"))
    w = Window.partitionBy("pool").orderBy("team")
    return counts.select("pool", "team", F.row_number().over(w).alias("position"), "matches")


def run_team_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_list(team_match_log(unranked_matches(_results(spark, base_dir))))


def rank_gap_outcome_table(training: DataFrame, width: int = 50) -> DataFrame:
    """Outcome shares and mean forms per rank-gap bucket of ``width``."""
    r = F.col("result")
    return (training.withColumn("bucket", (F.floor(F.col("rank_gap") / width) * width).cast("long"))
            .groupBy("bucket").agg(
                F.count(F.lit(1)).alias("matches"),
                F.avg(F.when(r == 2, 1.0).otherwise(0.0)).alias("home_win_share"),
                F.avg(F.when(r == 1, 1.0).otherwise(0.0)).alias("draw_share"),
                F.avg(F.when(r == 0, 1.0).otherwise(0.0)).alias("away_win_share"),
                F.avg("home_form").alias("mean_home_form"),
                F.avg("away_form").alias("mean_away_form")))


def run_rank_gap_outcome_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_gap_outcome_table(training_table_from_results(_results(spark, base_dir)))


def matchup_features(pairs: DataFrame, latest: DataFrame, keys: list[str]) -> DataFrame:
    """The five model features of each (pool, home_team, away_team) row of ``pairs`` from
    both teams' latest form, plus home_known and away_known. A team with no results gets
    form 1.5, goal-difference form 0.0 and rank 100; a known team with no previous match
    gets the training fill (1.0 and 0.0) and its own rank. The latest-form table has one
    row per team; adaptive execution broadcasts it when its measured size is small."""
    lf = latest.select("pool", "team", "form_pts_last5", "avg_goal_diff_last5", "team_rank",
                       F.lit(True).alias("known"))

    def side(prefix):
        return lf.select("pool", F.col("team").alias(f"{prefix}_team"),
                         *[F.col(c).alias(f"{prefix}_{c}") for c in
                           ["form_pts_last5", "avg_goal_diff_last5", "team_rank", "known"]])

    j = pairs.join(side("home"), ["pool", "home_team"], "left").join(side("away"), ["pool", "away_team"], "left")

    def pick(prefix, value, known_fill, unknown):
        known = F.col(f"{prefix}_known").isNotNull()
        return F.when(known, F.coalesce(F.col(f"{prefix}_{value}"), F.lit(known_fill))).otherwise(F.lit(unknown))

    home_rank = F.when(F.col("home_known").isNotNull(), F.col("home_team_rank")).otherwise(F.lit(UNKNOWN_RANK))
    away_rank = F.when(F.col("away_known").isNotNull(), F.col("away_team_rank")).otherwise(F.lit(UNKNOWN_RANK))
    return j.select(
        *keys, "pool", "home_team", "away_team",
        (away_rank - home_rank).cast("double").alias("rank_gap"),
        pick("home", "form_pts_last5", TRAIN_FORM_FILL, UNKNOWN_FORM).alias("home_form"),
        pick("away", "form_pts_last5", TRAIN_FORM_FILL, UNKNOWN_FORM).alias("away_form"),
        pick("home", "avg_goal_diff_last5", TRAIN_GOAL_DIFF_FILL, UNKNOWN_GOAL_DIFF).alias("home_goal_diff_form"),
        pick("away", "avg_goal_diff_last5", TRAIN_GOAL_DIFF_FILL, UNKNOWN_GOAL_DIFF).alias("away_goal_diff_form"),
        F.col("home_known").isNotNull().alias("home_known"),
        F.col("away_known").isNotNull().alias("away_known"))


def fixture_features(fixtures: DataFrame, latest: DataFrame) -> DataFrame:
    """The five model features of every valid fixture from both teams' latest form."""
    f = valid_fixtures(fixtures).select("fixture_id", "pool", "home_team", "away_team")
    return matchup_features(f, latest, ["fixture_id"])


def run_fixture_features(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = latest_form(form_log_from_results(_results(spark, base_dir)))
    return fixture_features(read_table(spark, base_dir, "fixtures"), latest)


# ---------------------------------------------------------------- form_as_of_date

AS_OF_DEFAULT = "2020-01-01"

FORM_AS_OF_DATE_SQL = f"""
WITH played AS ({PLAYED_ROWS_SQL}),
t AS (
  SELECT match_id, pool, date, home_team AS team, home_score AS gf, away_score AS ga FROM played
  UNION ALL SELECT match_id, pool, date, away_team, away_score, home_score FROM played),
r AS (SELECT *, row_number() OVER (PARTITION BY pool, team ORDER BY date DESC, match_id DESC) AS rn
      FROM t WHERE date < DATE '{AS_OF_DEFAULT}')
SELECT pool, team, CAST(count(*) AS INTEGER) AS matches_used,
       avg(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS form_pts,
       avg(gf - ga) AS avg_goal_diff, max(date) AS last_date
FROM r WHERE rn <= 5 GROUP BY pool, team
"""


def form_as_of_date(played: DataFrame, as_of: str = AS_OF_DEFAULT, n: int = FORM_WINDOW) -> DataFrame:
    """Each team's form over its last ``n`` played matches strictly before ``as_of``
    (full history). Uses a salted top-k, so a team with very many matches is spread
    over several tasks before the final pick."""
    t = team_rows(played).filter(F.col("date") < F.lit(as_of).cast("date"))
    last = top_k_per_group(t, ["pool", "team"], [F.desc("date"), F.desc("match_id")], n,
                           rank_col="rn", salt_of="match_id")
    return last.groupBy("pool", "team").agg(
        F.count(F.lit(1)).cast("int").alias("matches_used"),
        F.avg(match_points("goals_for", "goals_against")).alias("form_pts"),
        F.avg(F.col("goals_for") - F.col("goals_against")).alias("avg_goal_diff"),
        F.max("date").alias("last_date"))


def run_form_as_of_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return form_as_of_date(played_results(_results(spark, base_dir), PLAYED))


# ---------------------------------------------------------------- team_streaks

TEAM_STREAKS_SQL = f"""
WITH played AS ({PLAYED_ROWS_SQL}),
t AS (
  SELECT match_id, pool, date, home_team AS team, home_score AS gf, away_score AS ga FROM played
  UNION ALL SELECT match_id, pool, date, away_team, away_score, home_score FROM played),
o AS (SELECT *, row_number() OVER (PARTITION BY pool, team ORDER BY date, match_id) AS rn,
             gf > ga AS win, gf >= ga AS unbeaten FROM t),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY pool, team, win ORDER BY date, match_id) AS wg,
                rn - row_number() OVER (PARTITION BY pool, team, unbeaten ORDER BY date, match_id) AS ug FROM o),
wr AS (SELECT pool, team, count(*) AS len, min(rn) AS s, min(date) AS d0, max(date) AS d1
       FROM g WHERE win GROUP BY pool, team, wg),
ur AS (SELECT pool, team, count(*) AS len, min(rn) AS s, min(date) AS d0, max(date) AS d1
       FROM g WHERE unbeaten GROUP BY pool, team, ug),
wb AS (SELECT pool, team, arg_min(len, (-len, s)) AS len, arg_min(d0, (-len, s)) AS d0,
              arg_min(d1, (-len, s)) AS d1 FROM wr GROUP BY pool, team),
ub AS (SELECT pool, team, arg_min(len, (-len, s)) AS len, arg_min(d0, (-len, s)) AS d0,
              arg_min(d1, (-len, s)) AS d1 FROM ur GROUP BY pool, team),
teams AS (SELECT DISTINCT pool, team FROM t)
SELECT teams.pool, teams.team,
       CAST(coalesce(wb.len, 0) AS INTEGER) AS longest_win_run, wb.d0 AS win_run_from, wb.d1 AS win_run_to,
       CAST(coalesce(ub.len, 0) AS INTEGER) AS longest_unbeaten_run, ub.d0 AS unbeaten_run_from,
       ub.d1 AS unbeaten_run_to
FROM teams LEFT JOIN wb USING (pool, team) LEFT JOIN ub USING (pool, team)
"""


def team_streaks(played: DataFrame) -> DataFrame:
    """Each team's longest winning and unbeaten runs over its full history, with the
    dates of the first and last match of the earliest longest run. Runs are summed with
    partial aggregation; the best run per team is a ``min_by`` aggregate."""
    t = (team_rows(played).select("pool", "team", "date", "match_id", "goals_for", "goals_against")
         .withColumn("win", F.col("goals_for") > F.col("goals_against"))
         .withColumn("unbeaten", F.col("goals_for") >= F.col("goals_against")))
    # The matches of one winning run have the same number of matches not won before them, and
    # those of an unbeaten run the same number of defeats.
    g = running_counts(t, ["pool", "team"], ["date", "match_id"], {"wg": ~F.col("win"), "ug": ~F.col("unbeaten")})

    def best(flag, grp, prefix):
        runs = (g.filter(F.col(flag)).groupBy("pool", "team", grp)
                .agg(F.count(F.lit(1)).alias("len"), F.min(F.struct("date", "match_id")).alias("s"),
                     F.min("date").alias("d0"), F.max("date").alias("d1")))
        pick = F.min_by(F.struct("len", "d0", "d1"), F.struct((-F.col("len")).alias("l"), "s"))
        return runs.groupBy("pool", "team").agg(pick.alias(prefix))

    teams = t.select("pool", "team").distinct()
    j = teams.join(best("win", "wg", "w"), ["pool", "team"], "left").join(
        best("unbeaten", "ug", "u"), ["pool", "team"], "left")
    return j.select(
        "pool", "team",
        F.coalesce(F.col("w.len"), F.lit(0)).cast("int").alias("longest_win_run"),
        F.col("w.d0").alias("win_run_from"), F.col("w.d1").alias("win_run_to"),
        F.coalesce(F.col("u.len"), F.lit(0)).cast("int").alias("longest_unbeaten_run"),
        F.col("u.d0").alias("unbeaten_run_from"), F.col("u.d1").alias("unbeaten_run_to"))


def run_team_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_streaks(played_results(_results(spark, base_dir), PLAYED))


# ---------------------------------------------------------------- export_matches_csv

EXPORT_MATCHES_CSV_SQL = RATE_AND_RANK_MATCHES_SQL


def export_matches_csv(matches: DataFrame, path: str) -> DataFrame:
    """Writes the matches table as headed CSV sorted by (pool, date, match_id), overwriting,
    and returns the rows read back with the declared schema, in that order."""
    order = ["pool", "date", "match_id"]
    write_csv(matches.select(*MATCHES.fieldNames()).orderBy(*order), path)
    return read_csv(matches.sparkSession, path, MATCHES).orderBy(*order)


def run_export_matches_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    matches = rate_and_rank(_results(spark, base_dir))
    return export_matches_csv(matches, scratch_dir(spark, "matches_csv"))
