"""Both teams' rating and form as they stood when a forecast was issued.

Forecasters publish at different times before a match. To compare an early forecast with a late one, each is set beside
what was known on its day of issue: an as-of join of forecasts with the teams' histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.scalars import ELO_START, goal_diff, match_points, utc_date
from pitchside.operators.cleaning import distinct_by_key, played_results
from pitchside.operators.elo import elo_ratings, team_rating_rows
from pitchside.operators.ordered import last_known, previous_rows_mean
from pitchside.plans.features import FORM_WINDOW
from pitchside.plans.ratings import TEAM_RATING_ROWS_SQL, elo_sql
from pitchside.sources.tables import read_table


def team_states(played: DataFrame, n: int = FORM_WINDOW) -> DataFrame:
    """Each team after each of its matches: its rating, and its mean points and goal difference over its last ``n``
    matches up to this one, as the struct ``state``."""
    rows = team_rating_rows(elo_ratings(played)).select(
        "pool", "team", "date", "match_id", "rating_after", match_points("goals_for", "goals_against").alias("points"),
        goal_diff("goals_for", "goals_against").alias("goal_diff"))
    form = previous_rows_mean(rows, ["pool", "team"], ["date", "match_id"], {"points": "form", "goal_diff": "goal_diff_form"},
                              n, with_own=True)
    return form.select("pool", "team", "date", "match_id", F.struct(F.col("rating_after").alias("elo"), "form", "goal_diff_form").alias("state"))


def features_at_forecast_time(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """One row per forecast of a match in ``results``, played or not: both teams' rating (1500 without earlier matches) and
    form (NULL without any) from all matches dated before the UTC day on which the forecast was issued."""
    issued = distinct_by_key(forecasts.select("forecast_id", "match_id", utc_date("issued_at").alias("date")), "forecast_id")
    matches = distinct_by_key(results.select("match_id", "pool", "home_team", "away_team"), "match_id")
    side = lambda team, home: F.struct(F.col(team).alias("team"), F.lit(home).alias("is_home"))
    asked = issued.join(matches, "match_id").select(
        "pool", "date", "forecast_id", "match_id", F.inline(F.array(side("home_team", 1), side("away_team", 0))))
    # On one day, questions sort before results, so that they see earlier days only.
    both = (asked.withColumns({"is_result": F.lit(0), "id": F.col("forecast_id")})
            .unionByName(team_states(played_results(results)).withColumns({"is_result": F.lit(1), "id": F.col("match_id")}),
                         allowMissingColumns=True))
    known = last_known(both, ["pool", "team"], ["date", "is_result", "id", "is_home"], "state", "known").where("is_result = 0")
    of = lambda home: F.max(F.when(F.col("is_home") == home, F.col("known")))
    return (known.groupBy("forecast_id", "match_id").agg(of(1).alias("h"), of(0).alias("a"))
            .select("forecast_id", "match_id",
                    F.coalesce("h.elo", F.lit(ELO_START)).alias("home_elo"), F.coalesce("a.elo", F.lit(ELO_START)).alias("away_elo"),
                    F.col("h.form").alias("home_form"), F.col("a.form").alias("away_form"),
                    F.col("h.goal_diff_form").alias("home_goal_diff_form"), F.col("a.goal_diff_form").alias("away_goal_diff_form")))


FEATURES_AT_FORECAST_TIME_SQL = f"""
WITH e AS ({elo_sql()}), t AS ({TEAM_RATING_ROWS_SQL}),
s AS (
  SELECT pool, team, date, match_id, rating_after AS elo,
         avg(CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END) OVER w AS form,
         avg(goals_for - goals_against) OVER w AS goal_diff_form
  FROM t WINDOW w AS (PARTITION BY pool, team ORDER BY date, match_id ROWS BETWEEN {FORM_WINDOW - 1} PRECEDING AND CURRENT ROW)),
d AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY pool, team, date ORDER BY match_id DESC) = 1),
f AS (SELECT DISTINCT forecast_id, match_id, CAST(issued_at AS DATE) AS day, pool, home_team, away_team
      FROM match_forecasts JOIN match_results USING (match_id))
SELECT f.forecast_id, f.match_id, coalesce(h.elo, {ELO_START}) AS home_elo, coalesce(a.elo, {ELO_START}) AS away_elo,
       h.form AS home_form, a.form AS away_form, h.goal_diff_form AS home_goal_diff_form, a.goal_diff_form AS away_goal_diff_form
FROM f ASOF LEFT JOIN d h ON h.pool = f.pool AND h.team = f.home_team AND f.day > h.date
       ASOF LEFT JOIN d a ON a.pool = f.pool AND a.team = f.away_team AND f.day > a.date
"""


def run_features_at_forecast_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return features_at_forecast_time(read_table(spark, base_dir, "match_forecasts"), read_table(spark, base_dir, "match_results"))
