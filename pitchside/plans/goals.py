"""Jobs around goals and seasons: forecasts of scores, and strengths that a whole season's results imply."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.scalars import LOG_LOSS_EPS
from pitchside.operators.cleaning import played_results
from pitchside.operators.goal_model import GoalModel, expected_goals, fit_goal_model, poisson, score_chances
from pitchside.operators.paired_strengths import season_strengths
from pitchside.plans.backtests import FIRST_TEST_YEAR
from pitchside.plans.features import unranked_matches
from pitchside.plans.ratings import valid_fixtures
from pitchside.session import checkpoint_root, scratch_dir
from pitchside.sources.tables import read_parquet, read_table, replace_table


def run_season_strengths(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_strengths(played_results(read_table(spark, base_dir, "match_results")))


def goal_matches(results: DataFrame) -> DataFrame:
    """What the goal model needs of the recent played matches, written once: it is read for the model's folder, for the
    test and for the fit."""
    matches = unranked_matches(results.withColumn("tournament", F.lit(None).cast("string"))).select(
        "match_id", "pool", "date", "home_team", "away_team", "home_goals", "away_goals")
    path = scratch_dir(results.sparkSession, "goal_matches")
    replace_table(matches, path)
    return read_parquet(results.sparkSession, path)


def backtest_goal_model(matches: DataFrame, first_test_year: int = FIRST_TEST_YEAR) -> DataFrame:
    """Per year from ``first_test_year`` on: matches, and the log-loss of the actual scores under the model of the earlier
    years and under the mean home and away goals of each pool. Empty without earlier matches."""
    earlier = matches.where(F.year("date") < first_test_year)
    later = matches.where(F.year("date") >= first_test_year)
    scored = expected_goals(later, fit_goal_model(earlier)).where("home_mean IS NOT NULL")
    loss = lambda home, away: F.avg(-F.log(F.greatest(
        poisson("home_goals", home) * poisson("away_goals", away), F.lit(LOG_LOSS_EPS))))
    return scored.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("matches"), loss("home_expected", "away_expected").alias("log_loss"),
        loss("home_mean", "away_mean").alias("baseline_log_loss"))


def goal_model_path(matches: DataFrame) -> str:
    """Folder for the goal model of these matches."""
    print_ = matches.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*matches.columns).cast("decimal(38,0)"))).first()
    return f"{checkpoint_root(matches.sparkSession)}/goal-model-{print_[0]}-{print_[1]}"


def train_goal_model(matches: DataFrame, path: str, first_test_year: int = FIRST_TEST_YEAR) -> DataFrame:
    """Tests the model on later years, then fits it to all matches and saves that one to ``path``, overwriting.
    Returns the test's result."""
    tested = backtest_goal_model(matches, first_test_year)
    fit_goal_model(matches).save(path)
    return tested


def run_train_goal_model(spark: SparkSession, base_dir: str) -> DataFrame:
    matches = goal_matches(read_table(spark, base_dir, "match_results"))
    return train_goal_model(matches, goal_model_path(matches))


def saved_goal_model(matches: DataFrame) -> GoalModel:
    """The saved model of these matches; it is fitted and saved first where there is none."""
    path = goal_model_path(matches)
    try:
        return GoalModel.load(matches.sparkSession, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    fit_goal_model(matches).save(path)
    return GoalModel.load(matches.sparkSession, path)


def forecast_scorelines(fixtures: DataFrame, model: GoalModel) -> DataFrame:
    """Expected goals, outcome chances and the likeliest score of every valid fixture."""
    valid = valid_fixtures(fixtures).select("fixture_id", "pool", "home_team", "away_team")
    return score_chances(expected_goals(valid, model)).select(
        "fixture_id", "pool", "home_team", "away_team", F.col("home_expected").alias("home_goals"),
        F.col("away_expected").alias("away_goals"), "p_home", "p_draw", "p_away", "likely_home", "likely_away", "p_likely")


def run_forecast_scorelines(spark: SparkSession, base_dir: str) -> DataFrame:
    model = saved_goal_model(goal_matches(read_table(spark, base_dir, "match_results")))
    return forecast_scorelines(read_table(spark, base_dir, "fixtures"), model)
