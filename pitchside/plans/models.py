"""Model jobs: train/test splits, training and evaluation of the outcome model,
scoring of hold-out matches and fixtures, and model-based knockout odds.

The training table is written once to the working folder so that the split,
the fit and the evaluation read a materialised table instead of re-running
the rating and feature jobs. A fitted model is saved under a folder named by a
fingerprint of its training table and settings; scoring jobs load it from
there and train only when no model for that table exists yet.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.scalars import LOG_LOSS_EPS, expected_score, knockout_win_prob
from pitchside.operators.brackets import bracket_slots, knockout_odds, meeting_pairs, odds_table
from pitchside.operators.cleaning import played_results
from pitchside.operators.elo import elo_ratings
from pitchside.operators.metrics import classification_report, log_loss_term
from pitchside.operators.outcome_model import fit_outcome_model, load_model, predict_proba, save_model
from pitchside.operators.split import approx_stratified_split, stratified_split
from pitchside.plans.features import (fixture_features, form_log_from_results, latest_form, matchup_features,
                                      team_match_log, training_table, training_table_from_results,
                                      with_rolling_form)
from pitchside.plans.ratings import PLAYED, ranked_matches
from pitchside.session import checkpoint_root, scratch_dir
from pitchside.sources.tables import read_csv, read_parquet, read_table, replace_table, write_csv

log = logging.getLogger(__name__)

MODEL_SETTINGS = {"max_iter": 200, "max_depth": 4, "step_size": 0.05, "seed": 42}
TEST_SHARE = 0.2
SPLIT_SEED = 42

ODDS_SCHEMA = T.StructType([
    T.StructField("bracket_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("reach_qf_pct", T.DoubleType()),
    T.StructField("reach_sf_pct", T.DoubleType()),
    T.StructField("reach_final_pct", T.DoubleType()),
    T.StructField("win_title_pct", T.DoubleType()),
])


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the working folder and read back, so that later steps don't compute it again."""
    path = scratch_dir(df.sparkSession, name)
    replace_table(df, path)
    return read_parquet(df.sparkSession, path)


def _in_order(training: DataFrame) -> DataFrame:
    """Rows in a fixed order: the trees take their bins from a sample that depends on it."""
    return training.sortWithinPartitions("match_id")


def materialised_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training table of ``base_dir`` written to the working folder, in order, and read back."""
    return _written(_in_order(training_table_from_results(read_table(spark, base_dir, "match_results"))), "training_table")


def model_and_latest_form(spark: SparkSession, base_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The outcome model and each team's latest form, both from one form log."""
    form_log = _written(form_log_from_results(read_table(spark, base_dir, "match_results")), "form_log")
    return trained_model(spark, _written(_in_order(training_table(form_log)), "training_table")), latest_form(form_log)


def split_training(training: DataFrame) -> DataFrame:
    return stratified_split(training, "result", "match_id", TEST_SHARE, SPLIT_SEED)


def run_stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact stratified 80/20 assignment of the training rows, seed 42."""
    return split_training(materialised_training_table(spark, base_dir)).select("match_id", "result", "split")


def run_approx_stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hash-based stratified 80/20 assignment for very large tables, seed 42."""
    training = training_table_from_results(read_table(spark, base_dir, "match_results"))
    return approx_stratified_split(training, "result", "match_id", TEST_SHARE, SPLIT_SEED).select(
        "match_id", "result", "split")


# ---------------------------------------------------------------- training and evaluation

def evaluation_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy and log-loss (label 'all'), then precision, recall, f1 and support per
    class and for the macro and weighted means, as (metric, label, value) rows."""
    hit = F.when(F.col("result") == F.col("predicted"), 1.0).otherwise(0.0)
    overall = scored.agg(F.avg(hit).alias("accuracy"), F.avg(log_loss_term()).alias("log_loss")).select(
        F.inline(F.array(
            F.struct(F.lit("accuracy").alias("metric"), F.lit("all").alias("label"), F.col("accuracy").alias("value")),
            F.struct(F.lit("log_loss").alias("metric"), F.lit("all").alias("label"), F.col("log_loss").alias("value")))))
    rep = classification_report(scored, [])
    per = rep.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col("label"), F.col(m).cast("double").alias("value"))
        for m in ("precision", "recall", "f1", "support")])))
    return overall.unionByName(per)


def model_path_for(spark: SparkSession, training: DataFrame, purpose: str = f"{TEST_SHARE}|{SPLIT_SEED}") -> str:
    """Folder for the model of this training table and these settings. Models that use the rows in another way than to
    hold out a random share name their purpose."""
    fp = training.agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.xxhash64(*training.columns).cast("decimal(38,0)")).alias("h")).first()
    key = f"{fp['n']}|{fp['h']}|{sorted(MODEL_SETTINGS.items())}|{purpose}"
    return f"{checkpoint_root(spark)}/outcome-model-{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def train_and_evaluate(split: DataFrame, model_path: str) -> tuple[PipelineModel, DataFrame]:
    """Fits the model on the train rows, saves it to ``model_path`` (overwriting) and
    returns it with its metrics on the test rows."""
    model = fit_outcome_model(split.filter(F.col("split") == "train"), **MODEL_SETTINGS)
    save_model(model, model_path)
    metrics = evaluation_metrics(predict_proba(model, split.filter(F.col("split") == "test")))
    return model, metrics


def load_or_fit(spark: SparkSession, path: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The model saved at ``path``, or what ``fit`` fits and saves there if there is none.
    A model that is there but can't be read is an error."""
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.info("no saved model at %s; training", path)
        return fit()
    return load_model(path)


def trained_model(spark: SparkSession, training: DataFrame) -> PipelineModel:
    """The model of ``training``, saved or new, fitted on its train rows."""
    path = model_path_for(spark, training)
    return load_or_fit(spark, path, lambda: train_and_evaluate(split_training(training), path)[0])


def run_train_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    training = materialised_training_table(spark, base_dir)
    split = split_training(training)
    _, metrics = train_and_evaluate(split, model_path_for(spark, training))
    return _written(metrics, "model_metrics")


def run_predict_match_probs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hold-out matches scored by the saved model."""
    training = materialised_training_table(spark, base_dir)
    model = trained_model(spark, training)
    test = split_training(training).filter(F.col("split") == "test")
    return predict_proba(model, test).select("match_id", "result", "p_away", "p_draw", "p_home", "predicted")


# ---------------------------------------------------------------- model against ratings alone

def elo_vs_model_lift(scored: DataFrame) -> DataFrame:
    """Log-loss of the home side's expected score, and accuracy, of the model and of the Elo ratings
    on the same rows (``result``, the model's probabilities and class, both ratings). ``lift`` is
    positive where the model is better."""
    result = F.col("result")
    actual = F.when(result == 2, 1.0).when(result == 1, 0.5).otherwise(0.0)
    home, away = F.round("home_elo", 9), F.round("away_elo", 9)
    favourite = F.when(home > away, 2).when(home < away, 0).otherwise(1)

    def loss(expected):
        q = F.least(F.greatest(expected, F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
        return F.avg(-(actual * F.log(q) + (1 - actual) * F.log(1 - q)))

    def accuracy(predicted):
        return F.avg(F.when(predicted == result, 1.0).otherwise(0.0))

    def row(metric, model, elo, lift):
        return F.struct(F.lit(metric).alias("metric"), F.col("n"), F.col(model).alias("model"),
                        F.col(elo).alias("elo"), lift.alias("lift"))

    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        loss(knockout_win_prob("p_home", "p_draw")).alias("model_loss"),
        loss(expected_score("home_elo", "away_elo")).alias("elo_loss"),
        accuracy(F.col("predicted")).alias("model_hits"), accuracy(favourite).alias("elo_hits"),
    ).select(F.inline(F.array(
        row("log_loss", "model_loss", "elo_loss", F.col("elo_loss") - F.col("model_loss")),
        row("accuracy", "model_hits", "elo_hits", F.col("model_hits") - F.col("elo_hits")))))


def run_elo_vs_model_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the model adds over ratings alone on the matches held out from its training."""
    played = played_results(read_table(spark, base_dir, "match_results"), PLAYED + ["tournament"])
    rated = _written(elo_ratings(played), "rated_results")
    training = _written(_in_order(training_table(with_rolling_form(team_match_log(ranked_matches(rated))))), "training_table")
    model = trained_model(spark, training)
    test = split_training(training).filter(F.col("split") == "test")
    ratings = rated.select("match_id", "home_elo", "away_elo")
    return elo_vs_model_lift(predict_proba(model, test).join(ratings, "match_id"))


# ---------------------------------------------------------------- scoring

def score_fixtures(fixtures: DataFrame, latest: DataFrame, model: PipelineModel) -> DataFrame:
    """Probabilities of away win, draw and home win for every valid fixture, the most
    likely outcome, and display labels."""
    scored = predict_proba(model, fixture_features(fixtures, latest))
    return scored.select(
        "fixture_id", "pool", "home_team", "away_team", "p_away", "p_draw", "p_home", "predicted",
        F.concat("home_team", F.lit(" win")).alias("home_label"),
        F.concat("away_team", F.lit(" win")).alias("away_label"))


def run_score_fixtures(spark: SparkSession, base_dir: str) -> DataFrame:
    model, latest = model_and_latest_form(spark, base_dir)
    return _written(score_fixtures(read_table(spark, base_dir, "fixtures"), latest, model), "scored_fixtures")


def model_pair_probs(slots: DataFrame, latest: DataFrame, model: PipelineModel) -> DataFrame:
    """For every pair of slots s < t that can meet, the chance that s goes through with
    its team as home side: p_home + 0.5 * p_draw from the model."""
    pairs = meeting_pairs(slots).select("bracket_id", "pool", "s", "t", "round",
                                        F.col("team_s").alias("home_team"), F.col("team_t").alias("away_team"))
    feats = matchup_features(pairs, latest, ["bracket_id", "s", "t", "round"])
    scored = predict_proba(model, feats)
    return scored.select("bracket_id", "s", "t", "round", knockout_win_prob("p_home", "p_draw").alias("p"))


def forecast_knockout_odds(brackets: DataFrame, latest: DataFrame, model: PipelineModel) -> DataFrame:
    """Percent odds per team of every valid bracket from the model's match probabilities."""
    slots = bracket_slots(brackets)
    odds = knockout_odds(slots, model_pair_probs(slots, latest, model))
    return odds_table(odds, slots).drop("position")


def run_forecast_knockout_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    model, latest = model_and_latest_form(spark, base_dir)
    table = forecast_knockout_odds(read_table(spark, base_dir, "brackets"), latest, model)
    out = scratch_dir(spark, "knockout_odds")
    write_csv(table.orderBy("bracket_id", F.desc("win_title_pct"), "team"), out)
    return read_csv(spark, out, ODDS_SCHEMA).orderBy("bracket_id", F.desc("win_title_pct"), "team")
