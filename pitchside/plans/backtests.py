"""How well the outcome model forecasts matches that lie in its future.

A random hold-out mixes matches from all years, so the model is tested on matches older than some that it learned from.
Here it is fitted on all years before ``first_test_year`` and scored on every later one, and compared with outside
forecasters on the same matches.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.metrics import log_loss_term
from pitchside.operators.outcome_model import CLASSES, fit_outcome_model, predict_proba, save_model
from pitchside.plans.forecasts import PROBS, counted_forecasts
from pitchside.plans.models import MODEL_SETTINGS, load_or_fit, materialised_training_table, model_path_for
from pitchside.sources.tables import read_table

FIRST_TEST_YEAR = 2022


def model_of_earlier_years(training: DataFrame, first_test_year: int = FIRST_TEST_YEAR) -> PipelineModel:
    """The model fitted on all matches before ``first_test_year``. It is saved by what it was fitted on, so later
    results neither change it nor make it be fitted again."""
    earlier = training.where(F.year("date") < first_test_year)
    path = model_path_for(earlier.sparkSession, earlier, f"before {first_test_year}")

    def fit():
        model = fit_outcome_model(earlier, **MODEL_SETTINGS)
        save_model(model, path)
        return model

    return load_or_fit(earlier.sparkSession, path, fit)


def score_later_years(training: DataFrame, first_test_year: int = FIRST_TEST_YEAR) -> DataFrame:
    """The matches from ``first_test_year`` on with the model's probabilities and class."""
    model = model_of_earlier_years(training, first_test_year)
    return predict_proba(model, training.where(F.year("date") >= first_test_year))


def _hits(predicted: str):
    return F.avg(F.when(F.col(predicted) == F.col("result"), 1.0).otherwise(0.0))


def backtest_outcome_model(training: DataFrame, first_test_year: int = FIRST_TEST_YEAR) -> DataFrame:
    """Per year from ``first_test_year`` on: matches, the model's accuracy and log-loss, and the log-loss of giving every
    match the class shares of the earlier years."""
    counts = {r["result"]: r["count"] for r in training.where(F.year("date") < first_test_year).groupBy("result").count().collect()}
    shares = {f"share_{c}": F.lit(counts.get(c, 0) / sum(counts.values())) for c in CLASSES}
    scored = score_later_years(training, first_test_year).withColumns(shares)
    return scored.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("matches"), _hits("predicted").alias("accuracy"), F.avg(log_loss_term()).alias("log_loss"),
        F.avg(log_loss_term(probs=list(shares))).alias("prior_log_loss"))


def run_backtest_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtest_outcome_model(materialised_training_table(spark, base_dir))


def model_vs_forecasters(scored: DataFrame, counted: DataFrame) -> DataFrame:
    """Per forecaster, on the matches that it and the model both forecast: log-loss and accuracy of both, and the share of
    matches for which they predict the same. ``counted`` has each forecaster's last forecast before the match."""
    model = scored.select("match_id", F.col("predicted").alias("model_predicted"), *[F.col(p).alias(f"model_{p}") for p in PROBS])
    return counted.join(model, "match_id").groupBy("forecaster").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(log_loss_term()).alias("forecaster_log_loss"),
        F.avg(log_loss_term(probs=[f"model_{p}" for p in PROBS])).alias("model_log_loss"),
        _hits("predicted").alias("forecaster_accuracy"), _hits("model_predicted").alias("model_accuracy"),
        F.avg((F.col("predicted") == F.col("model_predicted")).cast("double")).alias("agreement"))


def run_model_vs_forecasters(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = score_later_years(materialised_training_table(spark, base_dir))
    counted = counted_forecasts(read_table(spark, base_dir, "match_forecasts"), read_table(spark, base_dir, "match_results"))
    return model_vs_forecasters(scored, counted)
