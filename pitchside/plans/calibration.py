"""Outcome probabilities that match observed frequencies.

Boosted trees order matches well, but their probabilities may be too bold or too timid. A correction learned on matches
that the trees have not seen mends this: a logistic model of the outcome given the logarithms of the three probabilities.
Unlike a step function fitted to each class, it never gives an outcome the probability zero.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.scalars import LOG_LOSS_EPS
from pitchside.operators.metrics import brier_term, log_loss_term
from pitchside.operators.outcome_model import CLASSES, PROB_COLUMNS, fit_outcome_model, load_model, predict_proba, save_model
from pitchside.operators.split import stratified_split
from pitchside.plans.models import MODEL_SETTINGS, materialised_training_table, split_training
from pitchside.session import scratch_dir

CORRECTION_SHARE = 0.25
CORRECTION_SEED = 7
CORRECTED = [f"corrected_{p}" for p in PROB_COLUMNS]
LOGS = [f"log_{p}" for p in PROB_COLUMNS]


def _with_logs(scored: DataFrame) -> DataFrame:
    return scored.withColumns({name: F.log(F.greatest(F.col(p), F.lit(LOG_LOSS_EPS))) for name, p in zip(LOGS, PROB_COLUMNS)})


def fit_correction(scored: DataFrame) -> PipelineModel:
    """The correction learned from rows with ``result`` and the three probabilities."""
    assembler = VectorAssembler(inputCols=LOGS, outputCol="logs")
    model = LogisticRegression(featuresCol="logs", labelCol="result", family="multinomial", probabilityCol="corrected",
                               rawPredictionCol="corrected_raw", predictionCol="corrected_class")
    return PipelineModel(stages=[assembler, model.fit(assembler.transform(_with_logs(scored)))])


def correct(scored: DataFrame, correction: PipelineModel) -> DataFrame:
    """Adds the corrected probabilities, which also sum to 1."""
    out = correction.transform(_with_logs(scored)).withColumn("_p", vector_to_array("corrected"))
    return (out.withColumns({name: F.coalesce(F.get("_p", F.lit(c)), F.lit(0.0)) for c, name in zip(CLASSES, CORRECTED)})
            .drop("_p", "logs", "corrected", "corrected_raw", "corrected_class", *LOGS))


def calibration_error(scored: DataFrame, probs) -> float:
    """Per class and tenth of probability, the gap between the sum of probabilities and the number of outcomes; all gaps
    added, for each row and class."""
    each = scored.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(p).alias("p"), (F.col("result") == c).cast("double").alias("y"))
        for c, p in zip(CLASSES, probs)])))
    gaps = each.groupBy("class", F.least(F.floor(10 * F.col("p")), F.lit(9)).alias("band")).agg(
        F.abs(F.sum(F.col("p") - F.col("y"))).alias("gap"), F.count(F.lit(1)).alias("n"))
    return gaps.agg(F.sum("gap") / F.sum("n")).first()[0]


def calibrate_outcome_model(training: DataFrame, path: str) -> DataFrame:
    """Fits model and correction on separate parts of the train rows, saves both under ``path``, overwriting, and compares
    log-loss, Brier score and calibration error on the test rows before and after the correction."""
    spark = training.sparkSession
    split = split_training(training)
    parts = stratified_split(split.where("split = 'train'").drop("split"), "result", "match_id", CORRECTION_SHARE, CORRECTION_SEED)
    model = fit_outcome_model(parts.where("split = 'train'"), **MODEL_SETTINGS)
    save_model(model, f"{path}/model")
    save_model(fit_correction(predict_proba(model, parts.where("split = 'test'"))), f"{path}/correction")
    tested = correct(predict_proba(model, split.where("split = 'test'")), load_model(f"{path}/correction"))
    tested = tested.select("result", *PROB_COLUMNS, *CORRECTED).persist()
    try:
        n, *values = tested.agg(F.count(F.lit(1)), *[F.avg(term(probs=p)) for term in (log_loss_term, brier_term)
                                                     for p in (PROB_COLUMNS, CORRECTED)]).first()
        values += [calibration_error(tested, p) for p in (PROB_COLUMNS, CORRECTED)]
    finally:
        tested.unpersist()
    rows = [(name, n, *values[2 * i:2 * i + 2]) for i, name in enumerate(("log_loss", "brier", "calibration_error"))]
    return spark.createDataFrame(rows, "metric string, n long, before double, after double")


def run_calibrate_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return calibrate_outcome_model(materialised_training_table(spark, base_dir), scratch_dir(spark, "calibrated-model"))
