"""Evaluation of published three-way forecasts against played results.

A forecast counts when it was issued before 00:00 UTC of the match day, has all
three probabilities and refers to a played match; per (match, forecaster) only
the latest counting forecast is used, and its probabilities are divided by
their sum. Picking the latest is a ``max_by`` aggregate, so revisions collapse
on the map side; the forecasts meet the results in one join on match_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.scalars import day_start_utc, is_played, outcome_label, percent_label, predicted_class
from pitchside.functions.scalars import knockout_win_prob as through_prob
from pitchside.operators.cleaning import distinct_by_key, played_results
from pitchside.operators.metrics import brier_term, classification_report, log_loss_term
from pitchside.plans.results import PLAYED_ROWS_SQL
from pitchside.sources.tables import read_table

PROBS = ("p_away", "p_draw", "p_home")


def _has_probs():
    return F.col("p_away").isNotNull() & F.col("p_draw").isNotNull() & F.col("p_home").isNotNull()


def normalised(df: DataFrame) -> DataFrame:
    """Divides the three probabilities by their sum (NULL when the sum is 0)."""
    s = F.col("p_away") + F.col("p_draw") + F.col("p_home")
    return df.withColumns({p: F.try_divide(F.col(p), s) for p in PROBS})


def latest_per_pair(forecasts: DataFrame, keep: list[str]) -> DataFrame:
    """The latest forecast per (match_id, forecaster) by (issued_at, forecast_id)."""
    last = F.max_by(F.struct(*keep), F.struct("issued_at", "forecast_id"))
    return forecasts.groupBy("match_id", "forecaster").agg(last.alias("l")).select(
        "match_id", "forecaster", *[F.col(f"l.{c}").alias(c) for c in keep])


def counted_forecasts(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Counted forecasts with normalised probabilities and the true label."""
    played = played_results(results, ["match_id", "date", "home_score", "away_score"])
    f = forecasts.filter(_has_probs()).select("forecast_id", "match_id", "forecaster", "issued_at", *PROBS)
    j = f.join(played, "match_id").filter(F.col("issued_at") < day_start_utc("date"))
    j = j.withColumn("result", outcome_label("home_score", "away_score"))
    latest = latest_per_pair(j, ["forecast_id", "issued_at", "result", *PROBS])
    return normalised(latest).withColumn("predicted", predicted_class(*PROBS))


def _inputs(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "match_forecasts"), read_table(spark, base_dir, "match_results")


def _counted(spark: SparkSession, base_dir: str) -> DataFrame:
    return counted_forecasts(*_inputs(spark, base_dir))


# ---------------------------------------------------------------- DuckDB SQL stating the expected results

COUNTED_SQL = f"""
WITH played AS ({PLAYED_ROWS_SQL}),
f AS (SELECT DISTINCT forecast_id, match_id, forecaster, issued_at, p_away, p_draw, p_home FROM match_forecasts
      WHERE p_away IS NOT NULL AND p_draw IS NOT NULL AND p_home IS NOT NULL),
j AS (SELECT f.*, CASE WHEN p.home_score > p.away_score THEN 2 WHEN p.home_score = p.away_score THEN 1 ELSE 0 END AS result
      FROM f JOIN played p USING (match_id)
      WHERE epoch_us(f.issued_at) < epoch_us(CAST(p.date AS TIMESTAMPTZ))),
l AS (SELECT *, row_number() OVER (PARTITION BY match_id, forecaster ORDER BY issued_at DESC, forecast_id DESC) AS rk FROM j),
n AS (SELECT match_id, forecaster, result, p_away / (p_away + p_draw + p_home) AS p_away,
             p_draw / (p_away + p_draw + p_home) AS p_draw, p_home / (p_away + p_draw + p_home) AS p_home
      FROM l WHERE rk = 1)
SELECT *, CASE WHEN p_away >= p_draw AND p_away >= p_home THEN 0 WHEN p_draw >= p_home THEN 1 ELSE 2 END AS predicted
FROM n
"""

FORECAST_PREDICTED_CLASS_SQL = f"""
SELECT match_id, forecaster, result, predicted, result = predicted AS correct FROM ({COUNTED_SQL})
"""

FORECAST_ACCURACY_SQL = f"""
SELECT forecaster, count(*) AS n, count(*) FILTER (WHERE result = predicted) AS correct,
       avg(CASE WHEN result = predicted THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({COUNTED_SQL}) GROUP BY forecaster
"""

_TRUE_P = "CASE result WHEN 0 THEN p_away WHEN 1 THEN p_draw ELSE p_home END"
_LOG_LOSS = f"avg(-ln(least(greatest({_TRUE_P}, 2.220446049250313e-16), 1 - 2.220446049250313e-16)))"
_BRIER = ("avg(pow(p_away - CASE WHEN result = 0 THEN 1 ELSE 0 END, 2) + pow(p_draw - CASE WHEN result = 1 "
          "THEN 1 ELSE 0 END, 2) + pow(p_home - CASE WHEN result = 2 THEN 1 ELSE 0 END, 2))")

FORECAST_LOG_LOSS_SQL = f"""
SELECT forecaster, count(*) AS n, {_LOG_LOSS} AS log_loss FROM ({COUNTED_SQL}) GROUP BY forecaster
"""

FORECASTER_LEADERBOARD_SQL = f"""
WITH g AS (
  SELECT forecaster, count(*) AS n, avg(CASE WHEN result = predicted THEN 1.0 ELSE 0.0 END) AS accuracy,
         {_LOG_LOSS} AS log_loss, {_BRIER} AS brier
  FROM ({COUNTED_SQL}) GROUP BY forecaster)
SELECT CAST(row_number() OVER (ORDER BY log_loss, forecaster) AS INTEGER) AS position,
       forecaster, n, accuracy, log_loss, brier FROM g
"""

FORECAST_CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({COUNTED_SQL}),
k AS (SELECT forecaster, cls, count(*) FILTER (WHERE result = cls AND predicted = cls) AS tp,
             count(*) FILTER (WHERE predicted = cls) AS pp, count(*) FILTER (WHERE result = cls) AS ap
      FROM c CROSS JOIN (VALUES (0), (1), (2)) v(cls) GROUP BY forecaster, cls),
m AS (SELECT forecaster, cls, ap,
             CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS prec, CASE WHEN ap = 0 THEN 0.0 ELSE tp / ap END AS rec FROM k),
f AS (SELECT *, CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END AS f1 FROM m)
SELECT forecaster, CAST(cls AS VARCHAR) AS label, prec AS precision, rec AS recall, f1, ap AS support FROM f
UNION ALL
SELECT forecaster, 'macro avg', avg(prec), avg(rec), avg(f1), sum(ap) FROM f GROUP BY forecaster
UNION ALL
SELECT forecaster, 'weighted avg', sum(prec * ap) / sum(ap), sum(rec * ap) / sum(ap), sum(f1 * ap) / sum(ap), sum(ap)
FROM f GROUP BY forecaster
"""

FORECAST_CALIBRATION_SQL = f"""
WITH c AS ({COUNTED_SQL}),
x AS (SELECT forecaster, result, 0 AS outcome, p_away AS p FROM c UNION ALL
      SELECT forecaster, result, 1, p_draw FROM c UNION ALL SELECT forecaster, result, 2, p_home FROM c)
SELECT forecaster, outcome, CAST(least(floor(10 * p), 9) AS INTEGER) AS band, count(*) AS forecasts,
       avg(p) AS mean_probability, avg(CASE WHEN result = outcome THEN 1.0 ELSE 0.0 END) AS observed_rate,
       avg(CASE WHEN result = outcome THEN 1.0 ELSE 0.0 END) - avg(p) AS gap
FROM x GROUP BY ALL
"""

KNOCKOUT_WIN_PROB_SQL = """
WITH f AS (SELECT DISTINCT forecast_id, match_id, forecaster, issued_at, p_away, p_draw, p_home FROM match_forecasts
           WHERE p_away IS NOT NULL AND p_draw IS NOT NULL AND p_home IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY match_id, forecaster ORDER BY issued_at DESC, forecast_id DESC) AS rk FROM f),
n AS (SELECT match_id, forecaster, (p_home + 0.5 * p_draw) / (p_away + p_draw + p_home) AS p FROM l WHERE rk = 1)
SELECT match_id, forecaster, p AS p_home_through, 1 - p AS p_away_through FROM n
"""

OUTCOME_LONG_SQL = """
WITH f AS (SELECT DISTINCT forecast_id, match_id, p_away, p_draw, p_home FROM match_forecasts),
m AS (SELECT DISTINCT match_id, home_team, away_team FROM match_results),
j AS (SELECT * FROM f JOIN m USING (match_id)),
x AS (SELECT forecast_id, 1 AS position, home_team || ' win' AS outcome, p_home AS probability FROM j UNION ALL
      SELECT forecast_id, 2, 'Draw', p_draw FROM j UNION ALL
      SELECT forecast_id, 3, away_team || ' win', p_away FROM j)
SELECT forecast_id, CAST(position AS INTEGER) AS position, outcome, probability,
       printf('%.1f%%', round_even(100 * probability, 1)) AS percent_label FROM x
"""

FORECAST_COVERAGE_SQL = f"""
WITH played AS ({PLAYED_ROWS_SQL}), dated AS (SELECT DISTINCT match_id, date FROM match_results),
f AS (SELECT DISTINCT forecast_id, match_id, forecaster, issued_at, p_away, p_draw, p_home FROM match_forecasts),
j AS (SELECT f.*, p.match_id IS NOT NULL AS is_played,
             p_away IS NULL OR p_draw IS NULL OR p_home IS NULL AS missing,
             d.date IS NOT NULL AND epoch_us(f.issued_at) >= epoch_us(CAST(d.date AS TIMESTAMPTZ)) AS late
      FROM f LEFT JOIN dated d USING (match_id) LEFT JOIN played p USING (match_id))
SELECT forecaster, count(*) AS forecasts, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE missing) AS missing_prob, count(*) FILTER (WHERE NOT is_played) AS unplayed,
       count(*) FILTER (WHERE is_played AND NOT late AND NOT missing) AS usable,
       count(DISTINCT match_id) FILTER (WHERE is_played AND NOT late AND NOT missing) AS matches_scored
FROM j GROUP BY forecaster
"""


# ---------------------------------------------------------------- jobs

def forecast_predicted_class(counted: DataFrame) -> DataFrame:
    """Predicted class (largest probability, lowest label on ties) and whether it was right."""
    return counted.select("match_id", "forecaster", "result", "predicted",
                          (F.col("result") == F.col("predicted")).alias("correct"))


def run_forecast_predicted_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_predicted_class(_counted(spark, base_dir))


def forecast_accuracy(counted: DataFrame) -> DataFrame:
    hit = F.col("result") == F.col("predicted")
    return counted.groupBy("forecaster").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(hit, 1)).alias("correct"),
        F.avg(F.when(hit, 1.0).otherwise(0.0)).alias("accuracy"))


def run_forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_accuracy(_counted(spark, base_dir))


def forecast_log_loss(counted: DataFrame) -> DataFrame:
    return counted.groupBy("forecaster").agg(F.count(F.lit(1)).alias("n"),
                                             F.avg(log_loss_term()).alias("log_loss"))


def run_forecast_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_log_loss(_counted(spark, base_dir))


def forecaster_leaderboard(counted: DataFrame) -> DataFrame:
    """Forecasters ranked by log-loss, with accuracy and Brier score."""
    hit = F.col("result") == F.col("predicted")
    g = counted.groupBy("forecaster").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(hit, 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(log_loss_term()).alias("log_loss"),
        F.avg(brier_term()).alias("brier"))
    w = Window.orderBy("log_loss", "forecaster")
    return g.select(F.row_number().over(w).alias("position"), "forecaster", "n", "accuracy", "log_loss", "brier")


def run_forecaster_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecaster_leaderboard(_counted(spark, base_dir))


def run_forecast_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification_report(_counted(spark, base_dir), ["forecaster"])


def forecast_calibration(counted: DataFrame) -> DataFrame:
    """Reliability table: per forecaster, outcome and probability band of width 0.1,
    mean forecast probability against the observed frequency."""
    x = counted.select("forecaster", "result", F.inline(F.array(*[
        F.struct(F.lit(c).alias("outcome"), F.col(p).alias("p")) for c, p in enumerate(PROBS)])))
    hit = F.when(F.col("result") == F.col("outcome"), 1.0).otherwise(0.0)
    band = F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int")
    g = x.groupBy("forecaster", "outcome", band.alias("band")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg("p").alias("mean_probability"),
        F.avg(hit).alias("observed_rate"))
    return g.withColumn("gap", F.col("observed_rate") - F.col("mean_probability"))


def run_forecast_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_calibration(_counted(spark, base_dir))


def knockout_win_prob(forecasts: DataFrame) -> DataFrame:
    """Per (match, forecaster), from the latest complete forecast: the home side's chance
    of going through a knockout tie with a draw decided evenly, and the away side's."""
    f = forecasts.filter(_has_probs())
    latest = normalised(latest_per_pair(f, list(PROBS)))
    p = through_prob("p_home", "p_draw")
    return latest.select("match_id", "forecaster", p.alias("p_home_through"), (1 - p).alias("p_away_through"))


def run_knockout_win_prob(spark: SparkSession, base_dir: str) -> DataFrame:
    return knockout_win_prob(read_table(spark, base_dir, "match_forecasts"))


def outcome_long(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Each forecast as three display rows: '<home> win', 'Draw', '<away> win', with the
    stored probability and a percent label such as '57.3%'."""
    f = distinct_by_key(forecasts.select("forecast_id", "match_id", *PROBS), "forecast_id")
    m = distinct_by_key(results.select("match_id", "home_team", "away_team"), "match_id")
    j = f.join(m, "match_id")
    rows = F.array(
        F.struct(F.lit(1).alias("position"), F.concat("home_team", F.lit(" win")).alias("outcome"),
                 F.col("p_home").alias("probability")),
        F.struct(F.lit(2).alias("position"), F.lit("Draw").alias("outcome"), F.col("p_draw").alias("probability")),
        F.struct(F.lit(3).alias("position"), F.concat("away_team", F.lit(" win")).alias("outcome"),
                 F.col("p_away").alias("probability")))
    return j.select("forecast_id", F.inline(rows)).withColumn(
        "percent_label", F.when(F.col("probability").isNotNull(), percent_label("probability")))


def run_outcome_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcome_long(*_inputs(spark, base_dir))


def forecast_coverage(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Per forecaster: forecasts published, how many can be scored, and why the others
    cannot (issued late, a probability missing, match not played; reasons may overlap)."""
    matches = distinct_by_key(results.select("match_id", "date", is_played().alias("is_played")), "match_id")
    f = distinct_by_key(forecasts, "forecast_id").join(matches, "match_id", "left")
    late = F.col("date").isNotNull() & (F.col("issued_at") >= day_start_utc("date"))
    missing = ~_has_probs()
    played = F.coalesce("is_played", F.lit(False))
    usable = played & ~late & ~missing
    return f.groupBy("forecaster").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(missing, 1)).alias("missing_prob"),
        F.count(F.when(~played, 1)).alias("unplayed"),
        F.count(F.when(usable, 1)).alias("usable"),
        F.countDistinct(F.when(usable, F.col("match_id"))).alias("matches_scored"))


def run_forecast_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_coverage(*_inputs(spark, base_dir))
