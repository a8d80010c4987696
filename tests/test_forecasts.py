import pytest
from pyspark.sql import functions as F

from pitchside.functions.scalars import predicted_class
from pitchside.plans import forecasts as FC
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

# Four scored rows with known metrics: accuracy 0.75, log-loss 0.748933,
# F1 1.0 / 0.0 / 0.8, macro F1 0.6, weighted F1 0.65.
GOLDEN = [(2, 0.20, 0.30, 0.50), (0, 0.50, 0.25, 0.25), (1, 0.25, 0.25, 0.50), (2, 0.10, 0.10, 0.80)]


def golden_counted(spark):
    df = spark.createDataFrame([("f", m, r, a, d, h) for m, (r, a, d, h) in enumerate(GOLDEN)],
                               "forecaster string, match_id long, result int, p_away double, "
                               "p_draw double, p_home double")
    return df.withColumn("predicted", predicted_class("p_away", "p_draw", "p_home"))


def test_ties_predict_lowest_label(spark):
    df = spark.createDataFrame([(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (1 / 3, 1 / 3, 1 / 3)], "a double, d double, h double")
    assert [r.p for r in df.select(predicted_class("a", "d", "h").alias("p")).collect()] == [0, 1, 0]


def test_knockout_probability_splits_draws(spark):
    rows = [(1, 10, "x", "2020-01-01 00:00:00", 0.2, 0.2, 0.6), (2, 10, "x", "2020-01-02 00:00:00", 0.3, 0.4, 0.3),
            (3, 10, "x", "2020-01-03 00:00:00", 0.3, None, 0.3)]
    df = spark.createDataFrame(rows, "forecast_id long, match_id long, forecaster string, issued_at string, "
                                     "p_away double, p_draw double, p_home double")
    df = df.withColumn("issued_at", F.col("issued_at").cast("timestamp"))
    r = FC.knockout_win_prob(df).first()
    assert r.p_home_through == pytest.approx(0.5) and r.p_away_through == pytest.approx(0.5)


CASES = [
    (FC.run_forecast_predicted_class, FC.FORECAST_PREDICTED_CLASS_SQL),
    (FC.run_forecast_accuracy, FC.FORECAST_ACCURACY_SQL),
    (FC.run_forecast_log_loss, FC.FORECAST_LOG_LOSS_SQL),
    (FC.run_forecaster_leaderboard, FC.FORECASTER_LEADERBOARD_SQL),
    (FC.run_forecast_classification_report, FC.FORECAST_CLASSIFICATION_REPORT_SQL),
    (FC.run_forecast_calibration, FC.FORECAST_CALIBRATION_SQL),
    (FC.run_knockout_win_prob, FC.KNOCKOUT_WIN_PROB_SQL),
    (FC.run_outcome_long, FC.OUTCOME_LONG_SQL),
    (FC.run_forecast_coverage, FC.FORECAST_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, duck_odd, job, sql):
    assert_matches_sql(job(spark, data_dir("odd")), duck_odd, sql)


def test_late_forecasts_of_unplayed_matches_count_as_late(spark):
    import datetime as dt
    day = dt.date(2020, 5, 2)
    results = spark.createDataFrame([(1, day, "A", "B", None, None), (2, None, "A", "B", 1, 0), (3, day, "A", "B", 1, 0)],
                                    "match_id long, date date, home_team string, away_team string, home_score int, away_score int")
    forecasts = spark.createDataFrame([(i, i, "x", dt.datetime(2020, 5, 3), 0.2, 0.3, 0.5) for i in (1, 2, 3, 4)],
                                      "forecast_id long, match_id long, forecaster string, issued_at timestamp, p_away double, p_draw double, p_home double")
    row = FC.forecast_coverage(forecasts, results).first()
    assert (row.forecasts, row.late, row.unplayed, row.usable) == (4, 2, 3, 0)
