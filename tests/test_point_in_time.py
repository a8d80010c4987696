import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchside.operators.ordered import last_known, previous_rows_mean
from pitchside.plans import point_in_time as P
from tests.compare import assert_matches_sql
from tests.conftest import data_dir
from tests.test_ordered import hot_group_rows


def test_matches_duckdb_sql_on_odd_rows(spark, duck_odd):
    assert_matches_sql(P.run_features_at_forecast_time(spark, data_dir("odd")), duck_odd, P.FEATURES_AT_FORECAST_TIME_SQL)


@pytest.mark.parametrize("parts", [1, 23])
def test_last_known_equals_window(spark, parts):
    df = hot_group_rows(spark).withColumn("v", F.when(F.col("match_id") % 9 == 1, F.col("v")))
    got = last_known(df, ["pool", "team"], ["day", "match_id"], "v", "k", partitions=parts)
    w = Window.partitionBy("pool", "team").orderBy("day", "match_id")
    want = df.withColumn("k", F.last("v", ignorenulls=True).over(w))
    assert {(r.match_id, r.k) for r in got.collect()} == {(r.match_id, r.k) for r in want.collect()}


@pytest.mark.parametrize("parts", [1, 40])
def test_mean_with_own_row_equals_window(spark, parts):
    df = hot_group_rows(spark)
    got = previous_rows_mean(df, ["pool", "team"], ["day", "match_id"], {"v": "m"}, 5, partitions=parts, with_own=True)
    w = Window.partitionBy("pool", "team").orderBy("day", "match_id").rowsBetween(-4, 0)
    want = {r.match_id: r.m for r in df.withColumn("m", F.avg("v").over(w)).collect()}
    assert {r.match_id: r.m for r in got.collect()} == pytest.approx(want, abs=1e-12)


def test_results_of_the_day_of_issue_change_nothing(spark):
    schema = "match_id long, pool int, date date, home_team string, away_team string, home_score int, away_score int"
    day = dt.date(2020, 5, 2)
    rows = [(1, 1, dt.date(2020, 5, 1), "A", "B", 2, 0), (3, 1, None, "B", "C", None, None)]
    forecasts = spark.createDataFrame([(7, 3, dt.datetime(2020, 5, 2, 23)), (7, 3, dt.datetime(2020, 5, 2, 23))],
                                      "forecast_id long, match_id long, issued_at timestamp")
    before = P.features_at_forecast_time(forecasts, spark.createDataFrame(rows, schema)).collect()
    after = P.features_at_forecast_time(forecasts, spark.createDataFrame([*rows, (2, 1, day, "B", "C", 5, 0)], schema)).collect()
    assert before == after and len(before) == 1
    assert tuple(before[0])[2:] == (1490.0, 1500.0, 0.0, None, -2.0, None)
