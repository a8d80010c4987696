import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pitchside.operators.cleaning import played_results
from pitchside.operators.goal_model import GoalModel, poisson, score_chances
from pitchside.operators.paired_strengths import season_strengths
from pitchside.plans import goals as G
from pitchside.plans.features import unranked_matches
from pitchside.sources.tables import read_table
from tests.compare import assert_rows_equal, rows_of
from tests.conftest import data_dir

PLAYED = "match_id long, pool int, date date, home_team string, away_team string, home_score int, away_score int"


def expected(a, b):
    return 1 / (1 + 10 ** ((b - a) / 400))


def test_expected_wins_equal_actual_wins(spark):
    played = played_results(read_table(spark, data_dir("odd"), "match_results")).cache()
    rows = season_strengths(played).collect()
    strength = {(r.pool, r.year, r.team): r.strength for r in rows}
    gap = {(r.pool, r.year, r.team): r.score + 0.5 - expected(r.strength, 1500) for r in rows}
    for m in played.collect():
        home, away = (m.pool, m.date.year, m.home_team), (m.pool, m.date.year, m.away_team)
        gap[home] -= expected(strength[home], strength[away])
        gap[away] -= expected(strength[away], strength[home])
    assert len(strength) == len(rows) and max(map(abs, gap.values())) < 1e-8


def test_strengths_of_draws_and_of_unbeaten_teams(spark):
    day = dt.date(2020, 1, 1)
    draws = [(i, 1, day, "A", t, 1, 1) for i, t in enumerate("BCD")]
    # B beats C 500 times, and D and E never meet the others.
    onesided = [(i + 10, 2, day, "B", "C", 3, 0) for i in range(500)] + [(9, 2, day, "D", "E", 0, 1)]
    found = {(r.pool, r.team): r.strength for r in season_strengths(spark.createDataFrame(draws + onesided, PLAYED)).collect()}
    assert {found[1, t] for t in "ABCD"} == {1500.0}
    assert found[2, "B"] - 1500 == pytest.approx(1500 - found[2, "C"]) and 500 * expected(found[2, "C"], found[2, "B"]) < 1
    assert found[2, "E"] > 1500 > found[2, "D"]


def test_poisson_of_small_and_large_numbers(spark):
    cases = [(0, 0.0), (2, 0.0), (0, 1.3), (4, 1.3), (20, 9.0), (21, 9.0), (150, 140.0)]
    rows = spark.createDataFrame(cases, "k int, m double").select("k", "m", poisson("k", "m").alias("p")).collect()
    for k, m, p in rows:
        want = math.exp(k * math.log(m) - m - math.lgamma(k + 1)) if m else float(k == 0)
        assert p == pytest.approx(want, rel=1e-9)


def test_chances_equal_a_sum_over_all_scores(spark):
    rows = spark.createDataFrame([(1.4, 1.1), (0.2, 6.0), (0.0, 0.0), (30.0, 28.0)], "home_expected double, away_expected double")
    for r in score_chances(rows).collect():
        pmf = lambda m: [math.exp(k * math.log(m) - m - math.lgamma(k + 1)) if m else float(k == 0) for k in range(120)]
        h, a = pmf(r.home_expected), pmf(r.away_expected)
        win = sum(x * y for i, x in enumerate(h) for j, y in enumerate(a) if i > j)
        assert r.p_home == pytest.approx(win, abs=1e-8) and r.p_draw == pytest.approx(sum(x * y for x, y in zip(h, a)), abs=1e-8)
        assert r.p_home + r.p_draw + r.p_away == pytest.approx(1, abs=1e-9)
        assert r.p_likely == pytest.approx(max(h) * max(a)) and h[r.likely_home] == pytest.approx(max(h))


def test_model_beats_the_pools_means_on_later_years(spark, tmp_path):
    matches = unranked_matches(read_table(spark, data_dir("sf0.1"), "match_results")).cache()
    rows = G.train_goal_model(matches, str(tmp_path / "model")).collect()
    n = sum(r.matches for r in rows)
    assert n == matches.where("year(date) >= 2022").count()
    mean = lambda c: sum(r[c] * r.matches for r in rows) / n
    assert mean("log_loss") < mean("baseline_log_loss"), (mean("log_loss"), mean("baseline_log_loss"))
    fixtures = spark.createDataFrame([(1, 1, "new", "newer"), (2, 1, "other", "another"), (3, -5, "x", "y"), (4, 1, "x", "x")],
                                     "fixture_id long, pool int, home_team string, away_team string")
    one, two, three = G.forecast_scorelines(fixtures.withColumn("kickoff", F.current_timestamp()).withColumn("tournament", F.lit("t")),
                                            GoalModel.load(spark, str(tmp_path / "model"))).orderBy("fixture_id").collect()
    assert one[4:] == two[4:] and three.home_goals > 0


def test_no_result_without_earlier_matches(spark):
    rows = [(1, 1, dt.date(2023, 1, 1), "A", "B", 1, 0)]
    matches = spark.createDataFrame(rows, PLAYED.replace("_score", "_goals"))
    assert G.backtest_goal_model(matches).collect() == []


def test_matches_of_the_goal_model_are_computed_once(spark):
    results = read_table(spark, data_dir("odd"), "match_results")
    matches = G.goal_matches(results)
    assert "Exchange" not in matches._jdf.queryExecution().toString()
    assert_rows_equal(rows_of(matches, matches.columns), rows_of(unranked_matches(results), matches.columns))
