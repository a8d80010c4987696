import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchside.plans import features as FT
from pitchside.plans.ratings import rate_and_rank
from pitchside.sources.schemas import MATCH_RESULTS, MATCHES
from tests.compare import assert_matches_sql, rows_of, assert_rows_equal
from tests.conftest import data_dir
from tests.test_ratings import GOLDEN


def golden_results(spark):
    rows = [(m, 0, dt.date.fromisoformat(d), h, a, hs, as_, "Cup", None, False,
             dt.datetime(2001, 1, 1), None) for m, d, h, a, hs, as_, _, _ in GOLDEN]
    return spark.createDataFrame(rows, MATCH_RESULTS)


# Training rows before imputation: match, home rank, away rank, forms, label.
GOLDEN_TRAINING = [
    (2, -2.0, None, None, None, None, 1),
    (3, -3.0, 1.0, None, 0.0, None, 0),
    (4, 3.0, 3.0, 1.0, 3.0, 0.0, 0),
    (5, 3.0, 1.5, 0.5, 1.0, -1.5, 1),
    (6, -1.0, 2.0, 4 / 3, 0.5, 2 / 3, 0),
    (7, 2.0, 1.75, 2 / 3, 0.75, -1.0, 2),
    (8, -2.0, 0.5, 2.0, -1.0, 0.8, 2),
    (9, 0.0, 1.4, 4 / 3, 0.0, 0.0, 2),
]


def test_golden_training_table(spark):
    got = {r.match_id: r for r in FT.training_table_from_results(golden_results(spark)).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6, 7, 8, 9]
    for m, gap, hf, af, hg, ag, res in GOLDEN_TRAINING:
        r = got[m]
        assert r.rank_gap == gap and r.result == res
        assert r.home_form == pytest.approx(1.0 if hf is None else hf)
        assert r.away_form == pytest.approx(1.0 if af is None else af)
        assert r.home_goal_diff_form == pytest.approx(0.0 if hg is None else hg)
        assert r.away_goal_diff_form == pytest.approx(0.0 if ag is None else ag)


def test_golden_latest_form(spark):
    got = {r.team: (r.form_pts_last5, r.avg_goal_diff_last5, r.team_rank)
           for r in FT.latest_form(FT.form_log_from_results(golden_results(spark))).collect()}
    assert got["A"] == pytest.approx((1.4, 0.0, 2))
    assert got["B"] == pytest.approx((4 / 3, 0.0, 2))
    assert got["C"] == pytest.approx((0.5, -1.0, 3))


def test_log_has_two_rows_per_match_and_points_sum(spark):
    matches = rate_and_rank(golden_results(spark))
    lg = FT.team_match_log(matches)
    assert lg.count() == 2 * matches.count()
    sums = lg.groupBy("match_id").agg(F.sum("points").alias("p")).collect()
    assert all(r.p in (2, 3) for r in sums)


def test_team_playing_twice_a_day_gives_one_training_row_per_match(spark):
    rows = [(1, 0, dt.date(2005, 1, 1), "A", "B", 1, 0, "Cup", None, False, dt.datetime(2005, 1, 1), None),
            (2, 0, dt.date(2005, 1, 1), "A", "C", 0, 0, "Cup", None, False, dt.datetime(2005, 1, 1), None),
            (3, 0, dt.date(2005, 1, 2), "A", "B", 2, 2, "Cup", None, False, dt.datetime(2005, 1, 1), None)]
    t = {r.match_id: r for r in FT.training_table_from_results(spark.createDataFrame(rows, MATCH_RESULTS)).collect()}
    assert sorted(t) == [1, 2, 3]
    assert t[2].home_form == 3.0 and t[3].home_form == 2.0


def test_fixture_defaults_for_unknown_and_new_teams(spark):
    latest = spark.createDataFrame([(0, "A", None, None, 7), (0, "B", 2.0, 1.0, 3)],
                                   "pool int, team string, form_pts_last5 double, "
                                   "avg_goal_diff_last5 double, team_rank int")
    fx = spark.createDataFrame(
        [(1, 0, dt.datetime(2026, 8, 1), "A", "Z", "Cup"), (2, 0, dt.datetime(2026, 8, 1), "A", "A", "Cup"),
         (3, 0, dt.datetime(2026, 8, 1), "B", None, "Cup"), (4, 0, dt.datetime(2026, 8, 1), "B", "A", "Cup"),
         (4, 0, dt.datetime(2026, 8, 1), "B", "A", "Cup")],
        "fixture_id long, pool int, kickoff timestamp, home_team string, away_team string, tournament string")
    got = {r.fixture_id: r for r in FT.fixture_features(fx, latest).collect()}
    assert sorted(got) == [1, 4]
    assert (got[1].home_form, got[1].home_goal_diff_form, got[1].away_form, got[1].rank_gap) == (1.0, 0.0, 1.5, 93.0)
    assert (got[1].home_known, got[1].away_known) == (True, False)
    assert (got[4].home_form, got[4].away_form, got[4].rank_gap) == (2.0, 1.0, 4.0)


def test_streaks_on_small_history(spark):
    rows = [(i, 0, dt.date(2000, 1, i), "A", "B", hs, as_)
            for i, (hs, as_) in enumerate([(1, 0), (2, 0), (0, 0), (1, 0), (1, 0), (0, 1)], start=1)]
    df = spark.createDataFrame(rows, "match_id long, pool int, date date, home_team string, away_team string, "
                                     "home_score int, away_score int")
    got = {r.team: r for r in FT.team_streaks(df).collect()}
    a, b = got["A"], got["B"]
    assert (a.longest_win_run, a.win_run_from, a.win_run_to) == (2, dt.date(2000, 1, 1), dt.date(2000, 1, 2))
    assert (a.longest_unbeaten_run, a.unbeaten_run_to) == (5, dt.date(2000, 1, 5))
    assert (b.longest_win_run, b.win_run_from) == (1, dt.date(2000, 1, 6))
    assert (b.longest_unbeaten_run, b.unbeaten_run_from, b.unbeaten_run_to) == (1, dt.date(2000, 1, 3), dt.date(2000, 1, 3))


def test_csv_round_trip_keeps_awkward_strings(spark, tmp_path):
    rows = [(1, 0, dt.date(2005, 1, 1), 'Quote "Town"', "Comma, City", 1, 0, 1, 2, "Cup  "),
            (2, 0, dt.date(2005, 1, 2), "Árbol", "", None, 0, 2, 1, None),
            (3, 1, None, " lead", "multi\nline", 2, 2, 1, 1, "x")]
    df = spark.createDataFrame(rows, MATCHES)
    back = FT.export_matches_csv(df, str(tmp_path / "out"))
    assert [r.match_id for r in back.collect()] == [1, 2, 3]
    assert_rows_equal(rows_of(back, MATCHES.fieldNames()), rows, tol=0)


CASES = [
    (FT.run_team_match_log, FT.TEAM_MATCH_LOG_SQL),
    (FT.run_rolling_form, FT.ROLLING_FORM_SQL),
    (FT.run_latest_form, FT.LATEST_FORM_SQL),
    (FT.run_training_table, FT.TRAINING_TABLE_SQL),
    (FT.run_team_list, FT.TEAM_LIST_SQL),
    (FT.run_rank_gap_outcome_table, FT.RANK_GAP_OUTCOME_TABLE_SQL),
    (FT.run_fixture_features, FT.FIXTURE_FEATURES_SQL),
    (FT.run_form_as_of_date, FT.FORM_AS_OF_DATE_SQL),
    (FT.run_team_streaks, FT.TEAM_STREAKS_SQL),
    (FT.run_build_team_match_features, FT.BUILD_TEAM_MATCH_FEATURES_SQL),
    (FT.run_export_matches_csv, FT.EXPORT_MATCHES_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, duck_odd, job, sql):
    assert_matches_sql(job(spark, data_dir("odd")), duck_odd, sql)


def test_jobs_without_ranks_rate_nothing(spark, monkeypatch):
    def rated(*args, **options):
        raise AssertionError("rated")
    monkeypatch.setattr("pitchside.plans.ratings.elo_ratings", rated)
    for job in (FT.run_rolling_form, FT.run_team_list):
        assert job(spark, data_dir("odd")).count() > 0


def test_training_table_is_built_without_names_and_without_sorting(spark):
    form_log = FT.form_log_from_results(golden_results(spark))
    assert not {"opponent", "tournament"} & set(form_log.columns)
    training = FT.training_table(form_log)
    assert training.count() == len(GOLDEN_TRAINING)
    assert "SortAggregate" not in training._jdf.queryExecution().toString()
