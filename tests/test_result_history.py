import datetime as dt

from pitchside.operators.feed import merge_feed
from pitchside.plans import result_history as H
from pitchside.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.conftest import data_dir


def test_matches_duckdb_sql_on_odd_rows(spark, duck_odd):
    assert_matches_sql(H.run_build_result_history(spark, data_dir("odd")), duck_odd, H.RESULT_HISTORY_SQL)


def test_past_and_present_results_are_restored(spark):
    results, feed = (read_table(spark, data_dir("odd"), t) for t in ("match_results", "result_feed"))
    history = H.result_history(results, feed).cache()
    columns = ["match_id", *H.VERSION_COLUMNS]
    now = H.results_at(history, dt.datetime(2100, 1, 1))
    assert_rows_equal(rows_of(now, columns), rows_of(merge_feed(results, feed), columns))
    # At any time, a match has one version at most.
    for year in (2005, 2015, 2026):
        then = H.results_at(history, dt.datetime(year, 3, 1))
        assert then.count() == then.select("match_id").distinct().count()


def test_deleted_and_restored_match(spark):
    at = lambda day: dt.datetime(2020, 1, day)
    results = spark.createDataFrame([(1, 1, dt.date(2020, 1, 1), "A", "B", 1, 0, "t", at(9))],
                                    "match_id long, pool int, date date, home_team string, away_team string, home_score int, away_score int, tournament string, recorded_at timestamp")
    change = lambda i, op, goals, day: (i, 1, op, 1, dt.date(2020, 1, 1), "A", "B", goals, 0, "t", at(day))
    feed = spark.createDataFrame([change(3, "UPSERT", 3, 8), change(1, "upsert", 2, 5), change(2, "Delete", None, 6), change(1, "upsert", 2, 5)],
                                 "change_id long, match_id long, op string, pool int, date date, home_team string, away_team string, home_score int, away_score int, tournament string, recorded_at timestamp")
    rows = H.result_history(results, feed).orderBy("version").collect()
    assert [(r.version, r.home_score, r.valid_from, r.valid_to) for r in rows] == [
        (1, 1, at(5), at(5)), (2, 2, at(5), at(6)), (3, 3, at(8), None)]
