import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchside.operators.feed import merge_feed
from pitchside.plans import feed as FD
from pitchside.plans.ratings import rate_and_rank
from pitchside.sources.schemas import MATCH_RESULTS, RESULT_FEED
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.conftest import data_dir

CASES = [
    (FD.run_merge_result_feed, FD.MERGE_RESULT_FEED_SQL),
    (FD.run_feed_change_summary, FD.FEED_CHANGE_SUMMARY_SQL),
    (FD.run_refresh_matches_table, FD.REFRESH_MATCHES_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, duck_odd, job, sql):
    assert_matches_sql(job(spark, data_dir("odd")), duck_odd, sql)


def _ts(day, hour=0):
    return dt.datetime(2020, 1, day, hour)


def small_inputs(spark):
    snap = [(1, 0, dt.date(2020, 1, 1), "A", "B", 1, 0, "Cup", "X", False, _ts(1), "r"),
            (2, 0, dt.date(2020, 1, 2), "A", "C", 0, 0, "Cup", "Y", True, _ts(2), None),
            (3, 1, dt.date(2020, 1, 3), "D", "E", 2, 2, "Cup", None, False, _ts(3), None)]
    feed = [(10, 1, "upsert", 0, dt.date(2020, 1, 1), "A", "B", 3, 0, "Cup", _ts(5)),
            (11, 1, "UPSERT", 0, dt.date(2020, 1, 1), "A", "B", 4, 0, "Cup", _ts(4)),
            (12, 2, "delete", 0, None, None, None, None, None, None, _ts(6)),
            (12, 2, "delete", 0, None, None, None, None, None, None, _ts(6)),
            (13, 4, "upsert", 1, dt.date(2020, 1, 9), "D", "F", None, None, "Cup", _ts(9))]
    return spark.createDataFrame(snap, MATCH_RESULTS), spark.createDataFrame(feed, RESULT_FEED)


def test_merge_semantics_on_small_feed(spark):
    snap, feed = small_inputs(spark)
    got = {r.match_id: r for r in merge_feed(snap, feed).collect()}
    assert sorted(got) == [1, 3, 4]
    assert (got[1].home_score, got[1].city, got[1].remarks, got[1].recorded_at) == (3, "X", "r", _ts(5))
    assert got[3].home_score == 2
    assert (got[4].home_score, got[4].city, got[4].neutral) == (None, None, None)


def test_merge_is_idempotent_and_order_free(spark):
    snap, feed = small_inputs(spark)
    once = merge_feed(snap, feed)
    twice = merge_feed(once, feed)
    shuffled = merge_feed(snap, feed.orderBy(F.rand(3)).repartition(3))
    cols = once.columns
    assert_rows_equal(rows_of(twice, cols), rows_of(once, cols), tol=0)
    assert_rows_equal(rows_of(shuffled, cols), rows_of(once, cols), tol=0)


def test_refresh_equals_full_rerun(spark, tmp_path):
    snap, feed = small_inputs(spark)
    previous = rate_and_rank(snap, min_year=2000)
    out = FD.refresh_matches(previous, merge_feed(snap, feed), spark.createDataFrame([(0,)], "pool int"),
                             min_year=2000)
    full = rate_and_rank(merge_feed(snap, feed), min_year=2000)
    cols = full.columns
    assert_rows_equal(rows_of(out, cols), rows_of(full, cols), tol=0)
