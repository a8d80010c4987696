import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pitchside.operators.elo import elo_ratings
from pitchside.operators.feed import merge_feed
from pitchside.plans import rating_history as H
from pitchside.sources.schemas import MATCH_RESULTS, RESULT_FEED
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.conftest import data_dir


def test_matches_duckdb_sql_on_odd_rows(spark, duck_odd):
    assert_matches_sql(H.run_update_rating_history(spark, data_dir("odd")), duck_odd, H.UPDATE_RATING_HISTORY_SQL)


def _match(i, pool, year, rnd):
    home, away = rnd.sample("ABCDEF", 2)
    day = dt.date(year, 1, 1) + dt.timedelta(days=rnd.randrange(365))
    return i, pool, day, home, away, rnd.randrange(4), rnd.randrange(4)


def _change(c, op, row):
    return (c, row[0], op, row[1], *(row[2:] if op == "upsert" else [None] * 5), "Cup", dt.datetime(2020, 1, 1) + dt.timedelta(hours=c))


@pytest.fixture
def results(spark):
    rnd = random.Random(4)
    rows = [_match(i, i % 3, 2000 + i % 7, rnd) for i in range(600)]
    return spark.createDataFrame([(*r, "Cup", None, False, dt.datetime(2020, 1, 1), None) for r in rows], MATCH_RESULTS)


def same_as_full_rerun(spark, path, results):
    assert_rows_equal(rows_of(H.rated_matches(spark, path), H.RATED), rows_of(elo_ratings(results.select(*H.PLAYED)), H.RATED), tol=1e-9)


def test_updates_equal_full_reruns_and_leave_earlier_years_unread(spark, tmp_path, results):
    path = str(tmp_path / "history")
    H.start_rating_history(results, path)
    rows = {r.match_id: tuple(r)[:7] for r in results.collect()}
    late = [r for r in rows.values() if r[1] == 0 and r[2].year == 2005][0]
    moved = [r for r in rows.values() if r[1] == 1 and r[2].year == 2006][0]
    feeds = [
        [_change(1, "upsert", late[:5] + (9, 0)), _change(2, "delete", moved)],
        [_change(3, "upsert", moved[:1] + (2, dt.date(2004, 2, 1), "A", "new", 1, 0)), _change(3, "upsert", moved[:1] + (2, dt.date(2004, 2, 1), "A", "new", 1, 0))],
        [_change(4, "upsert", (9000, 7, dt.date(2001, 1, 1), "X", "Y", 2, 2))],
    ]
    for number, (feed, first) in enumerate(zip(feeds, (2005, 2004, 2001)), 1):
        feed = spark.createDataFrame(feed, RESULT_FEED)
        results = merge_feed(results, feed)
        # Matches before the first touched year are missing here, so the update can't depend on them.
        assert H.update_rating_history(results.where(F.year("date") >= first), feed, path) == number
        same_as_full_rerun(spark, path, results)
    assert {r.pool: r.first_year for r in spark.read.parquet(f"{path}/spans/version=1").collect()} == {0: 2005, 1: 2006}


def test_interrupted_update_is_repeated_and_an_empty_feed_changes_nothing(spark, tmp_path, results):
    path = str(tmp_path / "history")
    H.start_rating_history(results, path)
    assert H.update_rating_history(results, spark.createDataFrame([], RESULT_FEED), path) == 0
    # An update that stopped before its last step leaves rated rows without a list of what they replace.
    results.select(*H.PLAYED, *[F.lit(0.0).alias(c) for c in H.RATED[7:]]).withColumn("year", F.year("date")).write.parquet(f"{path}/rated/version=1")
    same_as_full_rerun(spark, path, results)
    feed = spark.createDataFrame([_change(1, "delete", next(tuple(r) for r in results.collect()))], RESULT_FEED)
    merged = merge_feed(results, feed)
    assert H.update_rating_history(merged, feed, path) == 1
    same_as_full_rerun(spark, path, merged)
