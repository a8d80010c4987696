import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitchside.operators.cleaning import played_results
from pitchside.operators.elo import elo_ratings, final_ratings
from pitchside.operators.feed import RESULT_COLUMNS, merge_feed
from pitchside.sources.tables import read_table
from pitchside.streaming import feed_streams as S
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.conftest import data_dir

BASE = data_dir("odd")


def deliver(spark, table, parts, folder, seed=1):
    """Writes the table as ``parts`` files in a shuffled order, one file per part."""
    df = read_table(spark, BASE, table).withColumn("_part", F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(parts)))
    for p in range(parts):
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(parts)]


@pytest.fixture(scope="module")
def feed_files(spark):
    folder = tempfile.mkdtemp(prefix="feed-", dir=os.environ.get("TMPDIR", "/tmp"))
    return deliver(spark, "result_feed", 4, folder)


def landing(files, k):
    """A landing folder holding the first ``k`` delivered files."""
    land = tempfile.mkdtemp(prefix="landing-")
    for i, f in enumerate(files[:k]):
        src = [x for x in os.listdir(f) if x.endswith(".parquet")][0]
        os.link(os.path.join(f, src), os.path.join(land, f"{i:03d}.parquet"))
    return land


def add_files(land, files, start):
    for i, f in enumerate(files[start:], start=start):
        src = [x for x in os.listdir(f) if x.endswith(".parquet")][0]
        os.link(os.path.join(f, src), os.path.join(land, f"{i:03d}.parquet"))


def two_phase(files, run):
    """Runs a stream on half the files, stops, delivers the rest and resumes."""
    work = tempfile.mkdtemp(prefix="stream-")
    land = landing(files, 2)
    run(land, f"{work}/out", f"{work}/cp")
    add_files(land, files, 2)
    return run(land, f"{work}/out", f"{work}/cp")


def test_dedup_delivers_each_change_once_across_restart(spark, duck_odd, feed_files):
    out = two_phase(feed_files, lambda land, o, c: S.dedup_feed(spark, land, o, c, max_files=1))
    assert_matches_sql(out, duck_odd, S.STREAM_DEDUP_FEED_SQL)


def test_hourly_volume(spark, duck_odd, feed_files):
    out = two_phase(feed_files, lambda land, o, c: S.feed_volume_hourly(spark, land, o, c, max_files=1))
    assert_matches_sql(out, duck_odd, S.STREAM_FEED_VOLUME_HOURLY_SQL)


def test_late_change_audit(spark, duck_odd, feed_files):
    out = two_phase(feed_files, lambda land, o, c: S.late_change_audit(spark, land, o, c, max_files=1))
    assert_matches_sql(out, duck_odd, S.STREAM_LATE_CHANGE_AUDIT_SQL)


def test_upsert_equals_batch_merge(spark, duck_odd, feed_files):
    snap = read_table(spark, BASE, "match_results")
    out = two_phase(feed_files, lambda land, o, c: S.result_feed_upsert(spark, snap, land, o, c, max_files=1))
    assert_matches_sql(out.select(*RESULT_COLUMNS), duck_odd, S.STREAM_RESULT_FEED_UPSERT_SQL)


def test_live_standings_equal_batch(spark, duck_odd, feed_files):
    snap = read_table(spark, BASE, "match_results")
    out = two_phase(feed_files, lambda land, o, c: S.live_standings(spark, snap, land, o, c, max_files=1))
    assert_matches_sql(out, duck_odd, S.STREAM_LIVE_STANDINGS_SQL)


def test_live_elo_equals_batch(spark, feed_files):
    snap = read_table(spark, BASE, "match_results")
    out = two_phase(feed_files, lambda land, o, c: S.live_elo_ratings(spark, snap, land, o, c, max_files=2))
    feed = read_table(spark, BASE, "result_feed")
    want = final_ratings(elo_ratings(played_results(merge_feed(snap, feed))))
    cols = ["pool", "team", "rating", "matches", "last_date"]
    assert_rows_equal(rows_of(out, cols), rows_of(want, cols), tol=1e-9)


def test_live_elo_writes_few_files_for_many_pools(spark, tmp_path, feed_files):
    """The number of snapshot files follows that of the partitions, whatever the number of pools."""
    one = read_table(spark, BASE, "match_results").where("home_score is not null and away_score is not null and date is not null "
                                                         "and home_team <> away_team").limit(1)
    snap = spark.range(3000).join(one.drop("match_id")).select(F.col("id").alias("match_id"), *[
        (F.col("id") % 300).cast("int").alias(c) if c == "pool" else c for c in one.columns if c != "match_id"])
    out = S.live_elo_ratings(spark, snap, landing(feed_files, 0), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert out.count() == 600
    files = [f for _, _, names in os.walk(tmp_path / "out" / "snapshot") for f in names if f.endswith(".parquet")]
    assert 0 < len(files) <= 8


def test_forecaster_scores_equal_batch_leaderboard(spark, duck_odd):
    folder = tempfile.mkdtemp(prefix="forecasts-")
    files = deliver(spark, "match_forecasts", 3, folder, seed=5)
    results = read_table(spark, BASE, "match_results")
    out = two_phase(files, lambda land, o, c: S.forecaster_scores(spark, results, land, o, c, max_files=1))
    assert_matches_sql(out, duck_odd, S.STREAM_FORECASTER_SCORES_SQL)


def test_live_standings_follow_moved_and_deleted_matches(spark, tmp_path):
    import datetime as dt
    from pitchside.sources.schemas import MATCH_RESULTS, RESULT_FEED

    def ts(day):
        return dt.datetime(2021, 1, day)

    snap = spark.createDataFrame([
        (1, 0, dt.date(2020, 5, 1), "A", "B", 2, 0, "Cup", None, False, ts(1), None),
        (2, 0, dt.date(2020, 6, 1), "A", "C", 1, 1, "Cup", None, False, ts(1), None),
        (3, 1, dt.date(2020, 6, 1), "D", "E", 0, 1, "Cup", None, False, ts(1), None)], MATCH_RESULTS)
    first = spark.createDataFrame([
        # Moves match 1 to pool 1 and to the 2021 season.
        (10, 1, "upsert", 1, dt.date(2021, 2, 1), "A", "B", 2, 0, "Cup", ts(5))], RESULT_FEED)
    second = spark.createDataFrame([
        (11, 2, "DELETE", 0, None, None, None, None, None, None, ts(6)),
        # An older change delivered late must not override change 10.
        (9, 1, "upsert", 0, dt.date(2020, 5, 1), "A", "B", 0, 3, "Cup", ts(2))], RESULT_FEED)
    land = tmp_path / "land"
    first.coalesce(1).write.parquet(str(land / "a"))
    work = tmp_path / "work"

    def run():
        return S.live_standings(spark, snap, str(land / "*"), str(work / "out"), str(work / "cp"), max_files=1)

    run()
    second.coalesce(1).write.parquet(str(land / "b"))
    got = {(r.pool, r.season, r.team): (r.played, r.points) for r in run().collect()}
    assert got == {(1, 2021, "A"): (1, 3), (1, 2021, "B"): (1, 0),
                   (1, 2020, "D"): (1, 0), (1, 2020, "E"): (1, 3)}


def test_standings_batches_hold_only_changed_matches(spark, tmp_path):
    import datetime as dt
    from pitchside.sources.schemas import MATCH_RESULTS, RESULT_FEED

    at = dt.datetime(2021, 1, 1)
    snap = spark.createDataFrame([(i, 0, dt.date(2020, 5, 1), f"A{i}", f"B{i}", 2, 0, "Cup", None, False, at, None)
                                  for i in range(50)], MATCH_RESULTS)
    land, work = tmp_path / "land", tmp_path / "work"
    args = (str(land / "*"), str(work / "out"), str(work / "cp"))

    def deliver_change(name, *rows):
        changes = [(c, m, "upsert", 0, dt.date(2020, 5, 1), f"A{m}", f"B{m}", *score, "Cup", at) for c, m, score in rows]
        spark.createDataFrame(changes, RESULT_FEED).coalesce(1).write.parquet(str(land / name))

    deliver_change("a", (1, 7, (0, 0)))
    S.live_standings(spark, snap, *args)
    batches = set(os.listdir(work / "out" / "differences"))
    deliver_change("b", (2, 8, (0, 1)), (1, 7, (0, 0)))  # the second one is delivered again
    # The snapshot is in the state by now, so what is passed here no longer matters.
    table = {r.team: (r.won, r.drawn, r.lost, r.points) for r in S.live_standings(spark, snap.limit(0), *args).collect()}
    new, = set(os.listdir(work / "out" / "differences")) - batches
    changed = spark.read.parquet(str(work / "out" / "differences" / new)).collect()
    assert {r.team: (r.played, r.points) for r in changed} == {"A8": (0, -3), "B8": (0, 3)}
    assert len(table) == 100
    assert [table[t] for t in ("A6", "A7", "B7", "A8", "B8")] == [(1, 0, 0, 3), (0, 1, 0, 1), (0, 1, 0, 1), (0, 0, 1, 0), (1, 0, 0, 3)]
