"""Structured Streaming jobs over the result feed and published forecasts.

Every job reads its source as a file stream with a declared schema, keeps its
progress in a checkpoint, and runs with the available-now trigger, so it can be
stopped and restarted at any point. Repeated deliveries are removed with
streaming ``dropDuplicates`` on the change key; the final change of a match is
kept as streaming ``max_by`` state over (recorded_at, change_id), so results do
not depend on delivery order or batch boundaries.

Standings are kept current by differences: keyed state holds the version of each
match that counts, and a change subtracts the old version and adds the new one, so
a micro-batch reads only the matches that it changes.

Ratings are kept current by rating, in each micro-batch, the pools the batch touched,
from the snapshot merged with every change received so far. Their previous content is
replaced through a group-replacement log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.scalars import (day_start_utc, hour_start_utc, is_played, match_points, outcome_label,
                                         predicted_class, utc_date)
from pitchside.operators.cleaning import PLAYED_COLUMNS, distinct_by_key, played_results
from pitchside.operators.elo import elo_ratings, final_ratings
from pitchside.operators.feed import RESULT_COLUMNS, merge_feed
from pitchside.plans.forecasts import PROBS, forecaster_leaderboard, normalised
from pitchside.plans.feed import MERGE_RESULT_FEED_SQL
from pitchside.plans.forecasts import FORECASTER_LEADERBOARD_SQL
from pitchside.plans.ratings import TEAM_RATING_ROWS_SQL, elo_sql
from pitchside.plans.results import LEAGUE_STANDINGS_SQL, standings_positions
from pitchside.session import scratch_dir
from pitchside.sources.schemas import MATCH_FORECASTS, RESULT_FEED
from pitchside.sources.tables import read_table
from pitchside.streaming.logs import (BATCH, latest_groups, latest_rows, path_exists, read_log, run_available, write_batch,
                                      write_groups)

# DuckDB SQL of the final state each stream reaches after the whole input.
STREAM_DEDUP_FEED_SQL = "SELECT DISTINCT * FROM result_feed"

STREAM_FEED_VOLUME_HOURLY_SQL = """
WITH f AS (SELECT DISTINCT change_id, match_id, lower(op) AS op, pool,
                  make_timestamp(epoch_us(recorded_at) // 3600000000 * 3600000000) AS window_start
           FROM result_feed)
SELECT pool, window_start, count(*) AS changes, count(*) FILTER (WHERE op = 'upsert') AS upserts,
       count(*) FILTER (WHERE op = 'delete') AS deletes, count(DISTINCT match_id) AS matches
FROM f GROUP BY pool, window_start
"""

STREAM_LATE_CHANGE_AUDIT_SQL = """
WITH f AS (SELECT DISTINCT change_id, pool, date,
                  CAST(make_timestamp(epoch_us(recorded_at)) AS DATE) AS record_day
           FROM result_feed WHERE date IS NOT NULL)
SELECT pool, record_day, count(*) AS changes, count(*) FILTER (WHERE record_day - date > 7) AS late_7d,
       count(*) FILTER (WHERE record_day - date > 90) AS late_90d, CAST(max(record_day - date) AS INTEGER) AS max_lag_days
FROM f GROUP BY pool, record_day
"""

STREAM_RESULT_FEED_UPSERT_SQL = MERGE_RESULT_FEED_SQL

STREAM_LIVE_STANDINGS_SQL = f"""
WITH merged AS ({MERGE_RESULT_FEED_SQL})
SELECT * FROM ({LEAGUE_STANDINGS_SQL.replace("FROM match_results", "FROM merged")})
"""

STREAM_ELO_RATINGS_SQL = f"""
WITH merged AS ({MERGE_RESULT_FEED_SQL}), e AS ({elo_sql(source="merged")}), t AS ({TEAM_RATING_ROWS_SQL})
SELECT pool, team, arg_max(rating_after, (date, match_id)) AS rating, count(*) AS matches, max(date) AS last_date
FROM t GROUP BY pool, team
"""

STREAM_FORECASTER_SCORES_SQL = FORECASTER_LEADERBOARD_SQL

FINAL_CHANGE_COLUMNS = ["change_id", "op", "pool", "date", "home_team", "away_team", "home_score",
                        "away_score", "tournament", "recorded_at"]


def feed_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The result feed as a stream of delivered Parquet files under ``source`` (a folder
    or a glob), with the declared schema."""
    reader = spark.readStream.schema(RESULT_FEED)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def forecast_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MATCH_FORECASTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _writer(df: DataFrame, checkpoint: str, mode: str):
    return df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)


# ---------------------------------------------------------------- stream_dedup_feed

def dedup_feed(spark: SparkSession, source: str, out: str, checkpoint: str,
               max_files: int | None = None) -> DataFrame:
    """Passes each change on once to an append-only Parquet sink; a repeat in a later
    batch or after a restart is dropped by the deduplication state."""
    s = feed_stream(spark, source, max_files).dropDuplicates(["change_id"])
    run_available(_writer(s, checkpoint, "append").format("parquet").option("path", out))
    return spark.read.schema(RESULT_FEED).parquet(out)


# ---------------------------------------------------------------- stream_feed_volume_hourly

def feed_volume_hourly(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Changes, upserts, deletes and distinct matches per pool and UTC hour of recording.
    Counts and distinct matches are two streaming aggregations after their own
    deduplication; both write upsert logs, joined when read."""
    s = (feed_stream(spark, source, max_files)
         .withColumn("window_start", hour_start_utc("recorded_at"))
         .withColumn("op", F.lower("op")))
    counts = (s.dropDuplicates(["change_id"]).groupBy("pool", "window_start").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("op") == "upsert", 1)).alias("upserts"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("deletes")))
    matches = (s.select("pool", "window_start", "match_id").dropDuplicates(["pool", "window_start", "match_id"])
               .groupBy("pool", "window_start").agg(F.count(F.lit(1)).alias("matches")))
    run_available(_writer(counts, f"{checkpoint}/counts", "update")
                  .foreachBatch(lambda df, bid: write_batch(df, f"{out}/counts", bid)))
    run_available(_writer(matches, f"{checkpoint}/matches", "update")
                  .foreachBatch(lambda df, bid: write_batch(df, f"{out}/matches", bid)))
    return current_feed_volume(spark, out)


def current_feed_volume(spark: SparkSession, out: str) -> DataFrame:
    keys = T.StructType([T.StructField("pool", T.IntegerType()), T.StructField("window_start", T.TimestampType())])
    c = read_log(spark, f"{out}/counts", T.StructType(keys.fields + [
        T.StructField(n, T.LongType()) for n in ("changes", "upserts", "deletes")]))
    m = read_log(spark, f"{out}/matches", T.StructType(keys.fields + [T.StructField("matches", T.LongType())]))
    k = ["pool", "window_start"]
    return latest_rows(c, k).join(latest_rows(m, k), k).select(*k, "changes", "upserts", "deletes", "matches")


# ---------------------------------------------------------------- stream_late_change_audit

def late_change_audit(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Per pool and UTC day of recording: dated changes, and how many came over 7 and 90
    days after the match day, with the largest lag."""
    s = (feed_stream(spark, source, max_files).filter(F.col("date").isNotNull())
         .dropDuplicates(["change_id"])
         .withColumn("record_day", utc_date("recorded_at"))
         .withColumn("lag", F.datediff("record_day", "date")))
    agg = s.groupBy("pool", "record_day").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("lag") > 7, 1)).alias("late_7d"),
        F.count(F.when(F.col("lag") > 90, 1)).alias("late_90d"),
        F.max("lag").cast("int").alias("max_lag_days"))
    run_available(_writer(agg, checkpoint, "update").foreachBatch(lambda df, bid: write_batch(df, out, bid)))
    schema = T.StructType([T.StructField("pool", T.IntegerType()), T.StructField("record_day", T.DateType()),
                           T.StructField("changes", T.LongType()), T.StructField("late_7d", T.LongType()),
                           T.StructField("late_90d", T.LongType()), T.StructField("max_lag_days", T.IntegerType())])
    return latest_rows(read_log(spark, out, schema), ["pool", "record_day"])


# ---------------------------------------------------------------- stream_result_feed_upsert

CHANGE_LOG_SCHEMA = T.StructType([RESULT_FEED["match_id"]] + [RESULT_FEED[c] for c in FINAL_CHANGE_COLUMNS])


def final_change_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Per match, the change with the largest (recorded_at, change_id) received so far."""
    s = feed_stream(spark, source, max_files).withColumn("op", F.lower("op"))
    last = F.max_by(F.struct(*FINAL_CHANGE_COLUMNS), F.struct("recorded_at", "change_id"))
    return s.groupBy("match_id").agg(last.alias("c")).select("match_id", "c.*")


def current_results(snapshot: DataFrame, change_log: DataFrame) -> DataFrame:
    """The results table now: the snapshot merged with the final change of each match."""
    return merge_feed(snapshot, change_log.drop(BATCH))


def result_feed_upsert(spark: SparkSession, snapshot: DataFrame, source: str, out: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Applies the feed to the results table as a stream. Each batch writes the updated
    final changes to the change log; the table is the snapshot merged with that log."""
    run_available(_writer(final_change_stream(spark, source, max_files), checkpoint, "update")
                  .foreachBatch(lambda df, bid: write_batch(df, f"{out}/changes", bid)))
    return current_results(snapshot, read_log(spark, f"{out}/changes", CHANGE_LOG_SCHEMA))


# ---------------------------------------------------------------- stream_live_standings

#: A version of a match. Of all versions, the largest by the first three columns counts; those of the feed come after
#: the snapshot's. One that isn't played, or is deleted, doesn't enter the standings and has no values.
VERSION = ["from_feed", "recorded", "change_id", "played", "pool", "season", "home_team", "away_team", "home_score", "away_score"]
RECORD = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points"]


def _match_versions(rows: DataFrame, from_feed: bool) -> DataFrame:
    """``match_id`` and the columns of VERSION for result rows or feed changes."""
    counts = F.coalesce(is_played() & (F.lower("op") != "delete" if from_feed else F.lit(True)), F.lit(False))
    value = lambda column, none: F.when(counts, column).otherwise(F.lit(none))
    return rows.select(
        "match_id", F.lit(int(from_feed)).alias("from_feed"), F.unix_micros("recorded_at").alias("recorded"),
        (F.col("change_id") if from_feed else F.lit(0).cast("long")).alias("change_id"), counts.alias("played"),
        value(F.col("pool"), 0).alias("pool"), value(F.year("date"), 0).alias("season"),
        *[value(F.col(c), "").alias(c) for c in ("home_team", "away_team")],
        *[value(F.col(c), 0).alias(c) for c in ("home_score", "away_score")])


def _changed_versions(versions: DataFrame) -> DataFrame:
    """The version of each match that a batch replaces, with ``sign`` -1, and the one that counts now, with 1.

    The state holds all versions of a match with the time of the batch that brought them, which is the same when a batch
    is repeated. What counted before this batch is the largest version of earlier ones."""
    held = versions.withColumn("arrived", F.current_timestamp()).groupBy("match_id").agg(
        F.collect_set(F.struct(*VERSION, "arrived")).alias("versions"))
    now = F.array_max(F.transform("versions", lambda v: v["arrived"]))
    both = held.withColumn("now", now).select(F.array_max("versions").alias("new"), F.array_max(
        F.filter("versions", lambda v: v["arrived"] < F.col("now"))).alias("old"))
    change = lambda c: F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    signed = lambda sign, name: F.struct(F.lit(sign).alias("sign"), *[F.col(f"{name}.{c}").alias(c) for c in VERSION])
    return (both.where(~(change("from_feed") & change("recorded") & change("change_id")))
            .select(F.inline(F.array(signed(-1, "old"), signed(1, "new")))).where("played"))


def _record_differences(versions: DataFrame) -> DataFrame:
    """What signed versions of matches add to the record of each team in its season."""
    team = lambda own, other: F.struct(F.col(f"{own}_team").alias("team"), F.col(f"{own}_score").alias("gf"), F.col(f"{other}_score").alias("ga"))
    sides = versions.select("pool", "season", "sign", F.inline(F.array(team("home", "away"), team("away", "home"))))
    gf, ga = F.col("gf"), F.col("ga")
    values = [F.lit(1), (gf > ga).cast("int"), (gf == ga).cast("int"), (gf < ga).cast("int"), gf, ga, gf - ga, match_points(gf, ga)]
    return sides.groupBy("pool", "season", "team").agg(
        *[F.sum(F.col("sign") * value).cast("long").alias(name) for name, value in zip(RECORD, values)])


def live_standings(spark: SparkSession, snapshot: DataFrame, source: str, out: str, checkpoint: str,
                   max_files: int | None = None) -> DataFrame:
    """League standings kept current while the feed streams in.

    The snapshot enters the state as a stream of its own when the query first starts. Each batch writes its differences
    to a log, which ``current_standings`` sums up. The state holds a row for each match: on a cluster, use the RocksDB state store."""
    seed = f"{out}/snapshot"
    if not path_exists(spark, f"{checkpoint}/metadata"):
        distinct_by_key(_match_versions(snapshot, from_feed=False), "match_id").write.mode("overwrite").parquet(seed)
    from_feed = _match_versions(feed_stream(spark, source, max_files), from_feed=True)
    changed = _changed_versions(spark.readStream.schema(from_feed.schema).parquet(seed).unionByName(from_feed))
    run_available(_writer(changed, checkpoint, "update").foreachBatch(
        lambda df, bid: write_batch(_record_differences(df), f"{out}/differences", bid)))
    return current_standings(spark, out)


def current_standings(spark: SparkSession, out: str) -> DataFrame:
    """The league table of every season from the differences so far; a team without matches left has no row."""
    schema = T.StructType([T.StructField("pool", T.IntegerType()), T.StructField("season", T.IntegerType()),
                           T.StructField("team", T.StringType()), *[T.StructField(c, T.LongType()) for c in RECORD]])
    total = read_log(spark, f"{out}/differences", schema).groupBy("pool", "season", "team").agg(*[F.sum(c).alias(c) for c in RECORD])
    return standings_positions(total.where(F.col("played") > 0))


# ---------------------------------------------------------------- stream_elo_ratings

def _touched_versions(snapshot: DataFrame, log: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
    """Old and new versions of the matches changed in this batch (old: the merged state
    before the batch; new: the batch's final changes that are not deletes)."""
    ids = batch.select("match_id").distinct()
    before = merge_feed(snapshot.join(ids, "match_id", "left_semi"),
                        log.filter(F.col(BATCH) < batch_id).join(ids, "match_id", "left_semi").drop(BATCH))
    new = batch.filter(F.col("op") != "delete").select(*[c for c in PLAYED_COLUMNS])
    return before.select(*PLAYED_COLUMNS).unionByName(new)


def _group_refresh(spark: SparkSession, snapshot: DataFrame, source: str, out: str, checkpoint: str,
                   groups: list[str], group_of, compute, max_files: int | None) -> None:
    """Runs the final-change stream; after each batch, recomputes ``compute`` on the
    current results for the groups touched by the batch and replaces them in the log.

    The snapshot's played rows are first written in order of their pools, so a batch reads
    little more than the pools it touched, while the number of files does not grow with that of the pools."""
    changes, table, by_pool = f"{out}/changes", f"{out}/groups", f"{out}/snapshot"
    played = played_results(snapshot, RESULT_COLUMNS)
    played.repartitionByRange("pool", "match_id").sortWithinPartitions("pool").write.mode("overwrite").parquet(by_pool)
    snap = spark.read.parquet(by_pool).select(*RESULT_COLUMNS)
    initial = snap.select(*PLAYED_COLUMNS)
    write_groups(compute(initial), group_of(initial).distinct(), table, -1)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)
        # Continue from the written log, so the refresh plan does not depend on the stream's plan.
        log = read_log(spark, changes, CHANGE_LOG_SCHEMA).filter(F.col(BATCH) <= batch_id)
        this = log.filter(F.col(BATCH) == batch_id).drop(BATCH)
        touched = group_of(_touched_versions(snap, log, this, batch_id)).distinct()
        pools = [r[0] for r in touched.select("pool").distinct().collect()]
        if not pools:
            return
        in_pools = snap.filter(F.col("pool").isin(pools))
        current = played_results(merge_feed(in_pools, log.drop(BATCH)).select(*PLAYED_COLUMNS))
        affected = group_of(current, keep=True).join(touched, groups, "left_semi").select(*PLAYED_COLUMNS)
        write_groups(compute(affected), touched, table, batch_id)

    run_available(_writer(final_change_stream(spark, source, max_files), checkpoint, "update")
                  .foreachBatch(on_batch))

def _pool_groups(df: DataFrame, keep: bool = False) -> DataFrame:
    return df if keep else df.select("pool")


RATINGS_SCHEMA = T.StructType([
    T.StructField("pool", T.IntegerType()), T.StructField("team", T.StringType()),
    T.StructField("rating", T.DoubleType()), T.StructField("matches", T.LongType()),
    T.StructField("last_date", T.DateType()), T.StructField("_marker", T.BooleanType()),
])


def live_elo_ratings(spark: SparkSession, snapshot: DataFrame, source: str, out: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Current Elo ratings kept up to date while the feed streams in; a correction of
    an old match re-rates its whole pool."""
    _group_refresh(spark, snapshot, source, out, checkpoint, ["pool"], _pool_groups,
                   lambda played: final_ratings(elo_ratings(played)), max_files)
    return latest_groups(read_log(spark, f"{out}/groups", RATINGS_SCHEMA), ["pool"])


# ---------------------------------------------------------------- stream_forecaster_scores

FORECAST_LOG_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("forecaster", T.StringType()),
    T.StructField("forecast_id", T.LongType()), T.StructField("issued_at", T.TimestampType()),
    T.StructField("result", T.IntegerType()),
    *[T.StructField(p, T.DoubleType()) for p in PROBS],
])


def forecaster_scores(spark: SparkSession, results: DataFrame, source: str, out: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Forecaster leaderboard kept current as forecasts stream in. The stream is joined
    with the static played results; the latest counted forecast per (match, forecaster)
    is streaming ``max_by`` state, so a revision replaces its earlier contribution."""
    played = played_results(results, ["match_id", "date", "home_score", "away_score"])
    has = F.col("p_away").isNotNull() & F.col("p_draw").isNotNull() & F.col("p_home").isNotNull()
    s = (forecast_stream(spark, source, max_files).filter(has).join(played, "match_id")
         .filter(F.col("issued_at") < day_start_utc("date"))
         .withColumn("result", outcome_label("home_score", "away_score")))
    last = F.max_by(F.struct("forecast_id", "issued_at", "result", *PROBS), F.struct("issued_at", "forecast_id"))
    latest = s.groupBy("match_id", "forecaster").agg(last.alias("l")).select("match_id", "forecaster", "l.*")
    run_available(_writer(latest, checkpoint, "update").foreachBatch(lambda df, bid: write_batch(df, out, bid)))
    return current_forecaster_scores(spark, out)


def current_forecaster_scores(spark: SparkSession, out: str) -> DataFrame:
    counted = latest_rows(read_log(spark, out, FORECAST_LOG_SCHEMA), ["match_id", "forecaster"])
    counted = normalised(counted).withColumn("predicted", predicted_class(*PROBS))
    return forecaster_leaderboard(counted)


# ---------------------------------------------------------------- entry points

def _feed_glob(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/result_feed*.parquet"


def run_stream_dedup_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "stream_dedup_feed")
    return dedup_feed(spark, _feed_glob(base_dir), f"{work}/out", f"{work}/checkpoint")


def run_stream_feed_volume_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "stream_feed_volume_hourly")
    return feed_volume_hourly(spark, _feed_glob(base_dir), f"{work}/out", f"{work}/checkpoint")


def run_stream_late_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "stream_late_change_audit")
    return late_change_audit(spark, _feed_glob(base_dir), f"{work}/out", f"{work}/checkpoint")


def run_stream_result_feed_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "stream_result_feed_upsert")
    snapshot = read_table(spark, base_dir, "match_results")
    return result_feed_upsert(spark, snapshot, _feed_glob(base_dir), f"{work}/out", f"{work}/checkpoint").select(
        *RESULT_COLUMNS)


def run_stream_live_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "stream_live_standings")
    snapshot = read_table(spark, base_dir, "match_results")
    return live_standings(spark, snapshot, _feed_glob(base_dir), f"{work}/out", f"{work}/checkpoint")


def run_stream_elo_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "stream_elo_ratings")
    snapshot = read_table(spark, base_dir, "match_results")
    return live_elo_ratings(spark, snapshot, _feed_glob(base_dir), f"{work}/out", f"{work}/checkpoint")


def run_stream_forecaster_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "stream_forecaster_scores")
    results = read_table(spark, base_dir, "match_results")
    source = f"{base_dir.rstrip('/')}/match_forecasts*.parquet"
    return forecaster_scores(spark, results, source, f"{work}/out", f"{work}/checkpoint")
