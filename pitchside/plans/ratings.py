"""Elo-based jobs: ratings per match, current ratings, yearly ranks, the rated
matches table and analyses of Elo as a predictor.

Ratings are computed once per job by :func:`pitchside.operators.elo.elo_ratings`
(ordered segments, exact). Everything downstream is built-in aggregation.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.scalars import ELO_K, ELO_START, expected_score, match_points
from pitchside.operators.cleaning import distinct_by_key, played_results
from pitchside.operators.elo import elo_ratings, final_ratings, rating_columns, team_rating_rows
from pitchside.operators.ordered import positions_in_group
from pitchside.operators.topk import top_k_per_group
from pitchside.plans.results import PLAYED_ROWS_SQL
from pitchside.session import checkpoint_root, scratch_dir
from pitchside.sources.schemas import MATCHES
from pitchside.sources.tables import read_parquet, read_table, replace_table

log = logging.getLogger(__name__)

MIN_YEAR = 2002
K_SWEEP = (10, 20, 30, 40, 60)
PLAYED = ["match_id", "pool", "date", "home_team", "away_team", "home_score", "away_score"]


def elo_sql(k: float = ELO_K, source: str = "match_results") -> str:
    """Elo in DuckDB, for checking: a recursive walk per pool over a list of team ratings."""
    played = PLAYED_ROWS_SQL.replace("FROM match_results", f"FROM {source}")
    return f"""
WITH RECURSIVE played AS ({played}),
teams AS (
  SELECT pool, team, row_number() OVER (PARTITION BY pool ORDER BY team) AS ti
  FROM (SELECT pool, home_team AS team FROM played UNION SELECT pool, away_team FROM played)),
seq AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.pool ORDER BY p.date, p.match_id) AS rn,
         th.ti AS hi, ta.ti AS ai,
         CASE WHEN home_score > away_score THEN 1.0 WHEN home_score = away_score THEN 0.5
              ELSE 0.0 END::DOUBLE AS act
  FROM played p JOIN teams th ON th.pool = p.pool AND th.team = p.home_team
                JOIN teams ta ON ta.pool = p.pool AND ta.team = p.away_team),
r(pool, rn, state, match_id, home_elo, away_elo) AS (
  SELECT pool, 0::BIGINT, list_transform(range(count(*)), lambda x: {ELO_START}::DOUBLE),
         NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE
  FROM teams GROUP BY pool
  UNION ALL
  SELECT s.pool, s.rn,
         list_transform(r.state, lambda x, i:
            CASE WHEN i = s.hi THEN x + {k} * (s.act - 1.0 / (1.0 + pow(10.0, (r.state[s.ai] - r.state[s.hi]) / 400.0)))
                 WHEN i = s.ai THEN x - {k} * (s.act - 1.0 / (1.0 + pow(10.0, (r.state[s.ai] - r.state[s.hi]) / 400.0)))
                 ELSE x END),
         s.match_id, r.state[s.hi], r.state[s.ai]
  FROM r JOIN seq s ON s.pool = r.pool AND s.rn = r.rn + 1),
rated AS (
  SELECT p.match_id, p.pool, p.date, p.home_team, p.away_team, p.home_score, p.away_score,
         r.home_elo, r.away_elo,
         {k} * (CASE WHEN p.home_score > p.away_score THEN 1.0 WHEN p.home_score = p.away_score THEN 0.5 ELSE 0.0 END
                - 1.0 / (1.0 + pow(10.0, (r.away_elo - r.home_elo) / 400.0))) AS delta
  FROM r JOIN played p USING (match_id))
SELECT match_id, pool, date, home_team, away_team, home_score, away_score, home_elo, away_elo,
       home_elo + delta AS home_elo_post, away_elo - delta AS away_elo_post
FROM rated
"""


def _played(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    return played_results(read_table(spark, base_dir, "match_results"), PLAYED + (extra or []))


# ---------------------------------------------------------------- elo_ratings

ELO_RATINGS_SQL = f"""
WITH e AS ({elo_sql()})
SELECT match_id, pool, date, home_team, away_team, home_score, away_score, home_elo, away_elo FROM e
"""


def run_elo_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pre-match ratings of both teams for every played match, full history per pool."""
    rated = elo_ratings(_played(spark, base_dir))
    return rated.select(*PLAYED, "home_elo", "away_elo")


# ---------------------------------------------------------------- elo_rating_changes

ELO_RATING_CHANGES_SQL = f"""
WITH e AS ({elo_sql()})
SELECT match_id, pool, date, home_team, away_team, home_score, away_score, home_elo, away_elo,
       1.0 / (1.0 + pow(10.0, (away_elo - home_elo) / 400.0)) AS home_expected,
       home_elo_post - home_elo AS home_change, away_elo_post - away_elo AS away_change
FROM e
"""


def elo_rating_changes(rated: DataFrame) -> DataFrame:
    """Each played match with both pre-match ratings, the home side's expected score and
    the rating change of each side (equal and opposite), to explain rating movements."""
    return rated.select(*PLAYED, "home_elo", "away_elo",
                        expected_score("home_elo", "away_elo").alias("home_expected"),
                        (F.col("home_elo_post") - F.col("home_elo")).alias("home_change"),
                        (F.col("away_elo_post") - F.col("away_elo")).alias("away_change"))


def run_elo_rating_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return elo_rating_changes(elo_ratings(_played(spark, base_dir)))


# ---------------------------------------------------------------- final_elo_ratings

TEAM_RATING_ROWS_SQL = """
SELECT match_id, pool, date, home_team AS team, away_team AS opponent, 1 AS is_home,
       home_score AS goals_for, away_score AS goals_against,
       home_elo AS rating_before, home_elo_post AS rating_after, away_elo AS opponent_rating FROM e
UNION ALL
SELECT match_id, pool, date, away_team, home_team, 0, away_score, home_score,
       away_elo, away_elo_post, home_elo FROM e
"""

FINAL_ELO_RATINGS_SQL = f"""
WITH e AS ({elo_sql()}), t AS ({TEAM_RATING_ROWS_SQL})
SELECT pool, team, arg_max(rating_after, (date, match_id)) AS rating, count(*) AS matches,
       max(date) AS last_date
FROM t GROUP BY pool, team
"""


def run_final_elo_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's current rating after all its played matches."""
    return final_ratings(elo_ratings(_played(spark, base_dir)))


# ---------------------------------------------------------------- yearly_rank

#: Rating points of a band in which matches are ranked together.
BAND = 25


def yearly_ranks(rated: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Rank-like numbers from pre-match ratings: the position of each kept match row in its
    (pool, year) by home rating (rounded to 9 decimals) descending, ties by (date, match_id);
    away ranked separately. Ranks are of match rows, so they may depend on later matches of
    the same year. Matches are numbered in bands of ``BAND`` rating points, so a large (pool, year)
    is not ranked by one task. The rated rows are checkpointed first, since counting the
    bands would otherwise rate all matches a second time."""
    checkpoint_root(rated.sparkSession)
    kept = rated.filter(F.col("date") >= F.make_date(F.lit(min_year), F.lit(1), F.lit(1)))
    kept = kept.withColumn("year", F.year("date")).checkpoint()
    tie = [F.col("date").asc(), F.col("match_id").asc()]
    home, away = F.round("home_elo", 9), F.round("away_elo", 9)
    ranked = positions_in_group(kept, ["pool", "year"], [home.desc(), *tie], "home_rank", band=F.floor(home / BAND))
    return positions_in_group(ranked, ["pool", "year"], [away.desc(), *tie], "away_rank", band=F.floor(away / BAND), source=kept)


YEARLY_RANK_SQL = f"""
WITH e AS ({elo_sql()}), k AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM e WHERE year(date) >= {MIN_YEAR})
SELECT match_id, pool, year,
       CAST(row_number() OVER (PARTITION BY pool, year ORDER BY round(home_elo, 9) DESC, date, match_id) AS INTEGER) AS home_rank,
       CAST(row_number() OVER (PARTITION BY pool, year ORDER BY round(away_elo, 9) DESC, date, match_id) AS INTEGER) AS away_rank
FROM k
"""


def run_yearly_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    ranked = yearly_ranks(elo_ratings(_played(spark, base_dir)))
    return ranked.select("match_id", "pool", "year", "home_rank", "away_rank")


# ---------------------------------------------------------------- rate_and_rank_matches

def rate_and_rank_sql(source: str = "match_results") -> str:
    """DuckDB SQL of the matches table built from the results in ``source``."""
    played = PLAYED_ROWS_SQL.replace("FROM match_results", f"FROM {source}")
    return f"""
WITH e AS ({elo_sql(source=source)}), p AS (SELECT match_id, tournament FROM ({played})),
k AS (SELECT e.*, p.tournament, year(date) AS year FROM e JOIN p USING (match_id) WHERE year(date) >= {MIN_YEAR})
SELECT match_id, pool, date, home_team, away_team, home_score AS home_goals, away_score AS away_goals,
       CAST(row_number() OVER (PARTITION BY pool, year ORDER BY round(home_elo, 9) DESC, date, match_id) AS INTEGER) AS home_fifa_rank,
       CAST(row_number() OVER (PARTITION BY pool, year ORDER BY round(away_elo, 9) DESC, date, match_id) AS INTEGER) AS away_fifa_rank,
       tournament
FROM k
"""


RATE_AND_RANK_MATCHES_SQL = rate_and_rank_sql()


def rate_and_rank(results: DataFrame, min_year: int = MIN_YEAR, k: float = ELO_K,
                  start: float = ELO_START) -> DataFrame:
    """The matches table: played rows rated on the full history, cut to ``min_year`` on,
    with yearly ranks as home_fifa_rank / away_fifa_rank and scores as goals."""
    played = played_results(results, PLAYED + ["tournament"])
    return ranked_matches(elo_ratings(played, k=k, start=start), min_year)


def ranked_matches(rated: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """The matches table from rated rows that carry their tournament."""
    return yearly_ranks(rated.drop("home_elo_post", "away_elo_post"), min_year).select(
        "match_id", "pool", "date", "home_team", "away_team",
        F.col("home_score").alias("home_goals"), F.col("away_score").alias("away_goals"),
        F.col("home_rank").alias("home_fifa_rank"), F.col("away_rank").alias("away_fifa_rank"),
        "tournament")


def write_matches_table(results: DataFrame, path: str, min_year: int = MIN_YEAR) -> DataFrame:
    """Rates, cuts and ranks ``results``, replaces the matches table at ``path`` and logs
    row counts before and after the year cut. Returns the written table."""
    spark = results.sparkSession
    matches = rate_and_rank(results, min_year)
    replace_table(matches, path)
    written = read_parquet(spark, path, MATCHES)
    before = played_results(results, ["match_id"]).count()
    log.info("rated %d played matches; kept %d from %d on -> %s", before, written.count(), min_year, path)
    return written


def run_rate_and_rank_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    results = read_table(spark, base_dir, "match_results")
    return write_matches_table(results, scratch_dir(spark, "matches"))


# ---------------------------------------------------------------- biggest_upsets

BIGGEST_UPSETS_SQL = f"""
WITH e AS ({elo_sql()}),
d AS (
  SELECT pool, match_id, date,
         CASE WHEN home_score > away_score THEN home_team ELSE away_team END AS winner,
         CASE WHEN home_score > away_score THEN away_team ELSE home_team END AS loser,
         greatest(home_score, away_score) AS winner_goals, least(home_score, away_score) AS loser_goals,
         CASE WHEN home_score > away_score THEN home_elo ELSE away_elo END AS winner_elo,
         CASE WHEN home_score > away_score THEN away_elo ELSE home_elo END AS loser_elo
  FROM e WHERE home_score <> away_score),
x AS (SELECT *, 1.0 / (1.0 + pow(10.0, (loser_elo - winner_elo) / 400.0)) AS winner_expected FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY pool ORDER BY round(winner_expected, 9), match_id) AS upset_rank FROM x)
SELECT pool, CAST(upset_rank AS INTEGER) AS upset_rank, match_id, date, winner, loser,
       winner_goals, loser_goals, winner_elo, loser_elo, winner_expected
FROM r WHERE upset_rank <= 10
"""


def biggest_upsets(rated: DataFrame, top: int = 10) -> DataFrame:
    """Per pool, the decisive matches whose winner had the lowest pre-match expected score."""
    home_won = F.col("home_score") > F.col("away_score")
    d = rated.filter(F.col("home_score") != F.col("away_score")).select(
        "pool", "match_id", "date",
        F.when(home_won, F.col("home_team")).otherwise(F.col("away_team")).alias("winner"),
        F.when(home_won, F.col("away_team")).otherwise(F.col("home_team")).alias("loser"),
        F.greatest("home_score", "away_score").alias("winner_goals"),
        F.least("home_score", "away_score").alias("loser_goals"),
        F.when(home_won, F.col("home_elo")).otherwise(F.col("away_elo")).alias("winner_elo"),
        F.when(home_won, F.col("away_elo")).otherwise(F.col("home_elo")).alias("loser_elo"),
    ).withColumn("winner_expected", expected_score("winner_elo", "loser_elo"))
    top_rows = top_k_per_group(d, ["pool"], [F.round("winner_expected", 9).asc(), F.col("match_id").asc()],
                               top, rank_col="upset_rank", salt_of="match_id")
    return top_rows.select("pool", "upset_rank", "match_id", "date", "winner", "loser", "winner_goals",
                           "loser_goals", "winner_elo", "loser_elo", "winner_expected")


def run_biggest_upsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return biggest_upsets(elo_ratings(_played(spark, base_dir)))


# ---------------------------------------------------------------- elo_baseline_accuracy

ELO_BASELINE_ACCURACY_SQL = f"""
WITH e AS ({elo_sql()}),
m AS (
  SELECT pool, home_score <> away_score AS decisive,
         round(home_elo, 9) = round(away_elo, 9) AS level,
         (home_score > away_score AND round(home_elo, 9) > round(away_elo, 9))
           OR (away_score > home_score AND round(away_elo, 9) > round(home_elo, 9)) AS fav_won,
         CASE WHEN home_score > away_score THEN 1.0 / (1.0 + pow(10.0, (away_elo - home_elo) / 400.0))
              ELSE 1.0 / (1.0 + pow(10.0, (home_elo - away_elo) / 400.0)) END AS winner_expected
  FROM e WHERE year(date) >= {MIN_YEAR}),
g AS (
  SELECT pool, count(*) AS matches,
         count(*) FILTER (WHERE decisive) AS decisive,
         count(*) FILTER (WHERE decisive AND level) AS level,
         count(*) FILTER (WHERE decisive AND fav_won) AS favourite_wins,
         avg(-ln(winner_expected)) FILTER (WHERE decisive AND NOT level) AS mean_log_loss
  FROM m GROUP BY ROLLUP (pool))
SELECT pool, matches, decisive, matches - decisive AS draws, level, favourite_wins,
       CASE WHEN decisive - level = 0 THEN NULL ELSE favourite_wins / (decisive - level) END AS hit_rate,
       mean_log_loss
FROM g
"""


def elo_baseline_accuracy(rated: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """How often the higher-rated side won, per pool and (pool NULL) over all pools."""
    h, a = F.col("home_score"), F.col("away_score")
    rh, ra = F.round("home_elo", 9), F.round("away_elo", 9)
    m = rated.filter(F.year("date") >= min_year).select(
        "pool",
        (h != a).alias("decisive"),
        (rh == ra).alias("level"),
        (((h > a) & (rh > ra)) | ((a > h) & (ra > rh))).alias("fav_won"),
        F.when(h > a, expected_score("home_elo", "away_elo"))
         .otherwise(expected_score("away_elo", "home_elo")).alias("winner_expected"),
    )
    dec, lev = F.col("decisive"), F.col("level")
    g = m.rollup("pool").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(dec, 1)).alias("decisive"),
        F.count(F.when(dec & lev, 1)).alias("level"),
        F.count(F.when(dec & F.col("fav_won"), 1)).alias("favourite_wins"),
        F.avg(F.when(dec & ~lev, -F.log(F.col("winner_expected")))).alias("mean_log_loss"),
    )
    denom = F.col("decisive") - F.col("level")
    return g.select(
        "pool", "matches", "decisive", (F.col("matches") - F.col("decisive")).alias("draws"), "level",
        "favourite_wins",
        F.when(denom == 0, F.lit(None).cast("double"))
         .otherwise(F.col("favourite_wins") / denom).alias("hit_rate"),
        "mean_log_loss")


def run_elo_baseline_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return elo_baseline_accuracy(elo_ratings(_played(spark, base_dir)))


# ---------------------------------------------------------------- elo_k_factor_sweep

def _sweep_sql(k: int) -> str:
    return f"""
SELECT {k} AS k, count(*) AS n,
       avg(pow(1.0 / (1.0 + pow(10.0, (away_elo - home_elo) / 400.0))
               - CASE WHEN home_score > away_score THEN 1.0 WHEN home_score = away_score THEN 0.5 ELSE 0.0 END, 2)) AS brier,
       avg(-ln(CASE WHEN home_score > away_score THEN 1.0 / (1.0 + pow(10.0, (away_elo - home_elo) / 400.0))
                    ELSE 1.0 / (1.0 + pow(10.0, (home_elo - away_elo) / 400.0)) END))
         FILTER (WHERE home_score <> away_score) AS log_loss
FROM ({elo_sql(float(k))}) WHERE year(date) >= {MIN_YEAR}"""


ELO_K_FACTOR_SWEEP_SQL = f"""
WITH s AS ({' UNION ALL '.join(_sweep_sql(k) for k in K_SWEEP)})
SELECT CAST(k AS INTEGER) AS k, n, brier, log_loss,
       row_number() OVER (ORDER BY brier, k) = 1 AS best
FROM s
"""


def elo_k_factor_sweep(played: DataFrame, ks=K_SWEEP, min_year: int = MIN_YEAR) -> DataFrame:
    """Brier score and decisive-match log-loss of Elo's home expectation for several K,
    each a full run over the whole history, scored on matches from ``min_year`` on.
    All K factors are rated in one ordered pass."""
    rated = elo_ratings(played, k=[float(k) for k in ks]).filter(F.year("date") >= min_year)
    actual = (F.when(F.col("home_score") > F.col("away_score"), 1.0)
              .when(F.col("home_score") == F.col("away_score"), 0.5).otherwise(0.0))
    per_k = F.array(*[
        F.struct(F.lit(int(k)).alias("k"),
                 expected_score(names[0], names[1]).alias("e_home"),
                 expected_score(names[1], names[0]).alias("e_away"))
        for k, names in zip(ks, rating_columns([float(k) for k in ks]))])
    long = rated.select("home_score", "away_score", actual.alias("actual"), F.inline(per_k))
    decisive = F.col("home_score") != F.col("away_score")
    winner_p = F.when(F.col("home_score") > F.col("away_score"), F.col("e_home")).otherwise(F.col("e_away"))
    g = long.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("e_home") - F.col("actual"), 2)).alias("brier"),
        F.avg(F.when(decisive, -F.log(winner_p))).alias("log_loss"),
    )
    best = F.row_number().over(Window.orderBy("brier", "k")) == 1
    return g.select("k", "n", "brier", "log_loss", best.alias("best"))


def run_elo_k_factor_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return elo_k_factor_sweep(_played(spark, base_dir))


# ---------------------------------------------------------------- elo_peak_ratings

ELO_PEAK_RATINGS_SQL = f"""
WITH e AS ({elo_sql()}), t AS ({TEAM_RATING_ROWS_SQL})
SELECT pool, team,
       arg_min(rating_after, (-round(rating_after, 9), date, match_id)) AS peak_rating,
       arg_min(date, (-round(rating_after, 9), date, match_id)) AS peak_date,
       arg_min(rating_after, (round(rating_after, 9), date, match_id)) AS low_rating,
       arg_min(date, (round(rating_after, 9), date, match_id)) AS low_date
FROM t GROUP BY pool, team
"""


def elo_peak_ratings(rated: DataFrame) -> DataFrame:
    """Each team's highest and lowest rating after any of its matches, first date reached."""
    t = team_rating_rows(rated)
    r9 = F.round("rating_after", 9)
    val = F.struct("rating_after", "date")
    peak = F.min_by(val, F.struct((-r9).alias("r"), "date", "match_id"))
    low = F.min_by(val, F.struct(r9.alias("r"), "date", "match_id"))
    g = t.groupBy("pool", "team").agg(peak.alias("peak"), low.alias("low"))
    return g.select("pool", "team",
                    F.col("peak.rating_after").alias("peak_rating"), F.col("peak.date").alias("peak_date"),
                    F.col("low.rating_after").alias("low_rating"), F.col("low.date").alias("low_date"))


def run_elo_peak_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return elo_peak_ratings(elo_ratings(_played(spark, base_dir)))


# ---------------------------------------------------------------- elo_rating_history_monthly

ELO_RATING_HISTORY_MONTHLY_SQL = f"""
WITH e AS ({elo_sql()}), t AS ({TEAM_RATING_ROWS_SQL}),
monthly AS (
  SELECT pool, team, CAST(date_trunc('month', date) AS DATE) AS month,
         arg_max(rating_after, (date, match_id)) AS rating, count(*) AS matches_in_month
  FROM t GROUP BY ALL),
span AS (
  SELECT m.pool, m.team, min(m.month) AS first_month, p.last_month
  FROM monthly m JOIN (SELECT pool, max(month) AS last_month FROM monthly GROUP BY pool) p USING (pool)
  GROUP BY m.pool, m.team, p.last_month),
grid AS (
  SELECT pool, team, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM span)
SELECT g.pool, g.team, g.month,
       last_value(m.rating IGNORE NULLS) OVER (PARTITION BY g.pool, g.team ORDER BY g.month
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rating,
       coalesce(m.matches_in_month, 0) AS matches_in_month
FROM grid g LEFT JOIN monthly m USING (pool, team, month)
"""


def elo_rating_history_monthly(rated: DataFrame) -> DataFrame:
    """Each team's rating at the end of every month from its first match month to the
    last month with a match in its pool, carried forward through months without matches.

    The month grid per team is bounded by the calendar span, not by the number of
    matches, so the carry-forward window stays small even for very active teams.
    """
    t = team_rating_rows(rated).withColumn("month", F.trunc("date", "month"))
    monthly = t.groupBy("pool", "team", "month").agg(
        F.max_by("rating_after", F.struct("date", "match_id")).alias("rating"),
        F.count(F.lit(1)).alias("matches_in_month"))
    pool_last = monthly.groupBy("pool").agg(F.max("month").alias("last_month"))
    span = monthly.groupBy("pool", "team").agg(F.min("month").alias("first_month")).join(pool_last, "pool")
    grid = span.select("pool", "team", F.explode(F.sequence(
        "first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    joined = grid.join(monthly, ["pool", "team", "month"], "left")
    w = Window.partitionBy("pool", "team").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "pool", "team", "month",
        F.last("rating", ignorenulls=True).over(w).alias("rating"),
        F.coalesce(F.col("matches_in_month"), F.lit(0).cast("long")).alias("matches_in_month"))


def run_elo_rating_history_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return elo_rating_history_monthly(elo_ratings(_played(spark, base_dir)))


# ---------------------------------------------------------------- strength_of_schedule

STRENGTH_OF_SCHEDULE_SQL = f"""
WITH e AS ({elo_sql()}), t AS ({TEAM_RATING_ROWS_SQL})
SELECT pool, team, CAST(year(date) AS INTEGER) AS year, count(*) AS matches,
       avg(opponent_rating) AS mean_opponent_elo, avg(rating_before) AS mean_own_elo,
       avg(CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END) AS points_per_game
FROM t GROUP BY ALL
"""


def strength_of_schedule(rated: DataFrame) -> DataFrame:
    """Per (pool, team, year): mean pre-match rating of the opponents, own mean rating, points per game."""
    t = team_rating_rows(rated)
    return t.groupBy("pool", "team", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("opponent_rating").alias("mean_opponent_elo"),
        F.avg("rating_before").alias("mean_own_elo"),
        F.avg(match_points("goals_for", "goals_against")).alias("points_per_game"))


def run_strength_of_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    return strength_of_schedule(elo_ratings(_played(spark, base_dir)))


# ---------------------------------------------------------------- fixture_elo_probs

VALID_FIXTURES_SQL = """
SELECT DISTINCT * FROM fixtures
WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND home_team <> away_team
"""

FIXTURE_ELO_PROBS_SQL = f"""
WITH e AS ({elo_sql()}), t AS ({TEAM_RATING_ROWS_SQL}),
fr AS (SELECT pool, team, arg_max(rating_after, (date, match_id)) AS rating FROM t GROUP BY pool, team),
f AS ({VALID_FIXTURES_SQL}),
j AS (
  SELECT f.fixture_id, f.pool, f.home_team, f.away_team,
         coalesce(h.rating, {ELO_START}) AS home_rating, coalesce(a.rating, {ELO_START}) AS away_rating,
         h.rating IS NOT NULL AS home_known, a.rating IS NOT NULL AS away_known
  FROM f LEFT JOIN fr h ON h.pool = f.pool AND h.team = f.home_team
         LEFT JOIN fr a ON a.pool = f.pool AND a.team = f.away_team)
SELECT fixture_id, pool, home_team, away_team, home_rating, away_rating,
       1.0 / (1.0 + pow(10.0, (away_rating - home_rating) / 400.0)) AS home_expected, home_known, away_known
FROM j
"""


def valid_fixtures(fixtures: DataFrame) -> DataFrame:
    """Fixtures that can be scored: two named, different teams; each fixture_id once."""
    ok = (F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
          & (F.col("home_team") != F.col("away_team")))
    return distinct_by_key(fixtures.filter(ok), "fixture_id")


def run_valid_fixtures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixtures that can be scored, with all their columns."""
    return valid_fixtures(read_table(spark, base_dir, "fixtures"))


def fixture_elo_probs(fixtures: DataFrame, ratings: DataFrame, start: float = ELO_START) -> DataFrame:
    """Elo-only forecast of each valid fixture from current ratings; unknown teams at ``start``.

    The ratings table has one row per (pool, team); the join strategy is left to the
    optimizer, and adaptive execution broadcasts it only when its measured size is small.
    """
    f = valid_fixtures(fixtures).select("fixture_id", "pool", "home_team", "away_team")
    r = ratings.select("pool", "team", "rating")
    h = r.select("pool", F.col("team").alias("home_team"), F.col("rating").alias("h_rating"))
    a = r.select("pool", F.col("team").alias("away_team"), F.col("rating").alias("a_rating"))
    j = f.join(h, ["pool", "home_team"], "left").join(a, ["pool", "away_team"], "left")
    return j.select(
        "fixture_id", "pool", "home_team", "away_team",
        F.coalesce("h_rating", F.lit(start)).alias("home_rating"),
        F.coalesce("a_rating", F.lit(start)).alias("away_rating"),
        expected_score(F.coalesce("h_rating", F.lit(start)), F.coalesce("a_rating", F.lit(start))).alias("home_expected"),
        F.col("h_rating").isNotNull().alias("home_known"),
        F.col("a_rating").isNotNull().alias("away_known"))


def run_fixture_elo_probs(spark: SparkSession, base_dir: str) -> DataFrame:
    ratings = final_ratings(elo_ratings(_played(spark, base_dir)))
    return fixture_elo_probs(read_table(spark, base_dir, "fixtures"), ratings)
