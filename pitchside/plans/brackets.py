"""Knockout bracket jobs: validation, slots, exact Elo-based odds and the
percent leaderboard written as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.scalars import ELO_START, expected_score
from pitchside.operators.brackets import bracket_checks, bracket_slots, knockout_odds, meeting_pairs, odds_table
from pitchside.operators.cleaning import played_results
from pitchside.operators.elo import elo_ratings, final_ratings
from pitchside.operators.feed import merge_feed
from pitchside.plans.feed import MERGE_RESULT_FEED_SQL
from pitchside.plans.ratings import PLAYED, TEAM_RATING_ROWS_SQL, elo_sql
from pitchside.session import scratch_dir
from pitchside.sources.tables import read_csv, read_table, write_csv

LEADERBOARD_SCHEMA = T.StructType([
    T.StructField("bracket_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("team", T.StringType()),
    T.StructField("reach_qf_pct", T.DoubleType()),
    T.StructField("reach_sf_pct", T.DoubleType()),
    T.StructField("reach_final_pct", T.DoubleType()),
    T.StructField("win_title_pct", T.DoubleType()),
])

# ---------------------------------------------------------------- DuckDB SQL stating the expected results

BRACKET_VALIDATION_SQL = """
WITH b AS (SELECT DISTINCT * FROM brackets),
g AS (SELECT bracket_id, min(pool) AS pool, count(*) AS pairs, count(DISTINCT pair_no) AS pair_nos,
             count(*) FILTER (WHERE pair_no IS NULL) AS null_pair_nos, min(pair_no) AS lo, max(pair_no) AS hi,
             count(*) FILTER (WHERE team_a IS NULL OR team_b IS NULL) AS null_teams
      FROM b GROUP BY bracket_id),
n AS (SELECT bracket_id, count(DISTINCT name) AS teams
      FROM (SELECT bracket_id, team_a AS name FROM b UNION ALL SELECT bracket_id, team_b FROM b) GROUP BY bracket_id),
r AS (SELECT g.*, n.teams,
             CASE WHEN null_teams > 0 THEN 'null_team'
                  WHEN null_pair_nos > 0 OR pair_nos <> pairs OR lo <> 0 OR hi <> pairs - 1 THEN 'bad_pairs'
                  WHEN (pairs & (pairs - 1)) <> 0 THEN 'not_power_of_two'
                  WHEN teams <> 2 * pairs THEN 'repeated_team' END AS reason
      FROM g JOIN n USING (bracket_id))
SELECT bracket_id, pool, pairs, teams, reason IS NULL AS valid, reason FROM r
"""

BRACKET_SLOTS_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM brackets), c AS ({BRACKET_VALIDATION_SQL}),
v AS (SELECT b.*, c.pairs FROM b JOIN c USING (bracket_id) WHERE c.valid)
SELECT bracket_id, pool, CAST(pair_no * 2 AS INTEGER) AS slot, team_a AS team, pair_no, team_b AS opponent,
       CAST(round(log2(2 * pairs)) AS INTEGER) AS first_final_round FROM v
UNION ALL
SELECT bracket_id, pool, CAST(pair_no * 2 + 1 AS INTEGER), team_b, pair_no, team_a,
       CAST(round(log2(2 * pairs)) AS INTEGER) FROM v
"""


def knockout_odds_sql(pair_prob_sql: str, max_rounds: int = 6) -> str:
    """Exact round-by-round odds in DuckDB, unrolled to ``max_rounds`` rounds (64 teams)."""
    parts = [f"slots AS ({BRACKET_SLOTS_SQL})",
             f"pp AS ({pair_prob_sql})",
             "both_p AS (SELECT bracket_id, s, t, p, CAST(floor(log2(xor(s, t))) + 1 AS INTEGER) AS round FROM pp "
             "UNION ALL SELECT bracket_id, t, s, 1 - p, CAST(floor(log2(xor(s, t))) + 1 AS INTEGER) FROM pp)",
             "r0 AS (SELECT bracket_id, slot, 1.0::DOUBLE AS reach FROM slots)"]
    for r in range(1, max_rounds + 1):
        parts.append(
            f"r{r} AS (SELECT a.bracket_id, a.slot, a.reach * sum(b.reach * q.p) AS reach "
            f"FROM r{r - 1} a JOIN both_p q ON q.bracket_id = a.bracket_id AND q.s = a.slot AND q.round = {r} "
            f"JOIN r{r - 1} b ON b.bracket_id = q.bracket_id AND b.slot = q.t GROUP BY a.bracket_id, a.slot, a.reach)")
    union = " UNION ALL ".join(f"SELECT bracket_id, slot, {r} AS wins, reach FROM r{r}" for r in range(1, max_rounds + 1))
    return (f"WITH {', '.join(parts)}, allr AS ({union})\n"
            "SELECT a.bracket_id, s.team, a.slot, CAST(a.wins AS INTEGER) AS wins, a.reach AS probability "
            "FROM allr a JOIN slots s USING (bracket_id, slot)")


def elo_pair_probs_sql(source: str = "match_results") -> str:
    return f"""
WITH e AS ({elo_sql(source=source)}), t AS ({TEAM_RATING_ROWS_SQL}),
fr AS (SELECT pool, team, arg_max(rating_after, (date, match_id)) AS rating FROM t GROUP BY pool, team),
sl AS (SELECT s.*, coalesce(fr.rating, {ELO_START}) AS rating FROM slots s LEFT JOIN fr USING (pool, team))
SELECT a.bracket_id, a.slot AS s, b.slot AS t, 1.0 / (1.0 + pow(10.0, (b.rating - a.rating) / 400.0)) AS p
FROM sl a JOIN sl b ON a.bracket_id = b.bracket_id AND a.slot < b.slot
"""

BRACKET_ODDS_ELO_SQL = knockout_odds_sql(elo_pair_probs_sql())


def _title_sql(source: str) -> str:
    return f"""
SELECT o.bracket_id, s.pool, o.team, coalesce(r.rating, {ELO_START}) AS rating, o.probability AS title
FROM ({knockout_odds_sql(elo_pair_probs_sql(source))}) o JOIN ({BRACKET_SLOTS_SQL}) s USING (bracket_id, slot)
LEFT JOIN (WITH e AS ({elo_sql(source=source)}), t AS ({TEAM_RATING_ROWS_SQL})
           SELECT pool, team, arg_max(rating_after, (date, match_id)) AS rating FROM t GROUP BY pool, team) r
       ON r.pool = s.pool AND r.team = s.team
WHERE o.wins = s.first_final_round
"""


TITLE_ODDS_MOVEMENT_SQL = f"""
WITH merged AS MATERIALIZED ({MERGE_RESULT_FEED_SQL}), b AS ({_title_sql("match_results")}), a AS ({_title_sql("merged")})
SELECT bracket_id, b.pool, team, b.rating AS rating_before, a.rating AS rating_after,
       b.title AS title_before, a.title AS title_after
FROM b JOIN a USING (bracket_id, team)
"""


def odds_table_sql(odds_sql: str) -> str:
    return f"""
WITH o AS ({odds_sql}), s AS ({BRACKET_SLOTS_SQL}),
j AS (SELECT s.bracket_id, s.team, s.first_final_round AS l,
             max(o.probability) FILTER (WHERE o.wins = s.first_final_round - 3) AS p3,
             max(o.probability) FILTER (WHERE o.wins = s.first_final_round - 2) AS p2,
             max(o.probability) FILTER (WHERE o.wins = s.first_final_round - 1) AS p1,
             max(o.probability) FILTER (WHERE o.wins = s.first_final_round) AS p0
      FROM s JOIN o USING (bracket_id, team) GROUP BY ALL),
k AS (SELECT *,
        CASE WHEN l - 3 < 0 THEN NULL WHEN l - 3 = 0 THEN 1.0 ELSE p3 END AS a3,
        CASE WHEN l - 2 < 0 THEN NULL WHEN l - 2 = 0 THEN 1.0 ELSE p2 END AS a2,
        CASE WHEN l - 1 < 0 THEN NULL WHEN l - 1 = 0 THEN 1.0 ELSE p1 END AS a1,
        CASE WHEN l = 0 THEN 1.0 ELSE p0 END AS a0 FROM j)
SELECT bracket_id, CAST(row_number() OVER (PARTITION BY bracket_id ORDER BY a0 DESC, team) AS INTEGER) AS position,
       team, round_even(100 * a3, 1) AS reach_qf_pct, round_even(100 * a2, 1) AS reach_sf_pct,
       round_even(100 * a1, 1) AS reach_final_pct, round_even(100 * a0, 1) AS win_title_pct
FROM k
"""


ODDS_LEADERBOARD_SQL = odds_table_sql(BRACKET_ODDS_ELO_SQL)


# ---------------------------------------------------------------- jobs

def run_bracket_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return bracket_checks(read_table(spark, base_dir, "brackets"))


def run_bracket_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    return bracket_slots(read_table(spark, base_dir, "brackets"))


def elo_pair_probs(slots: DataFrame, ratings: DataFrame, start: float = ELO_START) -> DataFrame:
    """Probability that the earlier slot beats the later one for every pair that can meet,
    from current Elo ratings of the bracket's pool (``start`` for a team without matches)."""
    r = ratings.select("pool", "team", "rating")
    rated = slots.join(r, ["pool", "team"], "left").withColumn("rating", F.coalesce("rating", F.lit(start)))
    pairs = meeting_pairs(rated.select("bracket_id", "pool", "slot", "team"))
    rs = rated.select("bracket_id", F.col("slot").alias("s"), F.col("rating").alias("r_s"))
    rt = rated.select("bracket_id", F.col("slot").alias("t"), F.col("rating").alias("r_t"))
    return (pairs.join(rs, ["bracket_id", "s"]).join(rt, ["bracket_id", "t"])
            .select("bracket_id", "s", "t", "round", expected_score("r_s", "r_t").alias("p")))


def bracket_odds_elo(brackets: DataFrame, results: DataFrame) -> DataFrame:
    """Exact probability of each team of every valid bracket winning at least w matches."""
    slots = bracket_slots(brackets)
    ratings = final_ratings(elo_ratings(played_results(results, PLAYED)))
    return knockout_odds(slots, elo_pair_probs(slots, ratings))


def run_bracket_odds_elo(spark: SparkSession, base_dir: str) -> DataFrame:
    return bracket_odds_elo(read_table(spark, base_dir, "brackets"), read_table(spark, base_dir, "match_results"))


def write_leaderboard(table: DataFrame, path: str) -> DataFrame:
    """Writes the odds leaderboard as headed CSV sorted by bracket and position and returns
    it read back with its declared schema."""
    write_csv(table.orderBy("bracket_id", "position"), path)
    return read_csv(table.sparkSession, path, LEADERBOARD_SCHEMA).orderBy("bracket_id", "position")


def run_odds_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    brackets = read_table(spark, base_dir, "brackets")
    odds = bracket_odds_elo(brackets, read_table(spark, base_dir, "match_results"))
    return write_leaderboard(odds_table(odds, bracket_slots(brackets)), scratch_dir(spark, "odds_leaderboard"))


def title_odds_movement(brackets: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Every bracket team's rating and title probability by two states of the results.

    The states are rated in one pass, as pools of their own: pool p becomes 2p before and 2p + 1 after. Only pools
    that have a bracket are rated."""
    state_of = lambda pool, state: (F.col(pool) * 2 + F.lit(state)).alias("pool")
    slots = bracket_slots(brackets)
    pools = slots.select("pool").distinct()
    played = [played_results(results, PLAYED).join(pools, "pool", "left_semi") for results in (before, after)]
    rows = [p.select(state_of("pool", state), *[c for c in PLAYED if c != "pool"]) for state, p in enumerate(played)]
    ratings = final_ratings(elo_ratings(rows[0].unionByName(rows[1])))

    states = slots.withColumn("state", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        F.struct("bracket_id", "state").alias("bracket_id"), (F.col("pool") * 2 + F.col("state")).alias("pool"),
        "slot", "team", "first_final_round")
    titles = (knockout_odds(states, elo_pair_probs(states, ratings)).drop("team")
              .join(states, ["bracket_id", "slot"]).where(F.col("wins") == F.col("first_final_round"))
              .join(ratings.select("pool", "team", "rating"), ["pool", "team"], "left"))
    in_state = lambda value, state: F.max(F.when(F.col("bracket_id.state") == state, value))
    rating = F.coalesce("rating", F.lit(ELO_START))
    return titles.groupBy(F.col("bracket_id.bracket_id").alias("bracket_id"), F.shiftright("pool", 1).alias("pool"), "team").agg(
        in_state(rating, 0).alias("rating_before"), in_state(rating, 1).alias("rating_after"),
        in_state(F.col("probability"), 0).alias("title_before"), in_state(F.col("probability"), 1).alias("title_after"))


def run_title_odds_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the result feed moves ratings and title odds."""
    results = read_table(spark, base_dir, "match_results")
    merged = merge_feed(results, read_table(spark, base_dir, "result_feed"))
    return title_odds_movement(read_table(spark, base_dir, "brackets"), results, merged)
