"""Knockout brackets: validation, slots and exact round-by-round odds.

Slots are 0-based: team_a of pair q is slot 2q and team_b slot 2q + 1; winners
of adjacent blocks meet next. Slots s and t can only meet in round
r = bit_length(s XOR t). With independent matches,

    reach_r(s) = reach_{r-1}(s) * sum over t meeting s in round r of reach_{r-1}(t) * p(s beats t)

which is the value a Monte Carlo simulation of the bracket converges to. Each
round is one join of the pair probabilities with the previous round's reach
and one aggregation, for all brackets at once; the reach table is checkpointed
between rounds so that the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.session import checkpoint_root


def bracket_checks(brackets: DataFrame) -> DataFrame:
    """Per bracket_id: pool, distinct pair rows, distinct named teams, and whether it can
    be forecast; the reason is the first failed check of null_team, bad_pairs,
    not_power_of_two and repeated_team."""
    rows = brackets.distinct()
    g = rows.groupBy("bracket_id").agg(
        F.min("pool").alias("pool"),
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("pair_no").alias("pair_nos"),
        F.count(F.when(F.col("pair_no").isNull(), 1)).alias("null_pair_nos"),
        F.min("pair_no").alias("lo"), F.max("pair_no").alias("hi"),
        F.count(F.when(F.col("team_a").isNull() | F.col("team_b").isNull(), 1)).alias("null_teams"))
    names = (rows.select("bracket_id", F.explode(F.array("team_a", "team_b")).alias("name"))
             .groupBy("bracket_id").agg(F.countDistinct("name").alias("teams")))
    g = g.join(names, "bracket_id")
    m = F.col("pairs")
    bad_pairs = ((F.col("null_pair_nos") > 0) | (F.col("pair_nos") != m) | (F.col("lo") != 0)
                 | (F.col("hi") != m - 1))
    not_pow2 = (m < 1) | (F.col("pairs").bitwiseAND(m - 1) != 0)
    reason = (F.when(F.col("null_teams") > 0, "null_team")
              .when(bad_pairs, "bad_pairs")
              .when(not_pow2, "not_power_of_two")
              .when(F.col("teams") != 2 * m, "repeated_team"))
    return g.select("bracket_id", "pool", "pairs", F.col("teams").cast("long").alias("teams"),
                    reason.isNull().alias("valid"), reason.alias("reason"))


def bracket_slots(brackets: DataFrame) -> DataFrame:
    """One row per slot of every valid bracket: team, pair, opponent and the number of
    wins needed for the title (log2 of the number of teams)."""
    checks = bracket_checks(brackets).filter("valid").select("bracket_id", "pairs")
    rows = brackets.distinct().join(checks, "bracket_id", "left_semi").join(checks, "bracket_id")
    slots = rows.select(
        "bracket_id", "pool", "pair_no", "pairs",
        F.posexplode(F.array("team_a", "team_b")).alias("pos", "team"),
        F.col("team_a"), F.col("team_b"))
    n = F.col("pairs") * 2
    return slots.select(
        "bracket_id", "pool", (F.col("pair_no") * 2 + F.col("pos")).cast("int").alias("slot"), "team",
        "pair_no",
        F.when(F.col("pos") == 0, F.col("team_b")).otherwise(F.col("team_a")).alias("opponent"),
        F.round(F.log2(n)).cast("int").alias("first_final_round"))


def meeting_pairs(slots: DataFrame) -> DataFrame:
    """Ordered slot pairs (s < t) of each bracket with the round in which they can meet."""
    a = slots.select("bracket_id", "pool", F.col("slot").alias("s"), F.col("team").alias("team_s"))
    b = slots.select("bracket_id", F.col("slot").alias("t"), F.col("team").alias("team_t"))
    pairs = a.join(b, "bracket_id").filter(F.col("s") < F.col("t"))
    rnd = F.length(F.bin(F.col("s").bitwiseXOR(F.col("t")))).cast("int")
    return pairs.withColumn("round", rnd)


def knockout_odds(slots: DataFrame, pair_probs: DataFrame) -> DataFrame:
    """Probability that each slot wins at least ``wins`` matches, for wins = 1..log2(n).

    ``slots``: bracket_id, slot, team, first_final_round. ``pair_probs``: bracket_id,
    s, t (s < t), round, p (the probability that s beats t)."""
    spark = slots.sparkSession
    checkpoint_root(spark)
    both = pair_probs.select("bracket_id", "round", "s", "t", "p").unionByName(
        pair_probs.select("bracket_id", "round", F.col("t").alias("s"), F.col("s").alias("t"),
                          (1 - F.col("p")).alias("p")))
    both = both.checkpoint(eager=True)
    reach = slots.select("bracket_id", "slot", F.lit(1.0).alias("reach"))
    max_round = slots.agg(F.max("first_final_round")).first()[0] or 0
    out = []
    for r in range(1, max_round + 1):
        prev_t = reach.select("bracket_id", F.col("slot").alias("t"), F.col("reach").alias("reach_t"))
        contrib = (both.filter(F.col("round") == r).join(prev_t, ["bracket_id", "t"])
                   .groupBy("bracket_id", F.col("s").alias("slot"))
                   .agg(F.sum(F.col("reach_t") * F.col("p")).alias("beat")))
        reach = (reach.join(contrib, ["bracket_id", "slot"])
                 .select("bracket_id", "slot", (F.col("reach") * F.col("beat")).alias("reach")))
        reach = reach.checkpoint(eager=True)
        out.append(reach.withColumn("wins", F.lit(r)))
    if not out:
        return slots.select("bracket_id", "team", "slot", F.lit(0).alias("wins"),
                            F.lit(1.0).alias("probability")).limit(0)
    allr = out[0]
    for df in out[1:]:
        allr = allr.unionByName(df)
    return allr.join(slots.select("bracket_id", "slot", "team"), ["bracket_id", "slot"]).select(
        "bracket_id", "team", "slot", "wins", F.col("reach").alias("probability"))


def odds_table(odds: DataFrame, slots: DataFrame) -> DataFrame:
    """Percent odds of reaching the quarter-final, semi-final and final and of winning the
    title: at least L-3, L-2, L-1 and L wins with L = log2(n); 100 when that number is 0,
    NULL when negative; rounded half-even to one decimal. ``position`` orders each bracket
    by unrounded title probability, then team."""
    L = F.col("first_final_round")
    base = slots.select("bracket_id", "team", "first_final_round")
    j = odds.join(base, ["bracket_id", "team"])

    def wins_prob(k):
        return F.max(F.when(F.col("wins") == L - k, F.col("probability")))

    piv = j.groupBy("bracket_id", "team", "first_final_round").agg(
        *[wins_prob(k).alias(f"p{k}") for k in range(4)])

    def at_least(k):
        w = L - k
        return (F.when(w < 0, F.lit(None).cast("double")).when(w == 0, F.lit(1.0))
                .otherwise(F.col(f"p{k}")))

    title = at_least(0)
    w = Window.partitionBy("bracket_id").orderBy(F.desc("title_p"), F.asc("team"))
    return (piv.withColumn("title_p", title)
            .withColumn("position", F.row_number().over(w))
            .select("bracket_id", "position", "team",
                    F.bround(at_least(3) * 100, 1).alias("reach_qf_pct"),
                    F.bround(at_least(2) * 100, 1).alias("reach_sf_pct"),
                    F.bround(at_least(1) * 100, 1).alias("reach_final_pct"),
                    F.bround(F.col("title_p") * 100, 1).alias("win_title_pct")))
