"""A model of how many goals each side scores, from the attack and defence of both teams.

A side's expected goals are its pool's mean for home or away sides, times its own attack, times the opponent's defence.
Both factors are 1 for an average team and for one without matches. Goals are Poisson numbers around the expected ones, so
every possible score has a probability.

A factor is a team's actual goals over those expected against the opponents it met, with ``prior_goals`` average goals
added to both, so that a few matches move it little. Factors depend on the opponents' factors and are found in rounds;
each round is a join and an aggregate over pairs of teams, in which no team or pool is bound to one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.scalars import col
from pitchside.session import checkpoint_root
from pitchside.sources.tables import read_parquet, replace_table

PRIOR_GOALS = 15.0
ROUNDS = 8


@dataclass(frozen=True)
class GoalModel:
    """``pools``: mean home and away goals per pool, and over all matches in the row whose pool is NULL.
    ``teams``: attack and defence per pool and team."""
    pools: DataFrame
    teams: DataFrame

    def save(self, path: str) -> None:
        replace_table(self.pools, f"{path}/pools")
        replace_table(self.teams, f"{path}/teams")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "GoalModel":
        return GoalModel(read_parquet(spark, f"{path}/pools"), read_parquet(spark, f"{path}/teams"))


def with_pool_means(df: DataFrame, pools: DataFrame) -> DataFrame:
    """Adds ``home_mean`` and ``away_mean``: the pool's, or those over all matches for a pool without any."""
    overall = pools.where("pool IS NULL").first()
    return df.join(pools.where("pool IS NOT NULL"), "pool", "left").withColumns(
        {c: F.coalesce(c, F.lit(overall[c])) for c in ("home_mean", "away_mean")})


def fit_goal_model(matches: DataFrame, prior_goals: float = PRIOR_GOALS, rounds: int = ROUNDS) -> GoalModel:
    """Fits the model to matches with pool, home_team, away_team, home_goals and away_goals."""
    checkpoint_root(matches.sparkSession)
    pairs = matches.groupBy("pool", "home_team", "away_team").agg(
        F.count(F.lit(1)).alias("n"), F.sum("home_goals").alias("home_goals"), F.sum("away_goals").alias("away_goals")).checkpoint()
    means = [(F.sum("home_goals") / F.sum("n")).alias("home_mean"), (F.sum("away_goals") / F.sum("n")).alias("away_mean")]
    pools = pairs.groupBy("pool").agg(*means).unionByName(pairs.agg(*means).withColumn("pool", F.lit(None).cast("int"))).checkpoint()

    def side(team, opponent, scored, conceded, mean, other):
        return F.struct(F.col(team).alias("team"), F.col(opponent).alias("opponent"), F.col(scored).alias("scored"),
                        F.col(conceded).alias("conceded"), (F.col("n") * F.col(mean)).alias("usual_scored"),
                        (F.col("n") * F.col(other)).alias("usual_conceded"))

    sides = pairs.join(pools, "pool").select("pool", F.inline(F.array(
        side("home_team", "away_team", "home_goals", "away_goals", "home_mean", "away_mean"),
        side("away_team", "home_team", "away_goals", "home_goals", "away_mean", "home_mean")))).checkpoint()
    factor = lambda actual, usual, other: ((F.sum(actual) + prior_goals) / (F.sum(F.col(usual) * F.col(other)) + prior_goals))
    teams = sides.select("pool", "team").distinct().withColumns({"attack": F.lit(1.0), "defence": F.lit(1.0)})
    for _ in range(rounds):
        opponents = teams.select("pool", F.col("team").alias("opponent"), "attack", "defence")
        found = sides.join(opponents, ["pool", "opponent"]).groupBy("pool", "team").agg(
            factor("scored", "usual_scored", "defence").alias("new_attack"),
            factor("conceded", "usual_conceded", "attack").alias("new_defence"))
        # Halfway (on the log scale) between old and new: attack and defence would otherwise overshoot in turn.
        teams = teams.join(found, ["pool", "team"]).select(
            "pool", "team", F.sqrt(F.col("attack") * F.col("new_attack")).alias("attack"),
            F.sqrt(F.col("defence") * F.col("new_defence")).alias("defence")).checkpoint()
    return GoalModel(pools, teams)


def expected_goals(df: DataFrame, model: GoalModel) -> DataFrame:
    """Adds ``home_expected`` and ``away_expected`` to rows with pool, home_team and away_team, and the pool's means."""
    def factors(prefix):
        return model.teams.select("pool", F.col("team").alias(f"{prefix}_team"), F.col("attack").alias(f"{prefix}_attack"),
                                  F.col("defence").alias(f"{prefix}_defence"))

    known = with_pool_means(df, model.pools).join(factors("home"), ["pool", "home_team"], "left").join(
        factors("away"), ["pool", "away_team"], "left")
    one = lambda c: F.coalesce(c, F.lit(1.0))
    return known.withColumns({
        "home_expected": F.col("home_mean") * one("home_attack") * one("away_defence"),
        "away_expected": F.col("away_mean") * one("away_attack") * one("home_defence"),
    }).drop("home_attack", "home_defence", "away_attack", "away_defence")


def poisson(goals: str | Column, mean: str | Column) -> Column:
    """Probability of exactly ``goals`` where ``mean`` are expected. Logs of factorials beyond 20 come from Stirling's
    series, whose error there is below 1e-10."""
    k, m = col(goals).cast("double"), col(mean)
    series = k * F.log(k) - k + F.log(2 * F.pi() * k) / 2 + 1 / (12 * k) - 1 / (360 * k * k * k)
    log_factorial = F.when(k <= 20, F.log(F.factorial(F.least(k, F.lit(20.0)).cast("int")))).otherwise(series)
    return F.when(m > 0, F.exp(k * F.log(m) - m - log_factorial)).otherwise((k == 0).cast("double"))


def score_chances(df: DataFrame) -> DataFrame:
    """Adds the chances of a home win, draw and away win, and the likeliest score with its probability, to rows with
    ``home_expected`` and ``away_expected``. Scores are followed until less than 1e-9 of the chances is left."""
    top = F.greatest("home_expected", "away_expected")
    most = F.ceil(top + 8 * F.sqrt(top) + 20).cast("int")
    each = lambda mean: F.transform(F.sequence(F.lit(0), most), lambda k: poisson(k, F.col(mean)))
    rows = df.withColumns({"_h": each("home_expected"), "_a": each("away_expected")})
    # One pass over the goals k: _less is the chance that the away side has fewer than k.
    start = F.struct(F.lit(0.0).alias("win"), F.lit(0.0).alias("draw"), F.lit(0.0).alias("less"))
    walk = F.aggregate(F.arrays_zip("_h", "_a"), start, lambda s, p: F.struct(
        (s["win"] + p["_h"] * s["less"]).alias("win"), (s["draw"] + p["_h"] * p["_a"]).alias("draw"), (s["less"] + p["_a"]).alias("less")))
    likely = lambda chances: (F.array_position(chances, F.array_max(chances)) - 1).cast("int")
    return (rows.withColumn("_walk", walk)
            .withColumns({"p_home": F.col("_walk.win"), "p_draw": F.col("_walk.draw"),
                          "p_away": F.greatest(1 - F.col("_walk.win") - F.col("_walk.draw"), F.lit(0.0)),
                          "likely_home": likely("_h"), "likely_away": likely("_a"),
                          "p_likely": F.array_max("_h") * F.array_max("_a")})
            .drop("_h", "_a", "_walk"))
