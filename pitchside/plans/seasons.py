"""Where a season is heading: points so far, and what the outcome model expects from the fixtures that remain."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.scalars import utc_date
from pitchside.operators.cleaning import played_results
from pitchside.plans.models import model_and_latest_form, score_fixtures
from pitchside.plans.results import league_standings
from pitchside.sources.tables import read_table

SEASON = 2026
DRAWS = 40_000
DRAWS_PER_BLOCK = 2_000
BLOCKS_PER_TASK = 4


def points_so_far(played: DataFrame, season: int) -> DataFrame:
    """League table rows of the season's played matches."""
    return league_standings(played.where(F.year("date") == season))


def scored_remaining(fixtures: DataFrame, latest: DataFrame, model: PipelineModel, season: int) -> DataFrame:
    """The season's valid fixtures with the model's probabilities."""
    return score_fixtures(fixtures.where(F.year(utc_date("kickoff")) == season), latest, model)


def project_season_standings(played: DataFrame, fixtures: DataFrame, latest: DataFrame, model: PipelineModel,
                             season: int = SEASON) -> DataFrame:
    """Each pool's projected table of the season (a calendar year, UTC), over all teams that have played or will play."""
    so_far = points_so_far(played, season).select(
        "pool", "team", "played", "points", F.lit(0).cast("long").alias("remaining"), F.lit(0.0).alias("expected"))
    scored = scored_remaining(fixtures, latest, model, season)
    side = lambda team, win: F.struct(F.col(team).alias("team"), (3 * F.col(win) + F.col("p_draw")).alias("expected"))
    to_come = (scored.select("pool", F.inline(F.array(side("home_team", "p_home"), side("away_team", "p_away"))))
               .select("pool", "team", F.lit(0).cast("long").alias("played"), F.lit(0).cast("long").alias("points"),
                       F.lit(1).cast("long").alias("remaining"), "expected"))
    table = so_far.unionByName(to_come).groupBy("pool", "team").agg(
        *[F.sum(c).alias(c) for c in ("played", "points", "remaining")], F.sum("expected").alias("expected"))
    table = table.withColumn("expected_points", F.col("points") + F.col("expected"))
    order = Window.partitionBy("pool").orderBy(F.desc("expected_points"), "team")
    return table.select("pool", "team", F.row_number().over(order).alias("position"), "played", "points", "remaining", "expected_points")


def run_project_season_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    model, latest = model_and_latest_form(spark, base_dir)
    return project_season_standings(played_results(read_table(spark, base_dir, "match_results")),
                                    read_table(spark, base_dir, "fixtures"), latest, model)


def _position_shares(seed: int):
    """Plays a pool's remaining fixtures many times and adds up each team's share of each final position."""
    def play(pool, block, teams, fixtures):
        import zlib

        import numpy as np
        import pandas as pd
        n, at = len(teams), pd.Index(teams["team"])
        points = np.repeat(teams["points"].to_numpy("int64")[:, None], DRAWS_PER_BLOCK, axis=1)
        random = np.random.default_rng(zlib.crc32(f"{seed}|{pool}|{block}".encode()))
        sides = zip(at.get_indexer(fixtures["home_team"]), at.get_indexer(fixtures["away_team"]), fixtures["p_home"], fixtures["p_draw"])
        for home, away, p_home, p_draw in sides:
            u = random.random(DRAWS_PER_BLOCK)
            # A home win gives 3 and 0 points, a draw 1 and 1, any other outcome 0 and 3.
            won, not_lost = (u < p_home).view(np.int8), (u < p_home + p_draw).view(np.int8)
            points[home] += 2 * won + not_lost
            points[away] += 3 - won - 2 * not_lost
        # One number for each team of a draw, in order of its points and then its place in the list, sorts faster than an index.
        ranked = np.ascontiguousarray((points.max() - points).T) * n + np.arange(n)
        ranked.sort(axis=1)
        behind_first, order = np.divmod(ranked, n)
        new = np.ones(order.shape, bool)
        new[:, 1:] = behind_first[:, 1:] != behind_first[:, :-1]
        starts = np.flatnonzero(new)
        level = np.diff(starts, append=new.size)
        # Teams level on points share their positions: add where these begin, subtract behind their end.
        begin = order.ravel() * (n + 1) + np.repeat(starts % n, level)
        behind, share = begin + np.repeat(level, level), np.repeat(1.0 / level, level)
        spread = lambda w: (np.bincount(begin, w, n * (n + 1)) - np.bincount(behind, w, n * (n + 1))).reshape(n, n + 1).cumsum(axis=1)
        team, position = np.nonzero(spread(None)[:, :n])
        return pd.DataFrame({"pool": pool, "team": teams["team"].to_numpy()[team], "position": position + 1,
                             "share": spread(share)[team, position]})

    def play_blocks(key, teams, fixtures):
        import pandas as pd
        pool, first = (int(k) for k in key)
        teams, fixtures = teams.sort_values("team"), fixtures.sort_values("fixture_id")
        return pd.concat([play(pool, block, teams, fixtures) for block in range(first, first + BLOCKS_PER_TASK)])

    return play_blocks


def final_positions(teams: DataFrame, remaining: DataFrame, seed: int = 42) -> DataFrame:
    """Each team's chance of every final position of its pool.

    ``teams`` has pool, team and points so far, ``remaining`` the fixtures with p_home and p_draw. The fixtures are played
    ``DRAWS`` times, so the standard error of a chance is 0.0025 at most; positions that no outcome allows get no row. Draws
    are dealt in blocks, a few to a task, so that a large pool is played by several tasks and small ones are not handed over
    too often; the same rows always give the same result."""
    blocks = F.explode(F.sequence(F.lit(1), F.lit(DRAWS // DRAWS_PER_BLOCK), F.lit(BLOCKS_PER_TASK))).alias("block")
    drawn = (teams.select("pool", "team", "points", blocks).groupBy("pool", "block")
             .cogroup(remaining.select("pool", "fixture_id", "home_team", "away_team", "p_home", "p_draw", blocks).groupBy("pool", "block"))
             .applyInPandas(_position_shares(seed), "pool int, team string, position int, share double"))
    return drawn.groupBy("pool", "team", "position").agg((F.sum("share") / DRAWS).alias("probability"))


def forecast_final_positions(played: DataFrame, fixtures: DataFrame, latest: DataFrame, model: PipelineModel,
                             season: int = SEASON) -> DataFrame:
    """Odds of every final position of the season, over all teams that have played or will play."""
    remaining = scored_remaining(fixtures, latest, model, season)
    to_come = remaining.select("pool", F.explode(F.array("home_team", "away_team")).alias("team"), F.lit(0).cast("long").alias("points"))
    teams = (points_so_far(played, season).select("pool", "team", F.col("points").cast("long").alias("points"))
             .unionByName(to_come).groupBy("pool", "team").agg(F.sum("points").alias("points")))
    return final_positions(teams, remaining)


def run_forecast_final_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    model, latest = model_and_latest_form(spark, base_dir)
    return forecast_final_positions(played_results(read_table(spark, base_dir, "match_results")),
                                    read_table(spark, base_dir, "fixtures"), latest, model)
