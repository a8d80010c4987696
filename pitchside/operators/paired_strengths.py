"""Strengths that explain all results of a season at once.

Elo ratings depend on the order of matches. These don't: they are the ratings at which every team's total score equals its
total expected score (the maximum-likelihood fit of paired comparisons). One extra draw against a fixed opponent for each
team keeps the fit finite for teams that won or lost everything, and ties groups of teams together that never met.

Spark reduces the matches to one row per pair of teams that met. The equations of a season tie all its teams together, so
one task solves them, over about 100 bytes for each such pair; the matches themselves never meet in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.scalars import ELO_START, actual_score

POINTS_PER_LOGIT = 400.0 / math.log(10.0)


def _solve(weighted, right, diagonal, tolerance=1e-13):
    """Conjugate gradients for a positive definite system given as a product function."""
    import numpy as np
    x = np.zeros_like(right)
    rest = right.copy()
    z = rest / diagonal
    direction, rz = z.copy(), rest @ z
    stop = tolerance ** 2 * rz
    for _ in range(20 * len(right) + 50):
        if rz <= stop:
            break
        product = weighted(direction)
        step = rz / (direction @ product)
        x += step * direction
        rest -= step * product
        z = rest / diagonal
        rz, old = rest @ z, rz
        direction = z + (rz / old) * direction
    return x


def fitted_strengths(first, second, matches, score, teams: int):
    """Strengths in logits around the fixed opponent's, by Newton's method. Pair ``i`` has teams ``first[i]`` and
    ``second[i]``, numbered below ``teams``, and ``score[i]`` is what the first won of ``matches[i]``."""
    import numpy as np
    add = lambda a, b: np.bincount(first, a, teams) + np.bincount(second, b, teams)
    chance = lambda d: 1.0 / (1.0 + np.exp(-np.clip(d, -700, 700)))

    def unlikely(x):
        gap = x[first] - x[second]
        return ((score * np.logaddexp(0, -gap) + (matches - score) * np.logaddexp(0, gap)).sum()
                + 0.5 * (np.logaddexp(0, -x) + np.logaddexp(0, x)).sum())

    x = np.zeros(teams)
    won = add(score, matches - score) + 0.5
    now = unlikely(x)
    for _ in range(200):
        p, extra = chance(x[first] - x[second]), chance(x)
        missing = won - add(matches * p, matches * (1 - p)) - extra
        if not missing.any():
            break
        w, own = matches * p * (1 - p), extra * (1 - extra)

        def weighted(v):
            flow = w * (v[first] - v[second])
            return add(flow, -flow) + own * v

        step = _solve(weighted, missing, add(w, w) + own)
        size = 1.0
        while (then := unlikely(x + size * step)) > now + 1e-12 * abs(now) and size > 1e-6:
            size /= 2
        x, now = x + size * step, then
        if abs(step).max() < 1e-11:
            break
    return x


def _season(pairs):
    import numpy as np
    import pandas as pd
    pairs = pairs.sort_values(["first", "second"])
    codes, names = pd.factorize(pd.concat([pairs["first"], pairs["second"]]), sort=True)
    first, second = codes[:len(pairs)], codes[len(pairs):]
    matches, score = pairs["matches"].to_numpy("float64"), pairs["score"].to_numpy()
    total = lambda a, b: np.bincount(first, a, len(names)) + np.bincount(second, b, len(names))
    return pd.DataFrame({
        "pool": pairs["pool"].iloc[0], "year": pairs["year"].iloc[0], "team": names,
        "matches": total(matches, matches).astype("int64"), "score": total(score, matches - score),
        "strength": ELO_START + POINTS_PER_LOGIT * fitted_strengths(first, second, matches, score, len(names))})


def season_strengths(played: DataFrame) -> DataFrame:
    """Per pool, calendar year and team: matches, score (1 a win, 0.5 a draw) and strength on the Elo scale."""
    ahead = F.col("home_team") < F.col("away_team")
    home = actual_score("home_score", "away_score")
    pairs = played.groupBy("pool", F.year("date").alias("year"), F.least("home_team", "away_team").alias("first"),
                           F.greatest("home_team", "away_team").alias("second")).agg(
        F.count(F.lit(1)).alias("matches"), F.sum(F.when(ahead, home).otherwise(1 - home)).alias("score"))
    return pairs.groupBy("pool", "year").applyInPandas(
        _season, "pool int, year int, team string, matches long, score double, strength double")
