import itertools
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchside.plans import calibration as C
from pitchside.plans import seasons as S
from pitchside.plans.seasons import final_positions

TEAMS = "pool int, team string, points long"
FIXTURES = "pool int, fixture_id long, home_team string, away_team string, p_home double, p_draw double"


def enumerated(teams, fixtures):
    """Chances of all positions over every combination of outcomes."""
    chances = defaultdict(float)
    for outcome in itertools.product(range(3), repeat=len(fixtures)):
        points, p = dict(teams), 1.0
        for o, (home, away, p_home, p_draw) in zip(outcome, fixtures):
            p *= (p_home, p_draw, 1 - p_home - p_draw)[o]
            points[home] += (3, 1, 0)[o]
            points[away] += (0, 1, 3)[o]
        for team, mine in points.items():
            better, level = sum(x > mine for x in points.values()), sum(x == mine for x in points.values())
            for position in range(better + 1, better + level + 1):
                chances[team, position] += p / level
    return dict(chances)


def test_positions_equal_an_enumeration(spark):
    teams = {"A": 10, "B": 9, "C": 9, "D": 2, "E": 0}
    fixtures = [("A", "B", 0.5, 0.3), ("C", "A", 0.2, 0.3), ("B", "C", 0.4, 0.2), ("D", "E", 0.6, 0.3), ("E", "B", 0.1, 0.2)]
    rows = [(1, t, p) for t, p in teams.items()] + [(2, "X", 3), (2, "Y", 3), (2, "Z", 0)]
    got = final_positions(spark.createDataFrame(rows, TEAMS), spark.createDataFrame([(1, i, *f) for i, f in enumerate(fixtures)], FIXTURES))
    found = {(r.pool, r.team, r.position): r.probability for r in got.collect()}
    want = {(1, *k): p for k, p in enumerated(teams, fixtures).items()}
    assert {k: p for k, p in found.items() if k[0] == 1} == pytest.approx(want, abs=0.015)
    # Nothing remains to be played in the second pool.
    assert {k[1:]: p for k, p in found.items() if k[0] == 2} == pytest.approx(
        {("X", 1): 0.5, ("X", 2): 0.5, ("Y", 1): 0.5, ("Y", 2): 0.5, ("Z", 3): 1.0})
    for key in (lambda k: k[:2], lambda k: (k[0], k[2])):
        sums = defaultdict(float)
        for k, p in found.items():
            sums[key(k)] += p
        assert all(s == pytest.approx(1, abs=1e-9) for s in sums.values())


def test_one_task_plays_several_blocks_of_draws():
    teams = pd.DataFrame({"team": ["A", "B"], "points": [0, 1]})
    fixtures = pd.DataFrame({"fixture_id": [1], "home_team": ["A"], "away_team": ["B"], "p_home": [0.5], "p_draw": [0.2]})
    got = S._position_shares(42)((1, 1), teams, fixtures).groupby("team")["share"].sum()
    assert got.to_dict() == pytest.approx(dict.fromkeys("AB", 4 * 2_000))


def test_correction_mends_bold_probabilities(spark):
    # True chances are 0.5, 0.3 and 0.2 or the reverse; the made-up model says 0.8, 0.15 and 0.05.
    u = F.rand(5)
    rows = spark.range(40_000, numPartitions=4).withColumn("u", u).withColumn("turned", F.col("id") % 2 == 1)
    drawn = F.when(F.col("u") < 0.5, 0).when(F.col("u") < 0.8, 1).otherwise(2)
    said = [F.when(F.col("turned"), p).otherwise(q).alias(n) for n, p, q in zip(C.PROB_COLUMNS, (0.05, 0.15, 0.8), (0.8, 0.15, 0.05))]
    scored = rows.select("id", F.when(F.col("turned"), 2 - drawn).otherwise(drawn).alias("result"), *said)
    tested = C.correct(scored.where("id >= 20000"), C.fit_correction(scored.where("id < 20000")))
    assert C.calibration_error(tested, C.PROB_COLUMNS) > 0.15 > 0.02 > C.calibration_error(tested, C.CORRECTED)
    row = tested.agg(*[F.max(F.abs(F.col(C.CORRECTED[0]) + F.col(C.CORRECTED[1]) + F.col(C.CORRECTED[2]) - 1))]).first()
    assert row[0] < 1e-9
