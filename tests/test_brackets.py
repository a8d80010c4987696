import pytest
from pyspark.sql import functions as F

from pitchside.operators.brackets import knockout_odds, meeting_pairs, odds_table
from pitchside.plans import brackets as BR
from pitchside.sources.schemas import BRACKETS
from pitchside.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    (BR.run_bracket_validation, BR.BRACKET_VALIDATION_SQL),
    (BR.run_bracket_slots, BR.BRACKET_SLOTS_SQL),
    (BR.run_bracket_odds_elo, BR.BRACKET_ODDS_ELO_SQL),
    (BR.run_odds_leaderboard, BR.ODDS_LEADERBOARD_SQL),
    (BR.run_title_odds_movement, BR.TITLE_ODDS_MOVEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, duck_odd, job, sql):
    assert_matches_sql(job(spark, data_dir("odd")), duck_odd, sql)


def slots_of(spark, teams, bracket_id=1):
    n = len(teams)
    L = n.bit_length() - 1
    return spark.createDataFrame([(bracket_id, 0, i, t, L) for i, t in enumerate(teams)],
                                 "bracket_id long, pool int, slot int, team string, first_final_round int")


def test_golden_four_team_bracket(spark):
    slots = slots_of(spark, ["A", "B", "C", "D"])
    given = {(0, 1): 0.6, (2, 3): 0.7, (0, 2): 0.5, (0, 3): 0.8, (1, 2): 0.4, (1, 3): 0.5}
    pairs = meeting_pairs(slots)
    probs = spark.createDataFrame([(1, s, t, p) for (s, t), p in given.items()], "bracket_id long, s int, t int, p double")
    pp = pairs.join(probs, ["bracket_id", "s", "t"])
    got = {(r.team, r.wins): r.probability for r in knockout_odds(slots, pp).collect()}
    want = {"A": (0.6, 0.354), "B": (0.4, 0.172), "C": (0.7, 0.378), "D": (0.3, 0.096)}
    for team, (final, title) in want.items():
        assert got[(team, 1)] == pytest.approx(final)
        assert got[(team, 2)] == pytest.approx(title)


def test_round_sums_and_monotone(spark):
    teams = [f"T{i}" for i in range(16)]
    slots = slots_of(spark, teams)
    pairs = meeting_pairs(slots).withColumn("p", 0.3 + 0.4 * ((F.col("s") * 7 + F.col("t") * 3) % 5) / 4)
    odds = knockout_odds(slots, pairs).collect()
    for w in range(1, 5):
        assert sum(r.probability for r in odds if r.wins == w) == pytest.approx(16 / 2 ** w)
    by_team = {}
    for r in odds:
        by_team.setdefault(r.team, {})[r.wins] = r.probability
    assert all(v[w] >= v[w + 1] - 1e-12 for v in by_team.values() for w in range(1, 4))
    table = {r.team: r for r in odds_table(knockout_odds(slots, pairs), slots).collect()}
    assert sum(r.win_title_pct for r in table.values()) == pytest.approx(100, abs=0.1 * 16)
    assert sorted(r.position for r in table.values()) == list(range(1, 17))


def test_validation_reasons(spark):
    import datetime as dt
    ts = dt.datetime(2026, 5, 1)
    rows = [(1, 0, 0, "A", "B", ts), (1, 0, 1, "C", "D", ts), (1, 0, 1, "C", "D", ts),
            (2, 0, 0, "A", None, ts),
            (3, 0, 0, "A", "B", ts), (3, 0, 2, "C", "D", ts),
            (4, 0, 0, "A", "B", ts), (4, 0, 1, "C", "D", ts), (4, 0, 2, "E", "F", ts),
            (5, 0, 0, "A", "B", ts), (5, 0, 1, "A", "D", ts)]
    got = {r.bracket_id: (r.valid, r.reason, r.pairs) for r in
           BR.bracket_checks(spark.createDataFrame(rows, BRACKETS)).collect()}
    assert got == {1: (True, None, 2), 2: (False, "null_team", 1), 3: (False, "bad_pairs", 2),
                   4: (False, "not_power_of_two", 3), 5: (False, "repeated_team", 2)}


def test_two_team_bracket_gives_pair_probability(spark):
    slots = slots_of(spark, ["A", "B"])
    pairs = meeting_pairs(slots).withColumn("p", F.lit(0.25))
    got = {r.team: r.probability for r in knockout_odds(slots, pairs).collect()}
    assert got == pytest.approx({"A": 0.25, "B": 0.75})


def test_title_odds_stay_without_changes(spark):
    results = read_table(spark, data_dir("sf0.001"), "match_results")
    rows = BR.title_odds_movement(read_table(spark, data_dir("sf0.001"), "brackets"), results, results).collect()
    assert rows and all(r.rating_before == pytest.approx(r.rating_after, abs=1e-9) for r in rows)
    assert all(r.title_before == pytest.approx(r.title_after, abs=1e-12) for r in rows)
