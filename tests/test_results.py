import pytest

from pitchside.plans import results as R
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    (R.run_league_standings, R.LEAGUE_STANDINGS_SQL),
    (R.run_head_to_head_record, R.HEAD_TO_HEAD_RECORD_SQL),
    (R.run_home_advantage_by_pool, R.HOME_ADVANTAGE_BY_POOL_SQL),
    (R.run_scoreline_frequencies, R.SCORELINE_FREQUENCIES_SQL),
    (R.run_tournament_summary, R.TOURNAMENT_SUMMARY_SQL),
    (R.run_points_per_game_by_venue, R.POINTS_PER_GAME_BY_VENUE_SQL),
    (R.run_goals_by_year, R.GOALS_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, duck_odd, job, sql):
    assert_matches_sql(job(spark, data_dir("odd")), duck_odd, sql)


def test_head_to_head_ignores_venue(spark):
    rows = [(1, 0, "2020-01-01", "B", "A", 2, 0), (2, 0, "2020-02-01", "A", "B", 1, 1),
            (3, 0, "2020-03-01", "A", "B", 3, 1)]
    df = spark.createDataFrame(rows, "match_id long, pool int, date string, home_team string, "
                                     "away_team string, home_score int, away_score int")
    df = df.withColumn("date", df.date.cast("date"))
    out = R.head_to_head_record(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.team_1, r.team_2, r.matches, r.team_1_wins, r.team_2_wins, r.draws) == ("A", "B", 3, 1, 1, 1)
    assert (r.team_1_goals, r.team_2_goals) == (4, 4)


def test_standings_positions_break_ties_by_name(spark):
    rows = [(1, 0, "2020-01-01", "B", "A", 1, 1)]
    df = spark.createDataFrame(rows, "match_id long, pool int, date string, home_team string, "
                                     "away_team string, home_score int, away_score int")
    df = df.withColumn("date", df.date.cast("date"))
    out = {r.team: r.position for r in R.league_standings(df).collect()}
    assert out == {"A": 1, "B": 2}
