import pytest

from pitchside.plans import names as N
from pitchside.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("standardised"))
    base = data_dir("odd")
    N.standardise_team_names(read_table(spark, base, "match_results"),
                             {name: read_table(spark, base, name) for name in ("fixtures", "brackets")}, out)
    return out


@pytest.mark.parametrize("table", ["match_results", "fixtures", "brackets"])
def test_all_tables_match_duckdb_sql_on_odd_rows(spark, duck_odd, written, table):
    assert_matches_sql(read_table(spark, written, table), duck_odd, N.standardised_sql(table))


def test_second_run_changes_nothing(spark, written, tmp_path):
    tables = {name: read_table(spark, written, name) for name in ("match_results", "fixtures", "brackets")}
    N.standardise_team_names(tables["match_results"], {n: tables[n] for n in ("fixtures", "brackets")}, str(tmp_path))
    for name, table in tables.items():
        assert_rows_equal(rows_of(read_table(spark, str(tmp_path), name), table.columns), rows_of(table, table.columns))


def test_spellings_by_pool(spark, tmp_path):
    rows = [(1, 1, "Élan", "Rovers"), (2, 1, " élan", "rovers"), (3, 1, "Elan", "ROVERS "), (3, 1, "Elan", "ROVERS "),
            (4, 2, "rovers", "Élan  vital"), (5, 1, "Rovers", None), (6, 2, None, "ÉLAN VITAL"), (7, 1, "ROVERS ", "Rovers")]
    results = spark.createDataFrame(rows, "match_id long, pool int, home_team string, away_team string")
    fixtures = results.where("match_id < 3").selectExpr("match_id AS fixture_id", "pool + 1 AS pool", "upper(home_team) AS home_team", "away_team")
    spellings = N.main_spellings(results)
    fixed = N.with_main_spellings(results.distinct(), spellings, ["home_team", "away_team"])
    assert {r.match_id: (r.home_team, r.away_team) for r in fixed.collect()} == {
        1: (" élan", "ROVERS "), 2: (" élan", "ROVERS "), 3: ("Elan", "ROVERS "), 4: ("rovers", "Élan  vital"),
        5: ("ROVERS ", None), 6: (None, "ÉLAN VITAL"), 7: ("ROVERS ", "ROVERS ")}
    moved = N.with_main_spellings(fixtures, spellings, ["home_team", "away_team"])
    assert {r.fixture_id: (r.home_team, r.away_team) for r in moved.collect()} == {1: ("ÉLAN", "rovers"), 2: (" ÉLAN", "rovers")}
