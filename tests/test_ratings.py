import datetime as dt
import random

import pytest

from pitchside.operators import elo
from pitchside.operators.elo import elo_ratings, final_ratings
from pitchside.plans import ratings as RT
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

SCHEMA = ("match_id long, pool int, date date, home_team string, away_team string, "
          "home_score int, away_score int")

# A small history with hand-computed ratings (k = 20, start = 1500).
GOLDEN = [
    (1, "2001-12-01", "A", "B", 2, 0, 1500.0000, 1500.0000),
    (2, "2002-01-10", "B", "C", 1, 1, 1490.0000, 1500.0000),
    (3, "2002-02-10", "C", "A", 0, 3, 1499.7123, 1510.0000),
    (4, "2002-03-10", "A", "B", 0, 1, 1519.7040, 1490.2877),
    (5, "2002-04-10", "A", "C", 2, 2, 1508.8593, 1490.0083),
    (6, "2002-05-10", "B", "A", 1, 2, 1501.1324, 1508.3173),
    (7, "2003-01-10", "A", "C", 1, 0, 1518.1105, 1490.5503),
    (8, "2003-02-10", "C", "A", 2, 1, 1481.3419, 1527.3189),
    (9, "2003-03-10", "A", "B", 4, 0, 1516.0033, 1491.3392),
]


def golden_df(spark, pool=0):
    rows = [(m, pool, dt.date.fromisoformat(d), h, a, hs, as_) for m, d, h, a, hs, as_, _, _ in GOLDEN]
    return spark.createDataFrame(rows, SCHEMA)


def sequential_elo(rows, k=20.0, start=1500.0):
    """Plain single-pass Elo over rows sorted by (pool, date, match_id)."""
    ratings, out = {}, {}
    for m, pool, d, h, a, hs, as_ in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        rh, ra = ratings.get((pool, h), start), ratings.get((pool, a), start)
        e = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
        act = 1.0 if hs > as_ else (0.5 if hs == as_ else 0.0)
        delta = k * (act - e)
        out[m] = (rh, ra)
        ratings[(pool, h)], ratings[(pool, a)] = rh + delta, ra - delta
    return out, ratings


def test_golden_ratings(spark):
    got = {r.match_id: (r.home_elo, r.away_elo) for r in elo_ratings(golden_df(spark)).collect()}
    for m, *_, he, ae in GOLDEN:
        assert got[m][0] == pytest.approx(he, abs=1e-4)
        assert got[m][1] == pytest.approx(ae, abs=1e-4)


def _history(n_matches, teams, pools, seed):
    rnd = random.Random(seed)
    rows = []
    for m in range(n_matches):
        pool = 0 if rnd.random() < 0.6 else rnd.randrange(1, pools)
        h, a = rnd.sample(range(teams), 2)
        d = dt.date(2000, 1, 1) + dt.timedelta(days=rnd.randrange(400))
        rows.append((m * 7 + 3, pool, d, f"T{h}", f"T{a}", rnd.randrange(4), rnd.randrange(4)))
    return rows


@pytest.mark.parametrize("segments", [1, 3, 16])
def test_segmented_ratings_equal_one_sequential_pass(spark, segments):
    rows = _history(1500, 10, 5, seed=segments)
    want, _ = sequential_elo(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.match_id: (r.home_elo, r.away_elo) for r in elo_ratings(df, segments=segments).collect()}
    assert got.keys() == want.keys()
    assert all(got[m] == pytest.approx(want[m], rel=0, abs=1e-9) for m in want)


@pytest.mark.parametrize("segments", [8, 16, 64])
def test_hot_pool_settles_in_few_rounds(spark, caplog, segments):
    # Made-up matches, nearly all in one pool; some names are rare spellings.
    rows = [r[:1] + (0 if r[0] % 10 else 1,) + r[2:3] + (r[3] + " " * (r[0] % 97 == 0),) + r[4:]
            for r in _history(6000, 12, 3, seed=segments)]
    want, _ = sequential_elo(rows)
    with caplog.at_level("INFO", logger="pitchside.operators.elo"):
        rated = elo_ratings(spark.createDataFrame(rows, SCHEMA), segments=segments)
    assert 1 < caplog.records[-1].args[0] <= 6
    got = {r.match_id: (r.home_elo, r.away_elo) for r in rated.collect()}
    assert got.keys() == want.keys()
    assert all(got[m] == pytest.approx(want[m], rel=0, abs=1e-9) for m in want)


def test_ratings_are_zero_sum_and_final_matches_last_post(spark):
    rows = _history(600, 9, 3, seed=11)
    _, final = sequential_elo(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    fr = final_ratings(elo_ratings(df, segments=5)).collect()
    got = {(r.pool, r.team): r.rating for r in fr}
    assert got == pytest.approx(final)
    for pool in {p for p, _ in got}:
        teams = [v for (p, _), v in got.items() if p == pool]
        assert sum(teams) == pytest.approx(1500.0 * len(teams))


def test_changing_a_result_leaves_earlier_ratings(spark):
    rows = _history(300, 6, 2, seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    target = ordered[150]
    changed = [r if r[0] != target[0] else r[:5] + (9, 0) for r in rows]
    a = {r.match_id: (r.home_elo, r.away_elo) for r in elo_ratings(df, segments=4).collect()}
    b = {r.match_id: (r.home_elo, r.away_elo)
         for r in elo_ratings(spark.createDataFrame(changed, SCHEMA), segments=4).collect()}
    earlier = [r[0] for r in ordered if r[1] == target[1] and (r[2], r[0]) <= (target[2], target[0])]
    assert all(a[m] == pytest.approx(b[m], rel=0, abs=1e-9) for m in earlier)


def test_equal_ratings_get_distinct_ranks_in_match_order(spark):
    rows = [(1, 0, dt.date(2005, 1, 1), "A", "B", 0, 0), (2, 0, dt.date(2005, 1, 1), "C", "D", 1, 1)]
    ranked = RT.yearly_ranks(elo_ratings(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {(r.match_id, r.home_rank, r.away_rank) for r in ranked} == {(1, 1, 1), (2, 2, 2)}


def test_k_sweep_single_pass_equals_separate_runs(spark):
    rows = _history(400, 6, 3, seed=5)
    df = spark.createDataFrame(rows, SCHEMA)
    sweep = {r.k: r for r in RT.elo_k_factor_sweep(df, ks=(10, 30), min_year=2000).collect()}
    for k in (10, 30):
        pre, _ = sequential_elo(rows, k=float(k))
        errs = []
        for m, pool, d, h, a, hs, as_ in rows:
            rh, ra = pre[m]
            e = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
            act = 1.0 if hs > as_ else (0.5 if hs == as_ else 0.0)
            errs.append((e - act) ** 2)
        assert sweep[k].brier == pytest.approx(sum(errs) / len(errs), rel=1e-12)
        assert sweep[k].n == len(rows)
    assert sum(r.best for r in sweep.values()) == 1


CASES = [
    (RT.run_elo_ratings, RT.ELO_RATINGS_SQL),
    (RT.run_final_elo_ratings, RT.FINAL_ELO_RATINGS_SQL),
    (RT.run_elo_rating_changes, RT.ELO_RATING_CHANGES_SQL),
    (RT.run_yearly_rank, RT.YEARLY_RANK_SQL),
    (RT.run_rate_and_rank_matches, RT.RATE_AND_RANK_MATCHES_SQL),
    (RT.run_biggest_upsets, RT.BIGGEST_UPSETS_SQL),
    (RT.run_elo_baseline_accuracy, RT.ELO_BASELINE_ACCURACY_SQL),
    (RT.run_elo_k_factor_sweep, RT.ELO_K_FACTOR_SWEEP_SQL),
    (RT.run_elo_peak_ratings, RT.ELO_PEAK_RATINGS_SQL),
    (RT.run_elo_rating_history_monthly, RT.ELO_RATING_HISTORY_MONTHLY_SQL),
    (RT.run_strength_of_schedule, RT.STRENGTH_OF_SCHEDULE_SQL),
    (RT.run_fixture_elo_probs, RT.FIXTURE_ELO_PROBS_SQL),
    (RT.run_valid_fixtures, RT.VALID_FIXTURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, duck_odd, job, sql):
    assert_matches_sql(job(spark, data_dir("odd")), duck_odd, sql)


def test_rating_changes_are_zero_sum_and_sum_to_final(spark):
    rows = _history(500, 7, 3, seed=21)
    df = spark.createDataFrame(rows, SCHEMA)
    changes = RT.elo_rating_changes(elo_ratings(df, segments=3)).collect()
    assert all(abs(r.home_change + r.away_change) < 1e-9 for r in changes)
    totals = {}
    for r in changes:
        totals[(r.pool, r.home_team)] = totals.get((r.pool, r.home_team), 1500.0) + r.home_change
        totals[(r.pool, r.away_team)] = totals.get((r.pool, r.away_team), 1500.0) + r.away_change
    _, final = sequential_elo(rows)
    assert totals == pytest.approx(final)


def test_large_pool_over_many_segments(spark):
    rnd = random.Random(8)
    rows = [(m, 0, dt.date(2000, 1, 1) + dt.timedelta(days=m // 100), *(f"T{t}" for t in rnd.sample(range(20_000), 2)),
             rnd.randrange(4), rnd.randrange(4)) for m in range(80_000)]
    want, _ = sequential_elo(rows)
    got = elo_ratings(spark.createDataFrame(rows, SCHEMA), segments=16).select("match_id", "home_elo", "away_elo").collect()
    assert len(got) == len(rows)
    assert max(abs(r.home_elo - want[r.match_id][0]) + abs(r.away_elo - want[r.match_id][1]) for r in got) < 1e-9


@pytest.mark.parametrize("table_teams", [0, 1000])
def test_small_and_large_pools_are_carried_over_alike(spark, monkeypatch, table_teams):
    monkeypatch.setattr(elo, "TABLE_TEAMS", table_teams)
    played = spark.range(600).selectExpr(
        "id match_id", "1 pool", "date_add(date'2020-01-01', cast(id as int)) date", "concat('t', id % 7) home_team",
        "concat('t', (id + 1 + id % 5) % 7) away_team", "double(id % 3) home_score", "double(id % 4) away_score")
    ratings = lambda segments: {r.match_id: v for r in elo.elo_ratings(played, [10, 40], segments=segments).collect()
                                for v in [(r.home_elo_post_k10, r.away_elo_post_k40)]}
    one, many = ratings(1), ratings(6)
    assert all(many[i] == pytest.approx(one[i], abs=1e-7) for i in one)
