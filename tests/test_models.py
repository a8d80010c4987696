import math

import pytest
from pitchside.plans import models as MD
from pitchside.plans.results import run_league_standings
from pitchside.plans.seasons import run_project_season_standings
from tests.conftest import data_dir


def labelled(spark, n, shares=(0.3, 0.25, 0.45), parts=4):
    rows = []
    for i in range(n):
        x = (i * 2654435761) % 1000 / 1000
        label = 0 if x < shares[0] else (1 if x < shares[0] + shares[1] else 2)
        rows.append((i * 13 + 5, label))
    return spark.createDataFrame(rows, "match_id long, result int").repartition(parts)


@pytest.fixture(scope="module")
def trained(spark):
    # Held-out quality needs a training set of realistic size; the smallest tables give
    # only a few hundred training rows, on which 200 boosting rounds overfit.
    base = data_dir("sf0.01")
    metrics = {(r.metric, r.label): r.value for r in MD.run_train_outcome_model(spark, base).collect()}
    return base, metrics


def test_model_metrics_and_prior_baseline(spark, trained):
    base, metrics = trained
    training = MD.materialised_training_table(spark, base)
    test = MD.split_training(training).filter("split = 'test'")
    n_test = test.count()
    labels = ["0", "1", "2", "macro avg", "weighted avg"]
    for m in ("precision", "recall", "f1", "support"):
        assert all((m, lab) in metrics for lab in labels)
    assert sum(metrics[("support", c)] for c in "012") == n_test
    shares = {r.result: r["count"] / n_test for r in test.groupBy("result").count().collect()}
    prior = -sum(s * math.log(s) for s in shares.values())
    assert metrics[("log_loss", "all")] < prior
    assert 0 <= metrics[("accuracy", "all")] <= 1


def test_score_fixtures_and_knockout_odds(spark, trained):
    base, _ = trained
    scored = MD.run_score_fixtures(spark, base).collect()
    ids = [r.fixture_id for r in scored]
    assert len(ids) == len(set(ids))
    assert all(r.home_team != r.away_team and abs(r.p_away + r.p_draw + r.p_home - 1) < 1e-9 for r in scored)
    assert all(r.home_label == f"{r.home_team} win" for r in scored)
    odds = MD.run_forecast_knockout_odds(spark, base).collect()
    by_bracket = {}
    for r in odds:
        by_bracket.setdefault(r.bracket_id, []).append(r)
    for rows in by_bracket.values():
        assert sum(r.win_title_pct for r in rows) == pytest.approx(100, abs=0.05 * len(rows) + 1e-9)
        for r in rows:
            vals = [v for v in (r.reach_qf_pct, r.reach_sf_pct, r.reach_final_pct, r.win_title_pct) if v is not None]
            assert all(a >= b for a, b in zip(vals, vals[1:]))


def test_projected_season_stays_within_what_can_be_won(spark, trained):
    base, _ = trained
    rows = run_project_season_standings(spark, base).collect()
    standings = {(r.pool, r.team): (r.played, r.points) for r in run_league_standings(spark, base).where("season = 2026").collect()}
    pools = {}
    for r in rows:
        assert (r.played, r.points) == standings.pop((r.pool, r.team), (0, 0))
        assert r.points <= r.expected_points <= r.points + 3 * r.remaining + 1e-9
        pools.setdefault(r.pool, []).append(r)
    assert not standings and any(r.remaining for r in rows)
    for table in pools.values():
        fixtures = sum(r.remaining for r in table) / 2
        assert 2 * fixtures - 1e-6 <= sum(r.expected_points - r.points for r in table) <= 3 * fixtures + 1e-6
        ordered = sorted(table, key=lambda r: (-r.expected_points, r.team))
        assert [r.position for r in ordered] == list(range(1, len(table) + 1))


def test_lift_compares_model_and_ratings_on_the_same_rows(spark):
    rows = [(2, 0.1, 0.2, 0.7, 2, 1600.0, 1500.0), (1, 0.3, 0.4, 0.3, 1, 1500.0, 1500.0), (0, 0.2, 0.2, 0.6, 2, 1450.0, 1500.0)]
    scored = spark.createDataFrame(rows, "result int, p_away double, p_draw double, p_home double, predicted int, "
                                         "home_elo double, away_elo double")
    got = {r.metric: r for r in MD.elo_vs_model_lift(scored).collect()}

    def loss(expected):
        actual = [r[0] / 2 for r in rows]
        return -sum(s * math.log(q) + (1 - s) * math.log(1 - q) for s, q in zip(actual, expected)) / len(rows)

    model = loss([r[3] + r[2] / 2 for r in rows])
    elo = loss([1 / (1 + 10 ** ((r[6] - r[5]) / 400)) for r in rows])
    assert got["log_loss"][1:] == pytest.approx((3, model, elo, elo - model))
    assert got["accuracy"][1:] == pytest.approx((3, 2 / 3, 1.0, 2 / 3 - 1))


def test_lift_covers_the_hold_out(spark, trained):
    base, metrics = trained
    got = {r.metric: r for r in MD.run_elo_vs_model_lift(spark, base).collect()}
    assert got["accuracy"].n == got["log_loss"].n == sum(metrics[("support", c)] for c in "012")
    assert got["accuracy"].model == pytest.approx(metrics[("accuracy", "all")])
