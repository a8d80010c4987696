import datetime as dt
import math
import random

import pytest
from pitchside.plans import backtests as B
from pitchside.plans.features import FEATURES

SCHEMA = "match_id long, pool int, date date, " + ", ".join(f"{f} double" for f in FEATURES) + ", result int"


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setattr(B, "MODEL_SETTINGS", {"max_iter": 5, "max_depth": 2, "step_size": 0.3, "seed": 42})


def training_rows(later=lambda result: result):
    """Results follow the rank gap; ``later`` changes those from 2022 on."""
    rnd = random.Random(6)
    rows = []
    for i in range(1500):
        gap, year = rnd.gauss(0, 1), 2016 + i % 9
        result = 2 if gap + rnd.gauss(0, 0.5) > 0.3 else 0 if gap < -0.3 else 1
        rows.append((i, 0, dt.date(year, 3, 1), gap, 1.0, 1.0, 0.0, 0.0, result if year < 2022 else later(result)))
    return rows


def test_years_prior_and_independence_of_later_results(spark):
    rows = training_rows()
    training = spark.createDataFrame(rows, SCHEMA)
    got = {r.year: r for r in B.backtest_outcome_model(training).collect()}
    assert set(got) == {2022, 2023, 2024}
    earlier = [r[-1] for r in rows if r[2].year < 2022]
    for year, row in got.items():
        results = [r[-1] for r in rows if r[2].year == year]
        assert row.matches == len(results)
        assert row.prior_log_loss == pytest.approx(-sum(math.log(earlier.count(c) / len(earlier)) for c in results) / len(results))
        assert row.log_loss < row.prior_log_loss and row.accuracy > 0.6
    changed = spark.createDataFrame(training_rows(later=lambda result: 1), SCHEMA)
    probs = lambda table: {r.match_id: (r.p_away, r.p_draw, r.p_home) for r in B.score_later_years(table).collect()}
    assert probs(changed) == probs(training)


def test_model_and_forecasters_are_scored_on_the_same_matches(spark):
    scored = spark.createDataFrame([(1, 2, 0.1, 0.2, 0.7, 2), (2, 0, 0.3, 0.4, 0.3, 1), (3, 1, 0.2, 0.6, 0.2, 1)],
                                   "match_id long, result int, p_away double, p_draw double, p_home double, predicted int")
    counted = spark.createDataFrame([(1, "x", 2, 0.5, 0.3, 0.2, 0), (2, "x", 0, 0.8, 0.1, 0.1, 0), (3, "y", 1, 0.0, 1.0, 0.0, 1), (9, "z", 1, 0.0, 1.0, 0.0, 1)],
                                    "match_id long, forecaster string, result int, p_away double, p_draw double, p_home double, predicted int")
    got = {r.forecaster: tuple(r)[1:] for r in B.model_vs_forecasters(scored, counted).collect()}
    assert set(got) == {"x", "y"}
    assert got["x"] == pytest.approx((2, -math.log(0.2 * 0.8) / 2, -math.log(0.7 * 0.3) / 2, 0.5, 0.5, 0.0))
    assert got["y"][0] == 1 and got["y"][3:] == (1.0, 1.0, 1.0)
