"""Vector search against brute force."""

import math
import os

import numpy as np
import pytest

from pitchside.llm import jobs, vector_search


def brute_force(queries, vectors, k):
    usable = lambda rows: [(i, np.array(v, float)) for i, v in rows if i is not None and v is not None and len(v)
                           and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    return {q: sorted((-float((x * v).sum()), i) for i, v in usable(vectors) if i != q and len(v) == len(x))[:k]
            for q, x in usable(queries)}


def check(got, expected, recall):
    """Ranks, order, scores and the share of true neighbours found."""
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == {q for q, best in expected.items() if best}
    hits = 0
    for q, rows in found.items():
        assert [r.rank for r in rows] == list(range(1, len(expected[q]) + 1))
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        hits += sum(r.score >= -expected[q][-1][0] - 1e-12 for r in rows)
    assert hits >= recall * sum(map(len, expected.values()))


@pytest.mark.parametrize("dims,lengths", [(2, 1), (8, 5), (64, 1), (64, 100)])
def test_recall_over_several_blocks(spark, monkeypatch, dims, lengths):
    monkeypatch.setattr(vector_search, "LEAST", 300)
    rng = np.random.default_rng(dims)
    vectors = rng.standard_normal((1500, dims)) * np.exp(rng.uniform(0, math.log(lengths), (1500, 1))) if lengths > 1 else (
        lambda x: x / np.linalg.norm(x, axis=1, keepdims=True))(rng.standard_normal((1500, dims)))
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df.where("vec_id % 10 = 0"), df, k=7).collect()
    check(got, brute_force(rows[::10], rows, 7), 0.93)


def test_copies_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(60)] + [(100, [3.0, 1.5]), (101, [0.0, 0.0]), (102, [nan, 1.0]), (103, [inf, 1.0]),
            (104, [None, 1.0]), (105, None), (106, []), (None, [9.0, 9.0]), (107, [1.0]), (108, [1.0, 1.0, 1.0]), (109, [-1.0, -2.0])]
    df = spark.createDataFrame([(*r, 0) for r in rows], "id long, vector array<double>, score int")
    got = vector_search.nearest_vectors(df, df, k=20, id_col="id", vector_col="vector").collect()
    check(got, brute_force(rows, rows, 20), 1)
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 30] == [100, *range(19)]
    assert vector_search.nearest_vectors(df.limit(0), df, id_col="id", vector_col="vector").count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_embeddings_job(spark, tables):
    base = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    rows = [tuple(r) for r in jobs.read(spark, base, "embeddings").select("vec_id", "embedding").collect()]
    got = jobs.run_nearest_vectors(spark, base).collect()
    check(got, brute_force([r for r in rows if r[0] % 20 == 0], rows, 20), 0.97)
