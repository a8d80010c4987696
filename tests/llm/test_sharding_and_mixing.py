"""Sharding and mixing: exact sizes, uniformity and targets, computed again in Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm import mixing, sharding


def test_draws_follow_the_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    own = [sharding.hypergeometric(rng, 30, 100, 20) for _ in range(20000)]
    ref = rng.hypergeometric(30, 70, 20, 20000)
    assert abs(np.mean(own) - 6) < 0.05 and abs(np.std(own) - np.std(ref)) < 0.05
    matrix = np.array(sharding.communication_matrix([5, 0, 17, 8], [10, 10, 10], 1))
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 8] and matrix.sum(axis=0).tolist() == [10, 10, 10]


@pytest.mark.parametrize("rows, shards, piece", [(1000, 7, 50), (3, 5, 50), (0, 4, 50), (500, 3, 16384)])
def test_shards_are_even_and_gapless(spark, monkeypatch, rows, shards, piece):
    monkeypatch.setattr(sharding, "PIECE_ROWS", piece)
    docs = spark.range(rows).select((F.col("id") % 400).alias("doc_id"), F.lit(None).cast("string").alias("slot"))
    out = sharding.shard_documents(docs, shards, seed=4).collect()
    assert Counter(r.doc_id for r in out) == Counter(i % 400 for i in range(rows))
    slots = {s: sorted(r.slot for r in out if r.shard == s) for s in range(shards)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_every_row_reaches_every_shard_alike(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_ROWS", 10)
    docs = spark.range(60)
    first = Counter()
    for seed in range(30):
        first.update(r.id for r in sharding.shard_documents(docs, 2, seed).where("shard = 0").collect())
    assert sum(first.values()) == 900 and 3 <= min(first.values()) and max(first.values()) <= 27


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, limit=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    held = {}
    while True:
        rest = share * sum(sizes.values()) - sum(held.values())
        free = [s for s in names if s not in held]
        target = held | {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: limit * sizes[s] for s in free if target[s] > limit * sizes[s]}
        if not over:
            return target
        held |= over


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PIECE_ROWS", 40)
    rng = random.Random(8)
    rows = [(i, " \n".join(["wörd"] * rng.randint(0, 9)) or None, rng.choice(["b", "b", "b", "a", "é", None, "Z", "c"]), i) for i in range(900)]
    rows += [(7, "twice", "b", 7), (7, "twice", "b", 7), (901, " ", "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = mixing.plan_mix(docs, mixing.word_count(F.col("text"))).collect()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, taken = Counter(), Counter()
    for r in plan:
        assert r["size"] == words(r.row.text) and len(r.positions) <= 2 and all(0 <= p <= 1 for p in r.positions)
        sizes[r.row.source] += r["size"]
        taken[r.row.source] += r["size"] * len(r.positions)
    target = expected_targets({s: sizes[s] for s in {r[2] for r in rows}})
    assert len(plan) == len(rows)
    for r in plan:
        assert r.source_size == sizes[r.row.source] and r.target == pytest.approx(target[r.row.source])
    assert all(abs(taken[s] - target[s]) <= 9 for s in target)
    mixed = mixing.mix_documents(docs)
    assert mixed.schema == docs.schema
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(r.row.doc_id for r in plan for _ in r.positions)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_schedule_shifts_a_source_in_time(spark):
    docs = spark.range(4000).selectExpr("id", "'one two' text", "if(id % 2 = 0, 'a', 'b') source")
    plan = mixing.plan_mix(docs, F.lit(2), weights=(1,), share=1.0, slopes=(1.0, -1.0))
    mean = {r[0]: r[1] for r in plan.select("row.source", F.explode("positions").alias("p")).groupBy("source").avg("p").collect()}
    assert mean["a"] == pytest.approx(2 / 3, abs=0.01) and mean["b"] == pytest.approx(1 / 3, abs=0.01)
