"""The toxicity classifier: held-out accuracy on generated and stored documents, and odd rows."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from pitchside.llm import jobs
from pitchside.llm.toxicity import Model, label_model, remove_toxic, score_documents, train


def test_label_model_finds_a_wrong_label():
    rng = np.random.default_rng(0)
    truth = rng.random(2000) < 0.2
    votes = np.column_stack([rng.random(2000) < np.where(truth, 0.6, 0.01) for _ in range(8)]).astype(float)
    votes = np.column_stack([votes, votes[:, :1]])  # a copy of a voter
    labels = truth ^ (rng.random(2000) < 0.02)
    posterior = label_model(votes, labels.astype(int))
    assert ((posterior > 0.5) == truth).mean() > 0.995 > (labels == truth).mean()


def test_label_model_labels_unlabelled_documents():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    votes = np.column_stack([rng.random(4000) < np.where(truth, 0.5, 0.01) for _ in range(10)]).astype(float)
    labels = np.where(rng.random(4000) < 0.1, truth, -1)
    assert ((label_model(votes, labels) > 0.5) == truth).mean() > 0.98


def test_extra_columns_and_rows_without_ids(spark):
    rows = [(i if i % 7 else None, "made up grobnik" if i % 4 == 0 else "made up text", 1 - i % 2, "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, labelled string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), "y") for i in range(0, 400, 2)], "doc_id long, toxic int, text string")
    model = train(docs, labels)
    assert remove_toxic(docs, model).where("text LIKE '%grobnik'").count() == 0
    assert remove_toxic(docs, model).count() == 300


def test_learns_from_words_and_beginnings(spark):
    # The insults are made up for the test.
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "te", "ru"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(1500):
        words, toxic = [word() for _ in range(rng.randint(5, 80))], i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Grobnik!", "zzwarb" + word()])
        rows.append((i, " ".join(words), int(toxic), i))
    rows += [(5000, None, None, 0), (5001, "", 0, 0), (5002, "grobnik " * 20000, 1, 0)]
    docs = spark.createDataFrame([(a, b, d) for a, b, _, d in rows], "doc_id long, text string, score long").repartition(3)
    labels = spark.createDataFrame([(a, c) for a, _, c, _ in rows if a % 3], "doc_id long, toxic int")
    model = train(docs, labels)
    score = {r.doc_id: r.score for r in score_documents(docs, model).collect()}
    assert len(score) == len(rows) and score[5000] == score[5001] < 0.3
    assert np.mean([(score[a] >= 0.7) == bool(c) for a, _, c, _ in rows if a % 3 == 0]) > 0.99
    kept = remove_toxic(docs, model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {a for a, s in score.items() if s < 0.7}
    empty = train(docs, labels.limit(0))
    assert {r.score for r in score_documents(docs, empty).collect()} == {0.5} and score_documents(docs.limit(0), Model()).count() == 0


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = jobs.run_toxicity_scores(spark, base).where("held_out").join(jobs.read(spark, base, "labels"), "doc_id")
    right = scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).collect()
    assert {int(t): share > 0.85 for t, share in right} == {0: True, 1: True}, right
