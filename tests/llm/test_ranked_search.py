"""Ranked search against scores computed for every pair of item and document."""

import math
import os
import random
import re
from collections import Counter

import pytest

from pitchside.llm import jobs, ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return [w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute_force(items, documents, k):
    counted = [(i, Counter(terms_of(t))) for i, t in documents]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, all_terms = len(counted), sum(n for _, _, n in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in set(terms_of(text))}
        for i, c, n in counted:
            m = 100 - 50 + 50 * n * n_docs // all_terms
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items() if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return out


def order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is None, x or 0) for x in r))


@pytest.mark.parametrize("segment,beam,vocabulary", [(40, 1, 12), (300, 3, 400), (2_000_000, 512, 90)])
def test_equals_brute_force(spark, monkeypatch, segment, beam, vocabulary):
    monkeypatch.setattr(ranked_search, "SEGMENT", segment)
    monkeypatch.setattr(ranked_search, "BEAM", beam)
    monkeypatch.setattr(ranked_search, "TEXTS", 500)
    monkeypatch.setattr(ranked_search, "BLOCK", 50)
    monkeypatch.setattr(ranked_search, "BLOCKS", 2)
    rng = random.Random(segment)
    words = [f"w{i}" for i in range(vocabulary)] + ["É", "é", "Ünï", "X1", "x1", "日本"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "-", "_", "\n", ", ", "\x00"]) for _ in range(n))
    documents = [(i, text(int(rng.expovariate(0.05)))) for i in rng.sample(range(1000), 300)]
    documents += [(None, text(9)), (None, text(9)), (7777, None), (7778, " .,;"), (7779, "w1 " * 3000), (7780, "one-term")]
    documents += [(8000 + i, "w1 w2 copy") for i in range(20)]
    items = [(i, text(rng.randint(0, 30))) for i in range(25)] + [(90, None), (91, "nothingholdsthis"), (92, "copy"), (93, "ONE term")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in documents], "id long, terms string, text string").repartition(3)
    asked = spark.createDataFrame(items, "doc_id long, ids string")
    got = ranked_search.ranked_documents(asked, docs, k=10, item_id_col="doc_id", item_text_col="ids", id_col="id", text_col="terms")
    assert order(got.collect()) == order(brute_force(items, documents, 10))


def test_index_rows_are_small(spark):
    rng = random.Random(3)
    texts = [(i, " ".join(f"term{int(rng.expovariate(0.002))}" for _ in range(100))) for i in range(2000)]
    index, count = ranked_search.build_index(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1))
    row, pairs = index.first(), sum(len(set(text.split())) for _, text in texts)
    assert count == len(texts) and index.count() == 1
    assert len(row["terms"]) + sum(map(len, row["quarters"] + row["drops"])) < 8 * pairs


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.ranked_documents(items, docs.limit(0)).count() == 0
    assert ranked_search.ranked_documents(items.limit(0), docs).count() == 0
    assert ranked_search.ranked_documents(items, docs.withColumn("text", docs["text"].substr(9, 1))).count() == 0


def test_benchmark_job(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = lambda name, key: [tuple(r) for r in jobs.read(spark, base, name).select(key, "text").collect()]
    expected = brute_force(rows("benchmark", "item_id"), rows("documents", "doc_id"), 50)
    assert order(jobs.run_ranked_search(spark, base).collect()) == order(expected)
