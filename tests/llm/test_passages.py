"""Repeated passages against a direct search of every string."""

import hashlib
import random

import pytest

from pitchside.llm import passages
from pitchside.llm.passages import repeated_passages


def brute(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            if data[s:s + length] in seen:
                gone[s:s + length] = b"\1" * length
            seen.add(data[s:s + length])
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    return out


@pytest.mark.parametrize("length, sorted_bytes", [(100, 2 << 20), (40, 3000), (33, 1)])
def test_equals_direct_search(spark, monkeypatch, length, sorted_bytes):
    monkeypatch.setattr(passages, "SORTED", sorted_bytes)
    monkeypatch.setattr(passages, "BATCH", 2000)
    monkeypatch.setattr(passages, "OWNED", 20000)
    rng = random.Random(length)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (30, 99, 100, 101, 300)] + ["x" * 150, "ab" * 90]
    rows = []
    for i in rng.sample(range(1000), 90):
        body = text(rng.randint(0, 400))
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(body))
            body = body[:at] + rng.choice(shared) + body[at:]
        rows.append((i, body))
    rows += [(1000 + k, rows[k][1]) for k in range(10)] + [(2000, None), (2001, ""), (-1, shared[4]), (2002, text(50000) + shared[4])]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages(docs, length, id_col="id").collect()}
    assert got == brute(rows, length)


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "q" * 150), (1, "q" * 150), (1, "q" * 150), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeated_passages(docs).collect())
    assert got == [(0, 0, 0), (0, 150, 149), (1, 150, 150), (1, 150, 150)]
    assert repeated_passages(docs.limit(0)).count() == 0
