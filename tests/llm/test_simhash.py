"""SimHash components against comparisons of all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from pitchside.llm import simhash
from pitchside.llm.simhash import keep_one_per_component, link_fingerprints, simhash_components


def plain_fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, distance=4):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    values = sorted(values)
    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if (a ^ b).bit_count() <= distance:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {v: find(v) for v in values}


def test_components_of_texts(spark):
    rng = random.Random(1)
    word = lambda: rng.choice(["the", "Of", "É", "x1", "to", "so"]) + str(rng.randint(0, 50))
    rows = []
    for base in range(25):
        text = [word() for _ in range(rng.choice([2, 5, 300]))]
        for _ in range(4):
            rows.append((len(rows) * 7 % 101, " \n".join(text)))
            text[rng.randrange(len(text))] = word()
    rows += [(200, None), (201, ""), (202, " \t"), (203, "one two"), (204, "w " * 50000), (205, "W\x0b" * 50000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in simhash_components(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    root = smallest_reachable(set(prints.values()))
    first = {}
    for i, v in prints.items():
        first[root[v]] = min(i, first.get(root[v], i))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{v:016x}", first[root[v]]) for i, v in prints.items()}
    kept = keep_one_per_component(docs.withColumnRenamed("text", "fingerprint").selectExpr("*", "1 component_id"),
                                  text_col="fingerprint")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())
    assert simhash_components(docs.limit(0)).count() == 0


def test_one_row_stays_of_each_component(spark):
    a, b, c = ("".join(f"{x}{i} " for i in range(40)) for x in "abc")
    rows = [(1, a, 0), (1, a, 1), (1, a, 1), (1, b, 2), (2, b, 3), (None, a, 4), (None, c, 5), (None, c, 5), (3, a, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    kept = keep_one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.text, r.doc_id) for r in kept.collect()), key=str) == [(a, 1), (b, 1), (c, None)]


@pytest.mark.parametrize("partitions, block", [(5, 4096), (5, 16), (4, 16)])
def test_no_link_is_lost(spark, monkeypatch, partitions, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    monkeypatch.setattr(simhash, "CHUNK", 300)
    rng = random.Random(2)
    values = {0, 2**64 - 1}
    for _ in range(40):
        v = rng.getrandbits(64) & ~0xFF00  # eight bits that are nearly always equal
        for _ in range(rng.choice([1, 3, 20])):
            values.add(v)
            for b in rng.sample(range(64), rng.randint(1, 5)):
                v ^= 1 << b
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    links = link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4, partitions).collect()
    assert len(links) < 5 * partitions * len(values)
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for u, v in links:
        assert ((u ^ v) & (2**64 - 1)).bit_count() <= 4
        root[find(u)] = find(v)
    expected = Counter(smallest_reachable(values).values())
    assert sorted(Counter(map(find, signed)).values()) == sorted(expected.values())
