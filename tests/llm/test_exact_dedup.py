"""Exact duplicates against a grouping in plain Python, and the coding's round trip."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode


@settings(max_examples=60, deadline=None)
@given(st.sets(st.integers(0, 2**48 - 1), max_size=80))
def test_coding_round_trip(values):
    values = np.array(sorted(values), np.int64)
    assert golomb_decode(golomb_encode(values)).tolist() == values.tolist()


def test_equals_grouping_in_python(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a b", "a  b", "a\t\nb", " a b", "a b ", "", None, "é", "é", f"own {i}"]))
            for i in rng.sample(range(900), 300)]
    rows += [(1000, "z" * 100000), (1001, "z" * 100000), (1002, "a b"), (1003, "\x1ca b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumnRenamed("doc_id", "row")
    got = {r.doc_id: r for r in exact_duplicates(docs, id_col="row").collect()}
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = defaultdict(list)
    for i, t in rows:
        groups[norm(t)].append(i)
    assert len(got) == len(rows)
    for i, t in rows:
        ids = groups[norm(t)]
        assert tuple(got[i]) == (i, min(ids), len(ids), i == min(ids), hashlib.sha256(norm(t).encode()).hexdigest())


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c")],
                                 "doc_id long, text string")
    got = exact_duplicates(docs).collect()
    assert sorted((r.text_sha256[:4], r.group_size, r.keep_id or 0) for r in got if r.kept) == sorted(
        (hashlib.sha256(t.encode()).hexdigest()[:4], n, k) for t, n, k in [("a", 3, 1), ("b", 2, 0), ("c", 1, 1)])
    assert exact_duplicates(docs.limit(0)).count() == 0
