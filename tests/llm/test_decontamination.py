"""Contamination against a direct search of every window in every document."""

import random
import re

import pytest

from pitchside.llm.decontamination import find_contamination, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(documents, items, window):
    out = []
    for doc_id, text in documents:
        w, hit, found = words(text), set(), set()
        for name, item in items:
            v = words(item)
            n = min(window, len(v))
            for s in range(max(1, len(v) - window + 1) if v else 0):
                for i in range(len(w) - n + 1):
                    if w[i:i + n] == v[s:s + n]:
                        hit.update(range(i, i + n))
                        found.add(str(name))
        out.append((doc_id, len(w), len(hit), sorted(found)))
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "b", "Cé", "d1", "e,", "f"]) for _ in range(n))
    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(90, None), (91, "?!"), (92, "only once")]
    documents = [(i, text(rng.randint(0, 60))) for i in range(60)]
    documents += [(60, None), (61, ""), (61, ""), (None, items[0][1]), (62, "x " * 30000 + items[3][1])]
    return documents, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 8])
def test_equals_direct_search(spark, corpus, block_bytes):
    documents, items = corpus
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    got = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), 5,
                             block_bytes=block_bytes).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got], key=key) == sorted(brute(documents, items, 5), key=key)


def test_removal_keeps_clean_rows_and_all_columns(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, 7, "so " + item.upper() + "!", None), (2, 7, item[:-4], "x"), (3, 7, None, None), (3, 7, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, n_hit long, text string, items string")
    items = spark.createDataFrame([("q", item)], "item_id string, text string")
    kept = remove_contaminated(docs, items)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 3]
    assert remove_contaminated(docs.limit(0), items).count() == 0
    assert remove_contaminated(docs, items.limit(0)).count() == 4
