"""Merkle proofs against whole trees built level by level in plain Python."""

import hashlib
import os
import random
import zlib

import pytest

from pitchside.llm import jobs, merkle


def plain(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings from the leaf up."""
    level, held, proofs = leaves, [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(level) > 1:
        above, groups = [], []
        for i in range(0, len(level), 2):
            run = level[i:i + 2]
            for k, node in enumerate(run):
                for leaf in held[i + k]:
                    proofs[leaf] += "".join(run[:k] + run[k + 1:])
            above.append(plain(*run))
            groups.append(sum(held[i:i + 2], []))
        level, held = above, groups
    return level[0], proofs


def plain_manifest(rows):
    """For each (lang, id, leaf) row: its subroot, the root and its proof."""
    langs = sorted({r[0] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[0] == lang), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees[lang] = (own, *plain_tree([r[2] for r in own]))
    root, above = plain_tree([trees[lang][1] for lang in langs])
    return {row: (subroot, root, proof + top) for lang, top in zip(langs, above)
            for own, subroot, proofs in [trees[lang]] for row, proof in zip(own, proofs)}


@pytest.mark.parametrize("bits", [1, 2, 12])
def test_equals_plain_trees_for_any_block_size(spark, monkeypatch, bits):
    rng = random.Random(bits)
    rows = [(lang, i, plain(str((lang, i)))) for lang, n in
            [(None, 9), ("", 1), ("de", 2), ("en", 41), ("é", 16), ("z", 3), ("Z", 33)] for i in range(n)]
    rows += [(None, None, plain("no id")), ("en", 5, plain("same id")), ("nul", None, plain("alone"))]
    rng.shuffle(rows)
    monkeypatch.setattr(merkle, "BLOCK_BITS", bits)
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "name string, position long, size string, tree int").repartition(5)
    got = merkle.dataset_manifest(df, id_col="position", group_col="name", digest_col="size", carry={"id": df["tree"]})
    got = got.toDF("row", "leaf", "subroot", "root", "siblings", "sides", "number").collect()
    expected = plain_manifest(rows)
    assert len(got) == len(rows)
    for r in got:
        assert rows[r.number][1:] == (r.row, r.leaf)
        assert expected[rows[r.number]] == (r.subroot, r.root, r.siblings)
        assert merkle.fold(r.leaf, r.siblings, r.sides) == r.root
        assert merkle.fold(plain("other"), r.siblings, r.sides) != r.root


def test_repeated_rows_one_row_and_no_rows(spark):
    def manifest(rows):
        df = spark.createDataFrame(rows, "id long, lang string, leaf string")
        return merkle.dataset_manifest(df, id_col="id", group_col="lang", digest_col="leaf").collect()
    assert manifest([]) == []
    assert [tuple(r) for r in manifest([(1, "en", "a")])] == [(1, "a", "a", "a", "", "")]
    assert {(r.root, r.siblings) for r in manifest([(1, "en", "a")] * 2)} == {(plain("a", "a"), "a")}


def test_documents_job_on_odd_rows(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, more=0: plain(*map(field, (r.doc_id, r.source, r.lang, r.n_chars if r.n_chars is None else r.n_chars + more, r.text)))
    documents = {r.doc_id: r for r in jobs.read(spark, base, "documents").collect()}
    expected = plain_manifest([(r.lang, r.doc_id, leaf(r)) for r in documents.values()])
    got = jobs.run_dataset_manifest(spark, base).collect()
    assert sorted(r.doc_id for r in got) == sorted(documents)
    for r in got:
        row = documents[r.doc_id]
        subroot, root, siblings = expected[row.lang, row.doc_id, leaf(row)]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf(row), subroot, root, plain(siblings))
        assert r.verified == (row.n_chars is None or zlib.crc32(str(r.doc_id).encode()) % 7 != 0) == (r.folded_root == root)
