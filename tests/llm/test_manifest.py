"""Roots, proofs and folded roots against a plain tree over lists."""

import hashlib
import random

import pytest

from tessera.llm.manifest import leaf_digest, verified_documents

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain(nodes):
    """The root, and for every node the digests beside its path with its place in each run."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for slot, k in enumerate(run):
                for leaf in groups[k]:
                    paths[leaf].append(([nodes[j] for j in run if j < k], [nodes[j] for j in run if j > k]))
        groups = [[leaf for k in run for leaf in groups[k]] for run in runs]
        nodes = [H(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], paths


def fold(digest, path):
    for left, right in path:
        digest = H(*left, digest, *right)
    return digest


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_matches_a_plain_tree(spark, levels):
    rng = random.Random(levels)
    sources = [None, "", "a", "é", *[f"s{i}" for i in range(9)]]
    size = {"a": 29, "é": 9, None: 10}
    rows = [(rng.randrange(10 ** 6), s) for s in sources for _ in range(size.get(s, 1))] + [(None, "a"), (5, "a"), (5, "a")]
    rows = [(i, s, H(str(i), str(k)), H(str(i), str(k if k % 3 else "changed"))) for k, (i, s) in enumerate(rows)]
    rng.shuffle(rows)
    trees, roots = {}, []
    for s in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        mine = sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        top, paths = plain([r[2] for r in mine])
        trees[s] = (mine, top, paths, len(roots))
        roots.append(top)
    root, above = plain(roots)
    want = set()
    for mine, top, paths, number in trees.values():
        for row, path in zip(mine, paths):
            whole = path + above[number]
            folded = fold(row[3], whole)
            want.add((row[0], row[2], top, root, H(*[d for left, right in whole for d in left + right]), folded, folded == root))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, source string, leaf string, leaf_now string, at int")
    got = verified_documents(docs, levels=levels).collect()
    assert len(got) == len(rows) and set(map(tuple, got)) == want
    assert {r.verified for r in got} == {True, False}


def test_leaf_digest_tells_null_from_empty(spark):
    row = spark.createDataFrame([(7, None, "", "né")], "a long, b string, c string, d string")
    got = row.select(leaf_digest(a="a", b="b", c="c", d="d")).first()[0]
    assert got == H("1:7", "-", "0:", "3:né")


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, None, "ab", "ab")], "doc_id long, source string, leaf string, leaf_now string")
    assert tuple(verified_documents(one).first()) == (1, "ab", "ab", "ab", H(""), "ab", True)
    assert verified_documents(one.limit(0)).count() == 0
