from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from repsheet.llm.manifest import OpenTree, fold, merkle_manifest

KIND = "doc_id long, source string, lang string, n_chars int, text string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def level_up(nodes, run=8):
    return [h(*nodes[i:i + run]) for i in range(0, len(nodes), run)]


def prove(nodes, i):
    """Siblings of node ``i`` and the root, level by level over the whole list."""
    siblings = []
    while len(nodes) > 1:
        first = i // 8 * 8
        siblings += [n for k, n in enumerate(nodes[first:first + 8], first) if k != i]
        nodes, i = level_up(nodes), i // 8
    return siblings, nodes[0]


def expected(rows, checked):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [leaf(r) for r in sorted(trees[lang], key=lambda r: (r[0] is not None, r[0], leaf(r)))] for lang in order}
    subroots = [prove(leaves[lang], 0)[1] for lang in order]
    out = []
    for k, lang in enumerate(order):
        for i, row in enumerate(sorted(trees[lang], key=lambda r: (r[0] is not None, r[0], leaf(r)))):
            low, subroot = prove(leaves[lang], i)
            high, root = prove(subroots, k)
            same = checked(row) == row[4]
            out.append((row[0], leaf(row), subroot, root, h(*low, *high), same))
    return out


@pytest.mark.parametrize("height", [1, 2, 4])
def test_same_as_whole_lists(spark, height):
    """Trees of one leaf, of full runs, and of several blocks, at the usual and at a small block size."""
    sizes = {None: 3, "": 1, "de": 64, "en": 600, "fr": 65, "zz": 9, "é": 8, "x1": 2, "x2": 1, "x3": 1}
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7919 % 100003, None if n % 5 == 0 else "site", lang, n if n % 3 else None, ["Ab", "ab", "", None, "é" * 9][n % 5]))
    got = merkle_manifest(spark.createDataFrame(rows, KIND).repartition(5), F.lower("text"), height).collect()
    want = expected(rows, lambda r: r[4] and r[4].lower())
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == sorted(want)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_odd_rows(spark):
    rows = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (None, None, None, None, None), (1, "a", "en", 1, "long " * 100_000)]
    docs = spark.createDataFrame(rows, KIND).withColumn("node", F.lit(1)).withColumn("at", F.lit("clash"))
    got = merkle_manifest(docs).collect()
    assert len(got) == 4 and all(r.verified for r in got)
    assert sorted((r.leaf, r.proof_sha256) for r in got) == sorted((w[1], w[4]) for w in expected(rows, lambda r: r[4]))
    assert merkle_manifest(spark.createDataFrame([], KIND)).collect() == []


def test_witnesses_grow_with_each_append():
    tree = OpenTree()
    for i in range(9):
        tree.append(h(str(i)))
    assert len(tree.witness[0]) == 2 and tree.witness[8] == []
    root = tree.close()
    assert all(fold(h(str(i)), tree.witness[i]) == root for i in range(9))
