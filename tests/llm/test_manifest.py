"""Hash trees over a dataset's rows, against plain recomputation."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lodestone.llm import manifest


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _grow(nodes: list, arity: int) -> list:
    """All levels, leaves first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        now = levels[-1]
        levels.append([_hash(*now[k:k + arity]) for k in range(0, len(now), arity)])
    return levels


def _proofs(rows, arity):
    """Per row id: leaf, siblings' digests, subroot, root, and the root with ``other`` as the leaf."""
    trees = {}
    for key, tree, leaf, other in rows:
        trees.setdefault(tree, []).append((key, leaf, other or leaf))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    grown = {t: _grow([leaf for _, leaf, _ in sorted(trees[t])], arity) for t in names}
    top = _grow([grown[t][-1][0] for t in names], arity)
    found = {}
    for n, tree in enumerate(names):
        for at, (key, leaf, other) in enumerate(sorted(trees[tree])):
            siblings, now = [], other
            for levels, place in ((grown[tree], at), (top, n)):
                for level in levels[:-1]:
                    first = place - place % arity
                    run = level[first:first + arity]
                    siblings += run[:place - first] + run[place - first + 1:]
                    now = _hash(*run[:place - first], now, *run[place - first + 1:])
                    place //= arity
            found[key] = leaf, "".join(siblings), grown[tree][-1][0], top[-1][0], now
    return found


@pytest.mark.parametrize("arity, levels", [(2, 2), (3, 1), (2, 10)])
def test_proofs_equal_recomputation(spark, arity, levels):
    trees = [None] * 3 + ["", "b", "é", "a"] + ["hot"] * 43
    rows = [(n * 7 % 50, tree, _leaf(n, "x"), _leaf(n, "y") if n % 3 == 0 else None) for n, tree in enumerate(trees)]
    df = spark.createDataFrame(rows, "id long, tree string, digest string, other string")
    found = manifest.prove_rows(df.withColumn("root", F.lit("own")), "tree", "id", "digest", "other", arity, levels)
    wanted = _proofs(rows, arity)
    got = {r.id: (r.leaf, "".join(p.left + p.right for p in r.path), r.subroot, r.root, r.folded)
           for r in found.collect()}
    assert got == wanted
    assert all((got[i][3] == got[i][4]) == (other is None) for i, _, _, other in rows)


def test_row_digests_tell_nulls_and_lengths(spark):
    rows = [(1, None, "é"), (None, "", "12:a"), (23, "-", None)]
    df = spark.createDataFrame(rows, "a int, b string, c string")
    assert [r[0] for r in df.select(manifest.row_digest("a", "b", "c")).collect()] == [_leaf(*r) for r in rows]


def test_empty_single_and_repeated_rows(spark):
    schema = "id long, tree string, digest string, other string"
    assert not manifest.prove_rows(spark.createDataFrame([], schema), "tree", "id", "digest", "other").collect()
    alone = manifest.prove_rows(spark.createDataFrame([(1, "a", "d", None)], schema), "tree", "id", "digest", "other")
    assert [(r.root, r.subroot, r.path, r.folded) for r in alone.collect()] == [("d", "d", [], "d")]
    same = [(None, None, "d", None)] * 3
    twice = manifest.prove_rows(spark.createDataFrame(same, schema), "tree", "id", "digest", "other").collect()
    assert {r.root for r in twice} == {_hash(_hash("d", "d"), _hash("d"))} and len(twice) == 3
