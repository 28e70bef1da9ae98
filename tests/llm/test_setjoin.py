"""The similarity join of shingle sets, against comparing all pairs."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from lodestone.llm import setjoin


def _shingles(text):
    """As text: the join itself works with hashes."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()


def _components(rows):
    sets = [_shingles(text) for _, text in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    least = {}
    for (doc, _), r in zip(rows, root):
        least[r] = min(doc, least.get(r, doc))
    return {doc: (len(s), least[r]) for (doc, _), s, r in zip(rows, sets, root)}


def _texts(random, count):
    """Texts of 20 to 120 words, most of them near copies of a few, some less alike."""
    words = [f"w{n}" for n in range(400)]
    bases = [random.choices(words, k=random.randrange(20, 120)) for _ in range(12)]
    for n in range(count):
        text = list(random.choice(bases)) if n % 4 else random.choices(words, k=40)
        for _ in range(random.choice((0, 0, 1, 1, 2, 3, 5))):
            text[random.randrange(len(text))] = random.choice(words)
        yield " ".join(text)


def _found(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in setjoin.similar_sets(df, **options).collect()}


def test_components_equal_comparing_all_pairs(spark):
    rows = list(enumerate([*_texts(Random(5), 300), None, "", " \n ", "One two", "one TWO", "one two three", "É é", "é é"]))
    assert _found(spark, rows) == _components(rows)


@pytest.mark.parametrize("small, block", [(4, 2048), (512, 16)])
def test_crowded_nodes_and_split_groups_lose_nothing(spark, monkeypatch, small, block):
    """Nodes that must branch on, and groups dealt over many tasks, give the same."""
    monkeypatch.setattr(setjoin, "PIVOTS", 2)
    rows = list(enumerate(_texts(Random(6), 250)))
    assert _found(spark, rows, small=small, block=block) == _components(rows)


def test_sketches_pass_similar_sets():
    numbers = np.random.default_rng(1).integers(0, 2 ** 63, 2000, dtype=np.uint64)
    data = [setjoin.draw_minwise(np.unique(x)).astype(np.uint8).tobytes()
            for x in (numbers[:900], numbers[100:1000], numbers[1000:])]
    assert setjoin.sketches_alike(data)(0, np.array([1, 2])).tolist() == [True, False]


def test_odd_rows(spark):
    schema = "doc_id long, text string, id string, n string, draws string"
    assert not setjoin.similar_sets(spark.createDataFrame([], schema)).collect()
    text = "a b c d e"
    rows = [(5, text, "x", "y", "z"), (5, text, None, None, None), (None, text, "", "", ""), (9, None, "", "", "")]
    found = setjoin.similar_sets(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(5, 2, 5), (5, 2, 5), (9, 0, 9), (None, 2, 5)]
