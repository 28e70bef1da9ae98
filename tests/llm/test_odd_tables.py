"""Corpus operators on rows without ids, clashing column names, long lists and small blocks."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from lodestone.llm import language, repeats, sharding, simhash, url_filter


def test_row_without_an_id_still_links_its_neighbours(spark, monkeypatch):
    """Fingerprints 0, 15 and 255 are a chain of which the middle one has no id."""
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: int(text))
    docs = spark.createDataFrame([(4, "0"), (None, "15"), (2, "255"), (9, "-1")], "doc_id long, text string")
    found = {r.fingerprint: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 2, 15: 2, 255: 2, -1: 9}


@pytest.mark.parametrize("apply", [
    sharding.shard_by_size, repeats.remove_repeats, simhash.keep_one_of_each,
    lambda docs: language.identify(docs, {"xx": [5]})])
def test_own_columns_stay(spark, apply):
    """Tables may have columns named like the operators' own working columns."""
    names = ["key", "range", "spans", "_id", "_hash", "stays", "found", "left", "doc", "_key"]
    docs = spark.createDataFrame([(1, "some text", *names), (2, None, *names)],
                                 "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    rows = apply(docs).collect()
    assert len(rows) == 2 and all(r[n] == n for r in rows for n in names)


@pytest.mark.parametrize("per_pass", [1, 2, 100])
def test_long_rule_lists_take_several_passes(spark, per_pass):
    pages = spark.createDataFrame([(u,) for u in (
        "http://a.net/x", "http://example.net/en/1", "http://b.example.com/de/", "http://x.org/fr/", "http://x.org/", None)],
        "url string")
    rules = spark.createDataFrame(list(url_filter.RULES.items()), "rule string, verdict string")
    found = [(r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, rules_per_pass=per_pass).collect()]
    assert found == [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
                     (None, "allow"), (None, "allow")]


@pytest.mark.parametrize("block", [300, 2_000_000])
def test_repeats_equal_looking_at_every_string(spark, block):
    draw, length = Random(8), 40
    parts = ["".join(draw.choices("ab ", k=70)) for _ in range(6)]
    texts = ["".join(draw.choices(parts, k=3)) + "".join(draw.choices("abc", k=50)) for _ in range(12)]
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    wanted = []
    for t in texts:
        gone = {k + i for k in range(len(t) - length + 1) if seen[t[k:k + length]] > 1 for i in range(length)}
        wanted.append("".join(c for k, c in enumerate(t) if k not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeats.remove_repeats(docs, length=length, block=block).orderBy("doc_id").collect()
    assert [bytes(r.kept).decode() for r in found] == wanted


def test_languages_equal_plain_counting(spark):
    """Profiles and distances worked out from strings, over several slices of text."""
    draw = Random(9)
    texts = [("".join(draw.choices("abcde  " if k % 2 else "cdefg  ", k=60)).strip() + " x", f"l{k % 2}") for k in range(40)]

    def grams(text):
        text = f" {' '.join(text.split())} "
        return Counter(text[k:k + n] for n in (1, 2, 3) for k in range(len(text) - n + 1))

    docs = spark.createDataFrame(texts, "text string, lang string")
    profiles = language.learn_profiles(docs, size=30)
    for lang in ("l0", "l1"):
        total = sum((grams(t) for t, x in texts if x == lang), Counter())
        counts = sorted((n for g, n in total.items() if g != " "), reverse=True)
        code = {int(language.gram_counts(language.letter_codes(c))[0][0]): c for c in "abcdefgx"}
        own = [(code[g], total[code[g]]) for g in profiles[lang] if g in code]
        assert own and own == sorted(own, key=lambda x: -x[1]) and own[0][1] <= counts[0]
    said = language.identify(docs, profiles, size=30).collect()
    assert sum(r.lang_pred == r.lang for r in said) >= 38


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "url string")
    rules = spark.createDataFrame([], "rule string, verdict string")
    assert not url_filter.judge_urls(pages, rules).collect()
    one = url_filter.judge_urls(pages.unionByName(spark.createDataFrame([("http://a.b/",)], "url string")), rules)
    assert one.select(F.col("verdict")).first()[0] == "allow"
