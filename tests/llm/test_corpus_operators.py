"""Corpus operators against plain brute-force versions on small tables with odd rows."""

from __future__ import annotations

import gzip
import json
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lodestone.llm import (host_rules, language, mixing, packing, repeats, sharding, simhash, url_filter, vectors,
                           warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    """Invented words: copies, near copies, a shared passage, an empty, a null and a long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(400)]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 150))) for _ in range(60)]
    shared = " ".join(draw.choices(words, k=60))
    made += [f"{made[k]} {shared} {made[k + 1]}" for k in range(5)]
    made += [made[7], made[7], made[40] + " end", "", None, " \n ", "é" * 300, " ".join(draw.choices(words, k=5000))]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, x, "xx", f"s{k % 3}", len(x or "")) for k, x in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("a clashing name")).repartition(3)


def test_shards_are_even_and_gapless(docs, texts):
    rows = sharding.shard_by_size(docs, 4).collect()
    sizes = [len((x or "").encode()) + 1 for x in texts]
    assert {r.doc_id: r["size"] for r in rows} == dict(enumerate(sizes))
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(sizes) / 4) <= max(sizes)


def test_many_empty_texts_are_divided(spark):
    text = F.when(F.col("id") < 4000, "").otherwise(F.repeat(F.col("id").cast("string"), F.lit(2000)))
    keyed = spark.range(4400).withColumn("text", text).select(
        sharding._key("text", "id").alias("key"), sharding.size_of("text").alias("size"))
    total = keyed.agg(F.sum("size")).first()[0]
    ranged = keyed.groupBy(sharding._range_of(F.col("key"), sharding.draw_splitters(keyed, total, 64)).alias("range"))
    assert ranged.count().agg(F.max("count")).first()[0] < 3 * 4400 / 64


def test_repeated_passages_are_removed_everywhere(docs, texts):
    length, seen = 200, {}
    whole = [(x or "").encode() for x in texts]
    for x in whole:
        for k in range(len(x) - length + 1):
            seen[x[k:k + length]] = seen.get(x[k:k + length], 0) + 1
    for row in repeats.remove_repeats(docs).collect():
        x = whole[row.doc_id]
        gone = {k + j for k in range(len(x) - length + 1) if seen[x[k:k + length]] > 1 for j in range(length)}
        assert bytes(row.kept) == bytes(b for k, b in enumerate(x) if k not in gone)
        assert sum(s.end - s.start for s in row.removed) == len(gone)


def test_fingerprints_and_groups(docs, texts):
    def fingerprint(text):
        words = (text or "").lower().split()
        grams = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        found = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))

    prints = [fingerprint(x) for x in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[b] for b in range(len(texts)) if (p ^ prints[b]).bit_count() <= 4) for p in prints]
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [found[k].fingerprint % 2 ** 64 for k in range(len(texts))] == prints
    assert [found[k].component_id for k in range(len(texts))] == group


def test_one_row_of_each_component_stays(spark):
    words = [f"w{k}" for k in range(60)]
    a, b, c, d = (" ".join(words[k:k + 15]) for k in (0, 15, 30, 45))
    # A row delivered twice, copies without an id, and an id used again for another text.
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, a)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in simhash.keep_one_of_each(table).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (None, b), (2, c), (3, d)], key=str)


def test_language_of_held_out_documents(spark, small_dir):
    found = language.document_languages(spark, small_dir).where("held_out")
    known = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "lang")
    right = found.join(known, "doc_id").where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.9


def test_texts_in_no_known_language_go(spark):
    rows = [(1, "abc cab", "aa"), (2, "def fed", "dd"), (3, "fed", None), (4, "zzz yyy", None), (5, "12", "aa"), (6, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, table, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, "aa"), (2, "dd"), (3, "dd")]


def test_urls_without_text_or_letters(docs):
    found = {r.doc_id: r for r in language.identify(docs, language.learn_profiles(docs)).collect()}
    assert {found[k].lang_pred for k in (68, 69, 70)} == {"und"}


def test_url_rules_match_a_plain_search(spark):
    urls = [None, "", "no scheme", "http://net", "http://NET/", "https://a.b.net/x?y", "http://a.example.net/en/1",
            "http://example.net/en", "http://anet/", "http://x.example.com/de/#t", "http://o.org/fr/", "http:///fr/",
            "http://example.net/en/?q=http://b.com/"]
    rules = spark.createDataFrame(list(url_filter.RULES.items()), "rule string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls * 2)), "page_id long, url string")
    for row in url_filter.judge_urls(pages, rules).collect():
        rest = (row.url or "").partition("://")[2].split("#")[0].split("?")[0]
        host, path = rest.partition("/")[0].lower(), "".join(rest.partition("/")[1:])
        fits = [r for r in url_filter.RULES
                if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        best = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best, url_filter.RULES.get(best, "allow"))


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).select(F.xxhash64("id").alias("key"), "id")
    levels = url_filter.build_cascade(universe.where("id % 7 = 0"), universe)
    keys = universe.toPandas()
    assert (url_filter.in_cascade(levels, keys["key"].to_numpy()) == (keys["id"] % 7 == 0)).all()
    assert len(levels) > 1


def test_packing_places_every_piece_once(docs, texts):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(docs.select("doc_id", "text")).collect()
    model = Tokenizer.from_file(packing.default_tokenizer())
    for k, text in enumerate(texts):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(x.length for x in own[:n]) for n in range(len(own))]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 1024 for r in own[1:])
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024
    assert len(filled) <= -(-sum(r.length for r in rows) // 1024) + 1


def test_pattern_plan_uses_up_the_histogram():
    histogram = np.random.default_rng(3).integers(0, 400, 129) // (1 + np.arange(129) // 16)  # mostly short
    histogram[0] = 0
    plan = packing.plan_patterns(histogram, 128)
    used = np.zeros(129, int)
    for pattern, count in plan.items():
        assert sum(pattern) <= 128 and count > 0
        np.add.at(used, list(pattern), count)
    assert (used == histogram).all()
    assert sum(plan.values()) <= 1.01 * (histogram * np.arange(129)).sum() / 128 + 1


def test_mixing_meets_targets_and_drops_toxic_text(spark, small_dir):
    base = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    labels = mixing.label_domains(spark.read.parquet(os.path.join(small_dir, "labels.parquet")))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("test")), F.lit(4)) == 0
    mixed = mixing.mix(base, labels.where(~held_out)).join(labels.where(held_out), "doc_id").toPandas()
    clean, toxic = (mixed[mixed["domain"] == d]["copies"] for d in ("clean", "toxic"))
    assert (clean >= 1).mean() > 0.95 and (toxic == 0).mean() > 0.7


def test_rates_reach_their_targets(spark):
    known = spark.createDataFrame([(10, [0.9, 0.1]), (30, [0.2, 0.8]), (0, [0.5, 0.5])] * 20,
                                  "n_tokens long, posterior array<double>")
    rated = known.withColumn("rate", mixing._rate(mixing.fit_rates(known, [0.5, 0.5], 1.0))).collect()
    totals = [sum(r.n_tokens * r.rate * r.posterior[k] for r in rated) for k in (0, 1)]
    assert totals[0] == pytest.approx(totals[1], rel=0.01) and min(r.rate for r in rated) >= 0


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", "same", "same", "", None, "same", "x\r\n\r\ny" * 1000]
    pages = spark.createDataFrame([(k, None if k == 3 else f"http://h{k % 2}.org/{k}", x) for k, x in enumerate(html)],
                                  "page_id long, url string, html string").repartition(3)
    folder = f"file://{tmp_path}/archives"
    index = warc.write_index(warc.write_archives(pages, folder), folder)
    found = {r.page_id: r for r in warc.read_captures(pages, index, folder).collect()}
    first = {x: k for k, x in reversed(list(enumerate(h or "" for h in html)))}
    for k, x in enumerate(h or "" for h in html):
        again = first[x] != k
        assert found[k].refers_to == (first[x] if again else None)
        assert found[k].record_type == ("revisit" if again else "response")
        assert bytes(found[k].payload) == (b"" if again else x.encode()) and found[k].payload_bytes == len(x.encode())
        assert found[k].payload_digest == warc.digest_of(x.encode())
    assert len(found) == len(html)


def test_nearest_vectors(spark):
    draw = np.random.default_rng(2)
    made = draw.normal(size=(3000, 8)).astype(np.float32)
    made[100:400] = made[100]  # many equal vectors
    rows = [(k, x.tolist()) for k, x in enumerate(made)]
    odd = [(5001, None), (5002, [0.0] * 8), (5050, [float("nan")] * 8), (5100, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    found = vectors.nearest_vectors(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = made.astype(float) / np.linalg.norm(made.astype(float), axis=1)[:, None]
    hits = 0
    for query, own in found.groupby("query_id"):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        best = np.lexsort((np.arange(len(made)), -score))[:5]
        hits += len(set(best) & set(own["vec_id"]))
        assert np.allclose(own["score"], score[own["vec_id"]]) and sorted(own["rank"]) == [1, 2, 3, 4, 5]
    assert found["query_id"].nunique() == 60 and hits >= 0.9 * 300


def test_damaged_payloads_are_noticed():
    record = gzip.decompress(warc.make_record(1, "http://a.org/", b"whole text", None, "2024-01-01T00:00:00Z"))
    assert warc.parse_record(gzip.compress(record))[1] == b"whole text"
    # Made-up damage: another letter, and an end cut off.
    for damaged in (record.replace(b"whole text", b"whose text"), record.replace(b"whole text\r\n\r\n", b"whole")):
        with pytest.raises(ValueError, match="damaged"):
            warc.parse_record(gzip.compress(damaged))


def test_vectors_far_from_all_groups_have_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF_ROWS", 5)
    monkeypatch.setattr(vectors, "LEAF_SAMPLE", 5)
    draw = np.random.default_rng(4)
    made = np.concatenate([np.repeat(draw.normal(size=(60, 8)), 40, axis=0), draw.normal(size=(30, 8))])
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(made)], "vec_id long, embedding array<double>")
    found = vectors.nearest_vectors(table, F.lit(True)).groupBy("query_id").count().collect()
    assert len(found) == len(made) and {r["count"] for r in found} == {5}


def test_quality_counts(docs):
    found = {r.doc_id: r for r in host_rules.apply_host_rules(docs).collect()}
    assert host_rules.text_counts("a b c d e a b c d e\n#1\n#1\n\n".encode()) == (12, 14, 2, 1, 10)
    assert found[68].base_failed and found[69].n_words == 0 and not found[72].base_failed


def test_bad_hosts_are_turned_down_and_small_ones_spared(spark):
    clean = "ten or more words that differ and have no odd signs in them {}"
    rows = [(f"good{h}", clean.format(k)) for h in range(30) for k in range(20)]
    rows += [("bad", clean.format("# # #"))] * 60 + [("bad", clean.format("x"))] * 5
    rows += [("small", clean.format("# # #"))] * 2 + [(None, clean.format("# # #")), ("good1", None)]
    table = spark.createDataFrame(rows, "source string, text string").withColumn("many_symbols", F.lit("own"))
    found = host_rules.apply_host_rules(table.repartition(3))
    by_host = {r.source: r for r in found.groupBy("source").agg(
        F.count_if("kept").alias("kept"), F.max("host_fault").alias("fault"), F.max("host_rate").alias("rate")).collect()}
    assert (by_host["bad"].kept, by_host["bad"].fault) == (0, "many_symbols")
    assert (by_host["small"].kept, by_host["small"].fault) == (2, None) and by_host["small"].rate < 0.9
    assert by_host[None].kept == 1 and by_host["good0"].kept == 20 and by_host["good1"].kept == 20
    assert found.count() == len(rows) and {r[0] for r in found.select("many_symbols").distinct().collect()} == {"own"}


def test_host_priors_match_a_plain_computation(spark):
    sizes, failures = [40, 10, 25, 60], [30, 1, 5, 12]
    hosts = spark.createDataFrame(list(zip(sizes, failures)), "documents long, rule long")
    (mean, strength), = host_rules.fit_priors(hosts, ["rule"]).values()
    n, x = np.array(sizes, float), np.array(failures, float)
    p = x.sum() / n.sum()
    between = ((n * (x / n - p) ** 2).sum() - 3 * p * (1 - p)) / (n.sum() - (n ** 2).sum() / n.sum())
    assert mean == pytest.approx(p) and strength == pytest.approx(p * (1 - p) / between - 1)


def test_full_cells_are_compared_in_blocks(spark):
    draw = np.random.default_rng(3)
    flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (300, 3)).astype(np.uint64), axis=1)
    made = np.unique(np.concatenate([flips, draw.integers(0, 2 ** 63, 50).astype(np.uint64)])).view(np.int64)
    table = spark.createDataFrame([(int(x),) for x in made], "fingerprint long").repartition(3)

    def groups(links):
        group = {int(x): {int(x)} for x in made}
        for a, b in links:
            if group[a] is not group[b]:
                group[a] |= group[b]
                group.update(dict.fromkeys(group[b], group[a]))
        return {x: min(members) for x, members in group.items()}

    close = groups((int(a), int(b)) for k, a in enumerate(made) for b in made[:k]
                   if (int(a ^ b) & 2 ** 64 - 1).bit_count() <= 2)
    assert 50 < len(set(close.values())) < len(made)
    for block in (7, 4096):
        assert groups((r.a, r.b) for r in simhash.link_fingerprints(table, 2, block).collect()) == close


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert not sharding.shard_by_size(none).count() and not repeats.remove_repeats(none).count()
    assert not simhash.near_duplicates(none).count() and not packing.pack_documents(none).count()
    assert not language.identify(none, language.learn_profiles(none)).count()
    assert not host_rules.apply_host_rules(none).count()
    assert not mixing.mix(none, spark.createDataFrame([], "doc_id long, domain string")).count()


def test_fast_tokenizing_gives_the_same_ids():
    from tokenizers import Tokenizer

    with open(packing.default_tokenizer(), encoding="utf-8") as source:
        rules = source.read()
    assert packing.byte_ranks(json.loads(rules))
    encode = packing.text_encoder(rules)
    plain = Tokenizer.from_str(rules)
    draw = np.random.default_rng(5)
    signs = ["a", "It's", "'ll", " ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u2003", "\x1c", "\x0b", "12", "!?", "é",
             "語", "<|endoftext|>", "\u0301", "\x00", "😀"]
    texts = ["".join(draw.choice(signs, draw.integers(0, 14))) for _ in range(3000)]
    for text in [*texts, " " * 300_000, "ab" * 100_000, "\n" * 5000 + "x"]:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text[:99]
