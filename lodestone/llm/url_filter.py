"""Exact URL rules by cascades of Bloom filters.

A Bloom filter never misses a listed key but lets some others through.  All
keys that can ever be asked for are known, namely those of the corpus, so a
second filter holds the ones let through wrongly, a third the listed keys that
the second one holds by mistake, and so on until no mistake is left.  Looking a
key up in the cascade is then exact, and pages are judged without a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.arrow import extended, with_columns, without
from lodestone.session import materialize
from lodestone.sources.landed import read_landed

ALLOW, BLOCK = "allow", "block"
#: Rules (host and path), which also hold for subdomains and longer paths; the longest wins.
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
BITS_PER_KEY, PROBES = 10, 5
#: Place of no rule: after all others.
NO_PLACE = 2 ** 62
#: Rules whose filters (about 2 bytes each) go to every task at once.  Longer lists are
#: judged in several passes, each over the keys with one remainder.
RULES_PER_PASS = 100_000_000


class BloomFilter:
    """Bits set for 64-bit keys; probes are spread by double hashing."""

    def __init__(self, keys: int, level: int):
        self.size = np.uint64(max(64, keys * BITS_PER_KEY) + 63 & ~63)
        self.salt = np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
        self.bits = np.zeros(int(self.size) // 8, np.uint8)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The bits of each key, one row of ``PROBES`` for each."""
        mixed = keys.astype(np.int64).view(np.uint64) * self.salt
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        low, high = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
        return (low[:, None] + high[:, None] * np.arange(PROBES, dtype=np.uint64)) % self.size

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = self.places(keys)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)


def in_cascade(levels: list[BloomFilter], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first level without it decides."""
    listed = np.full(len(keys), len(levels) % 2 == 1)
    open_ = np.arange(len(keys))
    for k, level in enumerate(levels):
        found = level.has(keys[open_])
        listed[open_[~found]] = k % 2 == 1
        open_ = open_[found]
    return listed


def _filled(keys: DataFrame, count: int, level: int) -> BloomFilter:
    """A filter of all ``key``s; tasks set bits, and only the filter's own bytes are brought together."""
    made = BloomFilter(count, level)

    def set_bits(batches):
        for rows in batches:
            at = np.unique(made.places(rows.column(0).to_numpy()))
            yield pa.RecordBatch.from_pydict({
                "byte": pa.array((at >> np.uint64(3)).astype(np.int64)),
                "bits": pa.array((1 << (at & np.uint64(7)).astype(np.int64)))})

    held = (keys.select("key").mapInArrow(set_bits, "byte long, bits long")
            .groupBy("byte").agg(F.bit_or("bits").alias("bits")).toArrow())
    made.bits[held.column("byte").to_numpy()] = held.column("bits").to_numpy().astype(np.uint8)
    return made


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell the ``listed`` keys from all others in the ``universe``.

    Both have distinct 64-bit numbers as ``key``.  Listed keys outside the
    universe do no harm; an empty list gives no filter, and no key is in it.
    """
    inside = materialize(listed.select("key"))
    count = inside.count()
    outside = universe.select("key").join(inside, "key", "left_anti")
    levels: list[BloomFilter] = []
    while count:
        levels.append(_filled(inside, count, len(levels)))
        newest = levels[-1]

        def passing(batches, newest=newest):
            for rows in batches:
                yield rows.filter(pa.array(newest.has(rows.column(0).to_numpy())))

        wrong = materialize(outside.mapInArrow(passing, "key long"))
        inside, outside, count = wrong, inside, wrong.count()
    return levels


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.expr(
        f"substring(`{url}`, instr(`{url}`, '://') + 3)"), "#", 1))
    rest = F.substring_index(F.coalesce(rest, F.lit("")), "?", 1)
    host = F.substring_index(rest, "/", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.substring(rest, F.length(host) + 1, F.length(rest))


def rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All rules that would fit, longest first: the host and its parents, each with
    the path's beginnings of the given lengths."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    paths = F.filter(F.transform(F.lit(lengths), lambda n: F.when(F.length(path) >= n, F.substring(path, F.lit(1), n))),
                     lambda p: p.isNotNull())
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(
        (-F.length(h) - F.length(p)).alias("order"), F.concat(h, p).alias("key")))))
    return F.transform(F.array_sort(keys), lambda k: k["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               rules_per_pass: int = RULES_PER_PASS) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits (else null) and the ``verdict``.

    ``rules`` has distinct ``rule`` texts, host and path from its first slash,
    with ``verdict`` allow or block.  URLs that no rule fits, null ones
    included, are on no list and allowed.
    """
    lengths = [r[0] for r in rules.select((F.length("rule") - F.instr("rule", "/") + 1).alias("n"))
               .where("n > 0").distinct().collect()]
    host, path = split_url(url)
    keyed = (without(pages, "host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
             .withColumn("_keys", rule_keys(F.col("host"), F.col("path"), sorted(lengths) or [1])))
    universe = keyed.select(F.explode("_keys").alias("rule")).distinct().select(F.xxhash64("rule").alias("key"))
    universe = materialize(universe.distinct())
    listed = rules.select("verdict", F.xxhash64("rule").alias("key"))
    passes = max(1, -(-rules.count() // rules_per_pass))
    judged = keyed.withColumns({"_hashes": F.transform("_keys", lambda k: F.xxhash64(k)),
                                "_best": F.lit(None).cast("long"), "verdict": F.lit(ALLOW)})
    for turn in range(passes):
        own = F.pmod("key", F.lit(passes)) == turn
        lists = [(verdict, build_cascade(listed.where(own & (F.col("verdict") == verdict)), universe.where(own)))
                 for verdict in (ALLOW, BLOCK)]
        judged = _judge(judged, lists, turn, passes)
        if passes > 1:
            judged = materialize(judged)
    return judged.withColumn("rule", F.get("_keys", F.col("_best").cast("int"))).drop("_keys", "_hashes", "_best")


def _judge(pages: DataFrame, lists: list, turn: int, passes: int) -> DataFrame:
    """``pages`` with the longest rule so far (``_best``, its place among the ``_hashes``) and
    its verdict, after also looking up the keys of this turn."""
    names = [c for c in pages.columns if c not in ("_best", "verdict")]

    def judge(batches):
        for rows in batches:
            hashes = rows.column("_hashes")
            keys = hashes.flatten().to_numpy()
            row = np.repeat(np.arange(rows.num_rows), hashes.value_lengths().to_numpy())
            place = np.arange(len(keys)) - np.searchsorted(row, row)
            best = rows.column("_best").fill_null(NO_PLACE).to_numpy().copy()
            verdict = np.array(rows.column("verdict").to_pylist(), object)
            own = keys % passes == turn
            for name, levels in lists:
                hit = np.flatnonzero(in_cascade(levels, keys) & own)
                first = np.full(rows.num_rows, NO_PLACE)
                np.minimum.at(first, row[hit], place[hit])
                verdict[first < best] = name
                best = np.minimum(best, first)
            yield with_columns(rows.select(names), _best=pa.array(best, pa.int64(), mask=best == NO_PLACE),
                               verdict=pa.array(verdict, pa.string()))

    return pages.mapInArrow(judge, extended(pages.select(names).schema, _best="long", verdict="string"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed page's URL judged by the default rules."""
    rules = spark.createDataFrame(list(RULES.items()), "rule string, verdict string")
    return judge_urls(read_landed(spark, base_dir, "pages", "page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")
