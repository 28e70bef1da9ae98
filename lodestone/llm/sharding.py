"""Even shards of a table by sampled splitters.

Records get a sort key that keeps equal texts side by side.  A sample drawn in
proportion to size gives key quantiles, and so do all records alike; together
they cut the records into ranges that are neither large in bytes nor in rows.
Exact range totals then place the shard boundaries, and a range that straddles
one is subdivided at the record where it falls.  Only DataFrame expressions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.llm.arrow import unused_names, without
from lodestone.session import materialize
from lodestone.sources.landed import read_landed

SHARDS = 8
#: Sampled keys per range; more make the ranges more even.
DRAWS_PER_RANGE = 50
ROWS_PER_RANGE = 500_000
FEWEST_RANGES = 64
#: The largest share of a shard by which a boundary moves to keep equal texts together.
SLACK = 0.02
GROUP_BITS = 0xFFFFFFFF


def size_of(text: str = "text") -> Column:
    """Bytes a record takes: its UTF-8 text and one more."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _key(text: str, doc_id: str) -> Column:
    """32 bits of the text's hash, then 32 of the id's, as an ordered long."""
    group = F.shiftleft(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 32)
    return group.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(GROUP_BITS)))


def _numbers(values: list[int]) -> Column:
    """A constant array of longs."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the ascending splitters are at most ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    held = _numbers(splitters)
    steps = F.lit([2 ** k for k in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        (low + step <= len(splitters)) & (F.get(held, low + step - 1) <= key), low + step).otherwise(low))


def draw_splitters(keyed: DataFrame, total: int, ranges: int) -> list[int]:
    """Key quantiles by bytes and by rows, so that very many short texts are divided too.

    Those by bytes come from a sample in which a record's chance is proportional
    to its size.  A hash of the key stands for the draw, so a rerun draws the
    same records.  The sample's expected number is ``ranges * DRAWS_PER_RANGE``
    at most, and only ``ranges - 1`` keys of each kind leave Spark.
    """
    draw = F.xxhash64("key", F.lit("draw")).bitwiseAND(F.lit(2 ** 40 - 1)) / 2.0 ** 40
    drawn = F.when(draw * total < F.col("size") * (ranges * DRAWS_PER_RANGE), F.col("key"))
    at = F.lit([k / ranges for k in range(1, ranges)])
    found = keyed.agg(*(F.percentile_approx(key, at, 10 * ranges) for key in (drawn, F.col("key")))).first()
    return sorted({key for keys in found for key in keys or ()})


def place_boundaries(keyed: DataFrame, splitters: list[int], total: int, shards: int) -> list[int]:
    """The least key of every shard but the first.

    Range totals show where each equal share ends; only the ranges that hold
    such a point are looked at record by record.
    """
    ranged = keyed.withColumn("range", _range_of(F.col("key"), splitters))
    sums = ranged.groupBy("range").agg(F.sum("size").alias("size")).orderBy("range").collect()
    inside, before, done = {}, 0, 1
    for row in sums:
        while done < shards and before + row["size"] > done * total / shards:
            inside.setdefault(row["range"], []).append(done * total / shards - before)
            done += 1
        before += row["size"]
    if not inside:
        return []
    upto = Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    middle = (ranged.where(F.col("range").isin(list(inside)))
              .withColumn("middle", F.sum("size").over(upto) - F.col("size") / 2))
    cuts = middle.agg(*(F.min(F.when((F.col("range") == r) & (F.col("middle") >= at), F.col("key")))
                        for r, points in inside.items() for at in points)).first()
    ends = [*splitters, 2 ** 63 - 1]
    ends = [ends[r] for r, points in inside.items() for _ in points]
    return _keep_groups([end if cut is None else cut for cut, end in zip(cuts, ends)], ranged,
                        SLACK * total / shards)


def _keep_groups(cuts: list[int], keyed: DataFrame, slack: float) -> list[int]:
    """Move each cut to the nearer end of its group of equal texts, if that moves ``slack`` bytes at most."""
    starts = [c - (c & GROUP_BITS) for c in cuts]
    key = F.col("key")
    parts = keyed.agg(*(F.coalesce(F.sum(F.when((key >= a) & (key < b), F.col("size"))), F.lit(0))
                        for c, s in zip(cuts, starts) for a, b in ((s, c), (c, min(s + GROUP_BITS, 2 ** 63 - 1))))).first()
    moved = []
    for cut, start, left, right in zip(cuts, starts, parts[::2], parts[1::2]):
        if min(left, right) <= slack:
            cut = start if left <= right else min(start + GROUP_BITS + 1, 2 ** 63 - 1)
        moved.append(cut)
    return sorted(moved)


def shard_by_size(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot`` (gapless from 0 in its shard).

    Shards are near equal in bytes: boundaries fall at the record nearest to
    each equal share, moved by up to ``SLACK`` of a shard where that keeps
    equal texts in one shard; a larger group of copies is subdivided.  Null
    texts count as empty, rows equal in text and id stay in one shard, and an
    empty table gives no rows.
    """
    key, part = unused_names(docs, "key", "range")
    rows = without(docs, "size", "shard", "slot").withColumns({"size": size_of(text), key: _key(text, doc_id)})
    keyed = materialize(rows.select(F.col(key).alias("key"), "size"))
    n, total = keyed.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    splitters = draw_splitters(keyed, total, max(FEWEST_RANGES, n // ROWS_PER_RANGE)) if n else []
    cuts = place_boundaries(keyed, splitters, total, shards) if n else []
    # Subdivided at the shard boundaries, ranges are numbered row by row on their
    # own, each starting where the shard's earlier ones end; no task holds a shard.
    edges = sorted({*splitters, *cuts})
    counts = dict(keyed.withColumn("range", _range_of(F.col("key"), edges)).groupBy("range").count().collect())
    first, filled = [], 0
    for k in range(len(edges) + 1):
        filled = 0 if k and edges[k - 1] in cuts else filled
        first.append(filled)
        filled += counts.get(k, 0)
    own = F.row_number().over(Window.partitionBy(part).orderBy(key))
    return (rows.withColumn(part, _range_of(F.col(key), edges)).withColumn("slot", own)
            .withColumns({"shard": _range_of(F.col(key), cuts).cast("int"),
                          "slot": (F.get(_numbers(first), F.col(part)) + F.col("slot") - 1).cast("long")})
            .drop(key, part))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of the landed documents, near equal in bytes."""
    docs = read_landed(spark, base_dir, "documents", "doc_id", "text")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return shard_by_size(docs.withColumn("text_crc32", crc)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
