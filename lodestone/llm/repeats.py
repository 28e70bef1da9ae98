"""Removal of long passages that occur more than once in a corpus.

A byte goes if it lies in any string of ``length`` bytes that also starts
somewhere else, in the same text or another.

A suffix array of the corpus shows such strings as neighbours, but no machine
can hold it.  It is built in buckets instead.  The bucket of a suffix is the
rarest-looking short string within its first ``length`` bytes, so suffixes
that agree for that long always share a bucket, and consecutive suffixes
mostly do, which lets them travel together as one stretch of text.  Buckets
that hold one stretch, or only copies of one, need no sorting.  The others are
sorted one bucket of suffixes at a time; ties longer than a few bytes are
resolved by the ranks of a difference-cover sample of positions, computed
beforehand, so memory stays in proportion to the block at hand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.llm.arrow import slices, texts_as_bytes, unused_names, whole_groups, without
from lodestone.session import materialize
from lodestone.sources.landed import read_landed

LENGTH = 200
#: Bytes of the strings that name buckets.
GRAM = 32
#: Positions that leave remainder 0, 1 or 3 by 7: whatever two positions, some
#: step of 0 to 6 takes both into the sample.
PERIOD, COVER = 7, (0, 1, 3)
#: Bytes of text sorted together.
BLOCK = 2_000_000

_BYTES = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64)
_STEP = np.array([0x9E3779B97F4A7C15], np.uint64)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes at each position, doubling the length hashed."""
    hashes, factor, size = _BYTES[text], _STEP, 1
    while size < GRAM:
        hashes = hashes[:-size] * factor + hashes[size:]
        factor, size = factor * factor, 2 * size
    return (hashes ^ hashes >> np.uint64(29)) * _STEP


def stretches(text: np.ndarray, length: int = LENGTH):
    """Cut the suffixes that have ``length`` bytes into runs with one bucket each.

    Returns first position, number of suffixes and bucket of every run.  A
    suffix's bucket is the least hashed gram in its first ``length`` bytes, the
    leftmost if several are least, and a run ends where that place changes.
    """
    if len(text) < length:
        return (np.empty(0, np.int64),) * 3
    hashes = gram_hashes(text)
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    size, width = 1, length - GRAM + 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:len(least) - (width - size)], least[width - size:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
    return first, np.diff(np.append(first, len(place))), hashes[place[first]].view(np.int64)


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Rank of each value, equal values sharing one, from 0 without gaps."""
    order = np.argsort(values)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[0], values[order][1:] != values[order][:-1]]))
    return ranks


def cover_ranks(words: np.ndarray, length: int) -> list[np.ndarray]:
    """Ranks of the sampled suffixes by their first 8, 15, 29 ... bytes, up to ``length``.

    ``words`` has the 8 bytes at each position as a number.  A sampled position
    plus a multiple of ``PERIOD`` is sampled too, so each step joins two ranks
    of the one before.  Every list ends with a rank 0 for positions past the end.
    """
    at = (np.arange(0, len(words), PERIOD)[:, None] + COVER).ravel()
    levels = [dense_ranks(words[np.minimum(at, len(words) - 1)])]
    step = len(COVER)
    while (step // len(COVER)) * PERIOD + 1 < length:
        now = levels[-1]
        later = np.zeros_like(now)
        later[:-step or None] = now[step:] + 1
        levels.append(dense_ranks(now * (len(now) + 2) + later))
        step *= 2
    return levels


def _shifts() -> np.ndarray:
    """The least step that takes two positions, by their remainders, into the sample."""
    into = [{(c - r) % PERIOD for c in COVER} for r in range(PERIOD)]
    return np.array([[min(into[a] & into[b]) for b in range(PERIOD)] for a in range(PERIOD)])


_SHIFT = _shifts()


def _sample(position: np.ndarray) -> np.ndarray:
    """Index in the sample of sampled positions."""
    return position // PERIOD * len(COVER) + np.searchsorted(COVER, position % PERIOD)


def sort_bucket(starts: np.ndarray, words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The suffixes in order.  ``ranks`` are those of the sample by all ``length`` bytes.

    Suffixes are ordered by their first bytes, ties by sample ranks.  Which
    sampled positions settle a tie depends on both remainders by ``PERIOD``, so
    each remainder's suffixes are counted into the order of every other's.
    """
    starts = starts[np.argsort(words[starts])]
    first = words[starts]
    group = np.cumsum(np.concatenate([[0], first[1:] != first[:-1]])) * (len(ranks) + 1)
    kinds = [np.flatnonzero(starts % PERIOD == r) for r in range(PERIOD)]
    keys, ordered = {}, {}
    for r, own in enumerate(kinds):
        for shift in set(_SHIFT[r].tolist()):
            keys[r, shift] = group[own] + ranks[starts[own] // PERIOD * len(COVER) + _sample(r + shift)]
            ordered[r, shift] = np.sort(keys[r, shift])
    place = np.empty(len(starts), np.int64)
    for r, own in enumerate(kinds):
        place[own] = sum(np.searchsorted(ordered[other, shift], keys[r, shift])
                         for other, shift in enumerate(_SHIFT[r].tolist()))
    return starts[np.argsort(place, kind="stable")]


def same_strings(a: np.ndarray, b: np.ndarray, words: np.ndarray, levels: list[np.ndarray],
                 length: int) -> np.ndarray:
    """Indices at which the ``length`` bytes at ``a`` and ``b`` are equal, by two overlapping
    sample ranks and the first and last 8 bytes."""
    near = np.flatnonzero((words[a] == words[b]) & (words[a + length - 8] == words[b + length - 8]))
    level = max(k for k in range(len(levels)) if PERIOD * 2 ** k + 1 <= length - PERIOD + 1)
    reach, rank = PERIOD * 2 ** level + 1, levels[level]
    a, b = a[near], b[near]
    shift = _SHIFT[a % PERIOD, b % PERIOD]
    a, b = _sample(a + shift), _sample(b + shift)
    later = (length - reach - shift) // PERIOD * len(COVER)
    same = (rank[a] == rank[b]) & (rank[a + later] == rank[b + later])
    return near[same]


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether the ``length`` bytes at each start are also at another of the starts."""
    padded = np.concatenate([text, np.zeros(length + 2 * PERIOD, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    words = np.ascontiguousarray(words).view(">u8").ravel().astype(np.uint64)
    levels = cover_ranks(words, length)
    first = text[starts]
    order = np.argsort(first, kind="stable")
    cuts = np.flatnonzero(np.diff(first[order])) + 1
    twice = np.zeros(len(text), bool)
    for bucket in np.split(starts[order], cuts):
        row = sort_bucket(bucket, words, levels[-1])
        same = same_strings(row[:-1], row[1:], words, levels, length)
        twice[row[same]] = True
        twice[row[same + 1]] = True
    return twice[starts]


def _runs(docs: DataFrame, length: int, combine: bool) -> DataFrame:
    """The stretches of all documents (``doc``, ``text``): bucket and digest of the
    text, place and number of suffixes.

    With ``combine``, equal stretches of a batch are one row with their number
    of ``copies``, so a passage found everywhere stays a few rows per task.
    """
    def cut(batches):
        for rows in slices(batches, "text"):
            docs_of, firsts, sizes, buckets, bodies = [], [], [], [], []
            for doc, text in zip(rows.column(0).to_numpy(), texts_as_bytes(rows.column(1))):
                first, size, bucket = stretches(np.frombuffer(text, np.uint8), length)
                docs_of.append(np.full(len(first), doc))
                firsts.append(first)
                sizes.append(size)
                buckets.append(bucket)
                bodies += [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in
                           zip(first.tolist(), (first + size + length - 1).tolist())]
            if not bodies:
                continue
            found = [np.concatenate(buckets), np.array(bodies, np.uint64).view(np.int64),
                     np.concatenate(docs_of), np.concatenate(firsts), np.concatenate(sizes)]
            copies = np.ones(len(bodies), np.int64)
            if combine:
                order = np.lexsort((found[1], found[0]))
                new = np.flatnonzero(np.concatenate([[True], (found[0][order][1:] != found[0][order][:-1])
                                                     | (found[1][order][1:] != found[1][order][:-1])]))
                copies = np.diff(np.append(new, len(order)))
                found = [x[order[new]] for x in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x).cast(t) for x, t in zip([*found, copies], _RUN_TYPES)], list(_RUN_NAMES))

    return docs.select("doc", "text").mapInArrow(
        cut, "bucket long, body long, doc long, first int, size int, copies int")


_RUN_NAMES = ("bucket", "body", "doc", "first", "size", "copies")
_RUN_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())


def _pieces(keyed: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text of one stretch of each kind in ``wanted``, cut from the documents."""
    by_doc = wanted.groupBy(F.col("doc").alias("_doc")).agg(
        F.collect_list(F.struct("first", "size", "bucket")).alias("_wanted"))

    def cut(batches):
        for rows in batches:
            out = []
            for doc, text, places in zip(rows.column("doc").to_pylist(), texts_as_bytes(rows.column("text")),
                                         rows.column("_wanted").to_pylist()):
                out += [{"doc": doc, **x, "piece": text[x["first"]:x["first"] + x["size"] + length - 1]}
                        for x in places]
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("bucket", pa.int64()), ("doc", pa.int64()), ("first", pa.int32()), ("size", pa.int32()),
                ("piece", pa.binary())]))

    return keyed.join(by_doc, F.col("doc") == F.col("_doc")).mapInArrow(
        cut, "bucket long, doc long, first int, size int, piece binary")


def _sorted_repeats(pieces: DataFrame, length: int, block: int) -> DataFrame:
    """Places whose string repeats, by sorting the suffixes of whole buckets block by block."""
    def search(groups):
        text = np.frombuffer(b"".join(groups.column("piece").to_pylist()), np.uint8)
        sizes = groups.column("size").to_numpy().astype(np.int64)
        ends = np.cumsum(sizes + length - 1)
        offset = np.repeat(ends - sizes - length + 1 - np.cumsum(sizes) + sizes, sizes)
        starts = np.arange(len(offset)) + offset
        twice = np.flatnonzero(repeated_starts(text, starts, length))
        row = np.repeat(np.arange(len(sizes)), sizes)[twice]
        if not len(twice):
            return None
        new = np.concatenate([[True], (np.diff(twice) > 1) | (np.diff(row) > 0)])
        new = np.flatnonzero(new)
        row, at = row[new], twice[new] - (np.cumsum(sizes) - sizes)[row[new]]
        return pa.RecordBatch.from_arrays([
            pa.array(groups.column("doc").to_numpy()[row]),
            pa.array((groups.column("first").to_numpy()[row] + at).astype(np.int32)),
            pa.array(np.diff(np.append(new, len(twice))).astype(np.int32))], ["doc", "first", "size"])

    def blocks(batches):
        held, size = [], 0
        for group in whole_groups(batches, "bucket"):
            held.append(group)
            size += group.column("piece").nbytes
            if size >= block:
                yield pa.concat_tables(held)
                held, size = [], 0
        if held:
            yield pa.concat_tables(held)

    def find(batches):
        for group in blocks(batches):
            if (found := search(group)) is not None:
                yield found

    return (pieces.select("bucket", "doc", "first", "size", "piece")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(find, "doc long, first int, size int"))


def _counted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """The same for buckets too large to sort at once: each string becomes a row
    with a 128-bit digest, and digests are counted."""
    def spell(batches):
        for rows in batches:
            for doc, first, size, piece in zip(*(rows.column(c).to_pylist()
                                                 for c in ("doc", "first", "size", "piece"))):
                yield pa.RecordBatch.from_pydict({
                    "string": pa.array([xxhash.xxh3_128_digest(piece[k:k + length]) for k in range(size)], pa.binary()),
                    "doc": pa.array(np.full(size, doc)),
                    "first": pa.array(np.arange(first, first + size, dtype=np.int32))})

    strings = pieces.mapInArrow(spell, "string binary, doc long, first int")
    again = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.join(again, "string").select("doc", "first", F.lit(1).alias("size"))


def find_repeats(docs: DataFrame, length: int = LENGTH, block: int = BLOCK) -> DataFrame:
    """For documents keyed by ``doc`` with a non-null ``text``: places (``doc``,
    ``spans`` of first position and number of positions) where a repeated string starts."""
    kinds = Window.partitionBy("bucket")
    stretch = (_runs(docs, length, combine=True).repartition("bucket").groupBy("bucket", "body")
               .agg(F.sum("copies").alias("copies"), *(F.first(c).alias(c) for c in ("doc", "first", "size")))
               .withColumn("kinds", F.count(F.lit(1)).over(kinds))
               .withColumn("large", F.sum(F.col("size") + length - 1).over(kinds) > block)
               .where("copies > 1 or kinds > 1"))
    stretch = materialize(stretch)
    to_sort, to_count = (stretch.where("kinds > 1").where(x) for x in ("not large", "large"))
    copied = stretch.where("copies > 1").select("bucket", "body")
    places = (_runs(docs, length, combine=False).join(copied, ["bucket", "body"])
              .select("doc", "first", "size")
              .unionByName(_sorted_repeats(_pieces(docs, to_sort, length), length, block)))
    if not to_count.isEmpty():
        places = places.unionByName(_counted_repeats(_pieces(docs, to_count, length), length))
    return places.groupBy("doc").agg(F.collect_list(F.struct("first", "size")).alias("spans"))


def _cut(text: bytes, places: list | None, length: int) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of the text, and the maximal removed spans."""
    spans: list[tuple[int, int]] = []
    for first, size in sorted((p["first"], p["size"]) for p in places or ()):
        end = first + size + length - 1
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((first, end))
    left, at = [], 0
    for first, end in spans:
        left.append(text[at:first])
        at = end
    return b"".join([*left, text[at:]]), spans


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   length: int = LENGTH, block: int = BLOCK) -> DataFrame:
    """``docs`` with ``kept``, the bytes left of each text, and ``removed``, the
    maximal spans (start, end) taken out; all of a repeated passage goes, its
    first occurrence too.

    A null text counts as empty.  Texts shorter than ``length`` bytes never
    change.  Rows equal in id and text are copies of each other and lose all
    text long enough to repeat; rows that share only an id, or have none, are
    documents of their own.
    """
    kept = without(docs, "kept", "removed")
    whole = F.coalesce(F.col(text), F.lit(""))
    key, doc, places, left = unused_names(docs, "key", "doc", "spans", "left")
    keyed = kept.withColumn(key, F.xxhash64(F.col(doc_id), F.col(text)))
    spans = find_repeats(keyed.select(F.col(key).alias("doc"), whole.alias("text")), length, block).toDF(doc, places)

    @F.arrow_udf(returnType="struct<kept:binary,removed:array<struct<start:long,end:long>>>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = [_cut(x or b"", p.as_py(), length) for x, p in zip(texts_as_bytes(texts), spans)]
        return pa.StructArray.from_arrays([
            pa.array([x for x, _ in found], pa.binary()),
            pa.array([[{"start": a, "end": b} for a, b in s] for _, s in found],
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["kept", "removed"])

    return (keyed.join(spans, F.col(key) == F.col(doc), "left")
            .withColumn(left, cut.asNondeterministic()(text, places))
            .withColumns({"kept": F.col(left)["kept"], "removed": F.col(left)["removed"]}).drop(key, doc, places, left))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every landed document without passages of 200 repeated bytes."""
    docs = read_landed(spark, base_dir, "documents", "doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
