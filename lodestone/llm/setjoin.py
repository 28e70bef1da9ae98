"""Near-duplicate documents by a similarity join of their sets of word shingles.

Sets are placed in random trees.  At each node a set branches by one of its
minwise tokens, the one that is least under the node's own hash function, so
two sets stay together with a chance equal to their Jaccard similarity.  Nodes
branch until they are small, and a small node's sets are all compared.  Trees
are repeated until any two similar sets have met with the wanted chance; sets
whose nodes were deep, and so easier to miss, get more trees.

In the trees, sets are compared by short sketches.  What may be similar forms
loose clusters, and within each the full sets are compared.  All comparisons
look for connections only: two sets already connected are not compared, so
many copies of one text cost little more than their number.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.arrow import single_groups, texts_as_bytes
from lodestone.llm.components import smallest_reachable
from lodestone.session import materialize
from lodestone.sources.landed import read_landed

SHINGLE_WORDS = 4
#: Sets are similar from this many hundredths of their union in common.
PERCENT = 80
#: Minwise tokens drawn of each set; the last byte of each makes its sketch.
DRAWS = 128
TREES_AT_ONCE, DEEPEST = 8, 3
#: Chance to miss a pair that is just similar enough.
MISS = 1e-4
#: Sets, and bytes of them, that one task compares at once.  Nodes with more branch on, larger groups are split.
BLOCK_SETS, BLOCK_BYTES = 2048, 32_000_000
#: Sets of a large group that all its parts have in common.
PIVOTS = 64
#: Rows of a table that may be sent to all executors whole, at 16 bytes each.
SENT_WHOLE = 1_000_000

_ODD = np.random.default_rng(11).integers(0, 2 ** 63, DRAWS + 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _ODD[-1]
    return x ^ x >> np.uint64(29)


def shingle_set(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashes of a text's runs of ``size`` lower-cased words, ascending.

    A shorter text is one run; one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs += hashes[k:len(words) - size + 1 + k] * _ODD[DRAWS + k % 7] + np.uint64(k)
    return np.unique(_mixed(runs))


def draw_minwise(tokens: np.ndarray) -> np.ndarray:
    """For each of ``DRAWS`` hash functions, the least hash among the set's tokens, in 32 bits."""
    least = np.full(DRAWS, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(tokens), 2048):
        np.minimum(least, (tokens[first:first + 2048, None] * _ODD[:DRAWS]).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def describe_sets(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``text_hash`` of each document with its set's number of shingles
    (``n``), digest (``id``) and minwise draws (``draws``); null ones for no words."""
    def describe(batches):
        for rows in batches:
            sets = [shingle_set(x, size) for x in texts_as_bytes(rows.column("text"))]
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("text_hash"), pa.array([len(x) for x in sets], pa.int64()),
                pa.array([np.uint64(xxhash.xxh3_64_intdigest(x.tobytes())).view(np.int64) if len(x) else None
                          for x in sets], pa.int64()),
                pa.array([draw_minwise(x).tobytes() if len(x) else None for x in sets], pa.binary())],
                ["doc_id", "text_hash", "n", "id", "draws"])

    return docs.mapInArrow(describe, "doc_id long, text_hash long, n long, id long, draws binary")


def branches(sets: DataFrame, first_tree: int, sketched: bool = True) -> DataFrame:
    """One row per set and tree: the nodes it passes, root's child first, and its sketch."""
    def branch(batches):
        for rows in batches:
            if not rows.num_rows:
                continue
            draws = np.frombuffer(b"".join(rows.column("draws").to_pylist()), np.uint32).reshape(-1, DRAWS)
            sketches = draws.astype(np.uint8)
            ids = rows.column("id").to_numpy()
            for tree in range(first_tree, first_tree + TREES_AT_ONCE):
                node, path = np.full(len(ids), tree + 1, np.uint64), []
                for _ in range(DEEPEST):
                    node = _mixed(node * _ODD[0])
                    token = draws[np.arange(len(ids)), (node >> np.uint64(40)).astype(np.int64) % DRAWS]
                    node = _mixed(node + token.astype(np.uint64) * _ODD[1])
                    path.append(node.view(np.int64))
                path = pa.array(np.stack(path, axis=1).ravel())
                out = {"id": pa.array(ids), "nodes": pa.ListArray.from_arrays(
                    pa.array(np.arange(0, len(path) + 1, DEEPEST, dtype=np.int32)), path)}
                if sketched:
                    out["data"] = pa.array([x.tobytes() for x in sketches], pa.binary())
                yield pa.RecordBatch.from_pydict(out)

    return sets.select("id", "draws").mapInArrow(
        branch, "id long, nodes array<long>" + (", data binary" if sketched else ""))


def _counted(df: DataFrame) -> tuple[DataFrame, int]:
    """A stored copy with its number of rows, sent to all executors whole if that is small enough."""
    df = materialize(df)
    rows = df.count()
    return (F.broadcast(df) if rows <= SENT_WHOLE else df), rows


def sketches_alike(data: list[bytes], percent: int = PERCENT):
    """Compares sets by sketch: passes all but one in ten thousand of the similar ones."""
    table = np.frombuffer(b"".join(data), np.uint8).reshape(len(data), -1)
    share = percent / 100
    least = DRAWS * share - 4 * math.sqrt(DRAWS * share * (1 - share))
    return lambda one, others: (table[others] == table[one]).sum(axis=1) >= least


def sets_alike(data: list[bytes], percent: int = PERCENT):
    """Compares the full sets."""
    sizes = np.array([len(x) // 8 for x in data])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    names, tokens = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True)
    marked = np.zeros(len(names), bool)

    def alike(one, others):
        own = tokens[starts[one]:starts[one + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[tokens], starts[:-1], dtype=np.int64)[others]
        marked[own] = False
        return 100 * common >= percent * (sizes[one] + sizes[others] - common)

    return alike


def spanning_links(ids: np.ndarray, alike) -> tuple[np.ndarray, np.ndarray]:
    """Links from the first set of each component to its others; chains of similar sets connect.

    Each set reached is compared with those not reached yet, and with no others.
    """
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    left = np.arange(len(ids))
    while len(left):
        first, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            near = alike(reached.pop(), left)
            found, left = left[near], left[~near]
            a.append(np.full(len(found), ids[first]))
            b.append(ids[found])
            reached.extend(found.tolist())
    return np.concatenate(a), np.concatenate(b)


def _compare(rows: DataFrame, comparer, percent: int) -> DataFrame:
    """Links between the similar sets of each ``part``, from those with the least ``rank`` if they can be."""
    def compare(batches):
        for part in single_groups(batches, "part"):
            if len(part) > 1:
                a, b = spanning_links(part["id"].to_numpy(), comparer(part["data"].to_pylist(), percent))
                yield pa.RecordBatch.from_pydict({
                    "group": pa.array(np.full(len(a), part["group"][0].as_py())), "a": pa.array(a), "b": pa.array(b)})

    return materialize(rows.select("part", "rank", "group", "id", "data").repartition("part")
                       .sortWithinPartitions("part", F.col("rank").asc_nulls_last())
                       .mapInArrow(compare, "group long, a long, b long").where("a <> b"))


def connect_groups(rows: DataFrame, comparer, percent: int = PERCENT, block: int = BLOCK_SETS) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets of each ``group`` of rows (``group``, ``id``, ``data``).

    A group too large for one task is dealt into parts that have some sets in
    common; mostly one of those is connected with nearly all others.  Then
    only the sets that are not are compared with the whole group, block by
    block, so no pair is left out but those already connected.
    """
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.sum(F.octet_length("data")).alias("bytes"))
    parts = F.ceil(F.greatest(F.col("size") / block, F.col("bytes") / BLOCK_BYTES)).cast("int")
    large, n_large = _counted(sizes.withColumn("parts", parts).where("parts > 1").select("group", "size", "parts"))
    no_rank = F.lit(None).cast("long").alias("rank")
    if not n_large:
        return _compare(rows.withColumn("part", F.col("group")).withColumn("rank", no_rank), comparer, percent)

    dealt = rows.join(large, "group", "left")
    members = materialize(dealt.where("parts > 1").withColumn("deal", F.expr("pmod(xxhash64(id), parts)").cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    part = F.xxhash64("group", "deal").alias("part")
    shared = members.where(F.expr(f"pmod(xxhash64(id, 1), size) < {PIVOTS}")).withColumn("deal", every)
    first = _compare(
        dealt.where("parts is null").select(F.col("group").alias("part"), no_rank, "group", "id", "data")
        .unionByName(members.select(part, no_rank, "group", "id", "data"))
        .unionByName(shared.select(part, F.col("id").alias("rank"), "group", "id", "data")), comparer, percent)

    linked = first.join(large.select("group"), "group").groupBy("group", "a")
    main = linked.count().groupBy("group").agg(F.max_by("a", F.struct("count", "a")).alias("a"))
    inside = materialize(first.join(main, ["group", "a"]).select("group", F.explode(F.array("a", "b")).alias("id")).distinct())
    outside = materialize(members.select("group", "id").join(inside, ["group", "id"], "left_anti"))
    chunks, n_chunks = _counted(outside.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("chunks")))
    if not n_chunks:
        return first
    members = members.join(chunks, "group")
    some = members.join(outside, ["group", "id"], "left_semi").withColumn("chunk", F.expr("pmod(xxhash64(id, 2), chunks)").cast("int"))
    pair = F.xxhash64("group", "deal", "chunk").alias("part")
    return first.unionByName(_compare(
        some.withColumn("deal", every)
        .unionByName(members.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
        .select(pair, no_rank, "group", "id", "data"), comparer, percent))


def meeting_nodes(sets: DataFrame, percent: int = PERCENT, small: int = BLOCK_SETS) -> DataFrame:
    """Rows (``group``, ``id``, ``data``) that bring sets with their sketches together in the
    trees' last nodes: any two similar ones at least once, but for a chance of ``MISS``."""
    share, found = percent / 100, None
    missed = F.log(1 - F.pow(F.lit(share), F.col("depth")))
    open_sets = sets.select("id", "draws", F.lit(0.0).alias("risk"))
    for first_tree in count(0, TREES_AT_ONCE):
        slim = branches(open_sets, first_tree, sketched=False)
        crowded, n_crowded = _counted(
            slim.select(F.explode(F.slice("nodes", 1, DEEPEST - 1)).alias("node")).groupBy("node").count()
            .where(F.col("count") > small).select("node"))

        def ended(rows: DataFrame) -> DataFrame:
            """With the ``depth`` of each set's last node: the first that is not crowded."""
            rows = rows.withColumn("depth", F.lit(1))
            for depth in range(1, DEEPEST if n_crowded else 1):
                rows = (rows.join(crowded, F.col("nodes")[depth - 1] == F.col("node"), "left")
                        .withColumn("depth", F.col("depth") + F.col("node").isNotNull().cast("int")).drop("node"))
            return rows

        last = ended(branches(open_sets, first_tree)).select(F.element_at("nodes", F.col("depth")).alias("group"), "id", "data")
        found = last if found is None else found.unionByName(last)
        if not n_crowded:
            return found
        risks = ended(slim).groupBy("id").agg(F.sum(missed).alias("more"))
        open_sets = materialize(open_sets.join(risks, "id").withColumn("risk", F.col("risk") + F.col("more"))
                                .where(F.col("risk") > math.log(MISS)).drop("more"))
        if open_sets.isEmpty():
            return found


def similar_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                 percent: int = PERCENT, small: int = BLOCK_SETS, block: int = BLOCK_SETS) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id
    reachable over documents of which each two in a row are similar.

    Each text is read whole.  Null texts and texts without words have no
    shingles and are linked with nothing.  Documents with equal sets are
    compared as one, however many there are.  Rows with a null id are linked
    too but never name a component.  Repeated rows stay.  Other columns are
    ignored.  Nodes with more than ``small`` sets branch on, and ``block`` sets
    are compared in one task; neither changes the result.
    """
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                        F.xxhash64(text).alias("text_hash"))
    described = materialize(describe_sets(named, size))
    sets = materialize(described.where("n > 0").select("id", "text_hash", "draws").dropDuplicates(["id"]))
    loose = smallest_reachable(connect_groups(meeting_nodes(sets, percent, small), sketches_alike, percent, block))
    clusters = loose.unionByName(loose.select(F.col("root").alias("node"), "root").distinct())
    wanted, _ = _counted(sets.join(clusters, F.col("id") == F.col("node")).select("text_hash", "id", F.col("root").alias("group")))

    def spell(batches):
        for rows in batches:
            yield pa.RecordBatch.from_arrays([rows.column("group"), rows.column("id"), pa.array(
                [shingle_set(x, size).tobytes() for x in texts_as_bytes(rows.column("text"))], pa.binary())],
                ["group", "id", "data"])

    texts = named.select("text", "text_hash").join(wanted, "text_hash").dropDuplicates(["id"])
    full = materialize(texts.select("group", "id", "text").mapInArrow(spell, "group long, id long, data binary"))
    roots = smallest_reachable(connect_groups(full, sets_alike, percent, block))
    least = described.where("n > 0").groupBy("id").agg(F.min("doc_id").alias("least"))
    named_by = least.join(roots, F.col("id") == F.col("node"), "left").select("id", "least", F.coalesce("root", "id").alias("root"))
    components = named_by.join(named_by.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return (described.join(components.select("id", "component_id"), "id", "left")
            .select(F.col("doc_id").alias(doc_id), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def document_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of near duplicates of every landed document, and whether it is the one to keep."""
    found = similar_sets(read_landed(spark, base_dir, "documents", "doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
