"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set, so similar texts differ in few bits.  Pairs
within a few bits are found without comparing all: two fingerprints' bit
counts, taken in short segments, never differ by more (summed over segments)
than the fingerprints themselves do.  Fingerprints are placed in a grid of
those counts, only cell mates are compared, first by counts, then exactly.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.arrow import texts_as_bytes, unused_names, whole_groups, without
from lodestone.llm.components import smallest_reachable
from lodestone.operators.allocation import spread_partitions
from lodestone.session import materialize
from lodestone.sources.landed import read_landed

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: The fingerprint's segments are 2 bits; these many lie in each part of the grid.
SEGMENTS = 32
#: With one part more than may differ plus two, three parts always agree.
AGREEING_PARTS = 3
LINKS_AT_ONCE = 1_000_000
#: So many fingerprints of one cell are compared in one piece.
BLOCK = 4096


def fingerprint(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text's lower-cased word shingles, repeats counted.

    A text shorter than a shingle is one shingle; one without words, or null,
    has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends[min(words_per_shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint",
                     words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with each whole text's fingerprint as a long column."""
    @F.arrow_udf(returnType="long")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x, words_per_shingle) for x in texts_as_bytes(texts)], pa.int64())

    return without(docs, name).withColumn(name, find.asNondeterministic()(text))


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Set bits of each 2-bit segment: one row per fingerprint, ``SEGMENTS`` columns."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits[:, 0::2] + bits[:, 1::2]


def grid_cells(prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Cells of each fingerprint: any two within ``max_bits`` share at least one.

    The segments are dealt into ``max_bits`` + 3 parts.  Counts can differ in
    ``max_bits`` parts at most, so three parts agree; a cell is a choice of
    three parts with their counts.
    """
    counts = segment_counts(prints).astype(np.int64)
    parts = []
    for columns in np.array_split(np.arange(SEGMENTS), max_bits + AGREEING_PARTS):
        parts.append(counts[:, columns] @ 3 ** np.arange(len(columns)))
    size = 3 ** -(-SEGMENTS // (max_bits + AGREEING_PARTS))
    cells = []
    for k, chosen in enumerate(combinations(range(len(parts)), AGREEING_PARTS)):
        cell = np.full(len(prints), k, np.int64)
        for part in chosen:
            cell = cell * size + parts[part]
        cells.append(cell)
    return np.stack(cells, axis=1)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the same nodes connected: each node to its component's smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def close_pairs(cell: np.ndarray, prints: np.ndarray, max_bits: int, side: np.ndarray | None = None):
    """Spanning links between cell mates within ``max_bits``; rows are sorted by cell.

    Given a ``side`` for each row, only rows of different sides are compared.
    """
    counts, bits = segment_counts(prints).view(np.int8), prints.view(np.uint64)
    a, b = np.empty(0, np.int64), np.empty(0, np.int64)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    total, left = 0, np.arange(len(cell) - 1)
    for step in range(1, len(cell)):
        left = left[left + step < len(cell)]
        left = left[cell[left] == cell[left + step]]
        if not len(left):
            break
        one = left if side is None else left[side[left] != side[left + step]]
        one = one[np.abs(counts[one] - counts[one + step]).sum(axis=1) <= max_bits]  # the lower bound
        one = one[np.bitwise_count(bits[one] ^ bits[one + step]) <= max_bits]
        held.append((prints[one], prints[one + step]))
        total += len(one)
        if total > LINKS_AT_ONCE:
            a, b = spanning_links(*map(np.concatenate, zip((a, b), *held)))
            held, total = [], 0
    return spanning_links(*map(np.concatenate, zip((a, b), *held)))


def block_pairs(cell: int, prints: np.ndarray, size: int):
    """The pairs of blocks of a full cell: a number for the pair, its fingerprints and their sides."""
    blocks = np.array_split(prints, -(-len(prints) // size))
    for i, one in enumerate(blocks):
        for j, other in enumerate(blocks[i + 1:], i + 1):
            yield hash((cell, i, j)), np.concatenate([one, other]), np.repeat([0, 1], [len(one), len(other)])


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct fingerprints as ``fingerprint``.  Cells spread over
    all tasks; a task compares the rows of its cells and passes on only enough
    links to keep them connected, never all pairs.  A cell of more than
    ``block`` fingerprints, as very many near copies fill, is dealt into blocks:
    its task compares each block in itself, and every two blocks go to a task
    of their own.
    """
    def place(batches):
        for rows in batches:
            values = rows.column(0).to_numpy()
            cells = grid_cells(values, max_bits)
            yield pa.RecordBatch.from_pydict({
                "cell": pa.array(cells.ravel()), "fingerprint": pa.array(np.repeat(values, cells.shape[1]))})

    def links(found):
        return pa.RecordBatch.from_arrays([*map(pa.array, found), *(pa.nulls(len(found[0]), t) for t in _LATER.types[2:])],
                                          schema=_LATER)

    def compare(batches):
        for group in whole_groups(batches, "cell"):
            cell, values = (group.column(c).to_numpy() for c in ("cell", "fingerprint"))
            cells, first, size = np.unique(cell, return_index=True, return_counts=True)
            full = np.repeat(size > block, size)
            yield links(close_pairs(cell[~full], values[~full], max_bits))
            for k in np.flatnonzero(size > block):
                own = values[first[k]:first[k] + size[k]]
                for part in np.array_split(own, -(-len(own) // block)):
                    yield links(close_pairs(np.zeros(len(part)), part, max_bits))
                for pair, both, side in block_pairs(int(cells[k]), own, block):
                    none = pa.nulls(len(both), pa.int64())
                    yield pa.RecordBatch.from_arrays([none, none, pa.array(np.full(len(both), pair)), pa.array(both),
                                                      pa.array(side)], schema=_LATER)

    def compare_blocks(batches):
        for group in whole_groups(batches, "pair"):
            a, b = close_pairs(*(group.column(c).to_numpy() for c in ("pair", "fingerprint")), max_bits,
                               group.column("side").to_numpy())
            yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})

    found = materialize(prints.select("fingerprint").mapInArrow(place, "cell long, fingerprint long")
                        .repartition("cell").sortWithinPartitions("cell")
                        .mapInArrow(compare, "a long, b long, pair long, fingerprint long, side long"))
    # Pairs of blocks are few bytes and much work, so their number of tasks is set rather than left to their size.
    later = (found.where("pair is not null").select("pair", "fingerprint", "side")
             .repartition(spread_partitions(prints), "pair").sortWithinPartitions("pair")
             .mapInArrow(compare_blocks, "a long, b long"))
    return found.where("pair is null").select("a", "b").unionByName(later).distinct()


_LATER = pa.schema([(c, pa.int64()) for c in ("a", "b", "pair", "fingerprint", "side")])


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    The component is the smallest integer id reachable over documents whose
    fingerprints differ in ``max_bits`` bits or fewer, its own included.
    Equal fingerprints are compared once, however many documents share them.
    Null and empty texts have fingerprint 0 and are linked like any other;
    rows with a null id are linked too but never name a component.
    """
    printed = materialize(add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                           words_per_shingle=words_per_shingle).drop("text"))
    distinct = materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    # Fingerprints stand for themselves, as some may have no id at all.
    roots = smallest_reachable(link_fingerprints(distinct, max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_print"), "least", F.coalesce("root", "fingerprint").alias("root"))
    labelled = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").drop("root", "least")
    return (printed.join(labelled, F.col("fingerprint") == F.col("_print"), "left")
            .select(F.col("doc_id").alias(doc_id), "fingerprint", "component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate component, that with the smallest id.

    Rows are told apart by id and text, so a repeated id loses only the rows
    whose text is a duplicate.  Null ids come last, and of rows equal in both
    any one stays.
    """
    own_id, own_hash, stays = unused_names(docs, "_id", "_hash", "stays")
    named = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_hash"), F.col(text).alias("text"))
    rows = materialize(add_fingerprints(named, words_per_shingle=words_per_shingle)
                       .groupBy("fingerprint", "_id", "_hash").count())
    least = F.min(F.struct(F.col("_id").isNull().alias("_last"), "_id", "_hash"))
    distinct = materialize(rows.groupBy("fingerprint").agg(least.alias("least")))
    # Fingerprints stand for themselves here, as some may have no id at all.
    roots = smallest_reachable(link_fingerprints(distinct, max_bits))
    chosen = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .groupBy(F.coalesce("root", "fingerprint")).agg(F.min("least").alias("least"))
              .select(F.col("least._id").alias("_chosen"), F.col("least._hash").alias("_text"),
                      F.lit(True).alias("stays")))
    # Few rows are dropped or repeated, so the documents meet only those.
    own = F.col("_id").eqNullSafe(F.col("_chosen")) & (F.col("_hash") == F.col("_text"))
    found = materialize(rows.join(chosen, own, "left")
                        .where("stays is null or count > 1").select("_id", "_hash", "stays")).toDF(own_id, own_hash, stays)
    same = F.col(doc_id).eqNullSafe(F.col(own_id)) & (F.xxhash64(text) == F.col(own_hash))
    kept, repeated = docs.join(found, same, "left_anti"), found.where(F.col(stays))
    if not repeated.isEmpty():
        kept = kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates([doc_id, text]))
    return kept


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate component of every landed document."""
    found = near_duplicates(read_landed(spark, base_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
