"""Nearest vectors by cosine, through a tree of k-means clusters.

The tree is grown from a bounded sample; every vector is then filed under a
leaf.  A query walks the tree best bin first: a priority queue always opens the
branch whose centre is nearest.  How many leaves must be read for the wanted
recall is calibrated with some queries whose true neighbours are found by
comparing them with all vectors.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.llm.arrow import single_groups
from lodestone.session import materialize
from lodestone.sources.landed import read_landed

NEIGHBOURS = 5
#: Vectors that the tree is grown from, at most.
SAMPLE_ROWS = 20_000
BRANCHES, ROUNDS = 8, 10
#: Vectors a leaf should hold, and sampled vectors it needs to be split further.
LEAF_ROWS, LEAF_SAMPLE = 1_000, 32
#: Rows of a leaf compared in one task; fuller leaves are dealt over several.
CELL_ROWS = 1_000
#: Queries with known neighbours, and the part of those that must be found.
TRIAL_QUERIES, RECALL = 200, 0.97
#: Rounding errors in a matrix product stay below this.
MARGIN = 1e-9


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / norms(rows)[:, None]


class ClusterTree:
    """Clusters within clusters of unit vectors; node 0 is the root."""

    def __init__(self, sample: np.ndarray, leaf_rows: int):
        self.children: list[np.ndarray] = []
        self.centres = np.zeros((1, sample.shape[1]))
        draw = np.random.default_rng(11)
        todo = [np.arange(len(sample))]
        while len(self.children) < len(todo):
            rows = todo[len(self.children)]
            parts = self._split(sample[rows], draw) if len(rows) > leaf_rows else []
            self.children.append(np.arange(len(todo), len(todo) + len(parts)))
            for centre, part in parts:
                self.centres = np.vstack([self.centres, centre])
                todo.append(rows[part])
        self.leaves = np.cumsum([not len(x) for x in self.children]) - 1
        self.leaf_count = int(self.leaves[-1]) + 1
        #: Vectors filed under each leaf.
        self.sizes = np.zeros(self.leaf_count, np.int64)

    @staticmethod
    def _split(rows: np.ndarray, draw: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
        """Parts by k-means on the sphere; none if all rows are alike."""
        centres = rows[draw.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
        for _ in range(ROUNDS):
            near = (rows @ centres.T).argmax(axis=1)
            used = np.unique(near)
            sums = np.stack([rows[near == k].sum(axis=0) for k in used])
            centres = sums / np.maximum(norms(sums), 1e-12)[:, None]
        near = (rows @ centres.T).argmax(axis=1)
        parts = [(centres[k], np.flatnonzero(near == k)) for k in np.unique(near)]
        return parts if len(parts) > 1 else []

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf reached by always taking the nearest child."""
        node = np.zeros(len(rows), np.int64)
        for k, below in enumerate(self.children):  # children come after their parents
            own = np.flatnonzero(node == k)
            if len(below) and len(own):
                # One product per row, so that equal vectors always go the same way.
                near = np.stack([(rows[own] * c).sum(axis=1) for c in self.centres[below]], axis=1)
                node[own] = below[near.argmax(axis=1)]
        return self.leaves[node]

    def nearest_leaves(self, query: np.ndarray, leaves: int, rows: int = 0) -> list[int]:
        """The first ``leaves`` leaves, opening the branch with the nearest centre first,
        and those after them until ``rows`` vectors are filed under all together."""
        near, found, held, queue = self.centres @ query, [], 0, [(0.0, 0)]
        while queue and (len(found) < leaves or held < rows):
            node = heappop(queue)[1]
            if not len(self.children[node]):
                found.append(int(self.leaves[node]))
                held += self.sizes[found[-1]]
            for child in self.children[node].tolist():
                heappush(queue, (-near[child], child))
        return found


def best_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int):
    """The ``count`` nearest rows of each query but itself: query, row and cosine.

    A matrix product finds all rows that may be among them; their cosines are
    then computed one by one, so that equal vectors tie exactly.
    """
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    lengths = norms(rows)
    for first in range(0, len(queries), 256):
        part = queries[first:first + 256]
        near = (unit(part) @ rows.T) / lengths
        for k, score in enumerate(near, first):
            score[ids == query_ids[k]] = -np.inf
            least = np.partition(score, -count)[-count] if len(score) > count else -2.0
            close = np.flatnonzero(score >= max(least, -2.0) - MARGIN)
            exact = (rows[close] * queries[k]).sum(axis=1) / (lengths[close] * norms(queries[k:k + 1])[0])
            order = np.lexsort((ids[close], -exact))[:count]
            out.append((np.full(len(order), k), close[order], exact[order]))
    return tuple(np.concatenate(x) for x in zip(*out))


_FOUND = "query_id long, vec_id long, score double, leaf int"


def _found(query_ids, ids, leaves, result) -> pa.RecordBatch:
    query, row, score = result
    return pa.RecordBatch.from_pydict({"query_id": pa.array(query_ids[query]), "vec_id": pa.array(ids[row]),
                                       "score": pa.array(score), "leaf": pa.array(leaves[row].astype(np.int32))})


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Rows with an id and a vector of finite numbers, not all 0, of the most common length."""
    whole = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    size = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(F.size("vector") == (size.n if size else 0))


def nearest_vectors(vectors: DataFrame, is_query, vec_id: str = "vec_id", vector: str = "embedding",
                    count: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """For rows that meet the condition ``is_query`` on ``vec_id``: their ``count`` nearest others.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine;
    ties go to the smaller id.  Null, zero and non-finite vectors, rows without
    an id and vectors of an unusual length take no part.
    """
    usable = _usable(vectors, vec_id, vector)
    total = usable.count()
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = unit(matrix(sample.column(0)))
    tree = ClusterTree(sample, max(LEAF_SAMPLE, LEAF_ROWS * len(sample) // total))

    def file(batches):
        for rows in batches:
            yield rows.append_column("leaf", pa.array(tree.leaf_of(unit(matrix(rows.column(1)))).astype(np.int32)))

    kind = usable.schema["vector"].dataType.simpleString()
    filed = materialize(usable.mapInArrow(file, f"vec_id long, vector {kind}, leaf int"))
    queries = filed.where(is_query)
    leaves = _leaves_needed(filed, queries, tree, count, recall)
    for leaf, size in filed.groupBy("leaf").count().collect():
        tree.sizes[leaf] = size
    cells = -(-tree.sizes // CELL_ROWS)
    first = np.cumsum(cells) - cells
    deal = F.pmod(F.xxhash64("vec_id"), F.get(F.lit(cells.tolist()), F.col("leaf")))
    rows = filed.select((F.get(F.lit(first.tolist()), F.col("leaf")) + deal).alias("cell"), "vec_id", "vector",
                        "leaf", F.lit(False).alias("asks"))

    def visit(batches):
        for batch in batches:
            visits = [np.concatenate([np.arange(first[x], first[x] + cells[x])
                                      for x in tree.nearest_leaves(q, leaves, count + 1)])
                      for q in unit(matrix(batch.column(1)))]
            if visits:
                at = pa.array(np.repeat(np.arange(len(visits)), [len(x) for x in visits]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(visits)), *(c.take(at) for c in batch.columns),
                     pa.array(np.ones(len(at), bool))], ["cell", "vec_id", "vector", "leaf", "asks"])

    asked = queries.mapInArrow(visit, f"cell long, vec_id long, vector {kind}, leaf int, asks boolean")

    def compare(batches):
        for group in single_groups(batches, "cell"):
            asks = group.column("asks").to_numpy()
            ids, data, own = group.column("vec_id").to_numpy(), matrix(group.column("vector")), group.column("leaf").to_numpy()
            if asks.any() and not asks.all():
                yield _found(ids[asks], ids[~asks], own[~asks],
                             best_rows(data[asks], ids[asks], data[~asks], ids[~asks], count))

    found = (rows.unionByName(asked).repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(compare, _FOUND).where("score >= -2"))
    return _ranked(found.where("query_id <> vec_id").select("query_id", "vec_id", "score"), count).select(
        "query_id", "rank", "vec_id", "score")


def _leaves_needed(filed: DataFrame, queries: DataFrame, tree: ClusterTree, count: int, recall: float) -> int:
    """How many leaves trial queries must read to find the wanted part of their true neighbours."""
    trial = queries.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(TRIAL_QUERIES).toArrow()
    if not len(trial) or tree.leaf_count == 1:
        return 1
    asked, asked_ids = matrix(trial.column("vector")), trial.column("vec_id").to_numpy()

    def compare(batches):
        for rows in batches:
            if rows.num_rows:
                ids = rows.column("vec_id").to_numpy()
                yield _found(asked_ids, ids, rows.column("leaf").to_numpy(),
                             best_rows(asked, asked_ids, matrix(rows.column("vector")), ids, count))

    truth = _ranked(filed.mapInArrow(compare, _FOUND).where("query_id <> vec_id"), count).collect()
    order = {int(k): {leaf: n for n, leaf in enumerate(tree.nearest_leaves(q, tree.leaf_count), 1)}
             for k, q in zip(asked_ids, unit(asked))}
    needed = sorted(order[x.query_id][x.leaf] for x in truth)
    return needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest of all landed embeddings for every 50th."""
    vectors = read_landed(spark, base_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
