"""A manifest that proves which rows a dataset holds: hash trees over its rows.

Every row is a leaf, the rows of one key form a tree in a fixed order, and the
trees' roots form a tree of their own, whose root stands for the whole dataset.
A row is proved by its siblings on the way up, without any other row.

A parent's digest is one hash over its children's digests in a row.  While a
parent is built, the hash state just before each child is kept.  To see what
another leaf would make of the root, the state before the leaf's place is
resumed with the other leaf and the siblings to its right; those to its left
are in the state already.  The same goes for each parent up to the root.

Trees are cut into blocks of neighbours, one task per block; the blocks' tops
are the leaves of the next round.  Only counts per partition, never digests,
decide where a row stands in its tree.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.llm.arrow import extended
from lodestone.session import materialize

ARITY = 2
#: Levels of a tree that one task builds at once: 1,024 leaves at two children a parent.
LEVELS = 10
PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def build(leaves: list[bytes], levels: int, arity: int = ARITY) -> tuple[list, list]:
    """The digests of each level, leaves first, and for each node below the top
    the hash state of its parent just before it."""
    digests, states = [leaves], []
    for _ in range(levels):
        below, kept, above = digests[-1], [], []
        for first in range(0, len(below), arity):
            state = hashlib.sha256()
            for child in below[first:first + arity]:
                kept.append(state.copy())
                state.update(child)
            above.append(state.hexdigest().encode())
        states.append(kept)
        digests.append(above)
    return digests, states


def resume(state, child: bytes, right: bytes) -> bytes:
    """The parent's digest with another child at the state's place."""
    state = state.copy()
    state.update(child)
    state.update(right)
    return state.hexdigest().encode()


def height(total: int, arity: int = ARITY) -> int:
    """Levels above ``total`` leaves up to their one root."""
    levels = 0
    while total > 1:
        total, levels = -(-total // arity), levels + 1
    return levels


def _in_order(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``position`` in their ``tree`` and the ``total`` of nodes in it.

    Rows are dealt by ranges of tree and order, so a large tree covers many
    tasks, and are counted on from what the partitions before hold of the tree.
    """
    dealt = materialize(nodes.withColumn("tie", F.monotonically_increasing_id())
                        .repartitionByRange("tree", *order, "tie").withColumn("part", F.spark_partition_id()))
    trees = Window.partitionBy("tree")
    starts = (dealt.groupBy("part", "tree").agg(F.count(F.lit(1)).alias("n"))
              .select("part", "tree", (F.sum("n").over(trees.orderBy("part")) - F.col("n")).alias("start"),
                      F.sum("n").over(trees).alias("total")))
    own = Window.partitionBy("part", "tree").orderBy(*order, "tie")
    return (dealt.join(starts, ["part", "tree"])
            .withColumn("position", F.col("start") + F.row_number().over(own) - 1).drop("part", "tie", "start"))


def _blocks(nodes: DataFrame, size: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / size))


def _tops(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """The top of each block, as nodes of the next round."""
    size = arity ** levels

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        total = block["total"][0].as_py()
        digests, _ = build([x.encode() for x in block["digest"].to_pylist()], min(levels, height(total, arity)), arity)
        return pa.table({"tree": block["tree"][:1], "position": block["block"][:1],
                         "total": pa.array([-(-total // size)]), "digest": pa.array([digests[-1][0].decode()])})

    return (_blocks(nodes.select("tree", "position", "total", "digest"), size).groupBy("tree", "block")
            .applyInArrow(top, "tree string, position long, total long, digest string"))


def _rounds(nodes: DataFrame, arity: int, levels: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of those, up to one node per tree."""
    rounds = [nodes]
    most = nodes.agg(F.max("total")).first()[0] or 1
    while most > 1:
        rounds.append(materialize(_tops(rounds[-1], arity, levels)))
        most = -(-most // arity ** levels)
    return rounds


def _descend(nodes: DataFrame, above: DataFrame, arity: int, levels: int) -> DataFrame:
    """``nodes`` with the ``path`` of siblings up to the dataset's root, ``subroot``,
    ``root`` and ``folded``, the root with ``other`` in the node's place.

    ``above`` has the same for the tops of their blocks; its path is read once a block.
    """
    size = arity ** levels
    schema = extended(nodes.schema, path=PATH, subroot="string", root="string", folded="string")

    def prove(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        digests, states = build([x.encode() for x in block["digest"].to_pylist()],
                                min(levels, height(block["total"][0].as_py(), arity)), arity)
        upper = [(x["left"].encode(), x["right"].encode()) for x in top["path"][0].as_py()]
        upper_states = [hashlib.sha256(left) for left, _ in upper]
        lefts, rights, ends, folded = [], [], [0], []
        for at, other in enumerate(block["other"].to_pylist()):
            now = other.encode()
            for below, kept in zip(digests, states):
                first = at - at % arity
                right = b"".join(below[at + 1:first + arity])
                lefts.append(b"".join(below[first:at]))
                rights.append(right)
                now = resume(kept[at], now, right)
                at //= arity
            for state, (left, right) in zip(upper_states, upper):
                lefts.append(left)
                rights.append(right)
                now = resume(state, now, right)
            ends.append(len(lefts))
            folded.append(now)
        pair = pa.StructArray.from_arrays([pa.array(x, pa.binary()).cast(pa.string()) for x in (lefts, rights)],
                                          ["left", "right"])
        path = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pair)
        same = {c: pa.array([top[c][0].as_py()] * len(block), pa.string()) for c in ("subroot", "root")}
        block = block.select(names)
        for name, column in {"path": path, **same, "folded": pa.array(folded, pa.binary()).cast(pa.string())}.items():
            block = block.append_column(name, column)
        return block

    names = nodes.columns
    tops = above.select("tree", F.col("position").alias("block"), "path", "subroot", "root")
    return (_blocks(nodes, size).groupBy("tree", "block").cogroup(tops.groupBy("tree", "block"))
            .applyInArrow(prove, schema))


def prove_rows(rows: DataFrame, tree: str | Column, order: str, digest: str | Column, other: str | Column,
               arity: int = ARITY, levels: int = LEVELS) -> DataFrame:
    """One row per row of the dataset: its ``order`` column, ``leaf``, the ``path`` of
    siblings that proves it, ``subroot`` and ``root``, and ``folded``, the root if
    the leaf were ``other``.

    Trees are told apart by ``tree``, a text; null is a tree of its own and comes
    first, the others follow by their bytes.  Within a tree, leaves ascend by
    ``order``, nulls first, ties by digest; rows equal in both are
    interchangeable.  ``other`` null means the leaf itself.  A run of fewer
    than ``arity`` nodes at the end of a level has a parent too.  No rows give
    no rows.  Other columns of ``rows`` are left out, whatever their names.
    """
    as_column = (lambda x: F.col(x) if isinstance(x, str) else x)
    leaves = materialize(rows.select(
        F.coalesce(F.concat(F.lit("="), as_column(tree)), F.lit("")).alias("tree"), F.col(order).alias("key"),
        as_column(digest).alias("digest"), as_column(other).alias("other")))
    leaves = leaves.withColumn("other", F.coalesce("other", "digest"))
    lower = _rounds(materialize(_in_order(leaves, ["key", "digest"])), arity, levels)

    subroots = lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest",
                                F.col("digest").alias("other"))
    upper = _rounds(materialize(_in_order(subroots, ["name"])), arity, levels)
    nothing = F.array().cast(PATH)
    above = upper[-1].select("tree", "position", nothing.alias("path"), F.lit("").alias("subroot"),
                             F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        above = _descend(_itself(nodes), above, arity, levels)
    above = (above.select("position", "path", "root").join(upper[0].select("position", "name", "digest"), "position")
             .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "path",
                     F.col("digest").alias("subroot"), "root"))
    for nodes in reversed(lower[1:-1]):
        above = _descend(_itself(nodes), above, arity, levels)
    # A tree of one leaf only has no block above it: the leaf is its own top.
    proved = _descend(lower[0], above, arity, levels)
    return proved.select(F.col("key").alias(order), F.col("digest").alias("leaf"), "path", "subroot", "root", "folded")


def _itself(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("other", F.col("digest"))
