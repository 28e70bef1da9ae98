"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.session import materialize


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours (or, with ``larger_only``, the node and its
    smaller neighbours) at the smallest of them and the node.

    Links run from ``a`` to the smaller ``b``.  The smallest neighbour comes
    from a combinable aggregate, so a node with very many links is no one
    task's burden.
    """
    if larger_only:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        out = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        out = (links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
               .unionByName(least.withColumnRenamed("m", "b")))
    return out.where("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``) between unequal numbers: every linked node that is
    not the smallest of its component, as ``node``, with that smallest, ``root``.

    Alternates the two steps above until nothing changes; the number of rounds
    grows with the logarithm of the component sizes, and each round's links,
    never more than there were, are checkpointed.
    """
    now = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a <> b").distinct())
    mark = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = seen
        now = materialize(_to_smallest(_to_smallest(now, True), False))
