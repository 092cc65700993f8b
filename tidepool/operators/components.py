"""Connected components of any graph given as an edge table.

Alternating large-star and small-star steps: every step rewires a vertex's
neighbours to the smallest vertex it knows, so a chain of n vertices shrinks
to a star in about log(n) rounds.  A vertex's minimum comes from a partially
combined aggregate that is joined back, so a hub's neighbours are never
gathered in one row or task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import remove_own, write_and_read


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest vertex around it."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``vertex``, ``component``: the least vertex reachable from each vertex of ``edges``.

    ``edges`` has two columns of one orderable type.  Direction, repeats and
    self-loops do not matter; an edge with a null end is left out.  A vertex
    that occurs only in self-loops has no row.  Runs until nothing changes.
    """
    a, b = edges.columns
    e = (edges.where(F.col(a) != F.col(b))
         .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    e, path = write_and_read(e, "components")
    state = None
    while True:
        now = tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == state or now[0] == 0:
            break
        state = now
        nxt, new_path = write_and_read(_small_star(_large_star(e)), "components")
        remove_own(e.sparkSession, path)
        e, path = nxt, new_path
    roots = e.select(F.col("v").alias("vertex")).distinct().select("vertex", F.col("vertex").alias("component"))
    return e.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(roots)
