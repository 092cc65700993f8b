"""Reply-graph algorithms as iterative DataFrame plans.

Each iteration is a join plus an aggregation keyed by vertex, so the work is
spread by vertex id; aggregations combine partially, which keeps a hub
(an account replied to by many) from pulling all of its edges into one task
before the shuffle.  Every round reads the previous round's vertex table
twice, so each round's result is checkpointed to ``spark.checkpoint.dir``:
the plan stays the size of one round instead of doubling, and a lost
executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tidepool.operators.components import components
from tidepool.session import checkpoint_root


def reply_pairs(posts: DataFrame) -> DataFrame:
    """(src, dst, w): replies from author to replied-to user, both known and different."""
    p = posts.where(F.col("author_id").isNotNull() & F.col("in_reply_to_user_id").isNotNull()
                    & (F.col("author_id") != F.col("in_reply_to_user_id")))
    return p.groupBy(F.col("author_id").alias("src"), F.col("in_reply_to_user_id").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("w"))


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _key(c: str) -> F.Column:
    # Ids are decimal digits: compare them as whole numbers, keep the text.
    return F.struct(F.col(c).cast("decimal(38,0)").alias("n"), F.col(c).alias("s"))


def connected_components(posts: DataFrame) -> DataFrame:
    """user_id, component_id (least id in the component, numerically), component_size."""
    edges = reply_pairs(posts).select(_key("src").alias("a"), _key("dst").alias("b"))
    labels = components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("vertex")["s"].alias("user_id"), F.col("component")["s"].alias("component_id"), "component_size")


def pagerank(posts: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """user_id, rank: the random-surfer rank of the weighted directed reply graph.

    Rank of a vertex without out-edges is spread evenly over all vertices.
    Iterates until the total absolute change is below ``tol``.  The dangling
    mass and the change are computed in the same pass that materialises the
    new ranks (one small aggregate per round).
    """
    spark = posts.sparkSession
    checkpoint_root(spark)
    e = reply_pairs(posts)
    out_w = e.groupBy("src").agg(F.sum("w").alias("ow"))
    edges = (e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("ow")).alias("p"))
             .repartition(_partitions(spark), "src").persist(StorageLevel.MEMORY_AND_DISK))
    verts = (e.select(F.col("src").alias("v")).unionByName(e.select(F.col("dst").alias("v"))).distinct()
             .join(out_w.withColumnRenamed("src", "v"), "v", "left")
             .select("v", F.col("ow").isNull().alias("dangling"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    n = verts.count()
    if n == 0:
        return spark.createDataFrame([], "user_id string, rank double")
    ranks = verts.select("v", "dangling", F.lit(1.0 / n).alias("r")).checkpoint()
    dangling = ranks.where("dangling").agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
    while True:
        contrib = (edges.join(ranks.select(F.col("v").alias("src"), "r"), "src")
                   .groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("r") * F.col("p")).alias("c")))
        new = (ranks.join(contrib, "v", "left")
               .select("v", "dangling", "r",
                       (F.lit((1 - damping) / n)
                        + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("nr")))
        new = new.checkpoint()
        stats = new.agg(F.sum(F.abs(F.col("nr") - F.col("r"))).alias("delta"),
                        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("nr"))), F.lit(0.0)).alias("dm")).first()
        nxt = new.select("v", "dangling", F.col("nr").alias("r"))
        ranks, dangling = nxt, stats["dm"]
        if stats["delta"] < tol:
            break
    edges.unpersist()
    verts.unpersist()
    return ranks.select(F.col("v").alias("user_id"), F.col("r").alias("rank"))
