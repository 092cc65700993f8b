"""Approximate reports built on mergeable sketches.

Each sketch is built per task and merged up the aggregation tree, so a day or
a hashtag holding a third of all rows costs one small sketch per task, never
a collection of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import hashtags

# Relative standard error of distinct counts.
DISTINCT_ERROR = 0.01
# Quantile accuracy: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Frequent-items sketch size: count error at most about 3.5 / size of all uses.
TOP_K_TRACKED = 10_000


def approx_distinct_authors_daily(posts: DataFrame, error: float = DISTINCT_ERROR) -> DataFrame:
    """Per day: exact post count and an HLL estimate of distinct authors."""
    d = posts.where(F.col("created_at").isNotNull()).select(F.to_date("created_at").alias("day"), "author_id")
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("author_id", error).cast("double").alias("est_authors"))


def approx_like_quantiles(posts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day: non-null like count and approximate p50 / p90 / p99 (values of the data)."""
    d = (posts.where(F.col("created_at").isNotNull() & F.col("like_count").isNotNull())
         .select(F.to_date("created_at").alias("day"), "like_count"))
    q = F.percentile_approx("like_count", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "day", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"))


def approx_heavy_hashtags(posts: DataFrame, share: float = 0.01, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Hashtags used by at least ``share`` of all hashtag uses, with estimated post counts.

    A frequent-items sketch keeps counts within about 3.5 / ``tracked`` of the
    total, so cutting at three quarters of ``share`` returns every hashtag at
    or above ``share`` and none below half of it.
    """
    tags = posts.select(F.explode(hashtags("text")).alias("hashtag"))
    k = int(1.0 / (0.75 * share)) + 1
    agg = tags.agg(F.count(F.lit(1)).alias("total"),
                   F.expr(f"approx_top_k(hashtag, {k}, {tracked})").alias("top"))
    return (agg.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.lit(0.75 * share) * F.col("total"))
            .select(F.col("t.item").alias("hashtag"), F.col("t.count").cast("double").alias("est_posts")))
