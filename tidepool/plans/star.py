"""A dimensional warehouse of post sightings: facts, authors, hashtags and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.text import hashtags
from tidepool.functions.timefn import is_batch_id, parse_created_at
from tidepool.operators.dedup import best_per_batch
from tidepool.schemas import POSTS
from tidepool.session import write_and_read


class MissingDimensionKey(RuntimeError):
    """A fact refers to a row that its dimension lacks."""


def versions_in_force(seen: DataFrame, versions: DataFrame) -> DataFrame:
    """author_id, batch_id and author_valid_from, the greatest ``valid_from`` not after the batch.

    ``seen`` has (author_id, batch_id) once each.  Both sides are merged in
    order of time, so each author takes one walk over at most two rows a batch
    instead of a join of ranges.
    """
    steps = (seen.select("author_id", "batch_id", F.lit(None).cast("string").alias("valid_from"))
             .unionByName(versions.select(F.col("id").alias("author_id"), F.col("valid_from").alias("batch_id"), "valid_from")))
    # A batch's own version comes first.
    so_far = Window.partitionBy("author_id").orderBy("batch_id", F.col("valid_from").desc_nulls_last())
    return (steps.withColumn("author_valid_from", F.last("valid_from", ignorenulls=True).over(so_far))
            .where("valid_from IS NULL AND author_valid_from IS NOT NULL").drop("valid_from"))


def build_star(spark: SparkSession, staged_posts: DataFrame, versions: DataFrame, root: str) -> DataFrame:
    """Write the warehouse below ``root`` and return its facts.

    * ``facts``: a row per post and batch that saw it, with the best sighting's
      counters and the author's profile version of that time.  Later renames
      only add versions, so facts of earlier batches stay as they are.
    * ``authors``: all profile versions; ``hashtags`` and ``post_hashtags``: the
      tags and which fact has which; ``days``: every day from the first to the last.

    Raises :class:`MissingDimensionKey` if a fact's key has no row.
    """
    rows = staged_posts.where(is_batch_id(POSTS.version) & F.col("id").isNotNull())
    best = best_per_batch(rows, POSTS).select(
        "id", F.col(POSTS.version).alias("batch_id"), parse_created_at("created_at").cast("date").alias("day"), "author_id",
        F.coalesce(hashtags("text"), F.array().cast("array<string>")).alias("tags"), "like_count", "quote_count", "reply_count")
    best, _ = write_and_read(best, "sightings")
    versions.write.parquet(f"{root}/authors")
    versions = spark.read.schema(versions.schema).parquet(f"{root}/authors")
    in_force = versions_in_force(best.where("author_id IS NOT NULL").select("author_id", "batch_id").distinct(), versions)
    facts = best.join(in_force, ["author_id", "batch_id"], "left").select(
        "id", "batch_id", "day", "author_id", "author_valid_from", F.size("tags").cast("bigint").alias("hashtags"),
        "like_count", "quote_count", "reply_count")
    facts.write.parquet(f"{root}/facts")
    facts = spark.read.schema(facts.schema).parquet(f"{root}/facts")
    best.select("id", "batch_id", F.explode("tags").alias("hashtag")).write.parquet(f"{root}/post_hashtags")
    bridge = spark.read.parquet(f"{root}/post_hashtags")
    bridge.select("hashtag").distinct().write.parquet(f"{root}/hashtags")
    span = facts.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    days.select("day", F.year("day").alias("year"), F.month("day").alias("month"), F.weekofyear("day").alias("week"),
                (F.weekday("day") + 1).alias("weekday")).write.parquet(f"{root}/days")
    check_keys(spark, root)
    return facts


def check_keys(spark: SparkSession, root: str) -> None:
    """Fail unless every non-null key of the facts and their hashtags has its row."""
    table = {name: spark.read.parquet(f"{root}/{name}") for name in ("facts", "authors", "post_hashtags", "hashtags", "days")}
    author = table["authors"].select(F.col("id").alias("author_id"), F.col("valid_from").alias("author_valid_from"))
    missing = {
        "authors": table["facts"].where("author_valid_from IS NOT NULL").join(author, author.columns, "left_anti"),
        "days": table["facts"].where("day IS NOT NULL").join(table["days"], "day", "left_anti"),
        "hashtags": table["post_hashtags"].join(table["hashtags"], "hashtag", "left_anti"),
        "facts": table["post_hashtags"].join(table["facts"], ["id", "batch_id"], "left_anti"),
    }
    for name, rows in missing.items():
        example = rows.first()
        if example:
            raise MissingDimensionKey(f"{name} lacks the key of {example.asDict()}")
