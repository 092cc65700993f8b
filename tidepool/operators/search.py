"""Free-text search, best matches first, from a stored word index.

The index is a table with one row per word and post, ordered by word, so a
search reads only the row groups that hold its words.  A word that most posts
contain spreads over many files.  A post scores higher the more often it has
the searched words, the rarer those are, and the shorter it is (BM25).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.text import nfc

INDEXED_WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: How soon further occurrences of a word stop to count, and how much a post's length does.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
POSTINGS = "word string, id string, times long, length long"
TOTALS = "posts long, words long"


def indexed_words(text: Column) -> Column:
    """All words of a text in order; accents without a letter are none."""
    return F.filter(F.regexp_extract_all(F.lower(nfc(text)), F.lit(INDEXED_WORD), F.lit(0)), lambda w: w.rlike(r"[^\p{M}]"))


def write_word_index(posts: DataFrame, root: str) -> None:
    """Write the index of posts (id, text) below ``root``, a new folder."""
    found = posts.select("id", indexed_words(F.col("text")).alias("words")).withColumn("length", F.size("words").cast("long"))
    postings = (found.select("id", "length", F.explode("words").alias("word")).groupBy("word", "id", "length")
                .agg(F.count(F.lit(1)).alias("times")).select("word", "id", "times", "length"))
    postings.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{root}/postings")
    (found.where("length > 0").agg(F.count(F.lit(1)).alias("posts"), F.coalesce(F.sum("length"), F.lit(0)).alias("words"))
     .write.parquet(f"{root}/totals"))


def ranked_search(spark: SparkSession, root: str, searches: Iterable[str], k: int = 10) -> DataFrame:
    """search, rank, id and score of the ``k`` best posts for each distinct search; ties go to the smallest id."""
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    terms = asked.select("search", F.explode(F.array_distinct(indexed_words(F.col("search")))).alias("word")).collect()
    totals = spark.read.schema(TOTALS).parquet(f"{root}/totals").first()
    # As literals, the searched words reach the scan.
    hits = spark.read.schema(POSTINGS).parquet(f"{root}/postings").where(F.col("word").isin([t["word"] for t in terms]))
    n = F.col("n")
    rarity = (hits.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .select("word", F.log(1 + (totals["posts"] - n + 0.5) / (n + 0.5)).alias("rarity")))
    wanted = spark.createDataFrame(terms, "search string, word string").join(rarity, "word")
    mean_length = max(totals["words"], 1) / max(totals["posts"], 1)
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length)
    score = F.col("rarity") * (1 + SATURATION) * F.col("times") / (F.col("times") + damping)
    scored = hits.join(wanted, "word").groupBy("search", "id").agg(F.round(F.sum(score), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("search", "rank", "id", "score")
