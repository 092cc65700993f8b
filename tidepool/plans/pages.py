"""Write silver rows back out as landed-shape page files.

Posts of a batch are cut into pages of at most ten.  Page numbering must not
rank a whole batch in one task (one day can hold an eighth of all rows), so
posts are first spread over salted sub-groups, ranked inside them, and a
small per-batch summary of sub-group sizes gives each page its global line
number.  Each page lists the distinct authors of its posts once.  A page's
``meta.next_token`` is the next line's number, so the last line (no token)
is the only one whose number comes from the page count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.dedup import order_by, top1_per_key
from tidepool.schemas import USERS
from tidepool.session import list_dir
from tidepool.sources.sinks import _swap_in

PAGE_SIZE = 10
SALTS = 64


def build_pages(posts: DataFrame, users: DataFrame, page_size: int = PAGE_SIZE,
                salts: int = SALTS) -> DataFrame:
    """Silver posts and users -> (exported_date, line_no, body) page lines."""
    p = posts.where(F.col("exported_date").isNotNull()).withColumn(
        "_salt", F.pmod(F.xxhash64("id", "text", "created_at", "like_count"), F.lit(salts)))
    w = Window.partitionBy("exported_date", "_salt").orderBy(
        F.col("id").desc_nulls_last(), F.col("text"), F.col("like_count"))
    p = p.withColumn("_rn", F.row_number().over(w) - 1)
    p = p.withColumn("_page_in_salt", F.floor(F.col("_rn") / page_size))
    sizes = p.groupBy("exported_date", "_salt").agg(F.max("_page_in_salt").alias("_last"))
    ws = Window.partitionBy("exported_date").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum(F.col("_last") + 1).over(ws), F.lit(0)))
    p = p.join(sizes.select("exported_date", "_salt", "_offset"), ["exported_date", "_salt"])
    p = p.withColumn("line_no", (F.col("_offset") + F.col("_page_in_salt")).cast("bigint"))
    post = F.struct(
        F.col("id"), F.col("text"), F.col("created_at"), F.col("author_id"), F.col("conversation_id"),
        F.col("in_reply_to_user_id"),
        F.struct(F.col("like_count"), F.col("quote_count"), F.col("reply_count")).alias("public_metrics"))
    pages = p.groupBy("exported_date", "line_no").agg(
        F.collect_list(post).alias("data"),
        F.collect_set("author_id").alias("_authors"),
        F.max("id").alias("newest_id"), F.min("id").alias("oldest_id"))
    # One profile per (batch, user id): the first by the user tie-break order.
    prof = top1_per_key(users.where(F.col("exported_date").isNotNull()), ["exported_date", "id"],
                        order_by(USERS.tie_break))
    prof = prof.select("exported_date", F.col("id").alias("_uid"),
                       F.struct("id", "name", "username", "created_at").alias("user"))
    authors = pages.select("exported_date", "line_no", F.explode("_authors").alias("_uid"))
    listed = (authors.join(prof, ["exported_date", "_uid"])
              .groupBy("exported_date", "line_no").agg(F.collect_list("user").alias("users")))
    pages = pages.join(listed, ["exported_date", "line_no"], "left")
    n_lines = pages.groupBy("exported_date").agg(F.max("line_no").alias("_max_line"))
    pages = pages.join(n_lines, "exported_date")
    token = F.when(F.col("line_no") < F.col("_max_line"),
                   F.format_string("%010d", F.col("line_no") + 1))
    body = F.to_json(F.struct(
        F.col("data"),
        F.struct(F.coalesce(F.col("users"), F.array().cast("array<struct<id:string,name:string,"
                                                            "username:string,created_at:string>>"))
                 .alias("users")).alias("includes"),
        F.struct(F.col("newest_id"), F.col("oldest_id"), F.size("data").alias("result_count"),
                 token.alias("next_token")).alias("meta")))
    return pages.select("exported_date", "line_no", body.alias("body"))


def write_page_files(spark: SparkSession, pages: DataFrame, bronze_root: str) -> list[str]:
    """Write one JSON-lines file per batch folder, replacing only those folders.

    All batches are written in one job (one task, hence one file, per batch),
    then each folder is swapped into ``<root>/exported_date=<batch>``.
    """
    incoming = f"{bronze_root}/_incoming/{uuid.uuid4().hex}"
    (pages.repartition("exported_date").sortWithinPartitions("exported_date", "line_no")
     .select("exported_date", F.col("body").alias("value"))
     .write.mode("errorifexists").partitionBy("exported_date").text(incoming))
    written = []
    for name in list_dir(spark, incoming):
        if name.startswith("exported_date="):
            _swap_in(spark, f"{incoming}/{name}", f"{bronze_root}/{name}")
            written.append(name.split("=", 1)[1])
    return written


def read_page_files(spark: SparkSession, bronze_root: str, batches: list[str]) -> DataFrame:
    """Read written page files back as (exported_date, line_no, body).

    A line's number is one less than its ``next_token``; the last line, which
    has none, is numbered after all the others of its file.
    """
    paths = [f"{bronze_root}/exported_date={b}" for b in batches]
    raw = (spark.read.option("basePath", bronze_root).text(paths)
           .select(F.col("exported_date").cast("string").alias("exported_date"), F.col("value").alias("body")))
    tok = F.get_json_object("body", "$.meta.next_token")
    raw = raw.withColumn("_tok", tok.cast("bigint"))
    counts = raw.groupBy("exported_date").agg(F.count(F.lit(1)).alias("_n"))
    raw = raw.join(counts, "exported_date")
    return raw.select("exported_date",
                      F.coalesce(F.col("_tok") - 1, F.col("_n") - 1).cast("bigint").alias("line_no"),
                      "body")
