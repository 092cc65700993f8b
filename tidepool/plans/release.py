"""A release of curated posts for researchers outside, without names, ids or links.

Ids become keyed hashes, so authors, threads and mentions stay connected, also
between releases under one secret, but nobody without it can tell whose they
are.  The hash is an Arrow-batched function, because the secret would be
readable in query plans and logs as part of an expression.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidepool.functions.text import LINK_REGEX

HANDLE = "[A-Za-z0-9_]"


def keyed_hash(secret: str):
    """A column function: HMAC-SHA-256 in lower-case hex; null stays null."""
    key = secret.encode()

    @pandas_udf("string")
    def pseudonym(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else hmac.digest(key, x.encode(), "sha256").hex())
    return pseudonym


def _handle(c: Column) -> Column:
    """Case folded for A-Z alone, as names in mentions hold no other letters."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def research_release(posts: DataFrame, users: DataFrame, secret: str) -> DataFrame:
    """Curated posts with masked ids and texts.

    A mention becomes the user's key, or ``@unknown``.  Of several users of one
    name, the smallest id counts.  ``posts`` has one row per id.
    """
    key = keyed_hash(secret)
    # Cut before each mention, every part but the first begins with a name.
    parts = F.split(F.regexp_replace("text", f"(?i){LINK_REGEX}", "[link]"), f"@(?={HANDLE})", -1)
    cut = posts.select("id", parts.alias("parts"))
    names = cut.select("id", F.explode(F.array_distinct(F.transform(
        F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0))),
        lambda p: _handle(F.regexp_extract(p, f"^{HANDLE}+", 0))))).alias("name"))
    known = (users.groupBy(_handle(F.rtrim("username")).alias("name")).agg(F.min("id").alias("user"))
             .select("name", key("user").alias("user_key")))
    mentioned = (names.join(known, "name").groupBy(F.col("id").alias("of"))
                 .agg(F.map_from_entries(F.collect_list(F.struct("name", "user_key"))).alias("keys")))

    def masked(part: Column, i: Column) -> Column:
        name = F.regexp_extract(part, f"^{HANDLE}+", 0)
        user = F.coalesce(F.try_element_at("keys", _handle(name)), F.lit("unknown"))
        return F.when(i == 0, part).otherwise(F.concat(F.lit("@"), user, F.regexp_replace(part, f"^{HANDLE}+", "")))

    named = posts.withColumn("parts", parts).join(mentioned, F.col("id") == F.col("of"), "left")
    return named.select(
        key("id").alias("post_key"), key("author_id").alias("author_key"), key("conversation_id").alias("conversation_key"),
        key("in_reply_to_user_id").alias("reply_to_key"), "created_at",
        F.array_join(F.transform("parts", masked), "").alias("text"), "like_count", "quote_count", "reply_count")
