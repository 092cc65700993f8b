"""Analytics over the curated tables.

Every report is a declarative DataFrame plan: aggregations combine partially
before their shuffle (so a prolific author or a busy day is pre-aggregated on
each executor), and per-group rankings use windows that Spark limits before
shuffling.  ``day`` is always the UTC calendar date of ``created_at``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import (DEFAULT_TERM, hashtags, matches_term, mentions,
                                     normalise_text, words)
from tidepool.functions.timefn import batch_id_of, covering_run_times

BURST_GAP_MINUTES = 30


def _day(df: DataFrame) -> DataFrame:
    return df.where(F.col("created_at").isNotNull()).withColumn("day", F.to_date("created_at"))


def post_hashtags(posts: DataFrame) -> DataFrame:
    """One row per (post, distinct hashtag) with the post's columns."""
    return posts.withColumn("hashtag", F.explode(hashtags("text")))


def hashtag_daily_counts(posts: DataFrame) -> DataFrame:
    """Posts, distinct authors and likes per (day, hashtag)."""
    tagged = post_hashtags(_day(posts.select("id", "text", "created_at", "author_id", "like_count")))
    return (tagged.groupBy("day", "hashtag")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.countDistinct("author_id").alias("authors"),
                 F.sum(F.coalesce("like_count", F.lit(0))).cast("bigint").alias("likes")))


def top_hashtags_daily(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k hashtags with most posts per day (ties by hashtag)."""
    counts = (post_hashtags(_day(posts.select("text", "created_at")))
              .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts")))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("hashtag").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "hashtag", "posts"))


def keyword_daily_volume(posts: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Per day: all posts, matching posts, their authors, likes and replies."""
    d = _day(posts.select("text", "created_at", "author_id", "like_count", "in_reply_to_user_id"))
    d = d.withColumn("m", matches_term("text", term))
    m = F.col("m")
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(m).alias("matching"),
        F.countDistinct(F.when(m, F.col("author_id"))).alias("matching_authors"),
        F.coalesce(F.sum(F.when(m, F.coalesce("like_count", F.lit(0)))), F.lit(0)).cast("bigint")
        .alias("matching_likes"),
        F.count_if(m & F.col("in_reply_to_user_id").isNotNull()).alias("replies"))


def author_activity(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Per author: posts, replies, self-replies, likes, first/last post, username."""
    p = posts.where(F.col("author_id").isNotNull())
    agg = p.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("in_reply_to_user_id").alias("replies"),
        F.count_if(F.col("in_reply_to_user_id") == F.col("author_id")).alias("self_replies"),
        F.sum(F.coalesce("like_count", F.lit(0))).cast("bigint").alias("likes"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"))
    u = users.select(F.col("id").alias("author_id"), "username")
    return agg.join(u, "author_id", "left").select(
        "author_id", "username", "posts", "replies", "self_replies", "likes",
        "first_created_at", "last_created_at")


def top_posts_by_engagement(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k most engaging posts per day (likes + quotes + replies; ties by id)."""
    eng = (F.coalesce("like_count", F.lit(0)) + F.coalesce("quote_count", F.lit(0))
           + F.coalesce("reply_count", F.lit(0)))
    d = _day(posts.select("id", "author_id", "created_at", "like_count", "quote_count", "reply_count"))
    d = d.withColumn("engagement", eng.cast("bigint"))
    w = Window.partitionBy("day").orderBy(F.col("engagement").desc(), F.col("id").asc())
    return (d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "id", "author_id", "engagement"))


def conversation_sizes(posts: DataFrame) -> DataFrame:
    """Per conversation: posts, authors, replies, time span and whether the root is held."""
    c = posts.where(F.col("conversation_id").isNotNull()).groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("author_id").alias("authors"),
        F.count("in_reply_to_user_id").alias("replies"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"))
    roots = posts.select(F.col("id").alias("conversation_id")).where(F.col("conversation_id").isNotNull()) \
        .distinct().withColumn("root_present", F.lit(True))
    return c.join(roots, "conversation_id", "left").select(
        "conversation_id", "posts", "authors", "replies", "first_created_at", "last_created_at",
        F.coalesce("root_present", F.lit(False)).alias("root_present"))


def reply_edges(posts: DataFrame) -> DataFrame:
    """Reply counts per (author, replied-to user) pair of different users."""
    p = posts.where(F.col("author_id").isNotNull() & F.col("in_reply_to_user_id").isNotNull()
                    & (F.col("author_id") != F.col("in_reply_to_user_id")))
    return p.groupBy(F.col("author_id").alias("from_user"),
                     F.col("in_reply_to_user_id").alias("to_user")).agg(
        F.count(F.lit(1)).alias("replies"),
        F.countDistinct("conversation_id").alias("conversations"),
        F.max("created_at").alias("last_created_at"))


def author_reply_latency(posts: DataFrame) -> DataFrame:
    """Per author: posts, how many were answered, and mean and median seconds to the first reply.

    Posts don't name the one they reply to, so a reply answers the replied-to
    user's latest post in its conversation up to then.  Posts and replies pass
    in one line of time per conversation and user; no join is needed.
    """
    p = posts.where(F.col("created_at").isNotNull() & F.col("conversation_id").isNotNull())
    written = p.where(F.col("author_id").isNotNull()).select(
        "conversation_id", F.col("author_id").alias("user"), F.col("created_at").alias("at"), F.lit(0).alias("is_reply"), "id")
    replies = p.where(F.col("author_id") != F.col("in_reply_to_user_id")).select(
        "conversation_id", F.col("in_reply_to_user_id").alias("user"), F.col("created_at").alias("at"), F.lit(1).alias("is_reply"), "id")
    so_far = (Window.partitionBy("conversation_id", "user").orderBy("at", "is_reply", "id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    answered = F.last(F.when(F.col("is_reply") == 0, F.struct("id", "at")), ignorenulls=True).over(so_far)
    first = (written.unionByName(replies).withColumn("post", answered)
             .where((F.col("is_reply") == 1) & F.col("post").isNotNull())
             .groupBy("user", "post").agg(F.min("at").alias("first_reply")))
    seconds = F.expr("timestampdiff(MICROSECOND, post.at, first_reply)") / 1e6
    latencies = first.groupBy(F.col("user").alias("author_id")).agg(
        F.count(F.lit(1)).alias("answered_posts"), F.avg(seconds).alias("mean_seconds"), F.median(seconds).alias("median_seconds"))
    authors = posts.where(F.col("author_id").isNotNull()).groupBy("author_id").agg(F.count(F.lit(1)).alias("posts"))
    return authors.join(latencies, "author_id", "left").select(
        "author_id", "posts", F.coalesce("answered_posts", F.lit(0)).alias("answered_posts"), "mean_seconds", "median_seconds")


def mention_counts(posts: DataFrame) -> DataFrame:
    """Per (day, handle): posts mentioning it and how many of those are replies."""
    d = _day(posts.select("text", "created_at", "in_reply_to_user_id"))
    d = d.withColumn("handle", F.explode(mentions("text")))
    return d.groupBy("day", "handle").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("in_reply_to_user_id").alias("replies"))


def exact_duplicate_texts(posts: DataFrame) -> DataFrame:
    """Groups of posts whose normalised text is equal (at least two posts)."""
    p = posts.where(F.col("text").isNotNull()).withColumn("norm_text", normalise_text("text"))
    return (p.groupBy("norm_text").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("author_id").alias("authors"),
        F.min("id").alias("first_id"),
        F.min("created_at").alias("first_created_at"))
        .where(F.col("posts") >= 2))


def posts_with_authors(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Posts with their author's and replied-to user's curated profile."""
    a = users.select(F.col("id").alias("_aid"), F.col("name").alias("author_name"),
                     F.col("username").alias("author_username"))
    r = users.select(F.col("id").alias("_rid"), F.col("username").alias("reply_to_username"))
    p = posts.select("id", "created_at", "author_id", "text", "like_count", "in_reply_to_user_id")
    out = p.join(a, p["author_id"] == a["_aid"], "left").join(r, p["in_reply_to_user_id"] == r["_rid"], "left")
    return out.select("id", "created_at", "author_id", "text", "like_count",
                      "author_name", "author_username", "reply_to_username")


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Posts containing both hashtags of each unordered pair (tag_a < tag_b).

    Pairs are built inside each post's own (small) tag array with higher-order
    functions, so no join or shuffle is needed before the final count.
    """
    t = posts.select(F.array_sort(hashtags("text")).alias("tags")).where(F.size("tags") >= 2)
    pairs = F.flatten(F.transform(
        F.col("tags"),
        lambda a, i: F.transform(F.slice(F.col("tags"), i + 2, F.size("tags")),
                                 lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (t.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts")))


def daily_matching(posts: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Matching posts per calendar day, days without one filled with 0.

    The calendar spans the first to the last day with a matching post; it is
    built from one aggregated row with ``sequence`` (no driver round trip).
    """
    d = _day(posts.select("text", "created_at")).where(matches_term("text", term))
    counts = d.groupBy("day").agg(F.count(F.lit(1)).alias("matching"))
    span = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull())
    cal = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return cal.join(counts, "day", "left").select(
        "day", F.coalesce("matching", F.lit(0)).cast("bigint").alias("matching"))


def rolling_volume_7d(posts: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Daily matching posts with the trailing seven-day total and average.

    The series has one row per calendar day, so the unpartitioned window
    handles at most a few thousand rows whatever the data size.
    """
    s = daily_matching(posts, term)
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return s.select("day", "matching",
                    F.sum("matching").over(w).cast("bigint").alias("sum_7d"),
                    (F.sum("matching").over(w) / F.lit(7.0)).alias("avg_7d"))


def volume_spikes(posts: DataFrame, term: str = DEFAULT_TERM, baseline_days: int = 28,
                  min_days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Days whose matching count exceeds mean + 3 sd of the preceding four weeks."""
    s = daily_matching(posts, term)
    w = Window.orderBy("day").rowsBetween(-baseline_days, -1)
    b = s.select("day", "matching",
                 F.count("matching").over(w).alias("n_before"),
                 F.avg("matching").over(w).alias("baseline_mean"),
                 F.stddev_pop("matching").over(w).alias("baseline_sd"))
    return (b.where((F.col("n_before") >= min_days)
                    & (F.col("matching") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))
                    & (F.col("matching") > F.col("baseline_mean")))
            .select("day", "matching", "baseline_mean", "baseline_sd"))


def author_bursts(posts: DataFrame, gap_minutes: int = BURST_GAP_MINUTES) -> DataFrame:
    """Split each author's posts into bursts separated by gaps longer than ``gap_minutes``.

    Skew-safe: posts are ranked per (author, hour) instead of per author, so a
    prolific author spreads over many tasks.  The predecessor of an hour's
    first post and the burst still open at an hour's start come from a small
    window over per-(author, hour) summaries.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    p = (posts.where(F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
         .select("author_id", "created_at")
         .withColumn("bucket", F.date_trunc("hour", "created_at")))
    wb = Window.partitionBy("author_id", "bucket").orderBy("created_at")
    p = p.withColumn("prev_in_bucket", F.lag("created_at").over(wb))
    summary = p.groupBy("author_id", "bucket").agg(F.max("created_at").alias("bucket_last"))
    ws = Window.partitionBy("author_id").orderBy("bucket")
    summary = summary.withColumn("prev_bucket_last", F.lag("bucket_last").over(ws))
    p = p.join(summary.select("author_id", "bucket", "prev_bucket_last"), ["author_id", "bucket"])
    prev = F.coalesce("prev_in_bucket", "prev_bucket_last")
    p = p.withColumn("is_start", prev.isNull() | (F.col("created_at") - prev > gap))
    # Start of the burst each post belongs to: last start at or before it in
    # its hour, else the last start of an earlier hour of the same author.
    wrun = wb.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    p = p.withColumn("start_in_bucket",
                     F.max(F.when(F.col("is_start"), F.col("created_at"))).over(wrun))
    starts = p.groupBy("author_id", "bucket").agg(
        F.max(F.when(F.col("is_start"), F.col("created_at"))).alias("last_start"))
    starts = starts.withColumn(
        "carried", F.last("last_start", ignorenulls=True).over(
            ws.rowsBetween(Window.unboundedPreceding, -1)))
    p = p.join(starts.select("author_id", "bucket", "carried"), ["author_id", "bucket"])
    p = p.withColumn("burst_start", F.coalesce("start_in_bucket", "carried"))
    return p.groupBy("author_id", "burst_start").agg(
        F.max("created_at").alias("burst_end"), F.count(F.lit(1)).alias("posts")
    ).select("author_id", "burst_start", "burst_end", "posts")


def top_terms_daily(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k words in the most posts per day (hashtags, mentions and links ignored)."""
    d = _day(posts.select("text", "created_at")).withColumn("word", F.explode(words("text")))
    counts = d.groupBy("day", "word").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "word", "posts"))


def user_profile_summary(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Per curated user: posts written, likes earned, replies received and repliers."""
    written = posts.where(F.col("author_id").isNotNull()).groupBy(F.col("author_id").alias("id")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.coalesce("like_count", F.lit(0))).cast("bigint").alias("likes"))
    got = (posts.where(F.col("in_reply_to_user_id").isNotNull()
                       & (F.col("author_id").isNull() | (F.col("author_id") != F.col("in_reply_to_user_id"))))
           .groupBy(F.col("in_reply_to_user_id").alias("id")).agg(
               F.count(F.lit(1)).alias("replies_received"),
               F.countDistinct("author_id").alias("repliers")))
    u = users.select("id", "username")
    out = u.join(written, "id", "left").join(got, "id", "left")
    return out.select("id", "username",
                      F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
                      F.coalesce("likes", F.lit(0)).cast("bigint").alias("likes"),
                      F.coalesce("replies_received", F.lit(0)).cast("bigint").alias("replies_received"),
                      F.coalesce("repliers", F.lit(0)).cast("bigint").alias("repliers"))


def daily_new_authors(posts: DataFrame) -> DataFrame:
    """Per day: distinct authors, those posting for the first time, and their share."""
    d = _day(posts.select("author_id", "created_at"))
    days = d.select("day").distinct()
    ad = d.where(F.col("author_id").isNotNull()).select("author_id", "day").distinct()
    first = ad.groupBy("author_id").agg(F.min("day").alias("first_day"))
    j = ad.join(first, "author_id")
    out = j.groupBy("day").agg(F.count(F.lit(1)).alias("authors"),
                               F.count_if(F.col("day") == F.col("first_day")).alias("new_authors"))
    # A day whose authors are all unknown still had posts.
    out = days.join(out, "day", "left").fillna(0, ["authors", "new_authors"])
    return out.select("day", "authors", "new_authors",
                      F.try_divide("new_authors", "authors").alias("new_share"))


def orphan_authors(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Authors of posts without a curated user row."""
    a = posts.where(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"), F.max("created_at").alias("last_created_at"))
    u = users.select(F.col("id").alias("author_id"))
    return a.join(u, "author_id", "left_anti").select("author_id", "posts", "last_created_at")


def label_agreement(labels: DataFrame) -> DataFrame:
    """Per annotator: labels, labels on posts others also labeled, agreement shares.

    A label agrees when every other annotator's label of that post is equal;
    sentiment only counts where all sentiments involved are non-null.
    """
    l = labels.select("post_id", "annotator", "relevant", "sentiment").distinct()
    per_post = l.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("annotator").alias("n_ann"),
        F.count_if(F.col("relevant") == 1).alias("rel1"),
        F.count_if(F.col("relevant") == 0).alias("rel0"),
        F.count_if(F.col("relevant").isNull()).alias("relnull"),
        F.count_if(F.col("sentiment").isNull()).alias("sent_null"),
        F.collect_list("sentiment").alias("sents"))
    j = l.join(per_post, "post_id")
    # Other annotators' rows of the post.
    others = F.col("n") - 1
    rel_same = F.when(F.col("relevant") == 1, F.col("rel1")).when(F.col("relevant") == 0, F.col("rel0"))
    rel_agree = (rel_same - 1) == others
    same_sent = F.size(F.filter("sents", lambda s: s == F.col("sentiment")))
    sent_ok = F.col("sent_null") == 0
    sent_agree = (same_sent - 1) == others
    paired = F.col("n_ann") >= 2
    return j.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_if(paired).alias("paired"),
        (F.count_if(paired & rel_agree) / F.nullif(F.count_if(paired), F.lit(0))).alias("relevant_agree"),
        (F.count_if(paired & sent_ok & sent_agree)
         / F.nullif(F.count_if(paired & sent_ok), F.lit(0))).alias("sentiment_agree"))


def keyword_search(posts: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Posts whose text contains ``term`` as a whole word or hashtag, ignoring case."""
    return posts.where(matches_term("text", term))


def time_range_filter(posts: DataFrame, start: datetime | None = None,
                      end: datetime | None = None) -> DataFrame:
    """Posts with start <= created_at < end; a missing bound does not limit."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("created_at") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("created_at") < F.lit(end).cast("timestamp_ntz"))
    return posts.where(F.coalesce(cond, F.lit(False)))


def expand_authors(posts: DataFrame, users: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Curated profiles of the authors of posts matching ``term`` (semi join)."""
    # Distinct first: a prolific author collapses to one row per task before the shuffle.
    authors = (keyword_search(posts.select("author_id", "text"), term)
               .select(F.col("author_id").alias("_aid")).distinct())
    return users.join(authors, users["id"] == authors["_aid"], "left_semi")


def preview(df: DataFrame, n: int = 10, key: str = "id") -> DataFrame:
    """The n rows with the smallest key: a small, repeatable sample (a top-n sort)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def assign_windows(posts: DataFrame) -> DataFrame:
    """For each post, the two daily batches whose 48-hour ranges contain its creation time."""
    p = posts.where(F.col("created_at").isNotNull()).select("id", "created_at")
    return p.select("id", F.explode(covering_run_times("created_at")).alias("run")) \
        .select("id", batch_id_of("run").alias("batch_id"))


def hashtag_trends(posts: DataFrame, k: int = 10, baseline_days: int = 7) -> DataFrame:
    """The k hashtags rising fastest each day against their own trailing week.

    For a (day, hashtag) with posts, baseline = average daily posts of the
    hashtag over the ``baseline_days`` days before (days without posts count
    0) and growth = posts / (baseline + 1).  Ranked per day by growth, then
    posts, then hashtag.  Counts are aggregated per (day, hashtag) first, so
    the per-hashtag window sees one row per day, however hot the hashtag.
    """
    counts = (post_hashtags(_day(posts.select("text", "created_at")))
              .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts")))
    counts = counts.withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("hashtag").orderBy("_d").rangeBetween(-baseline_days, -1)
    scored = counts.withColumn(
        "baseline", F.coalesce(F.sum("posts").over(w), F.lit(0)) / F.lit(float(baseline_days)))
    scored = scored.withColumn("growth", F.col("posts") / (F.col("baseline") + F.lit(1.0)))
    r = Window.partitionBy("day").orderBy(F.col("growth").desc(), F.col("posts").desc(), F.col("hashtag"))
    return (scored.withColumn("rank", F.row_number().over(r)).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "hashtag", "posts", "baseline", "growth"))


def hashtag_sentiment_daily(posts: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Posts per (day, hashtag), in all and by sentiment (id, sentiment)."""
    tagged = post_hashtags(_day(posts.select("id", "text", "created_at")))
    felt = tagged.join(sentiments.select("id", "sentiment"), "id")
    return felt.groupBy("day", "hashtag").agg(
        F.count(F.lit(1)).alias("posts"), *[F.count_if(F.col("sentiment") == s).alias(s) for s in ("negative", "neutral", "positive")])
