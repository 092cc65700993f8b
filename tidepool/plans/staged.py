"""Reports over staged rows (silver plus flattened bronze) and over landed pages.

Staged rows are the union of silver rows and the posts/users flattened from
every readable landed page, with the line's batch as ``processed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.timefn import (batch_id_of, batch_time, day_label_of, is_batch_id, iso_with_00z,
                                       parse_created_at, range_end, range_start, readable_time, utc_offset_seconds)
from tidepool.operators.dedup import latest_state, order_by, top1_per_key
from tidepool.operators.flatten import extract_entity, flatten_entities
from tidepool.schemas import POSTS, USERS, Entity
from tidepool.sources.bronze import readable_pages, with_page


def staged_rows(silver: DataFrame | None, lines: DataFrame | None, entity: Entity) -> DataFrame:
    """Silver rows and flattened bronze rows of ``entity`` in the silver column order."""
    parts = []
    if silver is not None:
        parts.append(silver.select(*entity.silver_columns))
    if lines is not None:
        parts.append(extract_entity(lines, entity))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _parsed_latest(rows: DataFrame, entity: Entity, curated_cols: list[str]) -> DataFrame:
    best = latest_state(rows, entity)
    best = best.withColumn("created_at", parse_created_at("created_at"))
    return best.select(*curated_cols)


LATEST_POSTS_COLUMNS = ["id", "text", "created_at", "author_id", "conversation_id",
                        "in_reply_to_user_id", "like_count", "quote_count", "reply_count", "processed_at"]
LATEST_USERS_COLUMNS = ["id", "name", "username", "created_at", "processed_at"]


def latest_posts(staged: DataFrame) -> DataFrame:
    """One row per post id from its newest valid batch, created_at parsed."""
    return _parsed_latest(staged, POSTS, LATEST_POSTS_COLUMNS)


def latest_users(staged: DataFrame) -> DataFrame:
    """One row per user id from its newest valid batch, created_at parsed."""
    return _parsed_latest(staged, USERS, LATEST_USERS_COLUMNS)


def counter_deltas(staged: DataFrame) -> DataFrame:
    """Counter changes of each post between consecutive batch sightings."""
    rows = staged.where(is_batch_id("processed_at") & F.col("id").isNotNull())
    best = top1_per_key(rows, ["id", "processed_at"], order_by(POSTS.tie_break))
    w = Window.partitionBy("id").orderBy("processed_at")
    b = best.select("id", "processed_at", "like_count", "quote_count", "reply_count",
                    F.lead("processed_at").over(w).alias("to_batch"),
                    F.lead("like_count").over(w).alias("nl"),
                    F.lead("quote_count").over(w).alias("nq"),
                    F.lead("reply_count").over(w).alias("nr"))
    return b.where(F.col("to_batch").isNotNull()).select(
        "id", F.col("processed_at").alias("from_batch"), "to_batch",
        (F.col("nl") - F.col("like_count")).alias("like_delta"),
        (F.col("nq") - F.col("quote_count")).alias("quote_delta"),
        (F.col("nr") - F.col("reply_count")).alias("reply_delta"))


def duplicate_sightings(staged: DataFrame) -> DataFrame:
    """Posts delivered more than once within one batch and how many versions differ."""
    cols = POSTS.silver_columns
    per_version = staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    g = per_version.groupBy("processed_at", "id").agg(
        F.sum("c").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
        (F.max("like_count") - F.min("like_count")).alias("like_spread"))
    return g.where(F.col("copies") > 1).select(
        F.col("processed_at").alias("batch_id"), "id", "copies", "distinct_versions", "like_spread")


def batch_overlap_report(staged: DataFrame) -> DataFrame:
    """Per batch: distinct posts, those the previous day's batch saw, and first sightings."""
    ib = (staged.where(is_batch_id("processed_at") & F.col("id").isNotNull())
          .select("id", F.col("processed_at").alias("batch_id")).distinct())
    first = ib.groupBy("id").agg(F.min("batch_id").alias("first_batch"))
    prev = ib.select("id", batch_id_of(batch_time("batch_id") + F.expr("INTERVAL 1 DAY")).alias("batch_id"),
                     F.lit(True).alias("seen_prev"))
    j = ib.join(first, "id").join(prev, ["id", "batch_id"], "left")
    return j.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("seen_prev").isNotNull()).alias("seen_before"),
        F.count_if(F.col("batch_id") == F.col("first_batch")).alias("first_seen"))


def late_sightings(staged: DataFrame) -> DataFrame:
    """Sightings whose creation time lies outside their batch's search range."""
    r = (staged.where(is_batch_id("processed_at") & F.col("created_at").isNotNull())
         .select("id", F.col("processed_at").alias("batch_id"),
                 parse_created_at("created_at").alias("created_at")).distinct())
    run = batch_time("batch_id")
    out = r.withColumn("lo", range_start(run)).withColumn("hi", range_end(run)).where(
        (F.col("created_at") < F.col("lo")) | (F.col("created_at") >= F.col("hi")))

    def hours(a: str, b: str) -> F.Column:
        return F.timestamp_diff("MICROSECOND", F.col(b), F.col(a)) / F.lit(3.6e9)

    return out.select("id", "batch_id", "created_at",
                      F.when(F.col("created_at") < F.col("lo"), hours("lo", "created_at"))
                      .otherwise(-hours("created_at", "hi")).alias("hours_outside"))


def user_versions(staged: DataFrame) -> DataFrame:
    """Profile history per user: runs of consecutive batches with equal name and username."""
    rows = staged.where(is_batch_id("processed_at") & F.col("id").isNotNull())
    best = top1_per_key(rows, ["id", "processed_at"], order_by(USERS.tie_break))
    w = Window.partitionBy("id").orderBy("processed_at")
    same = (F.lag("name").over(w).eqNullSafe(F.col("name"))
            & F.lag("username").over(w).eqNullSafe(F.col("username")))
    marked = best.select("id", "name", "username", "processed_at",
                         F.lag("processed_at").over(w).alias("prev_batch"), same.alias("same"))
    starts = marked.where(F.col("prev_batch").isNull() | ~F.col("same"))
    return starts.select("id", "name", "username", F.col("processed_at").alias("valid_from"),
                         F.lead("processed_at").over(w).alias("valid_to"))


def user_renames(staged: DataFrame) -> DataFrame:
    """Each change of a user's name or username between consecutive versions."""
    v = user_versions(staged)
    w = Window.partitionBy("id").orderBy("valid_from")
    x = v.select("id", F.col("valid_from").alias("batch_id"),
                 F.lag("name").over(w).alias("old_name"), F.col("name").alias("new_name"),
                 F.lag("username").over(w).alias("old_username"), F.col("username").alias("new_username"),
                 F.lag("valid_from").over(w).alias("_prev"))
    return x.where(F.col("_prev").isNotNull()).drop("_prev")


def labeling_sample(latest: DataFrame, labels: DataFrame, n: int, seed: str) -> DataFrame:
    """Per batch, the ``n`` unlabeled posts whose seeded hash is smallest: a random sample that can be repeated.

    A post's draw depends on nothing but the seed and its id, so the sample is
    the same however rows are divided, and a larger one keeps a smaller one's.
    Spark cuts every task's rows to ``n`` a batch before it shuffles them.
    """
    labeled = labels.select(F.col("post_id").alias("id"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id")), 256)
    rows = latest.where(F.col("text").isNotNull()).join(labeled, "id", "left_anti").select(
        F.col("processed_at").alias("batch_id"), "id", "text", draw.alias("draw"))
    order = Window.partitionBy("batch_id").orderBy("draw", "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("batch_id", "rank", "id", "text")


def curated_lag(latest: DataFrame, curated: DataFrame) -> DataFrame:
    """Ids whose newest staged version the warehouse lacks or holds in an older version."""
    c = curated.select(F.col("id"), F.col("processed_at").alias("curated_processed_at"),
                       F.col("like_count").alias("curated_like_count"), F.lit(True).alias("_held"))
    j = latest.select("id", F.col("processed_at").alias("latest_processed_at"),
                      F.col("like_count").alias("latest_like_count")).join(c, "id", "left")
    status = (F.when(F.col("_held").isNull(), "missing")
              .when(F.col("curated_processed_at").isNull()
                    | (F.col("curated_processed_at") < F.col("latest_processed_at")), "behind"))
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "id", "curated_processed_at", "latest_processed_at", "curated_like_count",
        "latest_like_count", "status")


def parse_timestamps(*tables: DataFrame) -> DataFrame:
    """Distinct non-null created_at texts and their parsed zone-less timestamps."""
    texts = None
    for t in tables:
        s = t.select(F.col("created_at").alias("created_at_text"))
        texts = s if texts is None else texts.unionByName(s)
    texts = texts.where(F.col("created_at_text").isNotNull()).distinct()
    return texts.select("created_at_text", parse_created_at("created_at_text").alias("created_at"))


def created_at_utc(lines: DataFrame, *tables: DataFrame) -> DataFrame:
    """Each distinct creation text as true UTC time, beside the time that merges store.

    Merges read the clock and ignore the offset; ``shift_seconds`` tells how far
    off that is.  No column depends on the session's time zone.
    """
    pages = with_page(lines.select("body")).where("ok")
    found = [F.coalesce(F.col(path).cast("array<string>"), F.array().cast("array<string>"))
             for path in ("page.data.created_at", "page.includes.users.created_at")]
    texts = pages.select(F.explode(F.concat(*found)).alias("created_at_text"))
    for t in tables:
        texts = texts.unionByName(t.select(F.col("created_at").alias("created_at_text")))
    texts = texts.where(F.col("created_at_text").isNotNull()).distinct()
    merged = F.when(readable_time("created_at_text"), parse_created_at("created_at_text"))
    shift = F.when(F.col("merged_at").isNotNull(), utc_offset_seconds("created_at_text"))
    return (texts.withColumn("merged_at", merged).withColumn("shift_seconds", shift)
            .select("created_at_text", (F.col("merged_at") - F.make_dt_interval(secs=F.col("shift_seconds"))).alias("utc_at"),
                    "merged_at", "shift_seconds"))


# ---------------------------------------------------------------------------
# Landed pages.
# ---------------------------------------------------------------------------

def page_audit(lines: DataFrame) -> DataFrame:
    """Per batch: readable pages, posts, corrupt lines, last pages, completeness."""
    p = with_page(lines.select("exported_date", "body"))
    ok = F.col("ok")
    audit = p.groupBy("exported_date").agg(
        F.count_if(ok).alias("pages"),
        F.coalesce(F.sum(F.when(ok, F.coalesce(F.size("page.data"), F.lit(0)))), F.lit(0))
        .cast("bigint").alias("posts"),
        F.count_if(~ok).alias("corrupt_lines"),
        F.count_if(ok & F.col("page.meta.next_token").isNull()).alias("last_pages"))
    return audit.withColumn("complete", (F.col("corrupt_lines") == 0) & (F.col("last_pages") == 1))


def json_roundtrip(lines: DataFrame) -> DataFrame:
    """Each body decoded with the page schema and encoded again (null if corrupt)."""
    p = with_page(lines.select("exported_date", "line_no", "body"))
    return p.select("exported_date", "line_no",
                    F.when(F.col("ok"), F.to_json("page", {"ignoreNullFields": "false"})).alias("page"))


def json_type(v: F.Column) -> F.Column:
    """JSON type name of a variant value: object, array, string, number, boolean or null."""
    t = F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)
    return (F.when(t == "OBJECT", "object").when(t == "ARRAY", "array").when(t == "STRING", "string")
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL"), "number")
            .when(t == "BOOLEAN", "boolean").when(t == "VOID", "null").otherwise(F.lower(t)))


def _nesting(v: F.Column) -> F.Column:
    """How many levels of objects and arrays a variant value holds."""
    marks = F.regexp_extract_all(F.regexp_replace(F.schema_of_variant(v), "`[^`]*`", ""), F.lit("([<>])"), F.lit(1))
    step = F.aggregate(marks, F.struct(F.lit(0).alias("at"), F.lit(0).alias("top")), lambda s, m: F.struct(
        (s["at"] + F.when(m == "<", 1).otherwise(-1)).alias("at"),
        F.greatest(s["top"], s["at"] + F.when(m == "<", 1).otherwise(-1)).alias("top")))
    return step["top"]


def bronze_field_inventory(lines: DataFrame) -> DataFrame:
    """Per batch and leaf field path: how often it holds a value and its JSON types.

    Paths join object keys with dots; array steps add nothing.  The parsed
    pages are opened level by level, as deep as the deepest one goes: objects
    become (key, value) rows, arrays of objects their elements, and everything
    else is a leaf that passes through (an array without objects counts as one
    leaf).  All levels are one narrow pass over the pages.
    """
    p = with_page(lines.select("exported_date", "body"), keep_variant=True).where(F.col("ok"))
    depth = p.agg(F.max(_nesting(F.col("_v")))).first()[0] or 0
    d = p.select("exported_date", F.lit("").alias("path"), F.col("_v").alias("v"))
    for _ in range(depth):
        shape = F.schema_of_variant("v")
        members = F.transform(F.map_entries(F.expr("cast(v as map<string, variant>)")), lambda e: F.struct(
            F.when(F.col("path") == "", e["key"]).otherwise(F.concat_ws(".", "path", e["key"])).alias("path"),
            e["value"].alias("v")))
        elements = F.transform(F.expr("cast(v as array<variant>)"), lambda x: F.struct(F.col("path").alias("path"), x.alias("v")))
        d = d.select("exported_date", F.inline(
            F.when(shape.startswith("OBJECT"), members).when(shape.startswith("ARRAY<OBJECT"), elements)
            .otherwise(F.array(F.struct("path", "v")))))
    return d.where(F.col("path") != "").groupBy("exported_date", "path").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.array_sort(F.collect_set(json_type(F.col("v")))).alias("json_types"))


# ---------------------------------------------------------------------------
# Scheduler run log.
# ---------------------------------------------------------------------------

def run_ranges(run_log: DataFrame) -> DataFrame:
    """Per scheduled run: batch id, day label, partition name and search range."""
    e = run_log.select("execution_date").where(F.col("execution_date").isNotNull()).distinct()
    e = e.withColumn("execution_date", F.col("execution_date").cast("timestamp_ntz"))
    return e.select(
        "execution_date",
        batch_id_of("execution_date").alias("batch_id"),
        day_label_of("execution_date").alias("day_label"),
        F.concat(F.lit("exported_date="), batch_id_of("execution_date")).alias("partition"),
        iso_with_00z(F.col("execution_date") - F.expr("INTERVAL 27 HOURS")).alias("range_start"),
        iso_with_00z(F.col("execution_date") + F.expr("INTERVAL 21 HOURS")).alias("range_end"))


def batches_to_backfill(run_log: DataFrame, lines: DataFrame) -> DataFrame:
    """Runs whose merges did not succeed, with their search state and landed line count."""
    last = top1_per_key(run_log.select("execution_date", "task_id", "state", "try_number"),
                        ["execution_date", "task_id"], [F.col("try_number").desc_nulls_last()])
    runs = last.groupBy("execution_date").agg(
        F.max(F.when(F.col("task_id") == "search_posts", F.col("state"))).alias("search_state"),
        F.max(F.when(F.col("task_id") == "merge_posts", F.col("state"))).alias("merge_posts_state"),
        F.max(F.when(F.col("task_id") == "merge_users", F.col("state"))).alias("merge_users_state"))
    bad = runs.where(F.col("merge_posts_state").isNull() | (F.col("merge_posts_state") != "success")
                     | F.col("merge_users_state").isNull() | (F.col("merge_users_state") != "success"))
    bad = bad.withColumn("batch_id", batch_id_of(F.col("execution_date").cast("timestamp_ntz")))
    counts = lines.groupBy(F.col("exported_date").alias("batch_id")).agg(F.count(F.lit(1)).alias("bronze_lines"))
    return bad.join(counts, "batch_id", "left").select(
        "batch_id", "search_state", "merge_posts_state", "merge_users_state",
        F.coalesce("bronze_lines", F.lit(0)).cast("bigint").alias("bronze_lines"))


def search_coverage(run_log: DataFrame, latest: DataFrame) -> DataFrame:
    """How many runs' searches, and successful ones, cover each piece of time, and its posts.

    The starts and ends of all ranges cut time into pieces.  Walking over them
    and counting ranges that open and close gives each piece's runs; that walk
    is as long as the run log has runs.  Posts meet the pieces of their hour.
    """
    log = run_log.where(F.col("execution_date").isNotNull())
    found = F.max(((F.col("task_id") == "search_posts") & (F.col("state") == "success")).cast("int"))
    runs = log.groupBy(F.col("execution_date").cast("timestamp_ntz").alias("run")).agg(F.coalesce(found, F.lit(0)).alias("ok"))
    bounds = (runs.select(range_start(F.col("run")).alias("at"), F.lit(1).alias("n"), "ok")
              .unionByName(runs.select(range_end(F.col("run")).alias("at"), F.lit(-1).alias("n"), (-F.col("ok")).alias("ok")))
              .groupBy("at").agg(F.sum("n").alias("n"), F.sum("ok").alias("ok")))
    walk = Window.orderBy("at")
    pieces = bounds.select(F.col("at").alias("range_start"), F.lead("at").over(walk).alias("range_end"),
                           F.sum("n").over(walk).alias("runs"), F.sum("ok").over(walk).alias("succeeded")).where("runs > 0")
    hours = pieces.select("range_start", "range_end", F.explode(F.sequence(
        F.date_trunc("hour", "range_start").cast("timestamp_ntz"), F.col("range_end") - F.expr("INTERVAL 1 MICROSECOND"),
        F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    times = latest.groupBy("created_at").agg(F.count(F.lit(1)).alias("n")).where(F.col("created_at").isNotNull())
    times = times.withColumn("hour", F.date_trunc("hour", "created_at").cast("timestamp_ntz"))
    posts = (times.join(hours, "hour").where("created_at >= range_start AND created_at < range_end")
             .groupBy("range_start").agg(F.sum("n").alias("posts")))
    return pieces.join(posts, "range_start", "left").select(
        "range_start", "range_end", "runs", "succeeded", F.coalesce("posts", F.lit(0)).alias("posts"))


def with_retweet_counts(posts: DataFrame, lines: DataFrame) -> DataFrame:
    """Curated posts with ``retweet_count`` as the landed pages have it for the very version that was merged.

    Null where no page has that version or the page lacks the count.
    """
    fields = [*POSTS.fields, ("retweet_count", "public_metrics.retweet_count")]
    seen = flatten_entities(readable_pages(lines), "page.data", fields, ["exported_date"])
    merged = top1_per_key(seen, ["id", "exported_date"], [*order_by(POSTS.tie_break), F.col("retweet_count").desc_nulls_last()])
    counts = merged.select(F.col("id").alias("_id"), "exported_date", "retweet_count")
    posts = posts.drop("retweet_count")
    return (posts.join(counts, (F.col("id") == F.col("_id")) & (F.col("processed_at") == F.col("exported_date")), "left")
            .select(*posts.columns, "retweet_count"))
