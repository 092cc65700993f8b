"""Runnable jobs over a folder of lake tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters, reads the
Parquet tables it needs from ``<tables_dir>/<name>.parquet`` and returns a
DataFrame.  Jobs that write (merges, exports, backfills) write under a fresh
folder below the session's ``spark.checkpoint.dir`` unless ``work_dir`` is
given, and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import DEFAULT_TERM
from tidepool.functions.timefn import is_batch_id
from tidepool.operators import merge as M
from tidepool.plans import analytics as A
from tidepool.plans import staged as S
from tidepool.schemas import POSTS, USERS, Entity
from tidepool.session import checkpoint_root, ensure_utc, new_work_dir, remove_own, write_and_read
from tidepool.sources import sinks
from tidepool.sources.tables import read_table


def _now(now: datetime | None) -> datetime:
    if now is not None:
        return now
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def _curated_posts(spark, d):
    return read_table(spark, d, "curated_posts")


def _curated_users(spark, d):
    return read_table(spark, d, "curated_users")


def _lines(spark, d):
    return read_table(spark, d, "feed_pages")


def staged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver posts plus posts flattened from every landed page."""
    return S.staged_rows(read_table(spark, tables_dir, "silver_posts"), _lines(spark, tables_dir), POSTS)


def staged_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver users plus users flattened from every landed page."""
    return S.staged_rows(read_table(spark, tables_dir, "silver_users"), _lines(spark, tables_dir), USERS)


def newest_batch(staged: DataFrame, entity: Entity = POSTS) -> str | None:
    """The greatest valid batch id among staged rows (one aggregated value)."""
    row = staged.where(is_batch_id(entity.version)).agg(F.max(entity.version).alias("b")).first()
    return row["b"] if row else None


def newest_staged_batch(spark: SparkSession, tables_dir: str, entity: Entity = POSTS) -> str | None:
    """The newest valid batch id of silver rows or landed lines, read from batch-id columns only."""
    silver = read_table(spark, tables_dir, f"silver_{entity.name}", ["processed_at"])
    landed = read_table(spark, tables_dir, "feed_pages", ["exported_date"])
    ids = silver.select(F.col("processed_at").alias("b")).unionByName(landed.select(F.col("exported_date").alias("b")))
    row = ids.where(is_batch_id("b")).agg(F.max("b").alias("b")).first()
    return row["b"] if row else None


# ---------------------------------------------------------------------------
# Curated analytics.
# ---------------------------------------------------------------------------

def hashtag_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hashtag_daily_counts(_curated_posts(spark, tables_dir))


def top_hashtags_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return A.top_hashtags_daily(_curated_posts(spark, tables_dir), k)


def keyword_daily_volume(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return A.keyword_daily_volume(_curated_posts(spark, tables_dir), term)


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.author_activity(_curated_posts(spark, tables_dir), _curated_users(spark, tables_dir))


def top_posts_by_engagement(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return A.top_posts_by_engagement(_curated_posts(spark, tables_dir), k)


def conversation_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.conversation_sizes(_curated_posts(spark, tables_dir))


def reply_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.reply_edges(_curated_posts(spark, tables_dir))


def author_reply_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.author_reply_latency(_curated_posts(spark, tables_dir))


def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.mention_counts(_curated_posts(spark, tables_dir))


def exact_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.exact_duplicate_texts(_curated_posts(spark, tables_dir))


def posts_with_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.posts_with_authors(_curated_posts(spark, tables_dir), _curated_users(spark, tables_dir))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hashtag_cooccurrence(_curated_posts(spark, tables_dir))


def rolling_volume_7d(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return A.rolling_volume_7d(_curated_posts(spark, tables_dir), term)


def volume_spikes(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return A.volume_spikes(_curated_posts(spark, tables_dir), term)


def author_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.author_bursts(_curated_posts(spark, tables_dir))


def top_terms_daily(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return A.top_terms_daily(_curated_posts(spark, tables_dir), k)


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.label_agreement(read_table(spark, tables_dir, "post_labels"))


def user_profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_profile_summary(_curated_posts(spark, tables_dir), _curated_users(spark, tables_dir))


def daily_new_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_new_authors(_curated_posts(spark, tables_dir))


def orphan_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.orphan_authors(_curated_posts(spark, tables_dir), _curated_users(spark, tables_dir))


def keyword_search(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return A.keyword_search(_curated_posts(spark, tables_dir), term)


def time_range_filter(spark: SparkSession, tables_dir: str, start: datetime | None = datetime(2024, 1, 1),
                      end: datetime | None = datetime(2024, 2, 1)) -> DataFrame:
    return A.time_range_filter(_curated_posts(spark, tables_dir), start, end)


def expand_authors(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return A.expand_authors(_curated_posts(spark, tables_dir), _curated_users(spark, tables_dir), term)


def preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return A.preview(_curated_posts(spark, tables_dir), n)


def assign_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.assign_windows(_curated_posts(spark, tables_dir))


# ---------------------------------------------------------------------------
# Staged rows and landed pages.
# ---------------------------------------------------------------------------

def extract_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidepool.operators.flatten import extract_posts as flatten_posts
    return flatten_posts(_lines(spark, tables_dir))


def extract_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidepool.operators.flatten import extract_users as flatten_users
    return flatten_users(_lines(spark, tables_dir))


def latest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_posts(staged_posts(spark, tables_dir))


def latest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_users(staged_users(spark, tables_dir))


def latest_matching_posts(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return A.keyword_search(S.latest_posts(staged_posts(spark, tables_dir)), term)


def counter_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.counter_deltas(staged_posts(spark, tables_dir))


def duplicate_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.duplicate_sightings(staged_posts(spark, tables_dir))


def batch_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.batch_overlap_report(staged_posts(spark, tables_dir))


def late_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.late_sightings(staged_posts(spark, tables_dir))


def user_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.user_versions(staged_users(spark, tables_dir))


def user_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.user_renames(staged_users(spark, tables_dir))


def curated_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.curated_lag(S.latest_posts(staged_posts(spark, tables_dir)), _curated_posts(spark, tables_dir))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.parse_timestamps(read_table(spark, tables_dir, "silver_posts", ["created_at"]),
                              read_table(spark, tables_dir, "silver_users", ["created_at"]))


def page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.page_audit(_lines(spark, tables_dir))


def json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.json_roundtrip(_lines(spark, tables_dir))


def bronze_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.bronze_field_inventory(_lines(spark, tables_dir))


def run_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.run_ranges(read_table(spark, tables_dir, "run_log"))


def batches_to_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.batches_to_backfill(read_table(spark, tables_dir, "run_log"),
                                 read_table(spark, tables_dir, "feed_pages", ["exported_date"]))


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidepool.operators.quality import check_keys as keys_report
    return keys_report({"posts": _curated_posts(spark, tables_dir), "users": _curated_users(spark, tables_dir)})


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidepool.operators.quality import check_lengths as lengths_report
    return lengths_report({"posts": (_curated_posts(spark, tables_dir), POSTS),
                           "users": (_curated_users(spark, tables_dir), USERS)})


def quarantine_corrupt_lines(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             strict: bool = False) -> DataFrame:
    """Set corrupt landed lines aside, one quarantine folder per batch, and return them."""
    from tidepool.operators.quality import quarantine
    work_dir = work_dir or new_work_dir(spark, "quarantine")
    return quarantine(spark, _lines(spark, tables_dir), f"{work_dir}/quarantine", strict=strict)


# ---------------------------------------------------------------------------
# Merges and loads.
# ---------------------------------------------------------------------------

def stale_rows(spark: SparkSession, tables_dir: str, batch_id: str | None = None) -> DataFrame:
    staged = staged_posts(spark, tables_dir)
    batch_id = batch_id or newest_staged_batch(spark, tables_dir)
    rows = M.stale_rows(M.staged_batch(staged, POSTS, batch_id), _curated_posts(spark, tables_dir),
                        POSTS, batch_id)
    return rows.groupBy("id").agg(F.count(F.lit(1)).alias("staged_rows"),
                                  F.max("target_processed_at").alias("target_processed_at"))


def purge_batch(spark: SparkSession, tables_dir: str, batch_id: str | None = None,
                work_dir: str | None = None) -> DataFrame:
    """Remove a merged batch from silver posts, written as a new staging version."""
    silver = read_table(spark, tables_dir, "silver_posts")
    batch_id = batch_id or newest_batch(silver)
    work_dir = work_dir or new_work_dir(spark, "purge")
    path = sinks.write_version(spark, M.purge_batch(silver, POSTS, batch_id), f"{work_dir}/staging/posts",
                               f"purged_{batch_id}")
    return spark.read.schema(silver.schema).parquet(path)


def upsert(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    source = S.latest_posts(staged_posts(spark, tables_dir))
    return M.upsert(_curated_posts(spark, tables_dir), source, POSTS, _now(now))


def _merge_job(spark, tables_dir, entity, batch_id, now, work_dir):
    ensure_utc(spark)
    name = entity.name
    silver = read_table(spark, tables_dir, f"silver_{name}")
    staged = S.staged_rows(silver, _lines(spark, tables_dir), entity)
    target = read_table(spark, tables_dir, f"curated_{name}")
    batch_id = batch_id or newest_staged_batch(spark, tables_dir, entity)
    work_dir = work_dir or new_work_dir(spark, f"merge_{name}")
    result = M.merge_batch(spark, target, staged, entity, batch_id, _now(now))
    path = sinks.write_version(spark, result.table, f"{work_dir}/curated/{name}", batch_id)
    # After the new version is committed, drop the merged batch from staging.
    sinks.write_version(spark, M.purge_batch(silver, entity, batch_id), f"{work_dir}/staging/{name}",
                        f"purged_{batch_id}")
    return spark.read.schema(entity.curated).parquet(path)


def merge_posts(spark: SparkSession, tables_dir: str, batch_id: str | None = None,
                now: datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """Merge one staged batch of posts into curated posts (newest batch wins)."""
    return _merge_job(spark, tables_dir, POSTS, batch_id, now, work_dir)


def merge_users(spark: SparkSession, tables_dir: str, batch_id: str | None = None,
                now: datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """Merge one staged batch of users into curated users (renames overwrite)."""
    return _merge_job(spark, tables_dir, USERS, batch_id, now, work_dir)


def _backfill_job(spark, tables_dir, entity, now, work_dir):
    ensure_utc(spark)
    name = entity.name
    staged = S.staged_rows(read_table(spark, tables_dir, f"silver_{name}"), _lines(spark, tables_dir), entity)
    target = read_table(spark, tables_dir, f"curated_{name}")
    work_dir = work_dir or new_work_dir(spark, f"backfill_{name}")
    # The staged rows feed the skip check, the key count, the report of
    # invalid batch ids and the final ranking: flatten the pages once and
    # keep the result in the shared checkpoint folder.
    checkpoint_root(spark)
    staged = staged.checkpoint()
    res = M.backfill(target, staged, entity, _now(now))
    res.skipped.write.mode("errorifexists").parquet(f"{work_dir}/reports/{name}_skipped_batches")
    res.invalid_rows.write.mode("errorifexists").parquet(f"{work_dir}/reports/{name}_invalid_batch_rows")
    path = sinks.write_version(spark, res.table, f"{work_dir}/curated/{name}", "backfill")
    return spark.read.schema(entity.curated).parquet(path)


def backfill_posts(spark: SparkSession, tables_dir: str, now: datetime | None = None,
                   work_dir: str | None = None) -> DataFrame:
    """Load every landed and silver batch of posts at once, as if merged one by one."""
    return _backfill_job(spark, tables_dir, POSTS, now, work_dir)


def backfill_users(spark: SparkSession, tables_dir: str, now: datetime | None = None,
                   work_dir: str | None = None) -> DataFrame:
    """Load every landed and silver batch of users at once, as if merged one by one."""
    return _backfill_job(spark, tables_dir, USERS, now, work_dir)


# ---------------------------------------------------------------------------
# Batch runs, loads and exports.
# ---------------------------------------------------------------------------

def _newest_landed_batch(lines: DataFrame) -> str:
    row = lines.where(is_batch_id("exported_date")).agg(F.max("exported_date").alias("b")).first()
    return row["b"]


def _report(spark: SparkSession, work_dir: str, batch_id: str, corrupt_lines: int, errors: dict[str, str]) -> None:
    """Write what a run left out: its count of corrupt lines and why merges were rejected."""
    row = (batch_id, corrupt_lines, errors.get("posts"), errors.get("users"))
    spark.createDataFrame([row], "batch_id string, corrupt_lines long, posts_error string, users_error string") \
        .coalesce(1).write.json(f"{work_dir}/reports/{batch_id}")


def transform_batch(spark: SparkSession, tables_dir: str, batch_id: str | None = None,
                    work_dir: str | None = None) -> DataFrame:
    """Flatten one landed batch into silver posts and users folders; return its posts."""
    from tidepool.plans.batch import transform_batch as flatten_batch
    lines = _lines(spark, tables_dir)
    batch_id = batch_id or _newest_landed_batch(lines)
    work_dir = work_dir or new_work_dir(spark, "transform")
    res = flatten_batch(spark, lines, batch_id, silver_root=f"{work_dir}/silver")
    _report(spark, work_dir, batch_id, res.corrupt_lines, {})
    return res.posts


def run_batch(spark: SparkSession, tables_dir: str, batch_id: str | None = None,
              now: datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """One daily run end to end; returns the new curated posts table."""
    from tidepool.plans.batch import run_batch as run_one
    ensure_utc(spark)
    lines = _lines(spark, tables_dir)
    batch_id = batch_id or _newest_landed_batch(lines)
    work_dir = work_dir or new_work_dir(spark, "run_batch")
    res = run_one(spark, lines, _curated_posts(spark, tables_dir), _curated_users(spark, tables_dir),
                  batch_id, _now(now), work_dir)
    _report(spark, work_dir, batch_id, res.corrupt_lines, res.errors)
    return res.posts_table


def resume_backfill(spark: SparkSession, tables_dir: str, now: datetime | None = None,
                    work_dir: str | None = None, batches_per_commit: int = 30,
                    stop_after_commits: int = 2) -> DataFrame:
    """Run a posts backfill that stops after a few commits, then restart it to the end.

    Landed pages are parsed once, into a staged table that every commit reads.
    """
    from tidepool.plans.batch import resumable_backfill
    ensure_utc(spark)
    now = _now(now)
    staged, staged_path = write_and_read(staged_posts(spark, tables_dir), "staged-posts")
    initial = _curated_posts(spark, tables_dir)
    work_dir = work_dir or new_work_dir(spark, "resume_backfill")
    root = f"{work_dir}/curated/posts"
    resumable_backfill(spark, initial, staged, POSTS, now, root, batches_per_commit,
                       max_commits=stop_after_commits)
    path = resumable_backfill(spark, initial, staged, POSTS, now, root, batches_per_commit)
    remove_own(spark, staged_path)
    return spark.read.schema(POSTS.curated).parquet(path) if path else initial


def init_curated_tables(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Create missing curated and staging tables; existing ones are left untouched.

    The warehouse given here already holds curated posts and users, so only
    the staging tables are created (under ``work_dir``); the curated posts
    table is returned with its declared columns and types.
    """
    from tidepool.plans.batch import init_tables
    from tidepool.session import path_exists
    work_dir = work_dir or new_work_dir(spark, "init")
    init_tables(spark, work_dir)
    src = f"{tables_dir.rstrip('/')}/curated_posts.parquet"
    if path_exists(spark, src):
        t = spark.read.parquet(src)
        return t.select(*[F.col(f.name).cast(f.dataType) for f in POSTS.curated.fields])
    from tidepool.sources.tables import latest_version
    return spark.read.schema(POSTS.curated).parquet(latest_version(spark, f"{work_dir}/curated/posts")[2])


def export_csv(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Export curated posts as CSV with a header and return the files read back."""
    from tidepool.plans.batch import export_csv as to_csv
    work_dir = work_dir or new_work_dir(spark, "export_csv")
    return to_csv(spark, _curated_posts(spark, tables_dir), f"{work_dir}/curated_posts_csv")


def write_page_files(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write silver posts and users as page files per batch folder and read them back."""
    from tidepool.plans.pages import build_pages, read_page_files
    from tidepool.plans.pages import write_page_files as write_pages
    work_dir = work_dir or new_work_dir(spark, "page_files")
    root = f"{work_dir}/bronze"
    pages = build_pages(read_table(spark, tables_dir, "silver_posts"), read_table(spark, tables_dir, "silver_users"))
    batches = write_pages(spark, pages, root)
    if not batches:
        return spark.createDataFrame([], "exported_date string, line_no bigint, body string")
    return read_page_files(spark, root, batches)


# ---------------------------------------------------------------------------
# Sketches, graphs, similarity and learned labels.
# ---------------------------------------------------------------------------

def approx_distinct_authors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidepool.operators.sketches import approx_distinct_authors_daily as hll_authors
    return hll_authors(_curated_posts(spark, tables_dir))


def approx_like_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidepool.operators.sketches import approx_like_quantiles as like_quantiles
    return like_quantiles(_curated_posts(spark, tables_dir))


def approx_heavy_hashtags(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    from tidepool.operators.sketches import approx_heavy_hashtags as heavy_hashtags
    return heavy_hashtags(_curated_posts(spark, tables_dir), share)


def reply_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidepool.operators.graph import connected_components
    return connected_components(_curated_posts(spark, tables_dir))


def user_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidepool.operators.graph import pagerank
    return pagerank(_curated_posts(spark, tables_dir))


def near_duplicate_posts(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    from tidepool.operators.similarity import near_duplicate_pairs
    return near_duplicate_pairs(_curated_posts(spark, tables_dir), threshold)


def _report_accuracy(spark, work_dir, name, scored):
    import logging
    logging.getLogger("tidepool").info("%s held-out accuracy %s over %d posts", name,
                                       scored.held_out_accuracy, scored.held_out_count)
    spark.createDataFrame([(name, scored.held_out_count, scored.held_out_accuracy)],
                          "model string, held_out bigint, accuracy double") \
        .write.mode("errorifexists").json(f"{work_dir}/metrics/{name}")


def relevance_classifier(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Train on agreed relevance labels, report held-out accuracy, score every latest post."""
    from tidepool.operators.classify import relevance_classifier as train_relevance
    scored = train_relevance(S.latest_posts(staged_posts(spark, tables_dir)),
                             read_table(spark, tables_dir, "post_labels"))
    _report_accuracy(spark, work_dir or new_work_dir(spark, "relevance"), "relevance", scored)
    return scored.predictions


def sentiment_classifier(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Train on agreed sentiment labels, report held-out accuracy, label every latest post."""
    from tidepool.operators.classify import sentiment_classifier as train_sentiment
    scored = train_sentiment(S.latest_posts(staged_posts(spark, tables_dir)),
                             read_table(spark, tables_dir, "post_labels"))
    _report_accuracy(spark, work_dir or new_work_dir(spark, "sentiment"), "sentiment", scored)
    return scored.predictions


# ---------------------------------------------------------------------------
# Landing files.
# ---------------------------------------------------------------------------

def ndjson_sink(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land every batch's page bodies as one JSON-lines file per batch folder; return the files' lines."""
    from tidepool.plans.landing import land_pages, read_landed_lines
    work_dir = work_dir or new_work_dir(spark, "landing")
    batches = land_pages(spark, _lines(spark, tables_dir), f"{work_dir}/bronze")
    return read_landed_lines(spark, f"{work_dir}/bronze", batches)


def json_scan(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land the pages as JSON-lines files, then scan the folder: one nested row per page."""
    from tidepool.plans.landing import land_pages
    from tidepool.sources.bronze import read_landed_json
    work_dir = work_dir or new_work_dir(spark, "landing")
    land_pages(spark, _lines(spark, tables_dir), f"{work_dir}/bronze")
    return read_landed_json(spark, f"{work_dir}/bronze")


def hashtag_trends(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The hashtags rising fastest each day against their own trailing week."""
    return A.hashtag_trends(_curated_posts(spark, tables_dir), k)


# ---------------------------------------------------------------------------
# Histories, erasure and the dimensional warehouse.
# ---------------------------------------------------------------------------

def created_at_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every creation time as true UTC, and where merges store another time."""
    return S.created_at_utc(_lines(spark, tables_dir), read_table(spark, tables_dir, "silver_posts", ["created_at"]),
                            read_table(spark, tables_dir, "silver_users", ["created_at"]))


def run_report(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """What running each landed batch in order reads, drops, merges or rejects, so that no failed merge passes for success.

    Writes the report and, beside it, each row that made a merge fail.
    """
    from tidepool.plans.history import run_history
    history = run_history(spark, _lines(spark, tables_dir), _curated_posts(spark, tables_dir), _curated_users(spark, tables_dir))
    work_dir = work_dir or new_work_dir(spark, "run_report")
    history.violations.write.parquet(f"{work_dir}/violations")
    history.report.write.parquet(f"{work_dir}/runs")
    return spark.read.schema(history.report.schema).parquet(f"{work_dir}/runs")


def erase_users(spark: SparkSession, tables_dir: str, users: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Remove users (column ``id``) from landed pages, silver and curated tables; returns the landed lines."""
    from tidepool.plans.erasure import erase_users as erase
    tables = {f"{stage}_{entity.name}": (read_table(spark, tables_dir, f"{stage}_{entity.name}"), column)
              for stage in ("silver", "curated") for entity, column in ((POSTS, "author_id"), (USERS, "id"))}
    return erase(spark, users, _lines(spark, tables_dir), tables, work_dir or new_work_dir(spark, "erase_users"))


def build_star_schema(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write post facts with author, hashtag and day dimensions; returns the facts."""
    from tidepool.plans.star import build_star
    ensure_utc(spark)
    return build_star(spark, staged_posts(spark, tables_dir), user_versions(spark, tables_dir),
                      work_dir or new_work_dir(spark, "star"))


def search_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stretches of time successful searches covered twice, once or never."""
    ensure_utc(spark)
    return S.search_coverage(read_table(spark, tables_dir, "run_log"), latest_posts(spark, tables_dir))


def topic_model(spark: SparkSession, tables_dir: str, k: int = 10, work_dir: str | None = None) -> DataFrame:
    """Sort every latest post into one of ``k`` topics learnt from the texts alone.

    Writes each topic's size and most telling words, and how much topics tell about words.
    """
    from tidepool.operators.topics import find_topics
    topics = find_topics(latest_posts(spark, tables_dir), k)
    work_dir = work_dir or new_work_dir(spark, "topics")
    topics.words.coalesce(1).write.json(f"{work_dir}/topics")
    spark.createDataFrame([(k, topics.information)], "topics int, information double").coalesce(1).write.json(f"{work_dir}/metrics")
    return topics.posts


def watchlist_search(spark: SparkSession, tables_dir: str, terms: DataFrame | None = None) -> DataFrame:
    """Tag curated posts with every term (column ``term``) that they contain; by default, all hashtags without their '#'."""
    from tidepool.functions.text import hashtags
    from tidepool.operators.watchlist import tag_terms
    posts = _curated_posts(spark, tables_dir)
    if terms is None:
        terms = posts.select(F.explode(hashtags("text")).alias("term")).distinct()
    return tag_terms(posts, terms)


def labeling_sample(spark: SparkSession, tables_dir: str, n: int = 20, seed: str = "1") -> DataFrame:
    """From every batch, a repeatable random sample of posts that nobody has labeled yet."""
    return S.labeling_sample(latest_posts(spark, tables_dir), read_table(spark, tables_dir, "post_labels", ["post_id"]), n, seed)


def hashtag_sentiment_daily(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """How people feel about each hashtag day by day; reports the sentiment's held-out accuracy."""
    return A.hashtag_sentiment_daily(latest_posts(spark, tables_dir), sentiment_classifier(spark, tables_dir, work_dir))


def ranked_search(spark: SparkSession, tables_dir: str, searches: tuple[str, ...] = ("covid vacina", "sintomas teste positivo", "leitos da semana"),
                  k: int = 10, work_dir: str | None = None) -> DataFrame:
    """Index the words of curated posts, then answer free-text searches from the index, best matches first."""
    from tidepool.operators import search
    root = f"{work_dir or new_work_dir(spark, 'search')}/word_index"
    search.write_word_index(_curated_posts(spark, tables_dir), root)
    return search.ranked_search(spark, root, searches, k)


def add_retweet_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write a new version of curated posts, widened by the retweet counts that landed pages hold."""
    wide = S.with_retweet_counts(_curated_posts(spark, tables_dir), _lines(spark, tables_dir))
    path = sinks.write_version(spark, wide, f"{work_dir or new_work_dir(spark, 'retweets')}/curated_posts", "retweets")
    return spark.read.schema(wide.schema).parquet(path)


def research_release(spark: SparkSession, tables_dir: str, secret: str, work_dir: str | None = None) -> DataFrame:
    """Write curated posts for outside researchers, with ids, mentions and links masked under ``secret``."""
    from tidepool.plans.release import research_release as release
    posts = release(_curated_posts(spark, tables_dir), _curated_users(spark, tables_dir), secret)
    path = f"{work_dir or new_work_dir(spark, 'release')}/posts"
    posts.write.parquet(path)
    return spark.read.schema(posts.schema).parquet(path)
