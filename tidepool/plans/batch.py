"""Batch runs: transform a landed batch, run a day end to end, backfill with resume.

A daily run flattens one landed batch into silver posts and users (each batch
folder replaced as a whole), then merges each entity into its curated table.
The two merges succeed or fail independently.  A backfill loads many batches
in one ranking pass; the resumable form commits a new table version every few
batches, labelled with the last batch it holds, and a restart continues after
the newest committed version.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tidepool.functions.timefn import is_batch_id
from tidepool.operators import merge as M
from tidepool.operators.flatten import _entity_rows
from tidepool.schemas import BATCH_ID_PATTERN, POSTS, USERS, Entity
from tidepool.sources import sinks
from tidepool.sources.bronze import with_page
from tidepool.sources.tables import latest_version, read_batch_folder


class InvalidBatchId(ValueError):
    """A batch id that does not have the form yyyyMMdd'T'HHmmss."""


def require_batch_id(batch_id: str) -> str:
    if not isinstance(batch_id, str) or not re.fullmatch(BATCH_ID_PATTERN, batch_id):
        raise InvalidBatchId(f"batch id must look like 20240102T070000, got {batch_id!r}")
    return batch_id


@dataclass
class TransformResult:
    posts: DataFrame
    users: DataFrame
    corrupt_lines: int
    posts_path: str | None = None
    users_path: str | None = None


def transform_batch(spark: SparkSession, lines: DataFrame, batch_id: str,
                    silver_root: str | None = None, files: int | None = None,
                    staging_root: str | None = None) -> TransformResult:
    """Flatten one landed batch into silver posts and users.

    The batch's lines are parsed once and kept (memory, then disk) while the
    corrupt-line count and both entity writes read them.  With ``silver_root``
    each entity replaces only ``<root>/<entity>/exported_date=<batch>``.  With
    ``staging_root`` the staging tables are replaced by this batch too (a new
    complete version of ``<staging_root>/<entity>``).
    """
    require_batch_id(batch_id)
    parsed = with_page(lines.where(F.col("exported_date") == F.lit(batch_id)).select("body"))
    if silver_root is not None:
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        corrupt = parsed.where(~F.col("ok")).count()
        pages = parsed.where(F.col("ok"))
        posts = _entity_rows(pages, POSTS, F.lit(batch_id))
        users = _entity_rows(pages, USERS, F.lit(batch_id))
        result = TransformResult(posts=posts, users=users, corrupt_lines=corrupt)
        if silver_root is not None:
            result.posts_path = sinks.write_batch(spark, posts, f"{silver_root}/posts", batch_id, files)
            result.users_path = sinks.write_batch(spark, users, f"{silver_root}/users", batch_id, files)
            result.posts = read_batch_folder(spark, f"{silver_root}/posts", batch_id).select(*POSTS.silver_columns)
            result.users = read_batch_folder(spark, f"{silver_root}/users", batch_id).select(*USERS.silver_columns)
        if staging_root is not None:
            sinks.write_version(spark, result.posts, f"{staging_root}/posts", batch_id)
            sinks.write_version(spark, result.users, f"{staging_root}/users", batch_id)
        return result
    finally:
        if silver_root is not None:
            parsed.unpersist()


@dataclass
class RunResult:
    posts_table: DataFrame
    users_table: DataFrame
    corrupt_lines: int
    errors: dict[str, str] = field(default_factory=dict)
    posts_path: str | None = None
    users_path: str | None = None


def run_batch(spark: SparkSession, lines: DataFrame, curated_posts: DataFrame, curated_users: DataFrame,
              batch_id: str, now: datetime, lake_root: str) -> RunResult:
    """One daily run: flatten the batch, write silver, merge posts and users.

    Each merge is checked before its write; a violation leaves that entity's
    curated table as it was and is reported in ``errors`` without stopping
    the other merge.  A batch without rows leaves both tables unchanged.
    """
    t = transform_batch(spark, lines, batch_id, silver_root=f"{lake_root}/silver")
    out = RunResult(posts_table=curated_posts, users_table=curated_users, corrupt_lines=t.corrupt_lines)
    for entity, staged, target in ((POSTS, t.posts, curated_posts), (USERS, t.users, curated_users)):
        try:
            res = M.merge_batch(spark, target, staged, entity, batch_id, now)
        except M.MergeViolation as e:
            out.errors[entity.name] = str(e)
            continue
        if res.written == 0:
            continue
        path = sinks.write_version(spark, res.table, f"{lake_root}/curated/{entity.name}", batch_id)
        table = spark.read.schema(entity.curated).parquet(path)
        if entity is POSTS:
            out.posts_table, out.posts_path = table, path
        else:
            out.users_table, out.users_path = table, path
    return out


def resumable_backfill(spark: SparkSession, initial: DataFrame, staged: DataFrame, entity: Entity,
                       now: datetime, table_root: str, batches_per_commit: int = 30,
                       max_commits: int | None = None) -> str | None:
    """Backfill in ascending batch order, committing a whole version per chunk.

    Each committed version folder is labelled with the last batch it holds
    and published by Spark's ``_SUCCESS`` marker, so readers always see the
    state after a whole number of batches.  A restart reads the newest
    committed version and continues with the batches after its label; a
    folder left half-written by a crash has no marker and is ignored.
    ``max_commits`` bounds the work of one invocation.  Returns the path of
    the newest committed version.
    """
    done = latest_version(spark, table_root)
    current = spark.read.schema(entity.curated).parquet(done[2]) if done else initial
    last = done[1] if done else ""
    # One value per batch: the list of batch ids is bounded by the calendar.
    batches = [r[0] for r in staged.where(is_batch_id(entity.version) & (F.col(entity.version) > F.lit(last)))
               .select(entity.version).distinct().orderBy(entity.version).collect()]
    path = done[2] if done else None
    commits = 0
    for i in range(0, len(batches), batches_per_commit):
        if max_commits is not None and commits >= max_commits:
            break
        chunk = batches[i:i + batches_per_commit]
        rows = staged.where(F.col(entity.version).isin(chunk))
        res = M.backfill(current, rows, entity, now)
        path = sinks.write_version(spark, res.table, table_root, chunk[-1])
        # Reading the committed version back cuts the lineage for the next chunk.
        current = spark.read.schema(entity.curated).parquet(path)
        commits += 1
    return path


def init_tables(spark: SparkSession, warehouse_root: str) -> dict[str, str]:
    """Create the empty, typed curated and staging tables where they do not exist yet.

    Existing tables (any committed version) are left untouched.
    """
    specs = {
        "curated/posts": POSTS.curated, "curated/users": USERS.curated,
        "staging/posts": POSTS.silver, "staging/users": USERS.silver,
    }
    out = {}
    for name, schema in specs.items():
        root = f"{warehouse_root}/{name}"
        v = latest_version(spark, root)
        out[name] = v[2] if v else sinks.write_version(spark, spark.createDataFrame([], schema), root, "init")
    return out


def export_csv(spark: SparkSession, table: DataFrame, target: str) -> DataFrame:
    """Replace ``target`` with the table as CSV with a header and read it back."""
    sinks.write_csv(spark, table, target)
    return sinks.read_csv(spark, target, table.schema)


def compact_batches(spark: SparkSession, silver: DataFrame, table_root: str, files_per_batch: int = 1,
                    partition: str = "exported_date") -> str:
    """Rewrite every batch folder of a silver table into ``files_per_batch`` files; returns the new version's path.

    One job rewrites all batches (rows of a batch are spread over
    ``files_per_batch`` tasks by a hash salt) into a new version of the table
    below ``table_root``.  Its commit marker publishes all folders in one step,
    so readers of the latest version see the old files or the new ones, also
    after a crash.  Rows are copied unchanged, with nulls and duplicates.
    """
    salt = F.pmod(F.xxhash64(*silver.columns), F.lit(files_per_batch))
    spread = silver.repartition(partition, salt) if files_per_batch > 1 else silver.repartition(partition)
    return sinks.write_version(spark, spread, table_root, "compacted", partition)
