"""What running every landed batch in order would do, worked out in one pass.

Running batch after batch needs no replay.  A staged row is stale when the
starting table holds its id from a later batch, since earlier runs only write
earlier versions.  An id is new to the table in the first batch that merges it,
unless the starting table has it.  So per id only its batches are compared,
and batches whose own merge fails are left out before that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefn import is_batch_id
from tidepool.operators import merge as M
from tidepool.operators.dedup import order_by, top1_per_key
from tidepool.operators.flatten import _entity_rows
from tidepool.schemas import POSTS, USERS, Entity
from tidepool.session import write_and_read
from tidepool.sources.bronze import with_page


@dataclass
class RunHistory:
    report: DataFrame       # a row per batch and entity
    violations: DataFrame   # batch_id, entity, problem, id, col, length of every row that made a merge fail


def rejected_rows(rows: DataFrame, target: DataFrame, entity: Entity) -> DataFrame:
    """The rows that merges of their batches would write although they break a rule, one per batch and id.

    Rows with null ids compete as one id.  Only ids with a suspicious row in a
    batch are ranked, so clean batches cost a filter.
    """
    key, ver = entity.key, entity.version
    broken = M.length_violation(entity) | M.unreadable_time()
    suspects = rows.where(F.col(key).isNotNull() & broken).select(key, ver).distinct()
    best = top1_per_key(rows.join(suspects, [key, ver], "left_semi"), [key, ver], order_by(entity.tie_break)).where(broken)
    newer = target.select(F.col(key).alias("_tid"), F.col(ver).alias("_tver"))
    fresh = best.join(newer, (F.col(key) == F.col("_tid")) & (F.col("_tver") > F.col(ver)), "left_anti")
    return fresh.unionByName(top1_per_key(rows.where(F.col(key).isNull()), [ver], order_by(entity.tie_break)))


def _entity_report(pages: DataFrame, target: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    key, ver = entity.key, entity.version
    rows = _entity_rows(pages, entity, F.col("exported_date"))
    rejected, _ = write_and_read(rejected_rows(rows, target, entity), f"rejected-{entity.name}")
    failed = rejected.groupBy(F.col(ver).alias("batch_id")).agg(F.count(F.lit(1)).alias("violations"))
    held = target.select(F.col(key).alias("_tid"), F.col(ver).alias("_tver"))
    seen = (rows.groupBy(F.col(ver).alias("batch_id"), F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n"))
            .join(held, F.col("id") == F.col("_tid"), "left")
            .select("batch_id", "id", "n", F.col("_tid").isNotNull().alias("held"),
                    F.coalesce(F.col("_tver") > F.col("batch_id"), F.lit(False)).alias("stale")))
    seen, _ = write_and_read(seen, f"seen-{entity.name}")
    staged = seen.groupBy("batch_id").agg(F.sum("n").alias("staged"), F.sum(F.when(F.col("stale"), F.col("n"))).alias("stale"))
    merged = seen.where(~F.col("stale")).join(failed, "batch_id", "left_anti")
    written = merged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("written"))
    first = merged.where(~F.col("held")).groupBy("id").agg(F.min("batch_id").alias("batch_id"))
    inserted = first.groupBy("batch_id").agg(F.count(F.lit(1)).alias("inserted"))
    report = staged
    for part in (failed, written, inserted):
        report = report.join(part, "batch_id", "left")
    return report.withColumn("entity", F.lit(entity.name)), M.violations(rejected, entity, [ver])


def run_history(spark: SparkSession, lines: DataFrame, curated_posts: DataFrame, curated_users: DataFrame) -> RunHistory:
    """What each landed batch reads, drops, merges or rejects when all run in order of their ids.

    Every valid batch id of the landed lines has a row per entity, also without
    any post or user.  A merge with a violation fails and writes nothing; the
    other entity and later batches go on.  Each page is parsed once.
    """
    parsed = with_page(lines.where(is_batch_id("exported_date")).select("exported_date", "body")).drop("body")
    parsed, _ = write_and_read(parsed, "pages")
    batches = parsed.groupBy(F.col("exported_date").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("ok")).alias("corrupt_lines"))
    pages = parsed.where("ok")
    entities = batches.select("*", F.explode(F.array(F.lit(POSTS.name), F.lit(USERS.name))).alias("entity"))
    parts = [_entity_report(pages, target, entity) for entity, target in ((POSTS, curated_posts), (USERS, curated_users))]
    counts = parts[0][0].unionByName(parts[1][0])
    none = {c: F.coalesce(c, F.lit(0)) for c in ("staged", "stale", "violations", "written", "inserted")}
    report = entities.join(counts, ["batch_id", "entity"], "left").withColumns(none).select(
        "batch_id", "entity", "lines", "corrupt_lines", "staged", "stale", "violations", "inserted",
        (F.col("written") - F.col("inserted")).alias("replaced"),
        F.when(F.col("violations") > 0, "failed").otherwise("merged").alias("status"))
    problems = [p.select(F.col(e.version).alias("batch_id"), F.lit(e.name).alias("entity"), "problem", "id", "col", "length")
                for e, (_, p) in zip((POSTS, USERS), parts)]
    return RunHistory(report, problems[0].unionByName(problems[1]))
