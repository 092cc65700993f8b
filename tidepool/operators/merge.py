"""Replay-safe, newest-batch-wins merges into curated tables.

Rules (shared by posts and users):

* A staged row of batch B is dropped when the target holds its id with a
  version (``processed_at``) greater than B as text; a null target version
  never blocks.
* Of the remaining staged rows of B, one per id survives by the entity's
  tie-break order; it replaces every column of the target row, nulls
  included, and gets ``updated_at = now``.  A replay of the same batch
  replaces too.  Nothing is ever deleted.
* A null id, an unreadable creation time, or a value longer than its declared
  limit after cutting trailing spaces, fails the merge before anything is
  written.  Values whose
  excess is only trailing spaces are cut to the limit, as a ``VARCHAR(n)``
  column stores them.

All of this is expressed as one ordering: union target and staged rows and keep
the first row per id by (version descending, nulls last; staged before target;
tie-break).  Joins carry no hints: adaptive execution broadcasts a side only
when its measured size allows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefn import is_batch_id, ntz_literal, parse_created_at, readable_time
from tidepool.operators.dedup import order_by, top1_per_key
from tidepool.schemas import Entity
from tidepool.session import write_and_read


class MergeViolation(RuntimeError):
    """A merge would write a null id, a value longer than its limit or an unreadable creation time."""

    def __init__(self, entity: str, count: int, examples: list[dict]):
        self.count, self.examples = count, examples
        shown = "; ".join(f"{p['problem']} id={p['id']} col={p['col']} length={p['length']}" for p in examples)
        super().__init__(f"{entity} merge rejected, {count} problems, such as: {shown}")


def staged_batch(staged: DataFrame, entity: Entity, batch_id: str) -> DataFrame:
    """Staged rows of one batch; a null batch id never matches."""
    return staged.where(F.col(entity.version) == F.lit(batch_id))


def purge_batch(staged: DataFrame, entity: Entity, batch_id: str) -> DataFrame:
    """Staged rows of every other batch, null and empty batch ids included."""
    return staged.where(~F.col(entity.version).eqNullSafe(F.lit(batch_id)))


def stale_rows(staged_b: DataFrame, target: DataFrame, entity: Entity, batch_id: str) -> DataFrame:
    """Staged rows of ``batch_id`` that a merge drops: the target holds a newer version."""
    newer = (target.where(F.col(entity.version) > F.lit(batch_id))
             .select(F.col(entity.key).alias("_tid"), F.col(entity.version).alias("target_processed_at")))
    return staged_b.join(newer, staged_b[entity.key] == newer["_tid"], "inner").drop("_tid")


def drop_stale(staged_b: DataFrame, target: DataFrame, entity: Entity, batch_id: str) -> DataFrame:
    """Left anti join: keep staged rows the target does not hold in a newer version."""
    newer = (target.where(F.col(entity.version) > F.lit(batch_id))
             .select(F.col(entity.key).alias("_tid")))
    return staged_b.join(newer, staged_b[entity.key] == newer["_tid"], "left_anti")


def _trimmed_len(c: Column) -> Column:
    return F.char_length(F.rtrim(c))


def length_violation(entity: Entity) -> Column:
    """True when any limited column is too long after cutting trailing spaces."""
    cond = F.lit(False)
    for name, limit in entity.limits:
        cond = cond | F.coalesce(_trimmed_len(F.col(name)) > limit, F.lit(False))
    return cond


def unreadable_time() -> Column:
    """True when ``created_at`` is text that is not a creation time."""
    return F.col("created_at").isNotNull() & ~readable_time("created_at")


def violations(rows: DataFrame, entity: Entity, keep: list[str] | None = None) -> DataFrame:
    """One row per problem among rows about to be written: (problem, id, col, length), after columns to ``keep``."""
    keep = keep or []
    parts = [rows.where(F.col(entity.key).isNull())
             .select(*keep, F.lit("null_id").alias("problem"), F.col(entity.key).alias("id"),
                     F.lit(entity.key).alias("col"), F.lit(None).cast("bigint").alias("length"))]
    for name, limit in entity.limits:
        n = _trimmed_len(F.col(name))
        parts.append(rows.where(n > limit).select(
            *keep, F.lit("too_long").alias("problem"), F.col(entity.key).alias("id"),
            F.lit(name).alias("col"), n.cast("bigint").alias("length")))
    parts.append(rows.where(unreadable_time()).select(
        *keep, F.lit("bad_time").alias("problem"), F.col(entity.key).alias("id"), F.lit("created_at").alias("col"),
        F.char_length("created_at").cast("bigint").alias("length")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cut_to_limits(df: DataFrame, entity: Entity, when: Column | None = None) -> DataFrame:
    """Cut values whose excess over the limit is trailing spaces (VARCHAR semantics)."""
    for name, limit in entity.limits:
        c = F.col(name)
        cut = F.when(F.char_length(c) > limit, F.substring(c, 1, limit)).otherwise(c)
        if when is not None:
            cut = F.when(when, cut).otherwise(c)
        df = df.withColumn(name, cut)
    return df


def to_curated(winners: DataFrame, entity: Entity, now: datetime) -> DataFrame:
    """Staged winners -> curated rows: parse created_at, cut, stamp updated_at."""
    out = cut_to_limits(winners, entity)
    out = out.withColumn("created_at", parse_created_at("created_at"))
    out = out.withColumn("updated_at", ntz_literal(now))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in entity.curated.fields])


def batch_winners(rows: DataFrame, target: DataFrame, entity: Entity, batch_id: str) -> DataFrame:
    """The staged rows of ``batch_id`` (``rows``) a merge writes: not stale, best per id."""
    return top1_per_key(drop_stale(rows, target, entity, batch_id), [entity.key], order_by(entity.tie_break))


@dataclass
class MergeResult:
    table: DataFrame
    written: int


def merge_batch(spark: SparkSession, target: DataFrame, staged: DataFrame, entity: Entity,
                batch_id: str, now: datetime, check: bool = True) -> MergeResult:
    """Merge one staged batch into ``target`` (a DataFrame of the curated schema).

    Raises :class:`MergeViolation` before producing the table when a written
    row breaks a rule.  The winners are written to the shared work folder, so
    the check and the merge read the batch only once.
    """
    rows = staged_batch(staged, entity, batch_id)
    winners, _ = write_and_read(batch_winners(rows, target, entity, batch_id), f"winners_{entity.name}")
    if check:
        bad = violations(winners, entity)
        count = bad.count()
        if count:
            raise MergeViolation(entity.name, count, [r.asDict() for r in bad.limit(5).collect()])
    new_rows = to_curated(winners, entity, now)
    keys = winners.select(F.col(entity.key).alias("_wid"))
    kept = target.join(keys, target[entity.key] == keys["_wid"], "left_anti")
    table = kept.select(*entity.curated_columns).unionByName(new_rows)
    return MergeResult(table=table, written=winners.count())


def upsert(target: DataFrame, source: DataFrame, entity: Entity, now: datetime) -> DataFrame:
    """Insert new keys and replace every column of matched keys, without version checks.

    ``source`` already has the curated columns except ``updated_at``.
    """
    src = source.withColumn("updated_at", ntz_literal(now)).select(*entity.curated_columns)
    kept = target.join(src.select(F.col(entity.key).alias("_sid")),
                       target[entity.key] == F.col("_sid"), "left_anti")
    return kept.select(*entity.curated_columns).unionByName(src)


# ---------------------------------------------------------------------------
# Many batches at once.
# ---------------------------------------------------------------------------

@dataclass
class BackfillResult:
    table: DataFrame
    skipped: DataFrame        # batch_id, reason
    invalid_rows: DataFrame   # staged rows with a null or malformed batch id


def failing_batches(valid: DataFrame, target: DataFrame, entity: Entity) -> DataFrame:
    """Batches whose own merge would fail, with the reason: (batch_id, reason).

    A batch fails when it stages a null id, or when the row it would write for
    some id is too long or has an unreadable time.  A staged row is written unless the target already
    holds a newer version; earlier batches never hold a newer one, so only the
    starting target matters.  Only (batch, id) groups containing such a
    row are ranked, so the common, clean case costs a filter, not a window.
    """
    key, ver = entity.key, entity.version
    null_ids = (valid.where(F.col(key).isNull())
                .select(F.col(ver).alias("batch_id"), F.lit("null id").alias("reason")))
    broken = length_violation(entity) | unreadable_time()
    suspects = valid.where(F.col(key).isNotNull() & broken).select(key, ver).distinct()
    groups = valid.join(suspects, [key, ver], "left_semi")
    best = top1_per_key(groups, [key, ver], order_by(entity.tie_break)).where(broken)
    tver = target.select(F.col(key).alias("_tid"), F.col(ver).alias("_tver"))
    written = best.join(tver, best[key] == tver["_tid"], "left").where(
        F.col("_tver").isNull() | (F.col("_tver") <= F.col(ver)))
    reasons = F.array(F.when(length_violation(entity), "value longer than its limit"),
                      F.when(unreadable_time(), "unreadable creation time"))
    written = written.select(F.col(ver).alias("batch_id"), F.explode(F.array_compact(reasons)).alias("reason"))
    return (null_ids.unionByName(written).groupBy("batch_id")
            .agg(F.array_join(F.array_sort(F.collect_set("reason")), "; ").alias("reason")))


def _prepared_target(target: DataFrame, entity: Entity) -> DataFrame:
    cols = [c for c in entity.curated_columns if c not in ("created_at", "updated_at")]
    return target.select(*cols, F.lit(None).cast("string").alias("_ctext"),
                         F.col("created_at").alias("_cts"), F.col("updated_at"),
                         F.lit(1).alias("_src"))


def _prepared_staged(staged: DataFrame, entity: Entity) -> DataFrame:
    cols = [c for c in entity.curated_columns if c not in ("created_at", "updated_at")]
    return staged.select(*cols, F.col("created_at").alias("_ctext"),
                         F.lit(None).cast("timestamp_ntz").alias("_cts"),
                         F.lit(None).cast("timestamp_ntz").alias("updated_at"),
                         F.lit(0).alias("_src"))


def _rank_newest(target: DataFrame, staged: DataFrame, entity: Entity, now: datetime) -> DataFrame:
    both = _prepared_target(target, entity).unionByName(_prepared_staged(staged, entity))
    orders = ([F.col(entity.version).desc_nulls_last(), F.col("_src").asc()]
              + order_by(entity.tie_break, {"created_at": "_ctext"}))
    best = top1_per_key(both, [entity.key], orders)
    from_stage = F.col("_src") == 0
    best = cut_to_limits(best, entity, when=from_stage)
    best = (best.withColumn("created_at", F.when(from_stage, parse_created_at("_ctext"))
                            .otherwise(F.col("_cts")))
            .withColumn("updated_at", F.when(from_stage, ntz_literal(now))
                        .otherwise(F.col("updated_at"))))
    return best.select(*[F.col(f.name).cast(f.dataType) for f in entity.curated.fields])


def newest_wins(target: DataFrame, staged: DataFrame, entity: Entity, now: datetime) -> DataFrame:
    """Union target and staged rows and keep, per id, the newest version.

    Order: version descending (nulls last), staged before target at equal
    version, then the entity's tie-break.  Staged winners are converted to the
    curated form; target winners pass through unchanged.  One shuffle by id.
    """
    return _rank_newest(target, staged, entity, now)


def backfill(target: DataFrame, staged: DataFrame, entity: Entity, now: datetime) -> BackfillResult:
    """Merge every valid staged batch at once, equal to merging them in ascending order.

    Batches whose own merge would fail are skipped (listed with the reason);
    rows with a null or malformed batch id are left out (listed too).  One
    shuffle by id ranks target and staged rows together.
    """
    valid = staged.where(is_batch_id(entity.version))
    invalid = staged.where(~is_batch_id(entity.version))
    skipped, _ = write_and_read(failing_batches(valid, target, entity), f"skipped_{entity.name}")
    kept = valid.join(skipped.select(F.col("batch_id").alias(entity.version)), entity.version, "left_anti")
    return BackfillResult(table=newest_wins(target, kept, entity, now), skipped=skipped, invalid_rows=invalid)
