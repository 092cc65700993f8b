"""Ranking and top-1-per-key selection.

Top-1 per key is a ``row_number`` window followed by ``rn = 1``; Spark plans
it with a partial ``WindowGroupLimit`` before the shuffle, so a hot key is cut
down to one row per map task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.timefn import is_batch_id
from tidepool.schemas import Entity


def order_by(spec: tuple[tuple[str, bool], ...], rename: dict[str, str] | None = None) -> list[Column]:
    """(column, descending) pairs -> sort expressions with nulls last."""
    rename = rename or {}
    out = []
    for name, desc in spec:
        c = F.col(rename.get(name, name))
        out.append(c.desc_nulls_last() if desc else c.asc_nulls_last())
    return out


def top1_per_key(df: DataFrame, keys: list[str], orders: list[Column]) -> DataFrame:
    """Keep the first row of each key group under ``orders`` (a total order)."""
    w = Window.partitionBy(*keys).orderBy(*orders)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def valid_batches(staged: DataFrame, entity: Entity) -> DataFrame:
    """Rows whose batch id has the form yyyyMMdd'T'HHmmss."""
    return staged.where(is_batch_id(entity.version))


def invalid_batch_rows(staged: DataFrame, entity: Entity) -> DataFrame:
    """Rows left out because their batch id is null or malformed."""
    return staged.where(~is_batch_id(entity.version))


def latest_state(staged: DataFrame, entity: Entity) -> DataFrame:
    """One row per non-null id: the newest valid batch's best sighting."""
    rows = valid_batches(staged, entity).where(F.col(entity.key).isNotNull())
    orders = [F.col(entity.version).desc_nulls_last()] + order_by(entity.tie_break)
    return top1_per_key(rows, [entity.key], orders)


def best_per_batch(staged: DataFrame, entity: Entity) -> DataFrame:
    """One row per (id, batch): the batch's best sighting of the id."""
    return top1_per_key(staged, [entity.key, entity.version], order_by(entity.tie_break))
