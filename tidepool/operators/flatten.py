"""Flatten nested pages into flat entity rows.

``inline`` explodes an array of structs straight into columns (explode and
struct expansion fused into one Generate), keeping duplicates and giving no row
for a null or empty array.  The projection after it names only the fields an
entity needs, so nested column pruning reaches the generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.schemas import POSTS, USERS, Entity
from tidepool.sources.bronze import readable_pages


def explode_array(df: DataFrame, path: str, alias: str = "e") -> DataFrame:
    """One row per element of the array at ``path``; null or empty arrays give none."""
    return df.select("*", F.explode(F.col(path)).alias(alias))


def expand_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Turn each field of a struct column into a top-level column."""
    return df.select(f"{struct_col}.*")


def project_nested(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Keep listed (name, dotted path) columns in order; a path takes its name."""
    return df.select(*[F.col(p).alias(n) for n, p in columns])


def flatten_entities(df: DataFrame, array_path: str, columns: list[tuple[str, str]],
                     keep: list[str] | None = None) -> DataFrame:
    """Array at ``array_path`` -> one flat row per element with ``columns``.

    ``keep`` lists parent columns carried along (for instance the batch id).
    """
    keep = keep or []
    exploded = df.select(*keep, F.explode(F.col(array_path)).alias("_e"))
    return exploded.select(*keep, *[F.col(f"_e.{p}").alias(n) for n, p in columns])


def _entity_rows(pages: DataFrame, entity: Entity, batch: Column) -> DataFrame:
    exploded = pages.select(batch.alias("processed_at"),
                            F.explode(F.col(f"page.{entity.array_path}")).alias("_e"))
    cols = {n: F.col(f"_e.{p}") for n, p in entity.fields}
    cols["processed_at"] = F.col("processed_at")
    return exploded.select(*[cols[c].cast(entity.silver[c].dataType).alias(c)
                             for c in entity.silver_columns])


def extract_entity(lines: DataFrame, entity: Entity, batch_id: str | None = None,
                   strict: bool = False) -> DataFrame:
    """Landed lines -> silver rows of ``entity``.

    ``processed_at`` is ``batch_id`` when given, else each line's
    ``exported_date``.  Corrupt lines give nothing (or fail with ``strict``).
    """
    pages = readable_pages(lines, strict=strict)
    batch = F.lit(batch_id) if batch_id is not None else F.col("exported_date")
    return _entity_rows(pages, entity, batch)


def extract_posts(lines: DataFrame, batch_id: str | None = None, strict: bool = False) -> DataFrame:
    """``data[]`` of every readable page -> one silver post row per element."""
    return extract_entity(lines, POSTS, batch_id, strict)


def extract_users(lines: DataFrame, batch_id: str | None = None, strict: bool = False) -> DataFrame:
    """``includes.users[]`` of every readable page -> one silver user row per element."""
    return extract_entity(lines, USERS, batch_id, strict)


def stamp_batch(df: DataFrame, batch_id: str, column: str = "processed_at") -> DataFrame:
    """Append the batch id as a constant string column."""
    return df.withColumn(column, F.lit(batch_id))
