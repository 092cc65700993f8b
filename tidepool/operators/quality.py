"""Constraint reports and landing validation.

Parquet enforces neither primary keys nor ``NOT NULL`` nor ``VARCHAR(n)``, so
the curated tables' declared constraints are checked explicitly and reported
as violation rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.schemas import Entity
from tidepool.sources.bronze import CorruptLineError, with_page


def check_keys(tables: dict[str, DataFrame], key: str = "id", stamp: str = "updated_at") -> DataFrame:
    """Null ids, repeated ids and rows lacking ``updated_at``, per table.

    Output columns: tbl, problem, id, n_rows.  Each check is one aggregation
    that combines partially before its shuffle.
    """
    out = None
    for name, df in tables.items():
        d = df.select(key, stamp)
        nulls = (d.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("n_rows"))
                 .where(F.col("n_rows") > 0)
                 .select(F.lit(name).alias("tbl"), F.lit("null_id").alias("problem"),
                         F.lit(None).cast("string").alias("id"), "n_rows"))
        dups = (d.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") > 1)
                .select(F.lit(name).alias("tbl"), F.lit("duplicate_id").alias("problem"),
                        F.col(key).alias("id"), "n_rows"))
        stamps = (d.where(F.col(stamp).isNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
                  .select(F.lit(name).alias("tbl"), F.lit("null_updated_at").alias("problem"),
                          F.col(key).alias("id"), "n_rows"))
        part = nulls.unionByName(dups).unionByName(stamps)
        out = part if out is None else out.unionByName(part)
    return out


def check_lengths(tables: dict[str, tuple[DataFrame, Entity]]) -> DataFrame:
    """One row per value longer than its limit after cutting trailing spaces.

    Output columns: tbl, id, col, length (characters after the cut).
    """
    out = None
    for name, (df, entity) in tables.items():
        cells = F.array(*[F.struct(F.lit(c).alias("col"), F.char_length(F.rtrim(F.col(c))).alias("length"),
                                   F.lit(n).alias("limit")) for c, n in entity.limits])
        part = (df.select(F.col(entity.key).alias("id"), F.explode(cells).alias("c"))
                .where(F.col("c.length") > F.col("c.limit"))
                .select(F.lit(name).alias("tbl"), "id", F.col("c.col").alias("col"),
                        F.col("c.length").cast("bigint").alias("length")))
        out = part if out is None else out.unionByName(part)
    return out


def quarantine(spark: SparkSession, lines: DataFrame, quarantine_root: str, strict: bool = False) -> DataFrame:
    """Write every corrupt landed line to ``<root>/exported_date=<batch>/`` and return them.

    With ``strict`` the job fails on the first corrupt line instead.  The
    readable lines are what flattening reads (:func:`readable_pages`).
    """
    cols = lines.columns
    bad = with_page(lines).where(~F.col("ok")).select(*cols)
    if strict:
        first = bad.select("exported_date", "file_name", "line_no").limit(1).collect()
        if first:
            r = first[0]
            raise CorruptLineError(f"corrupt landed line: batch {r['exported_date']} "
                                   f"file {r['file_name']} line {r['line_no']}")
    bad.write.mode("errorifexists").partitionBy("exported_date").parquet(quarantine_root)
    return spark.read.schema(lines.schema).parquet(quarantine_root).select(*cols)
