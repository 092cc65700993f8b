"""Landing search pages as JSON-lines files, one file per batch folder.

The landing layout is ``<root>/exported_date=<batch>/search_<yyyyMMdd>.json``
with one page per line, in line order.  All batches are written by one job
(one task per batch, so one file per folder) and each folder is swapped in
whole, so a rerun of a batch replaces it and leaves the others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import list_dir, path_exists, rename_path
from tidepool.sources.sinks import _swap_in


def land_pages(spark: SparkSession, lines: DataFrame, bronze_root: str) -> list[str]:
    """Write each batch's bodies, in line order, to its folder; returns the batches written."""
    incoming = f"{bronze_root}/_incoming/{uuid.uuid4().hex}"
    (lines.select("exported_date", "line_no", "body")
     .repartition("exported_date").sortWithinPartitions("exported_date", "line_no")
     .select("exported_date", F.col("body").alias("value"))
     .write.mode("errorifexists").partitionBy("exported_date").text(incoming))
    written = []
    for name in list_dir(spark, incoming):
        if not name.startswith("exported_date="):
            continue
        batch = name.split("=", 1)[1]
        folder = f"{incoming}/{name}"
        parts = [p for p in list_dir(spark, folder) if p.startswith("part-")]
        for i, part in enumerate(parts):
            suffix = "" if len(parts) == 1 else f"_{i}"
            rename_path(spark, f"{folder}/{part}", f"{folder}/search_{batch[:8]}{suffix}.json")
        _swap_in(spark, folder, f"{bronze_root}/{name}")
        written.append(batch)
    return written


def read_landed_lines(spark: SparkSession, bronze_root: str, batches: list[str]) -> DataFrame:
    """Read landed files back as (exported_date, file_name, body)."""
    paths = [f"{bronze_root}/exported_date={b}" for b in batches if path_exists(spark, f"{bronze_root}/exported_date={b}")]
    if not paths:
        return spark.createDataFrame([], "exported_date string, file_name string, body string")
    df = spark.read.option("basePath", bronze_root).text(paths)
    return df.select(F.col("exported_date").cast("string").alias("exported_date"),
                     F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
