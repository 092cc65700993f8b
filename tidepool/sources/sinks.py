"""Writers: batch folders, snapshot versions, JSON lines, CSV and JDBC.

Nothing here deletes data it did not write in the same run.  Replacing a
folder means writing the new files next to it and swapping by rename; the
replaced files move to a ``_superseded`` folder (ignored by Spark's partition
discovery) for a retention job to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import path_exists, rename_path
from tidepool.sources.tables import next_version_path

# CSV options that make a write/read round trip lossless: quotes escaped by
# doubling, null written as \N (so an empty string stays empty), blanks kept,
# multi-line values allowed, timestamps to the microsecond; empty strings are
# written quoted (the writer default), so they never read back as null.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def _swap_in(spark: SparkSession, incoming: str, target: str) -> None:
    parent, name = target.rstrip("/").rsplit("/", 1)
    if path_exists(spark, target):
        rename_path(spark, target, f"{parent}/_superseded/{name}-{uuid.uuid4().hex[:12]}")
    if not rename_path(spark, incoming, target):
        raise RuntimeError(f"could not move {incoming} to {target}")


def replace_folder(spark: SparkSession, df: DataFrame, target: str, fmt: str = "parquet",
                   files: int | None = None, options: dict | None = None) -> str:
    """Write ``df`` as the whole content of ``target``, swapped in by rename.

    ``files`` caps the number of output files (``coalesce``); by default the
    write stays as parallel as the data.
    """
    parent = target.rstrip("/").rsplit("/", 1)[0]
    incoming = f"{parent}/_incoming/{uuid.uuid4().hex}"
    out = df.coalesce(files) if files else df
    writer = out.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(incoming)
    _swap_in(spark, incoming, target)
    return target


def write_batch(spark: SparkSession, df: DataFrame, root: str, batch_id: str,
                files: int | None = None) -> str:
    """Replace one batch folder ``<root>/exported_date=<batch>``; other batches stay."""
    return replace_folder(spark, df, f"{root.rstrip('/')}/exported_date={batch_id}", files=files)


def write_version(spark: SparkSession, df: DataFrame, table_root: str, label: str, partition: str | None = None) -> str:
    """Write ``df`` as a new complete version of a snapshot table, in folders by ``partition`` if given; returns its path."""
    path = next_version_path(spark, table_root, label)
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(partition) if partition else writer).parquet(path)
    return path


def write_json_lines(spark: SparkSession, bodies: DataFrame, target: str, files: int | None = 1) -> str:
    """Write a single string column as JSON lines (non-ASCII kept as is) into ``target``."""
    col = bodies.columns[0]
    return replace_folder(spark, bodies.select(F.col(col).alias("value")), target, fmt="text", files=files)


def write_csv(spark: SparkSession, df: DataFrame, target: str, files: int | None = None) -> str:
    """Replace ``target`` with CSV files with a header, readable back losslessly."""
    # A text that looks like the null mark gets one more backslash.
    marked = {c: F.when(F.col(c).rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c, t in df.dtypes if t == "string"}
    return replace_folder(spark, df.withColumns(marked), target, fmt="csv", files=files, options=CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema."""
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    return df.withColumns({c: F.when(F.col(c).rlike(r"^\\\\+N$"), F.substring(c, 2, 2**31 - 1)).otherwise(F.col(c))
                           for c, t in df.dtypes if t == "string"})


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               batchsize: int = 10_000, num_partitions: int | None = None,
               truncate: bool = False) -> None:
    """Replace a whole database table with ``df``.

    Credentials come from the caller in ``properties`` and are never logged.
    ``truncate`` keeps the table definition and only empties it.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.mode("overwrite")
     .option("batchsize", str(batchsize))
     .option("truncate", "true" if truncate else "false")
     .jdbc(url, table, properties=properties))
