"""Reading lake tables: named Parquet tables, batch folders and snapshots.

Curated tables are kept as immutable *versions*: each merge writes a complete
new folder ``v<seq>_<label>_<token>`` under the table root.  Spark's job
commit writes ``_SUCCESS`` only after every file is in place, so readers that
take the newest version holding ``_SUCCESS`` see a whole version or the
previous one, never a half-written table.  A crashed write leaves a folder
without the marker, which readers and later writers simply pass over.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool.session import list_dir, path_exists

VERSION_RE = re.compile(r"^v(\d{9})_(.*)_([0-9a-f]{12})$")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; ``columns`` prunes the scan."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_batch_folder(spark: SparkSession, root: str, batch_id: str,
                      schema: T.StructType | None = None) -> DataFrame:
    """Read one batch of a partitioned lake stage (partition pruning by path)."""
    from pyspark.sql import functions as F
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(
            [f for f in schema.fields if f.name != "exported_date"] + [T.StructField("exported_date", T.StringType())]))
    return reader.parquet(root).where(F.col("exported_date") == F.lit(batch_id))


def versions(spark: SparkSession, table_root: str) -> list[tuple[int, str, str, bool]]:
    """(seq, label, folder name, committed) of every version folder, ascending."""
    out = []
    for name in list_dir(spark, table_root):
        m = VERSION_RE.match(name)
        if m:
            done = path_exists(spark, f"{table_root}/{name}/_SUCCESS")
            out.append((int(m.group(1)), m.group(2), name, done))
    return sorted(out)


def latest_version(spark: SparkSession, table_root: str) -> tuple[int, str, str] | None:
    """(seq, label, path) of the newest committed version, or None."""
    committed = [v for v in versions(spark, table_root) if v[3]]
    if not committed:
        return None
    seq, label, name, _ = committed[-1]
    return seq, label, f"{table_root}/{name}"


def next_version_path(spark: SparkSession, table_root: str, label: str) -> str:
    """A new, unique version folder after every existing one (committed or not)."""
    existing = versions(spark, table_root)
    seq = (existing[-1][0] + 1) if existing else 1
    return f"{table_root}/v{seq:09d}_{label}_{uuid.uuid4().hex[:12]}"


def read_latest(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame | None:
    """The newest committed version of a snapshot table, or None."""
    v = latest_version(spark, table_root)
    if v is None:
        return None
    return spark.read.schema(schema).parquet(v[2])

