"""Erase users from landed pages, silver and curated tables.

A page keeps every field that is not erased, also those that no table holds:
it is opened as a VARIANT, loses only the elements in question, and is encoded
again.  Untouched bodies are not even decoded for writing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources import sinks
from tidepool.sources.bronze import with_page


class ErasureIncomplete(RuntimeError):
    """A written table still holds a post or profile of an erased user."""


def _line_key() -> Column:
    # Lines that share a key by chance only get each other's users to look for, which changes nothing.
    return F.xxhash64("exported_date", "file_name", "line_no")


def _elements(path: str) -> Column:
    return F.try_variant_get("_v", path, "array<variant>")


def _page_users(parsed: DataFrame) -> DataFrame:
    """line and each user id that a readable page names as an author or in a profile."""
    def ids(path: str, id_path: str) -> Column:
        found = F.transform(_elements(path), lambda e: F.try_variant_get(e, id_path, "string"))
        return F.coalesce(found, F.array().cast("array<string>"))

    named = [ids("$.data", "$.author_id"), ids("$.includes.users", "$.id")]
    return parsed.where("ok").select("line", F.explode(F.concat(*named)).alias("id"))


def _corrupt_parts(parsed: DataFrame, lengths: list[int]) -> DataFrame:
    """line and every part of a corrupt line that is as long as some user id."""
    def parts(n: int) -> Column:
        starts = F.when(F.length("body") >= n, F.sequence(F.lit(1), F.length("body") - n + 1))
        return F.coalesce(F.transform(starts, lambda i: F.substring(F.col("body"), i, F.lit(n))), F.array().cast("array<string>"))

    return parsed.where("NOT ok").select("line", F.explode(F.array_distinct(F.concat(*map(parts, lengths)))).alias("id"))


def _kept(path: str, id_path: str) -> Column:
    """The elements of an array of a page whose user is not among ``gone``."""
    return F.filter(_elements(path),
                    lambda e: ~F.coalesce(F.array_contains("gone", F.try_variant_get(e, id_path, "string")), F.lit(False)))


def erase_from_pages(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Landed lines without the posts and profiles of ``users`` (column ``id``), and how many each lost.

    A page that loses nothing keeps its body byte for byte; one that loses all
    its posts stays.  A corrupt line that contains an id anywhere is dropped,
    as nobody can tell what it says of that user.  Null ids erase nothing.
    """
    users = users.select("id").where("id IS NOT NULL").distinct()
    parsed = with_page(lines.select("exported_date", "file_name", "line_no", "body", _line_key().alias("line")), keep_variant=True)
    # A handful of values: ids have few different lengths.
    lengths = sorted(r[0] for r in users.select(F.length("id")).distinct().collect())
    named = _page_users(parsed)
    if lengths:
        named = named.unionByName(_corrupt_parts(parsed, lengths))
    found = named.join(users, "id", "left_semi").groupBy("line").agg(F.collect_set("id").alias("gone"))
    out = parsed.drop("page").join(found, "line", "left").where(F.col("ok") | F.col("gone").isNull())
    out = out.withColumns({"posts": _kept("$.data", "$.author_id"), "profiles": _kept("$.includes.users", "$.id")})

    def lost(path: str, kept: str) -> Column:
        return F.when(F.col("gone").isNotNull() & F.col(kept).isNotNull(), F.size(_elements(path)) - F.size(kept)).otherwise(0).cast("bigint")

    out = out.withColumns({"posts_removed": lost("$.data", "posts"), "users_removed": lost("$.includes.users", "profiles")})

    def replaced(fields: Column, name: str, value: Column, when: Column) -> Column:
        return F.transform_values(fields, lambda k, x: F.when((k == name) & when, value).otherwise(x))

    includes = F.try_variant_get("_v", "$.includes", "map<string,variant>")
    includes = replaced(includes, "users", F.to_variant_object("profiles"), F.lit(True))
    page = replaced(F.expr("cast(_v AS map<string,variant>)"), "data", F.to_variant_object("posts"), F.col("posts_removed") > 0)
    page = replaced(page, "includes", F.to_variant_object(includes), F.col("users_removed") > 0)
    changed = F.col("posts_removed") + F.col("users_removed") > 0
    return out.select("exported_date", "file_name", "line_no", "posts_removed", "users_removed",
                      F.when(changed, F.to_json(page)).otherwise(F.col("body")).alias("body"))


def erase_users(spark: SparkSession, users: DataFrame, lines: DataFrame, tables: dict[str, tuple[DataFrame, str]],
                lake_root: str) -> DataFrame:
    """Erase ``users`` from every store, each written as a complete new version; returns the landed lines.

    ``tables`` maps names to a table and the column that names its user.
    Raises :class:`ErasureIncomplete` if a written store still holds one.
    """
    users = users.select("id").where("id IS NOT NULL").distinct()
    path = sinks.write_version(spark, erase_from_pages(lines, users), f"{lake_root}/landed", "erased")
    pages = spark.read.parquet(path)
    parsed = with_page(pages.withColumn("line", _line_key()), keep_variant=True)
    left = {"landed pages": _page_users(parsed).join(users, "id", "left_semi")}
    for name, (table, column) in tables.items():
        erased = users.select(F.col("id").alias("_erased"))
        rest = table.join(erased, table[column] == erased["_erased"], "left_anti")
        written = spark.read.schema(table.schema).parquet(sinks.write_version(spark, rest, f"{lake_root}/{name}", "erased"))
        left[name] = written.join(erased, written[column] == erased["_erased"], "left_semi")
    unfinished = [name for name, rows in left.items() if not rows.isEmpty()]
    if unfinished:
        raise ErasureIncomplete(f"users are left in {', '.join(unfinished)}")
    return pages
