"""Landed ("bronze") search pages: validation and parsing.

A landed line is readable when its body is exactly one JSON object (checked
with Spark's strict VARIANT parser).  Readable bodies are decoded with the
declared page schema, so a missing field is null, an unexpected field is
ignored and an empty page simply has no posts.  Nothing is inferred from the
data, so a sparse batch cannot break the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.schemas import FEED_LINES, PAGE


# White space JSON allows around a value.
JSON_BLANKS = " \t\r\n"


class CorruptLineError(RuntimeError):
    """Raised in strict mode when a landed line is not a readable page."""


def _sealed(body: Column) -> Column:
    """``body`` and its own hash, parsed together as an array.

    The parser stops after the first value of a text.  If the hash is the second
    element, nothing but one value can stand before it.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), F.xxhash64(body), F.lit("]")))


def readable(body: Column | str) -> Column:
    """True when ``body`` (after outer white space) is exactly one JSON object."""
    body = F.col(body) if isinstance(body, str) else body
    whole = F.try_variant_get(_sealed(body), "$[1]", "bigint") == F.xxhash64(body)
    return F.coalesce(whole & F.ltrim(body, F.lit(JSON_BLANKS)).startswith("{"), F.lit(False))


def with_page(lines: DataFrame, keep_variant: bool = False) -> DataFrame:
    """Add ``ok`` (readable) and ``page`` (struct of the page schema, null if corrupt).

    Validity comes from a strict parse into a VARIANT; the page itself is
    read by ``from_json`` straight into the declared schema, which decodes
    only the fields the plan uses and is several times faster than reading
    fields back out of the variant.  ``keep_variant`` keeps the parsed
    variant as ``_v`` for jobs that walk arbitrary fields.
    """
    # A repeated key is valid JSON; its last value counts, as in from_json.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    out = lines.withColumn("ok", readable("body"))
    out = out.withColumn("page", F.when(F.col("ok"), F.from_json(F.col("body"), PAGE)))
    if keep_variant:
        out = out.withColumn("_v", F.try_variant_get(_sealed(F.col("body")), "$[0]", "variant"))
    return out


def readable_pages(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Readable lines with their parsed ``page``; corrupt lines are left out.

    With ``strict`` the job fails on the first corrupt line instead (checked
    with one pass over the lines before anything downstream runs).
    """
    parsed = with_page(lines)
    if strict:
        bad = parsed.where(~F.col("ok")).select("exported_date", "file_name", "line_no").limit(1).collect()
        if bad:
            b = bad[0]
            raise CorruptLineError(
                f"corrupt landed line: batch {b['exported_date']} file {b['file_name']} line {b['line_no']}")
    return parsed.where(F.col("ok")).drop("ok")


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """The landed lines that are not readable pages, columns unchanged."""
    cols = lines.columns
    return with_page(lines).where(~F.col("ok")).select(*cols)


def read_landed_json(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Scan a folder of JSON-lines page files: one nested row per readable page, with the folder's partition columns.

    The declared page schema is used, so fields missing from a sparse batch are
    null.  A corrupt line is no page and has no row; with ``strict`` it fails
    the job that reads it.
    """
    pages = with_page(spark.read.text(path).withColumnRenamed("value", "body"))
    if strict:
        corrupt = F.raise_error(F.concat(F.lit("corrupt landed line: "), F.substring("body", 1, 80)))
        pages = pages.withColumn("page", F.when(F.col("ok"), F.col("page")).otherwise(corrupt.cast(PAGE)))
    else:
        pages = pages.where("ok")
    return pages.select("page.*", *[c for c in pages.columns if c not in ("body", "ok", "page")])


def lines_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build landed lines from (exported_date, file_name, line_no, body) tuples."""
    return spark.createDataFrame(rows, FEED_LINES)
