"""Search texts for many terms at once.

A text can only contain a term as a whole word if it contains the term's first
run of letters, digits and underscores as a whole run.  So terms and texts
meet in one join on such runs, and only texts that share one are searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import WORD_CHAR

NOT_WORD_CHAR = r"[^\p{L}\p{N}_]"


def folded(c: Column) -> Column:
    """Case folded at least as far as a search that ignores case does."""
    return F.lower(F.translate(F.upper(F.translate(c, "ẞ", "ß")), "İ", "I"))


def _contains(text: Column, term: Column) -> Column:
    """Whether a text has a term literally as a whole word, ignoring case."""
    literal = F.concat(F.lit(r"\Q"), F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.regexp_like(text, F.concat(F.lit(f"(?iu)(?<!{WORD_CHAR})"), literal, F.lit(f"(?!{WORD_CHAR})")))


def tag_terms(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """term and id of every post (id, text) that contains a term, once each.

    Each term finds what ``matches_term`` finds for it alone.  Null and empty
    terms find nothing.  A term without letters and digits is looked up by its
    first character.
    """
    terms = terms.select("term").where("term != ''").distinct()
    run = F.regexp_extract("term", f"{WORD_CHAR}+", 0)
    terms = terms.withColumn("part", folded(F.when(run != "", run).otherwise(F.substring("term", 1, 1))))
    parts = F.regexp_extract_all("text", F.lit(f"{WORD_CHAR}+"), 0)
    if not terms.where(~F.col("part").rlike(WORD_CHAR)).isEmpty():
        parts = F.concat(parts, F.regexp_extract_all("text", F.lit(NOT_WORD_CHAR), 0))
    found = posts.select("id", F.explode(F.array_distinct(F.transform(parts, folded))).alias("part"))
    candidates = found.join(terms, "part").select("term", "id")
    return candidates.join(posts.select("id", "text"), "id").where(_contains(F.col("text"), F.col("term"))).select("term", "id")
