"""Quality rules per document, and verdicts per host learned from how often its documents fail.

Everything is a Spark expression over arrays of one document's words and
lines, so a document is judged where it is read.  Only (host, failures)
counts are shuffled, and they are combined before the shuffle, so a host with
a third of all documents costs no more than any other.

Odd input: a null or blank text has no words and fails.  A null host is a host
of its own.  Repeated rows are judged alike and each counts for its host.  An
empty table gives an empty result.  Columns other than those named are ignored
by ``quality_verdicts`` and kept untouched by ``keep_good``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.rows import numbered_rows
from tidepool.session import write_and_read

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED = 50          # percent of words inside repeated three-word windows
MAX_SYMBOLS_PER_WORD = 0.5
MAX_HOST_FAILURES = 0.8    # a host whose shrunk failure rate is above this is rejected whole


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def words(text: Column) -> Column:
    """Runs of characters that are not ASCII white space; none for a null or blank text."""
    trimmed = F.btrim(_text(text), F.lit(BLANKS))
    return F.filter(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _windows(hashes: Column) -> Column:
    """(hash, start) of every window of three words."""
    n = F.size(hashes)
    pairs = F.zip_with(hashes, F.slice(hashes, 2, n), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, F.slice(hashes, 3, n), lambda ab, c: F.xxhash64(ab, c))
    return F.slice(triples, 1, F.greatest(n - 2, F.lit(0)))


def _repeated_starts(windows: Column) -> Column:
    """Ascending starts of the windows that occur at least twice."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = F.zip_with(placed, F.slice(placed, 2, F.size(placed)),
                      lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    return F.sort_array(F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull()))))


def _measured(rows: DataFrame) -> DataFrame:
    """The columns of ``rows``, of which ``doc`` is a document's whole row, with its measures beside them."""
    text = _text(F.col("doc.text"))
    d = rows.withColumns({
        "_lines": F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""),
        "_hashes": F.transform(words(F.col("doc.text")), lambda w: F.xxhash64(w))})
    d = d.withColumn("_windows", _windows(F.col("_hashes")))
    # Positions are needed only where some window repeats.
    d = d.withColumn("_starts", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
                                       _repeated_starts(F.col("_windows"))))
    # Each repeated window covers three words, less those the next one covers.
    covered = F.zip_with("_starts", F.slice("_starts", 2, F.size("_starts")),
                         lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    d = d.select(
        *rows.columns, F.size("_hashes").cast("long").alias("n_words"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (d.withColumn("base_failed", base)
            .withColumn("failed", base | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))))


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """``host``, ``n_docs``, ``n_failed`` and ``rate``: failures shrunk towards what hosts usually have.

    ``measured`` has the ``host`` and ``failed`` of every document.  The prior
    is a beta distribution fitted by moments to the hosts' own rates.  A host
    with few documents stays near the prior's mean; one with many is judged by
    its own.
    """
    counts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    m = counts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"),
                   F.avg(1 / F.col("n_docs")).alias("per_doc")).first()
    mean = min(max(m["mean"] or 0.0, 1e-3), 1 - 1e-3)
    # Part of the spread is chance: a rate from n documents varies by mean * (1 - mean) / n.
    spread = max((m["var"] or 0.0) - mean * (1 - mean) * (m["per_doc"] or 0.0), 1e-6)
    strength = max(mean * (1 - mean) / spread - 1, 1.0)
    return counts.withColumn("rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def _judged(rows: DataFrame, host: str, columns: list[str]) -> DataFrame:
    """``columns`` of the measured documents and ``kept``.  Texts are measured once: both uses read a table."""
    measured, _ = write_and_read(_measured(rows).select(*columns, "failed", F.col(f"doc.`{host}`").alias("host")), "measures")
    bad = host_failure_rates(measured).where(F.col("rate") > MAX_HOST_FAILURES).select(F.col("host").alias("bad"), F.lit(True).alias("out"))
    return (measured.join(bad, F.col("host").eqNullSafe(F.col("bad")), "left")
            .withColumn("kept", ~F.col("failed") & F.col("out").isNull()))


def quality_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict of every document of ``docs`` (doc_id, text and the host column).

    n_words; word_chars (characters inside words); n_symbols; n_dup_lines
    (lines with a word that equal an earlier line); n_repeat_words (words
    inside three-word windows that the text has twice or more, the first one
    included); base_failed (too short or too repetitive); kept (broke no rule,
    and its host isn't one that mostly fails).
    """
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return _judged(rows, host, ["doc.doc_id", *columns]).select("doc_id", *columns, "kept")


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` whose verdict is to keep them, columns unchanged."""
    # Only keys are written beside the measures, not a second copy of all texts.
    rows = numbered_rows(docs)
    kept = _judged(rows, host, ["row"]).where("kept").select("row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
