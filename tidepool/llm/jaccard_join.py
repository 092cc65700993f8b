"""Documents whose word 5-grams are nearly the same, by an exact set-similarity join.

A document is the set of its five-word shingles.  Sets are indexed by their
first shingles in one global order, rare ones first: similar sets must share
one of those.  List entries carry the shingle's position, so pairs whose
remaining shingles cannot suffice are skipped, and sets that are similar to one
another share their answers (``similar_sets``).  Equal sets are compared once.

Odd input: without words or text a document has an empty set and no links; with
fewer than five words the whole sequence is its one shingle.  Repeated rows
share a class.  Null ids stand for one document.  An empty table gives an empty
result; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.similar_sets import PARITY_BITS, differing_bits, keep_wanted, parity_bits, shared_lists, similar_classes
from tidepool.session import remove_own, write_and_read

WORDS = 5
PERCENT = 80
#: How many of the most frequent shingles are put last in the order.  Any order
#: gives the same result; a shorter list only makes index lists longer.
ORDERED = 2_000_000
COUNTED_AT_ONCE = 4_000_000
#: Documents whose sets a task holds at once.
SETS_AT_ONCE = 1000
#: Enough to tell documents of four thousand words apart without their sets.
SET_BITS = 2048

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles; A-Z are lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = max(len(words) - WORDS + 1, 1)
    out = np.full(n, min(len(words), WORDS), dtype=np.uint64)
    for k in range(min(len(words), WORDS)):
        out = (out ^ h[k:k + n]) * _MIX[k]
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _count_frequent(batches):
    """Shingles that different sets of a slice of documents share, with their counts there."""
    def counted(sets):
        values, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
        often = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["token", "n"])

    held, size = {}, 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            s = shingles(text)
            key = xxhash.xxh3_128_digest(s.tobytes())
            size += 0 if key in held else len(s)
            held[key] = s
            if size > COUNTED_AT_ONCE:
                yield counted(held)
                held, size = {}, 0
    if held:
        yield counted(held)


def _prefixes(frequent):
    """Size, identity and first shingles of each set; frequent ones come last, by count."""
    def run(batches):
        tokens, ranks = frequent.value
        for batch in batches:
            for at in range(0, batch.num_rows, SETS_AT_ONCE):
                part, rows = batch.slice(at, SETS_AT_ONCE), []
                for text in part.column(1).to_pylist():
                    s = shingles(text)
                    n, key, bits = len(s), xxhash.xxh3_128_digest(s.tobytes()), parity_bits(s, SET_BITS)
                    if len(tokens):
                        at_token = np.minimum(np.searchsorted(tokens, s), len(tokens) - 1)
                        s = s[np.lexsort((s, np.where(tokens[at_token] == s, ranks[at_token], 0)))]
                    # Of two similar sets, one shares at least this share of the other.
                    needed = -(-PERCENT * n // 100)
                    rows.append((n, key, s[:n - needed + 1 if n else 0].view(np.int64), bits))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
                     *[pa.array([r[c] for r in rows], pa.list_(pa.int64())) for c in (2, 3)]], ["doc_id", "n", "key", "first", "bits"])
    return run


def _sets(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, SETS_AT_ONCE):
            part = batch.slice(at, SETS_AT_ONCE)
            sets = [shingles(t).view(np.int64) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "set"])


def plausible_pairs(pairs: DataFrame, known: DataFrame, n_bits: int = PARITY_BITS) -> DataFrame:
    """``pairs`` (``a``, ``b``) but for those whose ``bits`` and ``size`` in ``known`` prove that they are not similar."""
    x, y = (known.select(F.col("id").alias(i), F.struct("size", "bits").alias(s)) for i, s in (("a", "x"), ("b", "y")))
    return (pairs.join(x, "a").join(y, "b").where(differing_bits(F.col("x.bits"), F.col("y.bits"), n_bits) <= _max_differing("x", "y"))
            .select("a", "b").distinct())


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets (``id``, ``set``) have enough in common."""
    x, y = (sets.select(F.col("id").alias(i), F.col("set").alias(s)) for i, s in (("a", "x"), ("b", "y")))
    enough = (100 + PERCENT) * F.size(F.array_intersect("x", "y")) >= PERCENT * (F.size("x") + F.size("y"))
    return pairs.join(x, "a").join(y, "b").where(enough).select("a", "b").distinct()


def _may_match(x: str, y: str) -> F.Column:
    """Sizes are close enough, and enough shingles follow the shared one's positions."""
    nx, ny = F.col(f"{x}.size"), F.col(f"{y}.size")
    rest = F.least(nx - F.col(f"{x}.at"), ny - F.col(f"{y}.at"))
    # The shared shingle need not be the first one: those before it may be shared too.
    most = rest + F.least(f"{x}.at", f"{y}.at")
    return ((100 * F.least(nx, ny) >= PERCENT * F.greatest(nx, ny))
            & ((100 + PERCENT) * most >= PERCENT * (nx + ny)))


def _max_differing(x: str, y: str) -> F.Column:
    """Shingles that only one of two similar sets can have, at most."""
    return F.expr(f"(100 - {PERCENT}) * ({x}.size + {y}.size) / (100 + {PERCENT})")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id: the least doc_id reachable by links, itself included.

    Two documents are linked when their sets' intersection is at least
    ``PERCENT`` percent of their union.
    """
    spark = docs.sparkSession
    d = docs.select(F.col("doc_id").cast("long"), "text")
    share = d.select("text").mapInArrow(_count_frequent, "token long, n long")
    found = (share.groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") > 3)
             .orderBy(F.desc("n"), "token").limit(ORDERED).toPandas())
    tokens = found["token"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(tokens)
    frequent = spark.sparkContext.broadcast((tokens[order], found["n"].to_numpy(dtype=np.int64)[order]))
    sets, _ = write_and_read(d.mapInArrow(_prefixes(frequent), "doc_id long, n long, key binary, first array<long>, bits array<long>"), "sets")
    # Equal sets have the same first shingles; any one of them can stand for all.
    own = sets.where(F.col("n") > 0).groupBy("key").agg(F.min("doc_id").alias("id"))
    once = sets.join(own.select("id", F.col("key").alias("k")), (F.col("doc_id") == F.col("id")) & (F.col("key") == F.col("k")), "left_semi")
    lists = once.select(F.col("doc_id").alias("id"), F.col("n").alias("size"), F.posexplode("first").alias("at", "token"))

    known = once.select(F.col("doc_id").alias("id"), F.col("n").alias("size"), "bits").distinct()

    def verify(pairs: DataFrame) -> DataFrame:
        # Whole sets are only fetched and shuffled for pairs that may be similar.
        pairs, pairs_path = write_and_read(plausible_pairs(pairs, known, SET_BITS), "plausible-pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        found, path = write_and_read(keep_wanted(d, F.col("doc_id"), ids).mapInArrow(_sets, "id long, set array<long>"), "shingle-sets")
        links, _ = write_and_read(similar_pairs(pairs, found), "links")
        remove_own(spark, path)
        remove_own(spark, pairs_path)
        return links

    classes = similar_classes(shared_lists(lists), _may_match, verify, known.select("id", "bits"), _max_differing, SET_BITS)
    ids = own.join(classes, F.col("id") == F.col("vertex"), "left").select("key", F.coalesce("component", "id").alias("component_id"))
    return (sets.select("doc_id", "n", "key").join(ids, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
