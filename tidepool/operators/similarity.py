"""Near-duplicate posts by MinHash locality-sensitive hashing.

Texts are normalised, split on spaces and cut into word 3-shingles.  Posts
with identical shingle sets count as one set (their pairs all have
similarity 1), so a copy-paste campaign meets others once.  Each set
gets ``bands * rows`` MinHash values from one 64-bit shingle hash and a family
of universal hash functions; sets sharing any band bucket become candidates,
and every candidate pair's exact Jaccard similarity is computed before it is
kept.  With 20 bands of 5 rows a pair at similarity 0.8 is found with
probability above 0.999.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.text import normalise_text
from tidepool.session import write_and_read

PRIME = 2_147_483_647  # 2^31 - 1
BANDS = 20
ROWS = 5
SEED = 20240101
MIX = 6_364_136_223_846_793_005  # odd; folds a band's values into one number


def _with_shingles(texts: DataFrame, size: int = 3) -> DataFrame:
    """Add ``sh``, the distinct sorted runs of ``size`` words of the normalised ``text``; texts with fewer words go.

    A generator runs once per row, so no text is split or cut again for each use.
    """
    w = texts.select("*", F.explode(F.array(F.split("text", " "))).alias("w")).where(F.size("w") >= size)
    runs = F.transform(F.sequence(F.lit(0), F.size("w") - size), lambda i: F.array_join(F.slice("w", i + 1, size), " "))
    return w.select("*", F.explode(F.array(F.array_sort(F.array_distinct(runs)))).alias("sh")).drop("w")


def shingle_sets(posts: DataFrame, size: int = 3) -> DataFrame:
    """id -> ``text`` normalised and ``sh``, its distinct sorted word ``size``-shingles (posts with enough words)."""
    texts = posts.where(F.col("id").isNotNull() & F.col("text").isNotNull()).select("id", normalise_text("text").alias("text"))
    return _with_shingles(texts, size)


def _coefficients(n: int, seed: int = SEED) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(1, PRIME), rng.randrange(0, PRIME)) for _ in range(n)]


def band_buckets(hashes: pa.ListArray, bands: int, rows: int) -> pa.ListArray:
    """One bucket number per band for each list of shingle hashes below ``PRIME``.

    A hash function ``x -> (a * x + b) mod p`` runs over all lists at once,
    and its least value in each list is a MinHash value.
    """
    starts = hashes.offsets.to_numpy()
    x, starts = hashes.flatten().to_numpy(), starts[:-1] - starts[0]
    coef = _coefficients(bands * rows)
    buckets = np.empty((len(starts), bands), dtype=np.int64)
    for band in range(bands):
        key = np.full(len(starts), band + 1, dtype=np.int64)
        for a, b in coef[band * rows:(band + 1) * rows]:
            key = key * MIX + np.minimum.reduceat((x * a + b) % PRIME, starts)
        buckets[:, band] = key
    return pa.ListArray.from_arrays(np.arange(len(starts) + 1, dtype=np.int32) * bands, buckets.ravel())


def near_duplicate_pairs(posts: DataFrame, threshold: float = 0.7, bands: int = BANDS,
                         rows: int = ROWS) -> DataFrame:
    """(id_a, id_b, sim) with id_a < id_b and exact Jaccard ``sim >= threshold``.

    Texts are hashed once and kept in the work folder with their buckets.  Most
    buckets hold one set; only sets in shared ones are paired, and only texts of
    candidate pairs are cut into shingles again.  A set is known by a digest of
    its shingles, so a campaign of identical texts adds rows, not one huge
    array; only the output pairs themselves fan out.
    """
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def buckets(hashes: pa.Array) -> pa.Array:
        return band_buckets(hashes, bands, rows)

    hashes = F.transform("sh", lambda s: F.pmod(F.xxhash64(s), F.lit(PRIME)))
    digest = F.unhex(F.sha2(F.array_join("sh", "\n"), 256))
    sets, _ = write_and_read(shingle_sets(posts).select("id", "text", digest.alias("set"), buckets(hashes).alias("buckets")), "shingle-sets")
    sets = sets.withColumn("k", F.xxhash64("set"))
    keyed = sets.select("k", F.explode("buckets").alias("bucket"))
    shared = (keyed.groupBy("bucket").agg(F.min("k").alias("lo"), F.max("k").alias("hi"))
              .where(F.col("lo") != F.col("hi")).select("bucket"))
    met, _ = write_and_read(keyed.join(shared, "bucket").distinct(), "shared-buckets")
    cand = (met.alias("l").join(met.alias("r"), "bucket").where(F.col("l.k") < F.col("r.k"))
            .select(F.col("l.k").alias("ka"), F.col("r.k").alias("kb")).distinct())
    # Only sets that share a bucket can be part of a pair.
    sh = _with_shingles(sets.join(met.select("k").distinct(), "k", "left_semi").groupBy("k", "set").agg(F.min("text").alias("text")))
    scored = (cand.join(sh.select(F.col("k").alias("ka"), F.col("set").alias("ga"), F.col("sh").alias("sa")), "ka")
              .join(sh.select(F.col("k").alias("kb"), F.col("set").alias("gb"), F.col("sh").alias("sb")), "kb")
              .select("ga", "gb", (F.size(F.array_intersect("sa", "sb"))
                                   / F.size(F.array_union("sa", "sb"))).alias("sim"))
              .where(F.col("sim") >= threshold))
    members = sets.select("id", "set")
    across = (scored.join(members.select(F.col("set").alias("ga"), F.col("id").alias("x")), "ga")
              .join(members.select(F.col("set").alias("gb"), F.col("id").alias("y")), "gb")
              .select("x", "y", "sim"))
    within = (members.alias("m1").join(members.alias("m2"), "set")
              .where(F.col("m1.id") < F.col("m2.id"))
              .select(F.col("m1.id").alias("x"), F.col("m2.id").alias("y"), F.lit(1.0).alias("sim")))
    both = across.unionByName(within)
    return both.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "sim")
