"""SimHash fingerprints: documents with much the same terms get bits that mostly agree.

Every two-word term votes on each bit with its hash, once per occurrence; the
majority sets the bit.  Votes are counted two bits to a long, so a text of any
length is one pass of generated code, combined before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
#: Of documents whose five-word shingles are 80 % alike after scattered edits, 99 % differ in no more bits
#: (half of them in 11 or fewer); unrelated documents differ in over 40.
RADIUS = 20
#: Bits of a block that a search varies.
FLIPS = 2
LANES = (1 << 32) | 1


def _terms(text: Column) -> Column:
    """(word, next word) at every word; the last word stands with null."""
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b"))


def fingerprints(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``fingerprint``: ``BITS`` bits as lower-case hexadecimal text.

    A null, empty or blank text has the single term "".  Rows with equal keys
    count as one text.  An empty table gives an empty result; other columns are
    ignored.
    """
    words = BITS // 64
    d = docs.select(F.col(key).alias("key"), F.inline(_terms(F.col("text"))))
    d = d.select("key", *[F.xxhash64(F.lit(w), F.col("a"), F.col("b")).alias(f"h{w}") for w in range(words)])
    # Lane counts of bits i and i + 32 lie in the low and high half of one sum.
    votes = [F.sum(F.shiftrightunsigned(f"h{w}", i).bitwiseAND(F.lit(LANES))).alias(f"v{w}_{i}")
             for w in range(words) for i in range(32)]
    d = d.groupBy("key").agg(F.count(F.lit(1)).alias("n"), *votes)

    def word(w: int) -> Column:
        bits = []
        for i in range(32):
            v = F.col(f"v{w}_{i}")
            low, high = v.bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(v, 32)
            bits += [F.when(2 * low > F.col("n"), F.lit(1 << i)).otherwise(F.lit(0).cast("long")),
                     F.when(2 * high > F.col("n"), F.shiftleft(F.lit(1).cast("long"), i + 32)).otherwise(F.lit(0).cast("long"))]
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    text = F.concat(*[F.lpad(F.hex(word(w)), 16, "0") for w in range(words)])
    return d.select(F.col("key").alias(key), F.lower(text).alias("fingerprint"))


def _longs(fingerprint: Column) -> list[Column]:
    parts = [F.substring(fingerprint, 16 * w + 1, 16) for w in range(BITS // 64)]
    # Unsigned 64-bit text to a signed long, half by half.
    return [F.shiftleft(F.conv(F.substring(p, 1, 8), 16, 10).cast("long"), 32)
            .bitwiseOR(F.conv(F.substring(p, 9, 8), 16, 10).cast("long")) for p in parts]


def distance(a: Column, b: Column) -> Column:
    """How many bits of two fingerprints differ."""
    return reduce(lambda x, y: x + y, [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_longs(a), _longs(b), strict=True)])


def likeness(a: Column, b: Column) -> Column:
    """Share of bits on which two fingerprints agree, from 0 to 1."""
    return 1 - distance(a, b) / BITS


def _signed(bits: int) -> list[int]:
    """``BITS`` bits as the signed longs that ``_longs`` gives."""
    longs = [bits >> 64 * w & (1 << 64) - 1 for w in reversed(range(BITS // 64))]
    return [x - (1 << 64) if x >> 63 else x for x in longs]


def near_fingerprints(queries: DataFrame, all_prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``query``, ``found``, ``distance``: all pairs of distinct fingerprints within ``radius`` bits.

    Fingerprints are cut into so many blocks that of any such pair, one block
    differs in at most ``FLIPS`` bits.  Each query looks up every block with
    each choice of up to that many bits flipped, which finds every pair, and only
    the first block that could gives it out.  Both sides have a ``fingerprint``
    column, of which repeats count once and nulls not at all; join back on it
    to reach the documents.
    """
    n = radius // (FLIPS + 1) + 1
    places = [range(b, BITS, n) for b in range(n)]
    masks = [_signed(sum(1 << i for i in block)) for block in places]
    flips = [(b, *_signed(sum(1 << i for i in chosen)))
             for b, block in enumerate(places) for k in range(FLIPS + 1) for chosen in combinations(block, k)]
    probes = queries.sparkSession.createDataFrame(flips, "block int, flip0 long, flip1 long")

    def blocks(prints: DataFrame, name: str) -> DataFrame:
        p = prints.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        p = p.select(name, *[x.alias(f"{name}{w}") for w, x in enumerate(_longs(F.col(name)))])
        keys = [F.struct(F.lit(b).alias("block"), *[F.col(f"{name}{w}").bitwiseAND(F.lit(m)).alias(f"key{w}") for w, m in enumerate(mask)])
                for b, mask in enumerate(masks)]
        return p.select("*", F.inline(F.array(*keys)))

    q = blocks(queries, "query").join(F.broadcast(probes), "block")
    q = q.withColumns({f"key{w}": F.col(f"key{w}").bitwiseXOR(F.col(f"flip{w}")) for w in range(2)}).alias("q")
    f = blocks(all_prints, "found").alias("f")
    other = [F.col(f"query{w}").bitwiseXOR(F.col(f"found{w}")) for w in range(2)]
    apart = F.bit_count(other[0]) + F.bit_count(other[1])
    near = [sum((F.bit_count(x.bitwiseAND(F.lit(m))) for x, m in zip(other, mask, strict=True)), F.lit(0)) <= FLIPS for mask in masks]
    first = reduce(lambda rest, b: F.when(near[b], F.lit(b)).otherwise(rest), reversed(range(n)), F.lit(-1))
    on = [F.col(f"q.{c}") == F.col(f"f.{c}") for c in ("block", "key0", "key1")]
    return (q.join(f, reduce(Column.__and__, [*on, apart <= radius, first == F.col("q.block")]))
            .select("query", "found", apart.alias("distance")))
