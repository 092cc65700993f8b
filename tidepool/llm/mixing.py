"""Mix sources to target weights by proportionally fair (Pfair) scheduling.

Every source is cut into blocks of documents.  Two sources with shares c and
1 - c take turns: block k of the first may not start before slot floor(k / c)
and must be done by slot ceil((k + 1) / c).  Taking the block whose window's
middle, (k + 1/2) / c, comes first keeps both within half a block of their
shares at every slot.  More sources are paired up in a tree, the lightest
first, and each pair takes turns in the slots that it gets as one.  So a
block's slot is plain arithmetic on whole numbers, for any length of mix, and
every document finds its own in parallel.

How far a source strays: half a block in its own pair, and its share of
each larger group's half block.  That is w/2 * (1/w + 1/g1 + 1/g2 + ...) for
a source of weight w in groups of weights g1 < g2 < ...  As the lightest are
paired first, each group weighs at least as much as the two before it, so the
sum stays below 1.7 blocks for any weights and any number of sources.

When a source runs dry, the others go on with a schedule of their own, at the
same weights among themselves, until every document is placed.

Any number of sources can be mixed.  All but the ``SINGLE`` heaviest are put
into ``TIERS`` tiers, each scheduled like one source.  A tier's sources have about
as many documents for their weight, so they last equally long; their blocks
follow each other by the middles of their own windows.

Odd input: a null source is a source of its own; its documents follow the same
rules.  Repeated rows take places of their own.  A source without a weight
comes when all others are dry.  An empty table gives an empty result.  Columns
other than doc_id and source are ignored by ``mix_positions`` and kept
untouched by ``mix``.
"""

from __future__ import annotations

import heapq
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.rows import numbered_rows
from tidepool.session import write_and_read

BLOCK_DOCS = 8
ROWS_PER_BUCKET = 10_000
SINGLE = 100
TIERS = 20
#: Weights are whole numbers of about this sum: over ten billion blocks, rounding moves a source by a hundredth of one.
UNITS = 1 << 40


def turn_tree(weights: dict) -> dict[object, list[tuple[int, int, bool]]]:
    """For each source, the pairs it is in, its own first: (weight of its side, of the pair, whether it is the first side)."""
    total = sum(Fraction(w) for w in weights.values()) or 1
    heap = [(max(1, round(Fraction(w) / total * UNITS)), i, [s]) for i, (s, w) in enumerate(weights.items())]
    heapq.heapify(heap)
    paths = {s: [] for s in weights}
    while len(heap) > 1:
        (a, i, first), (b, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        for side, members, is_first in ((a, first, True), (b, second, False)):
            for s in members:
                paths[s].append((side, a + b, is_first))
        heapq.heappush(heap, (a + b, i, first + second))
    return paths


def slot_of(k: int, path: list[tuple[int, int, bool]]) -> int:
    """The slot that block ``k`` of a source gets."""
    for own, pair, first in path:
        k = -(-(2 * k + 1) * pair // (2 * own)) - 1 if first else (2 * k + 1) * pair // (2 * own)
    return k


def blocks_before(slot: int, path: list[tuple[int, int, bool]]) -> int:
    """How many blocks of a source come before a slot."""
    for own, pair, first in reversed(path):
        side = own if first else pair - own
        of_first = (2 * slot * side + pair) // (2 * pair)
        slot = of_first if first else slot - of_first
    return slot


def tempered_weight(count: str, exponent: float = 0.7) -> Column:
    """A target weight that flattens the sources' natural shares: size ** exponent."""
    return F.pow(F.col(count), F.lit(exponent))


def mix_spans(blocks: dict, weights: dict) -> list[tuple]:
    """The whole mix as (source, first, last, start, path) for given numbers of blocks.

    Blocks ``first`` to ``last`` (not included) of a source take the slots that
    ``slot_of`` gives for ``path``, counted from ``start``.
    """
    spans, start, first = [], 0, dict.fromkeys(blocks, 0)
    while first:
        paths = turn_tree({s: weights[s] for s in first})
        # These turns hold until a source has no block for its own.
        end = min(slot_of(blocks[s] - n, paths[s]) for s, n in first.items())
        for s, n in list(first.items()):
            taken = blocks_before(end, paths[s])
            if taken:
                spans.append((s, n, n + taken, start, paths[s]))
            first[s] += taken
            if first[s] == blocks[s]:
                del first[s]
        start += end
    return spans


def _sources(d: DataFrame, weights: dict | None) -> DataFrame:
    """Each source ``s`` with its key, number of documents, weight, and the stream it is scheduled in."""
    spark = d.sparkSession
    sources = d.groupBy(F.col("source").alias("s")).count()
    if weights:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "of string, weight double")
        sources = (sources.join(given, F.col("s").eqNullSafe(F.col("of")), "left").drop("of")
                   .withColumn("weight", F.coalesce("weight", F.lit(0.0))))
    else:
        sources = sources.withColumn("weight", tempered_weight("count"))
    sources = sources.withColumns({"lasts": F.log(F.col("count") / F.greatest("weight", F.lit(1e-200))),
                                   "key": F.monotonically_increasing_id()})
    sources, _ = write_and_read(sources, "sources")
    heaviest = sources.orderBy(F.desc("weight"), "s").limit(SINGLE).select("key").collect()
    single = spark.createDataFrame([(r["key"], i) for i, r in enumerate(heaviest)], "key long, single long")
    sources = sources.join(F.broadcast(single), "key", "left")
    low, high = sources.where(F.col("single").isNull()).agg(F.min("lasts"), F.max("lasts")).first()
    tier = F.floor((F.col("lasts") - F.lit(low or 0.0)) / F.lit(((high or 0.0) - (low or 0.0)) * 1.001 + 1e-9) * TIERS)
    return sources.select("key", "s", "count", "weight", F.coalesce("single", F.lit(SINGLE) + tier).alias("stream"),
                          F.ceil(F.col("count") / BLOCK_DOCS).alias("blocks"))


def _numbered(d: DataFrame, group: str, bucket: Column, order: list[str], name: str) -> DataFrame:
    """``d`` with ``name``, each row's number in its group.

    ``bucket`` ascends with ``order``.  Each bucket is numbered by itself, so
    that a large group is spread over many tasks.
    """
    d = d.withColumn("bucket", bucket)
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (d.groupBy(group, "bucket").count()
               .select(group, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    nth = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(*order)) - 1 + F.col("offset")
    return d.join(offsets, [group, "bucket"]).withColumn(name, nth).drop("bucket", "offset")


def _turns_in_tiers(sources: DataFrame) -> DataFrame:
    """``key``, ``block`` and ``turn``: the order of all blocks of a tier's sources."""
    tiers = sources.where(F.col("stream") >= SINGLE).withColumn("weight", F.greatest("weight", F.lit(1e-200)))
    ends = tiers.groupBy("stream").agg(F.max(F.col("blocks") / F.col("weight")).alias("end"), F.sum("blocks").alias("all"))
    blocks = (tiers.join(F.broadcast(ends), "stream")
              .select("stream", "key", "weight", "end", "all", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
              .withColumn("due", (F.col("block") + 0.5) / F.col("weight")))
    bucket = F.floor(F.col("due") / F.col("end") * F.ceil(F.col("all") / ROWS_PER_BUCKET))
    return _numbered(blocks, "stream", bucket, ["due", "key", "block"], "turn").select("key", "block", "turn")


#: Carries a slot of one side of a pair over to the pair's own slots, as ``slot_of`` does.
_UP = "cast(((2 * cast({k} as decimal(20, 0)) + 1) * cast(p.pair as decimal(14, 0)) + p.add) div p.twice - p.less as long)"
_WINDOW = {
    "release": "cast(turn as decimal(20, 0)) * cast(get(path, 0).pair as decimal(14, 0)) div get(path, 0).own",
    "slot": _UP.format(k="turn").replace("p.", "get(path, 0)."),
    "deadline": "(cast(turn + 1 as decimal(20, 0)) * cast(get(path, 0).pair as decimal(14, 0)) + get(path, 0).own - 1) div get(path, 0).own - 1",
}


def _schedule(docs: DataFrame, weights: dict | None) -> DataFrame:
    """``docs`` (doc_id, source and any others) with each row's block, slot, window and place."""
    spark = docs.sparkSession
    sources = _sources(docs, weights)
    streams = sources.groupBy("stream").agg(F.sum("blocks").alias("n"), F.sum("weight").alias("weight")).orderBy("stream").collect()
    if not streams:
        empty = "block long, slot long, release long, deadline long, position long, in_mix boolean"
        return docs.select("*", *[F.lit(None).cast(t).alias(n) for n, t in (x.split() for x in empty.split(", "))])
    # A source's documents come in a fixed shuffle.
    d = docs.withColumn("h", F.xxhash64("doc_id")).join(sources.drop("weight", "blocks"), F.col("source").eqNullSafe(F.col("s")))
    bucket = F.shiftright((F.shiftright("h", 32) + F.lit(1 << 31)) * F.ceil(F.col("count") / ROWS_PER_BUCKET), 32)
    d = _numbered(d.withColumn("bucket", bucket).drop("count"), "key", F.col("bucket"), ["h", *[c for c in docs.columns if c != "source"]], "nth")
    d = d.withColumn("block", F.expr(f"nth div {BLOCK_DOCS}"))
    if any(r["stream"] >= SINGLE for r in streams):
        d = d.join(_turns_in_tiers(sources), ["key", "block"], "left").withColumn("turn", F.coalesce("turn", "block"))
    else:
        d = d.withColumn("turn", F.col("block"))

    spans = mix_spans({r["stream"]: r["n"] for r in streams}, {r["stream"]: r["weight"] for r in streams})
    rows = [(s, first, last, start, [(own, pair, 2 * own, 2 * own - 1 if is_first else 0, int(is_first)) for own, pair, is_first in path])
            for s, first, last, start, path in spans]
    step = "struct<own: long, pair: long, twice: long, add: long, less: long>"
    spans = spark.createDataFrame(rows, f"of long, first long, last long, start long, path array<{step}>")
    d = d.join(F.broadcast(spans), (F.col("stream") == F.col("of")) & (F.col("turn") >= F.col("first")) & (F.col("turn") < F.col("last")))
    d = d.withColumn("turn", F.col("turn") - F.col("first"))

    def place(name: str) -> Column:
        up = f"aggregate(slice(path, 2, size(path)), cast({_WINDOW[name]} as long), (k, p) -> {_UP.format(k='k')})"
        return F.col("start") + F.expr(f"if(size(path) = 0, turn, {up})")

    d = d.withColumns({"slot": place("slot"), "release": place("release"), "deadline": place("deadline") + 1})
    return d.select(*docs.columns, "block", "slot", "release", "deadline",
                    (F.col("slot") * BLOCK_DOCS + F.col("nth") % BLOCK_DOCS).alias("position"),
                    (F.col("start") == 0).alias("in_mix"))


def mix_positions(docs: DataFrame, weights: dict | None = None) -> DataFrame:
    """Every document's place in the mix.

    ``block`` of its source; ``slot`` of that block, from ``release`` to before
    ``deadline``, the window that its pair leaves it; ``position``, the order in
    which to read the documents; and ``in_mix``: whether it comes before the
    first source runs dry, while all weights hold.  From then on the remaining
    sources share the slots by their weights.  ``weights`` maps sources to their
    shares and defaults to the ``tempered_weight`` of the sources' sizes.
    """
    return _schedule(docs.select("doc_id", "source"), weights)


def mix(docs: DataFrame, weights: dict | None = None) -> DataFrame:
    """All rows of ``docs``, a table as read, columns unchanged, in the order of the mix."""
    rows = numbered_rows(docs)
    places = _schedule(rows.select("doc.doc_id", "doc.source", "row"), weights).select("row", "position")
    return rows.join(places, "row").orderBy("position").select("doc.*")
