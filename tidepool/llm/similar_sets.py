"""Group sets into classes of similar ones, given index lists in which similar sets meet.

A list's members are compared with their neighbours only, at first.  Whatever
turns out similar then shares its answers: members of one class are never
compared again, and lists whose members are all of one class are skipped.
Variants of one set may still be in many classes, since two of them can differ
more than each does from the original.  So members outside their list's largest
class are compared with its hub, the set that differs least from the others.
What is left are pairs across classes, of which one side is outside the list's
largest class.  So a list of n variants costs about n comparisons, not n
squared, and no similar pair that shares a list is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.components import components
from tidepool.session import remove_own, write_and_read

FILTER_SLOTS = 1 << 20
PARITY_BITS = 256
#: How often classes are joined through their hubs before all pairs across classes are compared.
HUB_ROUNDS = 3
#: Members of a class, at most, that its hub is chosen by.
HUB_JUDGES = 16


def keep_wanted(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Rows that may have a key of ``wanted`` (one column), found without moving any row.

    Keys are folded to ``FILTER_SLOTS`` slots, so what is broadcast has a fixed
    bound.  Some other rows may stay; none that is wanted is lost.
    """
    def slot(c):
        return F.pmod(F.xxhash64(c), F.lit(FILTER_SLOTS))
    slots = wanted.select(slot(F.col(wanted.columns[0])).alias("_slot")).distinct()
    return rows.join(F.broadcast(slots), slot(key) == F.col("_slot"), "left_semi")


def parity_bits(values: np.ndarray, n_bits: int = PARITY_BITS) -> np.ndarray:
    """Folds a set of hashes to ``n_bits`` bits, each telling whether an odd number of them fell on it.

    Two sets' bits differ in no more places than the sets have elements that
    the other lacks, so many differing bits prove that sets are not similar.
    """
    odd = np.bincount((values % np.uint64(n_bits)).astype(np.int64), minlength=n_bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def folded_sets(sets: DataFrame, n_bits: int = PARITY_BITS) -> DataFrame:
    """``id``, ``size`` and ``bits``, like those of ``parity_bits``, of every ``set`` of distinct hashes."""
    words = n_bits // 64
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(value, {words.bit_length() - 1}) & 63 as int))")
    word = F.col("value").bitwiseAND(F.lit(words - 1))
    # Of an outer explode, Spark does not compute the set once more to leave out empty ones.
    return (sets.select("id", F.explode_outer("set").alias("value")).select("id", word.alias("word"), bit.alias("bit")).groupBy("id")
            .agg(*[F.bit_xor(F.when(F.col("word") == i, F.col("bit")).otherwise(F.lit(0).cast("long"))).alias(f"w{i}") for i in range(words)],
                 F.count(F.lit(1)).alias("size"))
            .select("id", "size", F.array(*[f"w{i}" for i in range(words)]).alias("bits")))


def differing_bits(a: Column, b: Column, n_bits: int = PARITY_BITS) -> Column:
    """In how many places two results of ``parity_bits`` differ."""
    return reduce(lambda n, m: n + m, [F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(n_bits // 64)])


def shared_lists(lists: DataFrame) -> DataFrame:
    """``token``, a member ``x`` and the one before it, ``y``, for all lists with more than one member.

    ``nth`` is the member's place in its list, and ``many`` tells whether that has more than two.

    ``lists`` has ``token`` (the list), ``id`` and ``size`` of each member, and
    any other columns that tell members apart.  Members are lined up by
    ``size``, so it should place similar ones side by side.
    """
    info = [c for c in lists.columns if c != "token"]
    w = Window.partitionBy("token").orderBy("size", "id")
    # Structs are built after the window: before it, they would be shuffled next to the columns they are made of.
    near = lists.select("token", *info, *[F.lag(c).over(w).alias(f"_{c}") for c in info], F.lead("id").over(w).alias("next"),
                        F.lead("id", 2).over(w).alias("second"), F.row_number().over(w).alias("nth"))
    y = F.when(F.col("_id").isNotNull(), F.struct(*[F.col(f"_{c}").alias(c) for c in info]))
    many = (F.col("nth") > 2) | F.col("second").isNotNull() | ((F.col("nth") == 2) & F.col("next").isNotNull())
    return write_and_read(near.where(F.col("_id").isNotNull() | F.col("next").isNotNull())
                          .select("token", F.struct(*info).alias("x"), y.alias("y"), "nth", many.alias("many")), "lists")[0]


def hubs(classes: DataFrame, bits: DataFrame, n_bits: int = PARITY_BITS) -> DataFrame:
    """``component`` and ``hub``, the member whose ``bits`` differ least from those of some others of its class.

    An original differs less from its variants than they do from one another.
    """
    members = classes.join(bits, F.col("vertex") == F.col("id")).select("component", "vertex", "bits")
    some = (members.groupBy("component", F.pmod(F.xxhash64("vertex"), F.lit(HUB_JUDGES)).alias("judge"))
            .agg(F.min(F.struct("vertex", "bits"))["bits"].alias("bits"))
            .groupBy("component").agg(F.collect_list("bits").alias("judges")))
    apart = F.aggregate("judges", F.lit(0), lambda n, judge: n + differing_bits(F.col("bits"), judge, n_bits))
    return (members.join(some, "component").select("component", "vertex", apart.alias("apart"))
            .groupBy("component").agg(F.min(F.struct("apart", "vertex"))["vertex"].alias("hub")))


def joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (vertex, component) after more ``links`` (a, b): whole classes are joined, not their members anew."""
    ends = [classes.select(F.col("vertex").alias(v), F.col("component").alias(f"of_{v}")) for v in ("a", "b")]
    between = links.join(ends[0], "a", "left").join(ends[1], "b", "left").select(
        F.coalesce("of_a", "a").alias("u"), F.coalesce("of_b", "b").alias("v"))
    moved = components(between).select(F.col("vertex").alias("from"), F.col("component").alias("to"))
    old = (classes.join(moved, F.col("component") == F.col("from"), "left")
           .select("vertex", F.coalesce("to", "component").alias("component")))
    new = (moved.join(classes, F.col("from") == F.col("vertex"), "left_anti")
           .select(F.col("from").alias("vertex"), F.col("to").alias("component")))
    return write_and_read(old.unionByName(new), "classes")[0]


def similar_classes(shared: DataFrame, may_match: Callable[[str, str], Column],
                    verify: Callable[[DataFrame], DataFrame], bits: DataFrame,
                    max_differing: Callable[[str, str], Column], n_bits: int = PARITY_BITS) -> DataFrame:
    """``vertex``, ``component`` for every set similar to some other one.

    ``shared`` comes from ``shared_lists``.  ``may_match`` gives, for the aliases
    of two members, the cheap condition that every similar pair meets.
    ``verify`` returns those of the pairs ``a``, ``b`` (a < b) that are similar.

    ``bits`` has ``id`` and ``n_bits`` bits of its set like ``parity_bits``: sets much larger than that all look alike.  All pairs across a
    list's classes are compared in the end, but for those whose bits differ in
    more than ``max_differing`` places, given the aliases of two members.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()

    def mixed_lists(classes: DataFrame) -> DataFrame:
        """Members and their classes in lists with several; both members of a list of two are compared already."""
        # A member without links is a class of its own.
        known = (shared.where("many").select("token", "x", "nth").join(classes, F.col("x.id") == F.col("vertex"), "left")
                 .select("token", "x", "nth", F.coalesce("component", F.col("x.id")).alias("class")))
        mixed = known.groupBy("token", "class").count().groupBy("token").agg(
            F.count(F.lit(1)).alias("classes"), F.max(F.struct("count", "class"))["class"].alias("largest"))
        return known.join(mixed.where(F.col("classes") > 1).drop("classes"), "token")

    def compared(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """``pairs`` that are new, and those of them that are similar."""
        for earlier in tried:
            pairs = pairs.join(earlier, ["a", "b"], "left_anti")
        new, path = write_and_read(pairs, "pairs")
        tried_paths.append(path)
        return new, write_and_read(verify(new), "links")[0]

    tried, tried_paths = [], []
    new, links = compared(ordered(shared.where(F.col("y").isNotNull() & may_match("x", "y"))))
    tried.append(new)
    classes = write_and_read(components(links), "classes")[0]
    for _ in range(HUB_ROUNDS):
        outside = mixed_lists(classes).where(F.col("class") != F.col("largest")).select(F.col("x.id").alias("id"), "largest").distinct()
        to_hub = outside.join(hubs(classes, bits, n_bits), F.col("largest") == F.col("component"))
        new, found = compared(to_hub.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
        if not found.limit(1).count():
            break
        tried.append(new)
        classes = joined_classes(classes, found)
    known = (mixed_lists(classes).join(bits.select(F.col("id").alias("of"), "bits"), F.col("x.id") == F.col("of"))
             .withColumn("x", F.col("x").withField("bits", F.col("bits"))))
    others = known.where(F.col("class") != F.col("largest")).select(
        F.col("token").alias("t"), F.col("x").alias("y"), F.col("class").alias("c"), F.col("nth").alias("n"))
    # Neighbours are compared already.
    rest = known.select("token", "x", "class", "nth").join(
        others, (F.col("token") == F.col("t")) & (F.col("class") != F.col("c")) & (F.abs(F.col("nth") - F.col("n")) > 1) & may_match("x", "y")
        & (differing_bits(F.col("x.bits"), F.col("y.bits"), n_bits) <= max_differing("x", "y")))
    _, late = compared(ordered(rest))
    for path in tried_paths:
        remove_own(shared.sparkSession, path)
    return joined_classes(classes, late) if late.limit(1).count() else classes
