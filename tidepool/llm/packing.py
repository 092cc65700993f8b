"""Pack documents into training sequences of fixed length by the sum-of-squares rule.

A piece goes into the open sequence where the squared counts of open sequences
per fill level become smallest; a new one is opened only if none has room.
That keeps all levels rare, so that a fitting gap is likely for whatever comes
next.  Pieces are packed longest first, within partitions dealt by a hash.  Each
partition leaves a few part-filled sequences, so partitions are large and their
number follows the input.

If documents have a ``place``, sequences follow it: each stretch of pieces is packed
longest first, into sequences still open from earlier stretches or new ones.

Every row is a document of its own, whether its doc_id is null or repeated.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tokenize import text_slices, word_encoder
from tidepool.session import write_and_read

SEQUENCE = 2048
PIECES_PER_TASK = 500_000
STRETCH = 2000


def cut_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, end_id: int = 0,
                  keep_ids: bool = True, place: Column | None = None) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, ids and place of every document's pieces.

    A document is the ids of its whole text, then ``end_id``; only one longer
    than ``length`` is cut.  A null text has only ``end_id``.  ``ids`` are
    little-endian unsigned 32-bit integers, left null without ``keep_ids``.
    Columns other than doc_id and text are ignored.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "place"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]

    def run(batches):
        encode, end = word_encoder(tokenizer_file).encode, np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            doc_ids, texts, places = (c.to_pylist() for c in batch.columns)
            for s in text_slices(texts):
                rows = []
                for doc_id, ids, at_place in zip(doc_ids[s], encode(texts[s]), places[s], strict=True):
                    ids += end
                    for i, at in enumerate(range(0, len(ids), 4 * length)):
                        cut = ids[at:at + 4 * length]
                        rows.append((doc_id, i, at // 4, len(cut) // 4, zlib.crc32(cut), cut if keep_ids else None, at_place))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return (docs.select(F.col("doc_id").cast("long"), "text", (F.lit(None) if place is None else place).cast("long").alias("place"))
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, place long"))


class SumOfSquares:
    """Open sequences by fill level, and the rule that picks the level for the next piece."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[int]] = defaultdict(list)
        self.next_id = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of a piece."""
        if length >= self.size:
            self.next_id += 1
            return self.next_id - 1, 0
        # Moving one sequence from level h to level h + length changes the sum by this much.
        last = self.size - length
        before, after = self.count[:last + 1], self.count[length:]
        change = 2 * (after - before) + 2
        change[last] = 1 - 2 * before[last]                  # a full sequence no longer counts
        change[before == 0] = np.iinfo(np.int64).max         # nothing is open there; level 0 is a new one
        # Among equals, the fullest.
        level = last - int(np.argmin(change[::-1])) if before.any() else 0
        if level:
            sequence = self.open[level].pop()
            self.count[level] -= 1
        else:
            sequence, self.next_id = self.next_id, self.next_id + 1
        if level + length < self.size:
            self.open[level + length].append(sequence)
            self.count[level + length] += 1
        return sequence, level


def pack(pieces: DataFrame, size: int = SEQUENCE, in_order: bool = False) -> DataFrame:
    """``row``, ``sequence_id`` and ``offset``: where each piece lies, no sequence over ``size``.

    ``pieces`` has ``row``, which no other piece has, and ``length`` (1 to
    ``size``).  Within a sequence, pieces follow each other from 0 without gaps.
    Full pieces are sequences of their own.  An empty table gives an empty
    result.  With ``in_order``, sequences are numbered along the pieces' ``place``.
    """
    def run(batches):
        from pyspark import TaskContext
        first, packer = TaskContext.get().partitionId() << 40, SumOfSquares(size)
        for batch in batches:
            lengths, placed = batch.column(1).to_numpy(), np.zeros((batch.num_rows, 2), dtype=np.int64)
            for at in range(0, len(lengths), STRETCH):
                longest_first = at + np.argsort(-lengths[at:at + STRETCH], kind="stable")
                placed[longest_first] = [packer.place(n) for n in lengths[longest_first].tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(placed[:, 0] + first), pa.array(placed[:, 1])],
                                             ["row", "sequence_id", "offset"])

    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    if in_order:
        dealt = pieces.select("row", "length", "place").repartitionByRange(tasks, "place", "row").sortWithinPartitions("place", "row")
    else:
        dealt = (pieces.select("row", "length").repartition(tasks, F.xxhash64("row"))
                 .sortWithinPartitions(F.desc("length"), "row"))
    return dealt.mapInArrow(run, "row long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, keep_ids: bool = True, place: Column | None = None) -> DataFrame:
    """Every piece of every document with its sequence: ``cut_documents`` and ``pack`` together.

    ``place`` gives each document's place in an order that the sequences should follow.
    """
    cut = cut_documents(docs, tokenizer_file, keep_ids=keep_ids, place=place)
    pieces, _ = write_and_read(cut.withColumn("row", F.monotonically_increasing_id()), "pieces")
    return (pieces.join(pack(pieces, in_order=place is not None), "row")
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * keep_ids))
