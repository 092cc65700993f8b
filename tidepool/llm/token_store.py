"""Token ids of a corpus as compact binary blocks, in document order.

Ids are Huffman-coded with one canonical, length-limited code made from their
counts over the whole corpus.  A block holds consecutive documents and can be
read without any other: next to its bits it has the bit offset of every
``CHECKPOINT``-th id, so that a reader may start at any of them or decode them
all side by side.

The store is a folder of two tables: ``blocks`` (one row per block) and
``code`` (bits per id).  Ids and texts pass through tasks in slices of bounded
size; a document longer than a block is a block of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tokenize import text_slices, word_encoder
from tidepool.session import new_work_dir

MAX_BITS = 20
CHECKPOINT = 256
BLOCK_IDS = 1 << 19


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits for each symbol of an optimal prefix code no longer than ``limit`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols do not fit codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    merged, is_leaf = leaves, [np.ones(n, dtype=bool)]
    for _ in range(limit - 1):
        even = len(merged) // 2 * 2
        both = np.concatenate([leaves, merged[0:even:2] + merged[1:even:2]])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        is_leaf.append(by_weight < n)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for level in reversed(is_leaf):
        used = int(level[:take].sum())
        lengths[order[:used]] += 1
        take = 2 * (take - used)
    return lengths


class Code:
    """A canonical code: shorter codes first, equal lengths by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, bits = ids[order].astype(np.uint32), lengths[order].astype(np.int64)
        self.width = int(bits.max(initial=1))
        spans = np.int64(1) << (self.width - bits)       # entries of the decoding table per id
        codes = (np.cumsum(spans) - spans) >> (self.width - bits)
        size = int(self.ids.max(initial=0)) + 1
        self.code_of, self.bits_of = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.int64)
        self.code_of[self.ids], self.bits_of[self.ids] = codes, bits
        self.table_ids, self.table_bits = np.repeat(self.ids, spans), np.repeat(bits, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Bits of ``ids``, highest first, and the bit offset of every ``CHECKPOINT``-th id."""
        bits = self.bits_of[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        total = int(ends[-1]) if len(ids) else 0
        out = np.zeros(total // 64 + 2, dtype=np.uint64)
        room = 64 - (starts & 63) - bits                 # negative: the code runs into the next word
        codes, word = self.code_of[ids], starts >> 6
        here = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64),
                        codes >> np.maximum(-room, 0).astype(np.uint64))
        if len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[first]] = np.bitwise_or.reduceat(here, first)
        over = np.flatnonzero(room < 0)
        out[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        return out.astype(">u8").tobytes()[:total // 8 + 1], starts[::CHECKPOINT]

    def decode(self, data: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block; all stretches between checkpoints advance together."""
        b = np.frombuffer(data + bytes(8), dtype=np.uint8).astype(np.uint32)
        ahead = (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]   # 32 bits from every byte on
        at, out = checkpoints.astype(np.int64), np.zeros((CHECKPOINT, len(checkpoints)), dtype=np.uint32)
        low = np.uint32(32 - self.width)
        for step in range(min(CHECKPOINT, n)):
            live = at if step < (n - 1) % CHECKPOINT + 1 else at[:-1]       # the last stretch may be short
            entry = (ahead[live >> 3] << (live & 7).astype(np.uint32)) >> low
            out[step, :len(live)] = self.table_ids[entry]
            live += self.table_bits[entry]
        return out.T.reshape(-1)[:n]


def _tokenized(docs: DataFrame, file: str, end_id: int) -> DataFrame:
    """part, seq, doc_id, ids: documents in order, ``part`` by range of doc_id and ``seq`` within it."""
    def run(batches):
        from pyspark import TaskContext
        part, seq = TaskContext.get().partitionId(), 0
        encode, end = word_encoder(file).encode, np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for s in text_slices(texts):
                found = [x + end for x in encode(texts[s])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(found), pa.int32()), pa.array(range(seq, seq + len(found)), pa.int64()),
                     ids[s], pa.array(found, pa.binary())], ["part", "seq", "doc_id", "ids"])
                seq += len(found)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, "part int, seq long, doc_id long, ids binary")


def _count_ids(batches):
    counts = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for s in range(0, batch.num_rows, 1000):
            ids = np.frombuffer(b"".join(batch.column(0)[s:s + 1000].to_pylist()), dtype="<u4")
            new = np.bincount(ids, minlength=len(counts))
            new[:len(counts)] += counts
            counts = new
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())], ["id", "n"])


BLOCKS = "part int, seq long, doc_ids array<long>, doc_lengths array<long>, n_ids long, checkpoints array<long>, bits binary"


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every whole text of ``docs`` and write the store to the new folder ``path``.

    Each document's ids are followed by ``end_id``; a null text has only that.
    Repeated doc_ids follow each other, null ones come first, and an empty
    table gives an empty store.  Other columns are ignored.
    """
    spark = docs.sparkSession
    staged_path = new_work_dir(spark, "token-ids")
    _tokenized(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    # One row per id of the vocabulary, whatever the corpus.
    counts = staged.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.sort_values("id")
    lengths = code_lengths(counts["n"].to_numpy())
    spark.createDataFrame(pd.DataFrame({"id": counts["id"].to_numpy(), "bits": lengths}), "id long, bits int") \
        .coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast((counts["id"].to_numpy(), lengths))

    def run(batches):
        table, held, size = Code(*code.value), [], 0

        def block():
            ids = np.frombuffer(b"".join(h[3] for h in held), dtype="<u4")
            bits, checkpoints = table.encode(ids)
            row = (held[0][0], held[0][1], [h[2] for h in held], [len(h[3]) // 4 for h in held], len(ids), checkpoints, bits)
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

        types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        names = [c.split()[0] for c in BLOCKS.split(", ")]
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # A task may read pieces of several files: only neighbours share a block.
                if held and (size > BLOCK_IDS or (row[0], row[1]) != (held[-1][0], held[-1][1] + 1)):
                    yield block()
                    held, size = [], 0
                held.append(row)
                size += len(row[3]) // 4
        if held:
            yield block()

    staged.select("part", "seq", "doc_id", "ids").mapInArrow(run, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), ids (little-endian unsigned 32-bit integers)."""
    book = spark.read.parquet(f"{path}/code").toPandas()
    code = spark.sparkContext.broadcast((book["id"].to_numpy(), book["bits"].to_numpy()))
    blocks = spark.read.parquet(f"{path}/blocks")
    # Ids before a block: those of earlier parts, then of earlier blocks of its part.
    earlier = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.sum("n").over(before).alias("before"))
    starts = (blocks.select("part", "seq", F.sum("n_ids").over(earlier).alias("earlier")).join(parts, "part")
              .select("part", "seq", (F.coalesce("before", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias("start")))

    def run(batches):
        table = Code(*code.value)
        for batch in batches:
            for start, doc_ids, sizes, n, checkpoints, bits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = table.decode(bits, np.array(checkpoints), n).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends - sizes, pa.int64()),
                     pa.array([ids[4 * (e - s):4 * e] for e, s in zip(ends.tolist(), sizes)], pa.binary())],
                    ["doc_id", "start", "ids"])

    return (blocks.join(starts, ["part", "seq"]).select("start", "doc_ids", "doc_lengths", "n_ids", "checkpoints", "bits")
            .mapInArrow(run, "doc_id long, start long, ids binary"))


def id_digests(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of documents read from a store."""
    # Expressions, since a second Python step in a task would take a worker process of its own.
    return tokens.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
