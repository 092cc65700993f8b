"""Align the tokens of two tokenizers over the same text, byte by byte.

One tokenizer is byte-level BPE, whose library tells each token's characters;
the other is a sentencepiece model, which tells each piece's bytes.  These
spans cut the text coarsely.  Where several tokens share one character, as with
parts of a letter or byte pieces, their decoded bytes tell where each ends.

Neither tokenizer joins anything across a single space between two words, so a
text's alignment is that of its words in a row, and each new word is aligned
only once per worker.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.tokenize import SAFE_CUT, text_slices
from tidepool.session import new_work_dir

#: What a worker remembers of aligned words, in bytes.
MEMORY = 160_000_000
WORDS_PER_CALL = 2000
CHARS_PER_SLICE = 1_000_000
#: Pairs that hold more than one in this many of all links are joined by broadcast; there cannot be more of them.
FREQUENT = 1 << 19

BESIDE_BLANK = re.compile(r"\s | \s")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
           "pairs array<long>, counts array<int>")


def byte_letters() -> dict[str, int]:
    """How byte-level BPE spells bytes: printable ones as themselves, the others by letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def integers(values: Iterable[int]) -> np.ndarray:
    return np.fromiter(values, np.int64)


class Vocabulary:
    """Each id's bytes, their number, and the id in decimals."""

    def __init__(self, decoded: list[bytes]):
        self.decoded = decoded
        self.sizes = np.array([len(b) for b in decoded])
        self.names = np.array([str(i) for i in range(len(decoded))], dtype=object)

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.decoded.__getitem__, ids.tolist()))


class WordAligner:
    """Alignments of words that follow a space: (groups, linked id pairs, number of first tokens)."""

    def __init__(self, byte_bpe: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.bpe, self.model = Tokenizer.from_file(byte_bpe), SentencePieceProcessor(model_file=pieces)
        self.bpe.encode_special_tokens = True  # their strings in a text are plain text
        letters = byte_letters()
        tokens = map(self.bpe.id_to_token, range(self.bpe.get_vocab_size()))
        self.a = Vocabulary([bytes(letters[c] for c in t) if set(t) <= letters.keys() else t.encode() for t in tokens])
        ids = range(self.model.vocab_size())
        self.is_byte = np.array([self.model.is_byte(i) for i in ids])
        spelled = [self.model.id_to_piece(i) for i in ids]
        if any(re.search("[^▁]▁", p) for p in spelled):
            raise ValueError(f"{pieces} has pieces that run across words")
        self.b = Vocabulary([bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode()
                             for p, byte in zip(spelled, self.is_byte)])
        self.known: dict[str, tuple | None] = {}
        self.size = 0

    def _ends(self, text: str, char_bytes: np.ndarray) -> tuple:
        """Ids of both tokenizers and the byte at which each token ends, or None if their bytes are not the text's."""
        raw = text.encode()
        first = self.bpe.encode(text, add_special_tokens=False)
        a_ids, spans = integers(first.ids), integers(chain.from_iterable(first.offsets)).reshape(-1, 2)
        second = self.model.encode(text[1:], return_type="proto").pieces
        b_ids, b_ends = integers(p.id for p in second), integers(p.end for p in second)
        if self.a.spell(a_ids) != raw or self.b.spell(b_ids) != raw:
            return None
        # A span ends where its token does, unless the next token begins inside the same character.
        whole = np.append(spans[1:, 0] >= spans[:-1, 1], True)
        a_ends = np.where(whole, char_bytes[spans[:, 1]], np.cumsum(self.a.sizes[a_ids]))
        # A byte piece's span is empty unless it ends the character.  The model itself adds the first space.
        split = [i for i in np.flatnonzero(self.is_byte[b_ids]).tolist() if second[i].begin == second[i].end]
        b_ends += 1
        b_ends[split] = np.cumsum(self.b.sizes[b_ids])[split]
        return a_ids, a_ends, b_ids, b_ends

    def _align(self, words: list[str]) -> None:
        """Remember the alignments of words that may stand in a row."""
        text = " " + " ".join(words)
        starts = np.flatnonzero((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)
        char_bytes = np.append(starts, len(text.encode()))
        found = self._ends(text, char_bytes)
        if found is None:
            if len(words) == 1:
                self.known[words[0]] = None
            else:
                for w in words:
                    self._align([w])
            return
        a_ids, a_ends, b_ids, b_ends = found
        word_ends = char_bytes[np.cumsum([len(w) + 1 for w in words])]
        # Between neighbouring ends lies one token of each: a link.
        cuts = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        shared = np.append(cuts[1:] == cuts[:-1], False)
        common, cuts = cuts[shared], cuts[~shared]
        links = (a_ids[np.searchsorted(a_ends, cuts)] << 32 | b_ids[np.searchsorted(b_ends, cuts)]).tobytes()
        # Tokens by group, first those of one tokenizer, then those of the other.
        place = np.concatenate([2 * np.searchsorted(common, a_ends), 2 * np.searchsorted(common, b_ends) + 1])
        order = np.argsort(place, kind="stable")
        step = np.diff(place[order], append=-1)
        names = np.concatenate([self.a.names[a_ids], self.b.names[b_ids]])[order]
        names += np.where(step == 0, ",", np.where(place[order] % 2 == 0, "|", ";")).astype(object)
        a_to, b_to = (np.searchsorted(e, word_ends, "right") for e in (a_ends, b_ends))
        links_to, names = (8 * np.searchsorted(cuts, word_ends, "right")).tolist(), names.tolist()
        a_from = link_from = name_from = 0
        for word, a_end, name_end, link_end in zip(words, a_to.tolist(), (a_to + b_to).tolist(), links_to):
            self.known[word] = "".join(names[name_from:name_end])[:-1], links[link_from:link_end], a_end - a_from
            a_from, name_from, link_from = a_end, name_end, link_end
        self.size += len(links) * 3 + 250 * len(words)

    def align(self, texts: list[str | None]) -> list[tuple | None]:
        """(groups, links as bytes, first tokens) of each text; None if it has none or its bytes are not kept."""
        if self.size > MEMORY:
            self.known.clear()
            self.size = 0
        every = [words_of(t) if t else [] for t in texts]
        new = set().union(*every) - self.known.keys()
        joined = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        for w in new.difference(joined):
            self._align([w])
        for i in range(0, len(joined), WORDS_PER_CALL):
            self._align(joined[i:i + WORDS_PER_CALL])
        out = []
        for words in every:
            found = list(map(self.known.__getitem__, words))
            if not found or None in found:
                out.append(None)
            else:
                groups, links, first = zip(*found)
                out.append((";".join(groups), b"".join(links), sum(first)))
        return out


def words_of(text: str) -> list[str]:
    """Cut a text at single spaces between two words; the words come without the space before them."""
    if BESIDE_BLANK.search(text) or text[0].isspace() or text[-1] == " ":
        return [w[1:] for w in SAFE_CUT.split(" " + text)]
    return text.split(" ")


@lru_cache(maxsize=1)
def word_aligner(byte_bpe: str, pieces: str) -> WordAligner:
    """One aligner per worker process."""
    return WordAligner(byte_bpe, pieces)


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str, keep_groups: bool = True) -> DataFrame:
    """How the tokens of two tokenizers lie over every whole text.

    ``byte_bpe`` reads a text with a space before it, as ``pieces`` does by
    itself.  ``groups`` lists the smallest runs of tokens that cover the same
    bytes, as ``a1,a2|b1;a3|b2,b3`` (null without ``keep_groups``).  A link is
    a token of each that share bytes; ``pairs`` holds the distinct linked ids
    (first << 32 | second) and ``counts`` how many links each has.

    Null and empty texts, and those whose bytes a tokenizer changes, have no
    tokens: zeros and empty strings.  Every row counts, whatever its id;
    columns other than doc_id and text are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                        ("groups_sha256", pa.string()), ("groups", pa.string()), ("pairs", pa.list_(pa.int64())),
                        ("counts", pa.list_(pa.int32()))])

    def row(doc_id, found):
        if found is None:
            return doc_id, 0, 0, 0, 0, "", "" if keep_groups else None, [], []
        groups, links, first = found
        n_groups = groups.count(";") + 1
        tokens = groups.count(",") + 2 * n_groups
        return (doc_id, first, tokens - first, n_groups, len(links) // 8, hashlib.sha256(groups.encode()).hexdigest(),
                groups if keep_groups else None, *np.unique(np.frombuffer(links, np.int64), return_counts=True))

    def run(batches):
        aligner = word_aligner(byte_bpe, pieces)
        for batch in batches:
            doc_ids, texts = (c.to_pylist() for c in batch.columns)
            for s in text_slices(texts, CHARS_PER_SLICE):
                rows = map(row, doc_ids[s], aligner.align(texts[s]))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def link_totals(links: DataFrame) -> DataFrame:
    """Per pair of ids: its links in all texts, and whether no other pair of the second id has more."""
    totals = links.groupBy("pair").agg(F.sum("n").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    return totals.withColumn("best", F.col("total") == most)


def alignment_report(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """``align_tokens`` of every text, and how common its links are in all texts.

    ``n_best`` counts links whose pair is the most frequent of its second id,
    ties included; ``count_sum`` adds up the frequencies of all links.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "aligned")
    aligned = align_tokens(docs, byte_bpe, pieces, keep_groups=False).withColumn("row", F.monotonically_increasing_id())
    aligned.write.option("compression", "zstd").parquet(f"{path}/texts")
    aligned = spark.read.schema(aligned.schema).parquet(f"{path}/texts")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "counts")).alias("pair", "n"))
    totals = link_totals(links)
    totals.write.parquet(f"{path}/totals")
    totals = spark.read.schema(totals.schema).parquet(f"{path}/totals")
    # Frequent pairs are few, so they reach every task, and texts need no shuffle of most of their links.
    every = totals.agg(F.sum("total")).first()[0] or 0
    frequent = F.col("total") * FREQUENT > every
    common = F.broadcast(totals.where(frequent))
    rare = links.join(F.broadcast(totals.where(frequent).select("pair")), "pair", "left_anti").join(totals.where(~frequent), "pair")
    sums = (links.join(common, "pair").unionByName(rare).groupBy(F.col("row").alias("of"))
            .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum")))
    return (aligned.join(sums, F.col("row") == F.col("of"), "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
