"""Token counts of texts, each distinct content encoded once and remembered.

Counts are kept in a table by the digest of a text's content and the digest of
the tokenizer.  A run joins its documents to that table, encodes only contents
that it lacks, and appends their counts, so a crawl that repeats most of the
last one costs little more than reading it.
"""

from __future__ import annotations

import hashlib
import json
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tokenize import text_slices, word_encoder
from tidepool.session import new_work_dir, path_exists

SEQUENCE = 2048
CACHE = "content binary, n_tokens long, tokenizer string"


def tokenizer_digest(file: str) -> str:
    """Names a tokenizer's counts: its file and the version of the library that reads it."""
    library = "sentencepiece" if file.endswith(".model") else "tokenizers"
    with open(file, "rb") as f:
        return hashlib.sha256(f"{library} {version(library)}\n".encode() + f.read()).hexdigest()


def normalised(text: Column, file: str) -> Column:
    """A text without differences that its tokenizer ignores too, so that equal contents have equal counts.

    A null text is empty.  Where the tokenizer itself turns white space into
    single blanks, so does this; where it lower-cases, so are plain ASCII texts.
    Texts that spell a special token in any case stay as they are, since only
    its exact spelling is one token.
    """
    text = F.coalesce(text, F.lit(""))
    if file.endswith(".model"):
        return text
    with open(file, encoding="utf-8") as f:
        rules = json.load(f)
    steps = (rules["normalizer"] or {}).get("normalizers", [rules["normalizer"] or {}])
    if {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "} in steps:
        text = F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " ")
    if {"type": "Lowercase"} in steps:
        folds = F.octet_length(text) == F.char_length(text)
        for token in rules["added_tokens"]:
            folds &= ~F.contains(F.lower(text), F.lit(token["content"].lower()))
        text = F.when(folds, F.lower(text)).otherwise(text)
    return text


def content_digest(text: Column, file: str) -> Column:
    """Digest of a text's normalised content."""
    # It is never null, and saying so keeps joins from digesting every text once more to test that.
    return F.coalesce(F.unhex(F.sha2(normalised(text, file), 256)), F.lit(b""))


def encode_counts(texts: DataFrame, file: str) -> DataFrame:
    """content and n_tokens of rows of content and text.

    No begin, end or padding tokens are added, and nothing is cut off.
    """
    def run(batches):
        if file.endswith(".model"):
            from sentencepiece import SentencePieceProcessor
            model = SentencePieceProcessor(model_file=file)
            def count(some): return [len(ids) for ids in model.encode(some, num_threads=1)]
        else:
            encode = word_encoder(file).encode
            def count(some): return [len(ids) // 4 for ids in encode(some)]
        for batch in batches:
            contents, found = batch.columns
            found = found.to_pylist()
            counts = [n for s in text_slices(found) for n in count([t or "" for t in found[s]])]
            yield pa.RecordBatch.from_arrays([contents, pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(run, "content binary, n_tokens long")


def known_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """content and n_tokens that a cache holds for a tokenizer.

    Runs at the same time may both have added a content; it counts once.
    """
    if not path_exists(spark, cache):
        return spark.createDataFrame([], "content binary, n_tokens long")
    return (spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == tokenizer)
            .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))


def add_missing_counts(docs: DataFrame, file: str, cache: str) -> None:
    """Encode contents of ``docs`` (doc_id, text) that the cache lacks, and append their counts to it."""
    spark, tokenizer = docs.sparkSession, tokenizer_digest(file)
    keyed = docs.select(F.xxhash64("doc_id").alias("holder"), "text", content_digest(F.col("text"), file).alias("content"))
    # One holder of each missing content; joining on both keeps copies of a popular text apart.
    holders = (keyed.groupBy("content").agg(F.min("holder").alias("holder"))
               .join(known_counts(spark, cache, tokenizer), "content", "left_anti"))
    texts = keyed.join(holders, ["content", "holder"], "left_semi").dropDuplicates(["content", "holder"])
    encode_counts(texts, file).withColumn("tokenizer", F.lit(tokenizer)).write.partitionBy("tokenizer").mode("append").parquet(cache)


def count_tokens(docs: DataFrame, file: str, cache: str | None = None, limit: int = SEQUENCE) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every row, by a tokenizer's file.

    ``cache`` is a folder that lasts between runs and that all executors reach;
    without one, a folder for this run is used.  Files ending in ``.model`` are
    read by sentencepiece, others by tokenizers.

    Null texts are empty.  Null and repeated ids give a row for each row.
    Columns other than doc_id and text are ignored.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    cache = cache or new_work_dir(spark, "token-counts")
    docs = docs.select("doc_id", "text")
    add_missing_counts(docs, file, cache)
    keyed = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        content_digest(F.col("text"), file).alias("content"))
    return (keyed.join(known_counts(spark, cache, tokenizer_digest(file)), "content")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
