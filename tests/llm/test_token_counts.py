"""Token counts against the tokenizers' own, and what the cache saves."""

import os

import pytest
from pyspark.sql import functions as F

from tidepool.llm import token_counts

FILES = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("word_bpe_49k.json", "piece_bpe_32k.model", "byte_bpe_50k.json")}
TEXTS = [None, "", " \n\t ", "One two", "one \n TWO", "Été", "été", "H̱ ẖ", "a<|endoftext|>b", "a<|ENDOFTEXT|>b", "İstanbul ΣΣ",
         "word " * 3000, "x\x1cy\x0bz", "one two", "漢字 \U0001f600"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "One two", "x", 1), (None, "One two", "x", 1)],
                                 "doc_id long, text string, content string, n_tokens int")


def library_count(file, text):
    if file.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        return len(SentencePieceProcessor(model_file=file).encode(text))
    from tokenizers import Tokenizer
    return len(Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_library(spark, docs, name):
    file = FILES[name]
    want = []
    for doc_id, text, *_ in docs.collect():
        n = library_count(file, text or "")
        want.append((doc_id is None, doc_id, len((text or "").encode()), n, n > 2048))
    got = [(r[0] is None, *r) for r in token_counts.count_tokens(docs, file).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(docs.limit(0), file).count() == 0


def test_only_new_contents_are_encoded(spark, docs, work_dir, monkeypatch):
    file, cache = FILES["word_bpe_49k.json"], f"{work_dir}/counts"
    first = sorted(map(str, token_counts.count_tokens(docs, file, cache).collect()))
    stored = spark.read.parquet(cache)
    # Texts that differ only in white space, or in the case of plain letters, share a count.
    repeats = [1, 4, 13]
    assert stored.count() == stored.select("content").distinct().count() == len(TEXTS) - len(repeats)
    encoded = []
    original = token_counts.encode_counts

    def watched(texts, file):
        encoded.append([r[0] for r in texts.select("text").collect()])
        return original(texts, file)

    monkeypatch.setattr(token_counts, "encode_counts", watched)
    assert sorted(map(str, token_counts.count_tokens(docs, file, cache).collect())) == first
    more = docs.select("doc_id", "text").unionByName(spark.range(2).select(F.col("id").alias("doc_id"), F.lit("quite new").alias("text")))
    token_counts.count_tokens(more, file, cache)
    token_counts.count_tokens(docs, FILES["byte_bpe_50k.json"], cache)
    assert encoded[:2] == [[], ["quite new"]] and len(encoded[2]) >= len(TEXTS) - 2
    # A count added twice, as by two runs at once, does not double rows.
    spark.read.parquet(cache).write.partitionBy("tokenizer").mode("append").parquet(f"{work_dir}/twice")
    spark.read.parquet(cache).write.partitionBy("tokenizer").mode("append").parquet(f"{work_dir}/twice")
    assert sorted(map(str, token_counts.count_tokens(docs, file, f"{work_dir}/twice").collect())) == first
