"""The operators applied to a folder of tables, each with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import (jaccard_join, mixing, packing, quality_model, quality_rules, token_alignment,
                          token_counts, token_store, url_rules)
from tidepool.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token ids, read them back, and digest each document's."""
    path = new_work_dir(spark, "token-store")
    token_store.write_token_store(_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_store.id_digests(token_store.read_token_store(spark, path))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return jaccard_join.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from labels and corrected by site and path."""
    return quality_model.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a mix of all sources."""
    return mixing.mix_positions(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and where they lie in training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), keep_ids=False)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.quality_verdicts(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a training sequence."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over every document, and how common their links are."""
    return token_alignment.alignment_report(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                            tokenizer_file("piece_bpe_32k.model"))
