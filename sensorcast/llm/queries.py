"""The corpus jobs over a folder of stored tables, with production settings.

Each function takes a session and the folder that holds ``documents.parquet``
and the other tables, and covers every row of the tables it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.exact import exact_copies as _exact_copies
from sensorcast.llm.infilling import fill_in_middle, restored
from sensorcast.llm.language import identify_languages as _identify_languages
from sensorcast.llm.lines import remove_repeated_lines
from sensorcast.llm.mixing import mix_sources
from sensorcast.llm.nearcopies import near_copies as _near_copies
from sensorcast.llm.packing import pack_documents as _pack_documents
from sensorcast.llm.passages import passage_digests
from sensorcast.llm.resampling import resample
from sensorcast.llm.tokens import count_tokens as _count_tokens
from sensorcast.llm.topk import top_inner_products, whole_vectors
from sensorcast.llm.toxicity import score_toxicity as _score_toxicity


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which row stays of each group of documents that differ in white space only."""
    return _exact_copies(_documents(spark, root))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return _count_tokens(_documents(spark, root), word_tokenizer())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    return _pack_documents(_documents(spark, root), word_tokenizer())


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    return _identify_languages(_documents(spark, root))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels."""
    return _score_toxicity(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every document as often, and at the place, that the tempered mix of sources gives it."""
    return mix_sources(_documents(spark, root)).select("doc_id", "source", "pass", "position")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that recur across sources."""
    return remove_repeated_lines(_documents(spark, root)).select("doc_id", "lines_removed", "text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to, and which one of each group stays."""
    return _near_copies(_documents(spark, root)).select("doc_id", "group_id", "group_size", "kept")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left without passages of 35 words or more that recur."""
    return passage_digests(_documents(spark, root))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def infilling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Half of the documents rearranged to learn filling in the middle, with checksums of output and restored text."""
    found = fill_in_middle(_documents(spark, root))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", _sha256(F.col("output")).alias("output_sha256"),
        _sha256(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of all documents drawn to resemble the benchmark's texts, and every document's weight."""
    return resample(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
