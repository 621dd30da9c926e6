"""Prepare a table of documents for training: filter, clean, deduplicate, mix and pack.

``run`` writes the result of each stage as Parquet in the session's shared
checkpoint folder and reads it again, so a lost executor costs no more than the
stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.common import written
from sensorcast.llm.language import UNKNOWN, learn_profiles, predict_language
from sensorcast.llm.lines import remove_repeated_lines
from sensorcast.llm.mixing import mix_sources
from sensorcast.llm.nearcopies import without_near_copies
from sensorcast.llm.packing import pack_documents
from sensorcast.llm.queries import word_tokenizer


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language, and name the language where it was missing.

    If no document says its language, all that have a letter stay.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("doc")  # whatever their names
    found = predict_language(docs.select("text", others), profiles)
    found = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") > 0))  # 0: nothing in common with any language
    named = {"text": F.col("text"), "lang": F.coalesce("doc.lang", "lang_pred").alias("lang")}
    return found.select(*[named.get(c, F.col("doc").getField(c).alias(c)) for c in docs.columns])


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that recur across sources, and documents that consist of nothing else."""
    found = remove_repeated_lines(docs)
    return found.filter("lines_removed = 0 or trim(text) <> ''").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources, twice at most, for a more even mix; no document is left out."""
    return mix_sources(docs, max_passes=2.0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("language", keep_languages),
    ("lines", clean_lines),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents.parquet`` in the folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
