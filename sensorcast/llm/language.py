"""Name the language of texts by the rank order of their letter sequences.

A profile lists the most frequent sequences of one to three letters.  The
distance of a text to a language is the number of places by which the text's
own most frequent sequences are displaced in that language's profile; a
sequence that the profile lacks counts as displaced by its whole length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from sensorcast.llm.common import slices

PLACES = 400
UNKNOWN = "und"
_GAP = ord(" ")


@cache
def _letters() -> np.ndarray:
    """The letter itself for code points of letters, a gap for all others."""
    return np.array([c if chr(c).isalpha() else _GAP for c in range(0x110000)], np.int64)


def sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences of one to three letters, as numbers, and their counts.

    Everything between two words counts as one gap.
    """
    letters = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    letters = letters[np.append(True, (letters[1:] != _GAP) | (letters[:-1] != _GAP))]
    pairs = letters[:-1] << 21 | letters[1:]
    triples = pairs[:-1] << 21 | letters[2:]
    return np.unique(np.concatenate([letters[letters != _GAP], pairs, triples]), return_counts=True)


def _most_frequent(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return keys[np.lexsort((keys, -counts))[:PLACES]]


class Profiles:
    """Ranks of letter sequences by language."""

    def __init__(self, ranked: dict[str, list[int]]):
        self.languages = sorted(ranked)
        self.keys = np.unique(np.array([k for ks in ranked.values() for k in ks], np.int64))
        self.ranks = np.full((len(self.languages), len(self.keys) + 1), -1)
        for i, language in enumerate(self.languages):
            self.ranks[i, np.searchsorted(self.keys, ranked[language])] = np.arange(len(ranked[language]))

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language and how near it is: 1 for the same order, 0 for nothing in common."""
        keys, counts = sequences(text)
        if len(keys) < 2 or not self.languages:  # a text without letters is one gap
            return UNKNOWN, 0.0
        own = _most_frequent(keys, counts)
        at = np.searchsorted(self.keys, own)
        at[self.keys[np.minimum(at, len(self.keys) - 1)] != own] = len(self.keys)
        ranks = self.ranks[:, at]
        distance = np.where(ranks < 0, PLACES, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (PLACES * len(own))


def learn_profiles(docs: DataFrame, rows_per_language: int = 2000, max_languages: int = 1000) -> Profiles:
    """Profiles from ``docs`` (doc_id, text, lang).

    About ``rows_per_language`` documents, drawn by a hash of their id, are read
    for each of the ``max_languages`` most frequent values of ``lang``.
    """
    known = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not sizes:
        return Profiles({})
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], rows_per_language / r["count"])])
    drawn = known.filter(F.pmod(F.xxhash64("doc_id", F.lit("profile")), F.lit(1 << 30)) / (1 << 30) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts: dict[str, list[str]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                keys, counts = sequences("\n".join(own))
                yield pa.record_batch([pa.array([lang] * len(keys)), pa.array(keys), pa.array(counts)],
                                      ["lang", "key", "n"])

    counts = drawn.select("text", "lang").mapInArrow(count, "lang string, key long, n long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
    top = (
        counts.groupBy("lang", "key").agg(F.sum("n").alias("n"))
        .withColumn("place", place).filter(F.col("place") <= PLACES)
    )
    ranked: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():
        ranked.setdefault(row["lang"], []).append(row["key"])
    return Profiles(ranked)


def predict_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``, from its whole text.

    A null text and one without a letter are ``und`` with score 0.  Existing
    columns of these names are replaced.
    """
    profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [profiles.value.predict(t or "") for t in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [*(batch.column(c) for c in kept), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())],
                [*kept, "lang_pred", "score"])

    schema = StructType([docs.schema[c] for c in kept]).add("lang_pred", StringType()).add("score", DoubleType())
    return docs.select(kept).mapInArrow(predict, schema)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from two thirds of ``docs`` and predict all of them.

    ``held_out`` marks the third, chosen by a checksum of doc_id, whose
    languages were not looked at.  Returns doc_id, held_out, lang_pred, score.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    profiles = learn_profiles(docs.filter(~held_out))
    found = predict_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
