"""Remove passages that occur more than once in a corpus, word by word.

Every run of ``length`` words gets a Rabin-Karp hash, and Spark counts the
hashes.  Most runs occur once; counting is spared for them as follows.  Each
run contains some shorter run with the smallest hash, its anchor.  Equal runs
have equal anchors, so only runs whose anchor occurs elsewhere are counted.
There are far fewer anchors than runs, because neighbours share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import durable, sent_if_small, slices, window_hashes, written

LENGTH = 35
ANCHOR = 12
#: Stands for all runs of a text, where the whole text has a copy.
EVERYWHERE = -1


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def anchors(hashed: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``length`` words its anchor's hash, and the hashes of all short runs."""
    short = window_hashes(hashed, anchor)
    smallest, done, width = short, 1, length - anchor + 1
    while done < width:  # minimum over `done` neighbours, then up to twice as many
        step = min(done, width - done)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        done += step
    return smallest, short


def _text_anchors(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """(text_key, anchor, again): ``again`` if the short run occurs twice in the text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, found, again = [], [], []
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist()):
                words = _words(text)
                if len(words) < length:
                    continue
                smallest, short = anchors(_hash_words(words), length, anchor)
                own = np.unique(smallest)
                short = np.sort(short)
                found.append(own)
                again.append(np.searchsorted(short, own, "right") - np.searchsorted(short, own) > 1)
                keys.append(np.full(len(own), key))
            if keys:
                yield pa.record_batch([pa.array(np.concatenate(keys)), pa.array(np.concatenate(found).view(np.int64)),
                                       pa.array(np.concatenate(again))], ["text_key", "anchor", "again"])

    return docs.select("text_key", "text").mapInArrow(find, "text_key long, anchor long, again boolean")


def _candidate_runs(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """(text_key, start, run) of the runs whose anchor is among ``anchors`` of the row."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, starts, runs = [], [], []
            for key, text, known in zip(*(batch.column(c) for c in ("text_key", "text", "anchors"))):
                hashed = _hash_words(_words(text.as_py()))
                smallest, _ = anchors(hashed, length, anchor)
                start = np.flatnonzero(np.isin(smallest, known.values.to_numpy().view(np.uint64)))
                keys.append(np.full(len(start), key.as_py()))
                starts.append(start.astype(np.int32))
                runs.append(window_hashes(hashed, length)[start].view(np.int64))
            if keys:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in (keys, starts, runs)],
                                      ["text_key", "start", "run"])

    return docs.select("text_key", "text", "anchors").mapInArrow(find, "text_key long, start int, run long")


def _matching(docs: DataFrame, table: DataFrame) -> DataFrame:
    """``docs`` joined to ``table`` by text_key.  Texts without a match are dropped before they are moved."""
    keys = sent_if_small(table.select("text_key"))
    return docs.join(keys, "text_key", "left_semi").join(table, "text_key")


def repeated_runs(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``text_key`` and ``starts``, the words at which repeated runs start, for ``docs`` (text_key, text).

    Rows with equal text share a key; their ``starts`` hold ``EVERYWHERE``.
    """
    found = written(_text_anchors(docs, length, anchor), "anchors")
    shared = durable(
        found.groupBy("anchor")
        .agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"), F.max("again").alias("again"))
        .filter("a <> b or again").select("anchor")
    )
    candidates = durable(found.join(shared, "anchor").groupBy("text_key").agg(F.collect_set("anchor").alias("anchors")))
    runs = written(_candidate_runs(_matching(docs, candidates), length, anchor), "runs")
    place = F.xxhash64("text_key", "start")
    repeated = durable(
        runs.groupBy("run").agg(F.min(place).alias("a"), F.max(place).alias("b")).filter("a <> b").select("run")
    )
    copies = docs.groupBy("text_key").count().filter("count > 1").select("text_key", F.lit(EVERYWHERE).alias("start"))
    return durable(
        runs.join(repeated, "run").select("text_key", "start").union(copies)
        .groupBy("text_key").agg(F.collect_set("start").alias("starts"))
    )


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """The words of ``docs`` (doc_id, text, ...) that no repeated run of ``length`` words covers.

    Words are separated by ASCII white space and compared unchanged.  A run is
    repeated if the same words also start anywhere else, in the same document
    or another, repeated rows included; overlapping runs remove one interval.
    Returns doc_id, n_words, n_removed and ``kept``, the words that stay joined
    by one space.  A null text has no words.  Runs are compared by 64-bit
    hashes.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    repeated = repeated_runs(docs, length, anchor)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n_words, n_removed, kept = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("starts")):
                words = _words(text)
                n_words.append(len(words))
                if found.is_valid and len(words) >= length:
                    starts = found.values.to_numpy()
                    if EVERYWHERE in starts:
                        starts = np.arange(len(words) - length + 1)
                    depth = np.zeros(len(words) + 1, np.int64)
                    depth[starts] += 1
                    depth[starts + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    untouched = docs.join(sent_if_small(repeated.select("text_key")), "text_key", "left_anti").withColumn(
        "starts", F.lit(None).cast("array<int>"))
    rows = _matching(docs, repeated).unionByName(untouched).select("doc_id", "text", "starts")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept string")


def passage_digests(docs: DataFrame) -> DataFrame:
    """``remove_repeated_passages`` with a checksum of the kept words in place of the words."""
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
