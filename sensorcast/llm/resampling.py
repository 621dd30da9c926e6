"""Draw the documents of a corpus that most resemble a target collection.

Every run of words falls into a bucket by its checksum.  A bucket that is more
frequent in the target than in the corpus speaks for a document, a rarer one
against it.  Documents are drawn with chances in proportion to the resulting
likelihood ratio, by adding Gumbel noise to its logarithm and keeping the
largest sums.

Most words of a text are among the frequent ones, so their checksums are sent
to all tasks, and so are those of frequent longer runs.  What is missing there
is computed from the text, on from the checksum of the run without its last
word.  Both ways give the same buckets.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import slices, written
from sensorcast.operators.ranking import numbered

#: Frequent words and runs whose checksums are sent to all tasks.
HEAD = 50_000

#: Lower-cases A to Z and turns all other ASCII but letters and digits into spaces.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, in lower case as far as ASCII goes."""
    return text.translate(_WORD_BYTES).split()


def runs(found: list[bytes], length: int) -> Iterable[bytes | tuple[bytes, ...]]:
    """All runs of ``length`` words: words themselves, or tuples."""
    return found if length == 1 else zip(*(found[i:] for i in range(length)))


class Checksums(dict):
    """CRC-32 of words and runs; those not held are computed when asked for."""

    def __missing__(self, run: bytes | tuple[bytes, ...]) -> int:
        if isinstance(run, bytes):
            return crc32(run)
        return crc32(b" " + run[-1], self[run[0] if len(run) == 2 else run[:-1]])


def frequent_checksums(docs: DataFrame, longest: int, size: int = HEAD) -> Checksums:
    """The checksums of the ``size`` most frequent words and runs of ``docs`` (text).

    A run that makes up a ``size``-th of a corpus does so in some slice of it
    too, so slices report only what is that frequent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found: Counter = Counter()
            for text in batch.column("text").to_pylist():
                own = words((text or "").encode())
                for length in range(1, longest + 1):
                    found.update(runs(own, length))
            least = max(2, found.total() / size)
            often = [(run, n) for run, n in found.items() if n >= least]
            yield pa.record_batch(
                [pa.array([run if isinstance(run, bytes) else b" ".join(run) for run, _ in often], pa.binary()),
                 pa.array([n for _, n in often], pa.int64())], ["run", "n"])

    top = docs.select("text").mapInArrow(count, "run binary, n long").groupBy("run").agg(F.sum("n").alias("n"))
    found = Checksums()
    for row in top.orderBy(F.desc("n"), "run").limit(size).collect():
        parts = tuple(bytes(row["run"]).split(b" "))
        found[parts if len(parts) > 1 else parts[0]] = crc32(row["run"])
    return found


def bags(docs: DataFrame, checksums: Checksums, longest: int, buckets: int) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_words and ``bag``, the bucket of every feature as packed numbers."""
    checksums = docs.sparkSession.sparkContext.broadcast(checksums)
    packed = _packed(buckets)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = checksums.value
        for batch in slices(batches, "text"):
            n_words, found = [], []
            for text in batch.column("text").to_pylist():
                own = words((text or "").encode())
                n_words.append(len(own))
                sums = [np.fromiter(map(known.__getitem__, runs(own, k)), np.uint32) for k in range(1, longest + 1)]
                found.append((np.concatenate(sums) % buckets).astype(packed).tobytes())
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(found, pa.binary())],
                                  ["doc_id", "n_words", "bag"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(fill, f"doc_id {id_type}, n_words long, bag binary")


def _packed(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def bucket_sizes(found: DataFrame, buckets: int) -> list[int]:
    """How many features of all bags each bucket holds."""
    packed = _packed(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for bag in batch.column("bag"):
                total += np.bincount(np.frombuffer(bag.as_buffer(), packed), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    sizes = [0] * buckets
    for row in found.select("bag").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        sizes[row[0]] = row[1]
    return sizes


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
    buckets: int = 10_000, seed: int = 2024, head: int = HEAD,
) -> DataFrame:
    """Rank the ``percent`` of ``docs`` (doc_id, text, ...) drawn to resemble ``target`` (text, ...).

    Features are all runs of one to ``longest`` words.  Returns for every row
    doc_id, n_features, weight (a thousand times the logarithm of the
    likelihood ratio, rounded down by feature), score (with noise that depends
    on the seed and doc_id alone) and rank, from 1, null where not drawn.
    Documents under ``min_words`` words are never drawn.  A null text has no
    words; repeated rows are ranked one after the other.  An empty table gives
    an empty result, and an empty target favours rare words.
    """
    checksums = frequent_checksums(docs, longest, head)
    own = written(bags(docs, checksums, longest, buckets), "bags")
    wanted = bags(target.select(F.lit(0).alias("doc_id"), "text"), checksums, longest, buckets)
    s, t = bucket_sizes(own, buckets), bucket_sizes(wanted, buckets)
    all_s, all_t = sum(s) + buckets, sum(t) + buckets
    gains = np.array([math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s, t)], np.int64)
    packed = _packed(buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [np.frombuffer(bag.as_buffer(), packed) for bag in batch.column("bag")]
            weight = [int(gains[f].sum()) for f in features]
            noise = []
            for key in batch.column("key").to_pylist():
                h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
                noise.append(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("n_words"), pa.array([len(f) for f in features], pa.int64()),
                 pa.array(weight, pa.int64()), pa.array([w + math.floor(n) for w, n in zip(weight, noise)], pa.int64())],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key")
    scored = own.select("doc_id", "n_words", "bag", key).mapInArrow(
        weigh, f"doc_id {id_type}, n_words long, n_features long, weight long, score long")
    scored = written(scored, "weights")
    long_enough = F.col("n_words") >= min_words
    drawn = scored.filter(long_enough).count() * percent // 100
    ranked = numbered(scored.filter(long_enough), F.desc("score"), F.asc("doc_id"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")
