"""Score texts for toxicity with boosted trees over a few dense features.

Word stems that tell toxic texts are learned first.  The trees then learn from
features that count, for each text, only stems learned from other texts, so
that they don't trust stems that merely happen to occur in a known toxic text.
An isotonic curve, fitted to rows that the trees have not seen, turns their
output into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import durable, slices

STEM = 5
NEAR = 5
FOLDS = 3
MEMO = 1 << 20

#: Second-person pronouns and possessives in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer "
    "tú ti tus usted ustedes vosotros vuestro".split()
)
#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("01345@$!", "oieasasi")

FEATURES = (
    "stem_share", "stem_weight", "distinct_stems", "near_second_person", "second_person_share", "capital_share",
    "shouted_share", "exclamation_share", "punctuation_share", "disguised_share", "log_words",
)

_LISTED, _SECOND, _SHOUTED, _DISGUISED = 1, 2, 4, 8


def stem(word: str) -> str:
    """The first letters of a word, disguises undone; empty for words without letters."""
    plain = word.lower().strip("\"'.,;:!?()[]{}<>*#%&-_|~`")
    if not plain.isalpha():
        plain = "".join(filter(str.isalpha, plain.translate(DISGUISES))) if any(map(str.isalpha, plain)) else ""
    return plain[:STEM]


class Reader(dict):
    """Flags and listed stem of a word, worked out once: ``stem index << 4 | flags``."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.index = {s: i for i, s in enumerate(stems)}
        self.weights = np.array([*stems.values(), 0.0])

    def __missing__(self, word: str) -> int:
        if len(self) > MEMO:
            self.clear()
        letters = word.strip("\"'.,;:!?()")
        at = self.index.get(stem(word), -1)
        code = (
            _LISTED * (at >= 0)
            | _SECOND * (letters.lower() in SECOND_PERSON)
            | _SHOUTED * (len(letters) > 1 and letters.isupper())
            | _DISGUISED * (not letters.isalpha() and any(map(str.isalpha, letters)))
        )
        self[word] = code = max(at, 0) << 4 | code
        return code

    def features(self, text: str) -> list[float]:
        words = text.split()
        codes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        n, size = max(len(words), 1), max(len(text), 1)
        listed = np.flatnonzero(codes & _LISTED)
        second = np.flatnonzero(codes & _SECOND)
        stems = codes[listed] >> 4
        near = 0
        if len(listed) and len(second):
            after = np.searchsorted(second, listed - NEAR)
            near = (second[np.minimum(after, len(second) - 1)] - listed <= NEAR)[after < len(second)].sum()
        raw = np.frombuffer(text.encode(), np.uint8)
        upper = ((raw >= 65) & (raw <= 90)).sum()
        plain = (raw >= 33) & (raw <= 126)
        letters = ((raw | 32) >= 97) & ((raw | 32) <= 122)
        digits = (raw >= 48) & (raw <= 57)
        return [
            len(listed) / n, float(self.weights[stems].sum()) / n, float(len(np.unique(stems))), near / n,
            len(second) / n, upper / size, np.count_nonzero(codes & _SHOUTED) / n, text.count("!") / size,
            (plain & ~letters & ~digits).sum() / size, np.count_nonzero(codes & _DISGUISED) / n, float(np.log1p(len(words))),
        ]


def learn_stems(rows: DataFrame, size: int = 300, min_documents: int = 3) -> list[dict[str, float]]:
    """The ``size`` stems that tell toxic texts best, with their log odds, from ``rows`` (text, toxic, fold).

    Entry i is learned without the rows of fold i, the last entry from all.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            seen = Counter()
            for text, toxic, fold in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "fold"))):
                seen.update((s, toxic, fold) for s in set(map(stem, set((text or "").split()))) if len(s) > 2)
            names = ["stem", "toxic", "fold", "n"]
            yield pa.record_batch(dict(zip(names, zip(*((*k, n) for k, n in seen.items())))) if seen else
                                  dict.fromkeys(names, []), pa.schema(list(zip(names, types))))

    types = [pa.string(), pa.int32(), pa.int32(), pa.int64()]
    counts = durable(
        rows.select("text", "toxic", "fold").mapInArrow(count, "stem string, toxic int, fold int, n long")
        .groupBy("stem", "toxic", "fold").agg(F.sum("n").alias("n"))
    )
    sizes = {(r["toxic"], r["fold"]): r["count"] for r in rows.groupBy("toxic", "fold").count().collect()}
    found = []
    for left_out in range(FOLDS + 1):
        clean, toxic = (sum(n for (t, f), n in sizes.items() if t == kind and f != left_out) for kind in (0, 1))
        both = counts.filter(F.col("fold") != left_out).groupBy("stem").agg(
            F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean"))
        odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * F.lit((clean + 1) / (toxic + 1)))
        best = (
            both.filter(F.col("toxic") >= min_documents).withColumn("odds", odds).filter("odds > 2")
            .orderBy(F.desc(F.col("toxic") * F.col("odds")), "stem").limit(size)
        )
        found.append({r["stem"]: r["odds"] for r in best.collect()})
    return found


def with_features(docs: DataFrame, stems: list[dict[str, float]], kept: list[str]) -> DataFrame:
    """The columns ``kept`` of ``docs`` and ``features``, an array in the order of ``FEATURES``.

    The column ``fold`` says which entry of ``stems`` counts for a row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = [Reader(s) for s in stems]
        for batch in slices(batches, "text"):
            texts, folds = batch.column("text").to_pylist(), batch.column("fold").to_pylist()
            rows = [readers[fold].features(text or "") for text, fold in zip(texts, folds)]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(rows, pa.list_(pa.float64()))],
                                  [*kept, "features"])

    types = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, "text", "fold").mapInArrow(read, f"{types}, features array<double>")


def _draw(column: Column, purpose: str) -> Column:
    """A number from 0 to 1 that depends on the id alone."""
    return F.pmod(F.xxhash64(column, F.lit(purpose)), F.lit(1 << 30)) / (1 << 30)


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, rounds: int = 20) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text, ...); learn from ``labels`` (doc_id, toxic 0 or 1).

    Labels of a fifth of the ids, chosen by a checksum and marked ``held_out``,
    are not looked at.  Of the others about ``max_rows`` are drawn by a hash of
    their id; rows without a label don't count.  Returns doc_id, held_out, score
    and predicted.  Null and empty texts are scored like any text.  Without
    enough labels of both kinds every score is the share of toxic labels, 0 if there
    are none.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    known = labels.filter(~held_out & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    total = sum(sizes.values())

    def result(scored: DataFrame, score: Column) -> DataFrame:
        return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"),
                             (score >= 0.5).cast("int").alias("predicted"))

    if len(sizes) < 2:
        return result(docs, F.lit(sizes.get(1, 0) / max(total, 1)))
    drawn = known.filter(_draw(F.col("doc_id"), "rows") < max_rows / total)  # about max_rows, so small enough to send
    fold = F.floor(_draw(F.col("doc_id"), "fold") * FOLDS).cast("int")
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").withColumn("fold", fold)
    stems = learn_stems(rows)
    training = durable(with_features(rows, stems, ["doc_id", "toxic"])).select(
        "toxic", _draw(F.col("doc_id"), "curve").alias("part"), array_to_vector("features").alias("features"))
    trees, rest = training.filter("part < 0.8"), training.filter("part >= 0.8")
    if trees.select("toxic").distinct().count() < 2 or not rest.take(1):
        return result(docs, F.lit(sizes[1] / total))
    model = GBTClassifier(labelCol="toxic", maxIter=rounds, maxDepth=4, stepSize=0.3, seed=1).fit(trees)

    def raw(frame: DataFrame) -> DataFrame:
        return model.transform(frame).withColumn("raw", vector_to_array("probability")[1])

    curve = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="calibrated").fit(
        raw(rest).select(F.col("toxic").cast("double").alias("toxic"), "raw"))
    features = with_features(docs.select("doc_id", "text", F.lit(FOLDS).alias("fold")), stems, ["doc_id"])
    scored = curve.transform(raw(features.withColumn("features", array_to_vector("features"))))
    return result(scored, F.col("calibrated"))
