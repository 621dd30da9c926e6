"""Group documents whose runs of five words largely agree.

DartMinHash signatures (Christiani, 2020), cut into bands, tell which texts
may be alike.  Texts that are linked by common bands form a neighbourhood, and
within each neighbourhood every pair of different texts is compared exactly.
Large neighbourhoods are compared in blocks of bounded size.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import scramble, sent_if_small, slices, window_hashes, written
from sensorcast.llm.components import components

SHINGLE = 5
#: A pair of similarity 0.8 shares no band once in 12,000 times.
BANDS, ROWS = 40, 7
SIMILARITY = 0.8
#: Shingles that one task compares with as many others, a text counting for ``LEAST_SIZE`` at least.
BLOCK = 1 << 19
LEAST_SIZE = 500
COLUMNS = 1 << 12

_PUNCTUATION = string.punctuation.encode()
#: Chances of 0, 1, 2, ... darts in a cell of area 1, summed up.
_DARTS = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def normal_words(text: str) -> list[bytes]:
    """The words of a text in lower case, without ASCII punctuation."""
    return text.lower().encode().translate(None, _PUNCTUATION).split()


def shingles(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of five words, as 32-bit hashes, and how often each occurs; a shorter text is one run."""
    hashed = scramble(np.fromiter(map(zlib.crc32, words), np.uint64, len(words)))
    found = window_hashes(hashed, min(SHINGLE, len(words)))
    return np.unique((found >> np.uint64(32)).astype(np.uint32), return_counts=True)


def _uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """``size`` numbers, each equal for two weighted sets as often as the sets' weighted Jaccard similarity.

    Every element owns a plane of weight and rank, on which hashed darts lie,
    one in each unit of area on average.  Darts within an element's weight
    count; each belongs to one coordinate, which keeps its dart of lowest rank.
    """
    layers = np.ceil(weights).astype(np.int64)
    layer = np.arange(layers.sum()) - np.repeat(np.cumsum(layers) - layers, layers)
    columns = scramble(np.repeat(elements.astype(np.uint64), layers) * _STEP + layer.astype(np.uint64))
    room = np.repeat(weights, layers) - layer  # of the unit of weight, what the element covers
    depth = (math.log(size) + 2) * size / weights.sum()
    while True:
        cells = math.ceil(depth)
        cell = scramble(columns[:, None] + np.arange(cells, dtype=np.uint64) * _STEP)
        n = np.searchsorted(_DARTS, _uniform(cell.ravel()), "right")
        place = np.repeat(np.arange(cell.size), n)
        number = np.arange(len(place)) - np.repeat(np.cumsum(n) - n, n)
        dart = scramble(cell.ravel()[place] + (number.astype(np.uint64) + np.uint64(1)) * _STEP)
        rank = place % cells + _uniform(scramble(dart + np.uint64(1)))
        hit = (rank < depth) & (_uniform(scramble(dart + np.uint64(2))) < room[place // cells])
        dart, rank = dart[hit], rank[hit]
        order = np.argsort(-rank, kind="stable")
        coordinate = (dart % np.uint64(size)).astype(np.int64)
        signature = np.zeros(size, np.uint64)
        signature[coordinate[order]] = dart[order]  # the last one stays
        if signature.all():
            return signature
        depth *= 1.5  # some coordinate got no dart


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One number for each band of the signature."""
    factors = scramble(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    return scramble((scramble(signature) * factors).reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _sketch(docs: DataFrame, by_count: bool) -> DataFrame:
    """``text_key``, ``shingles``, ``counts`` and ``bands`` of every row, null for texts without words.

    ``row_key`` stands for the row's id and text.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, sets, counts, bands = [], [], [], []
            for text in batch.column("text").to_pylist():
                words = normal_words(text or "")
                if not words:
                    keys.append(None), sets.append(None), counts.append(None), bands.append(None)
                    continue
                own, times = shingles(words)
                times = times if by_count else np.ones(len(own))
                keys.append(xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63))
                sets.append(own.tobytes())
                counts.append(times.astype(np.uint32).tobytes() if by_count else None)
                bands.append(band_hashes(dart_signature(own, times, BANDS * ROWS)))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(keys, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(counts, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "row_key", "text_key", "shingles", "counts", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key")).mapInArrow(
        sketch, f"doc_id {id_type}, row_key long, text_key long, shingles binary, counts binary, bands array<long>")


def similar_pairs(sets: list[np.ndarray], counts: list[np.ndarray] | None, least: float) -> np.ndarray:
    """Which sets are alike: shared weight over joint weight, for all pairs."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    weight = np.concatenate(counts).astype(np.float32) if counts else np.ones(len(owner), np.float32)
    total = np.bincount(owner, weight, n)
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    code, owner, weight = (np.cumsum(common) - 1)[code[keep := common[code]]], owner[keep], weight[keep]
    # A count of c stands for c elements, each of which is shared or not.
    shared = np.zeros((n, n), np.float32)
    for level in range(int(weight.max(initial=0))):
        at = weight > level
        own_code, own = code[at], owner[at]
        order = np.argsort(own_code, kind="stable")
        own_code, own = own_code[order], own[order]
        for start in range(0, int(own_code.max(initial=-1)) + 1, COLUMNS):
            a, b = np.searchsorted(own_code, [start, start + COLUMNS])
            part = np.zeros((n, COLUMNS), np.float32)
            part[own[a:b], own_code[a:b] - start] = 1
            shared += part @ part.T
    return shared >= least * (total[:, None] + total - shared) - 1e-6


def _links(alike: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect everything that ``alike`` connects, fewer than there are rows."""
    found, fresh = [], np.ones(len(alike), bool)
    for root in range(len(alike)):
        queue = [root] if fresh[root] else []
        fresh[root] = False
        while queue:
            new = np.flatnonzero(alike[at := queue.pop()] & fresh)
            fresh[new] = False
            found += [(at, int(i)) for i in new]
            queue += new.tolist()
    return found


def _compare(members: DataFrame, least: float, by_count: bool) -> DataFrame:
    """Links between alike texts of the same (neighbourhood, left, right)."""

    def run(table: pa.Table) -> pa.Table:
        keys, first = np.unique(table.column("text_key").to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        sets, counts = ([np.frombuffer(x, np.uint32) for x in table.column(c).to_pylist() if x]
                        for c in ("shingles", "counts"))
        found = _links(similar_pairs(sets, counts if by_count else None, least)) if len(keys) > 1 else []
        return pa.table([pa.array([int(keys[p[i]]) for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return members.groupBy("neighbourhood", "left", "right").applyInArrow(run, "a long, b long")


def similar_texts(sketches: DataFrame, least: float, by_count: bool) -> DataFrame:
    """``node`` and ``component`` of the text keys that are linked to others by alike texts."""
    bands = sketches.select("text_key", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last"))
    shared = written(buckets.filter("first <> last").select("band", "first"), "bands")
    near = components(bands.join(shared, "band").select(F.col("text_key").alias("a"), F.col("first").alias("b")))
    sizes = (
        sketches.filter("text_key is not null").groupBy("text_key")
        .agg(F.min("row").alias("row"), F.first(F.octet_length("shingles") / 4).alias("n"))
    )
    members = written(near.join(sizes, near["node"] == sizes["text_key"]).select("row", "component", "n"), "near")
    blocks = members.groupBy("component").agg(F.ceil(F.sum(F.greatest("n", F.lit(LEAST_SIZE))) / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "component").select("row", F.col("component").alias("neighbourhood"), "blocks")
    block = F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int")
    pairs = (
        sketches.select("row", "text_key", "shingles", "counts").join(sent_if_small(members), "row")
        .withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("neighbourhood", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                "text_key", "shingles", "counts")
    )
    return components(_compare(pairs, least, by_count))


def near_copies(docs: DataFrame, least: float = SIMILARITY, by_count: bool = False) -> DataFrame:
    """Group ``docs`` (doc_id, text, ...) by likeness.

    Returns doc_id, group_id, group_size, kept and row_key, a hash of the id and
    text.  Two texts are alike if they share ``least`` of their joint runs of
    five words, in lower case and without punctuation.  Groups are connected by
    alike texts.  With ``by_count`` a run weighs as often as it occurs.  The
    smallest doc_id of a group, a null id last, names it and is ``kept``; of
    repeated rows one is.  A text without words is alone.
    """
    sketches = written(_sketch(docs, by_count).withColumn("row", F.monotonically_increasing_id()), "sketches")
    linked = written(similar_texts(sketches, least, by_count), "linked")
    rows = sketches.select("doc_id", "row_key", "row", "text_key")
    grouped = written(
        rows.filter("text_key is not null").join(linked, rows["text_key"] == linked["node"], "left")
        .select("doc_id", "row_key", "row", F.coalesce("component", "text_key").alias("component")), "grouped")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    groups = written(grouped.groupBy("component").agg(F.min(order).alias("best"), F.count("*").alias("group_size")), "groups")
    found = grouped.join(groups, "component").select(
        "doc_id", F.col("best.doc_id").alias("group_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "row_key")
    return found.unionByName(rows.filter("text_key is null").select(
        "doc_id", F.col("doc_id").alias("group_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "row_key"))


def without_near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that ``near_copies`` keeps, one of each group, with all their columns."""
    keys = near_copies(docs, least).groupBy("row_key").agg(
        F.max("kept").alias("kept"), (F.sum(F.col("kept").cast("int")) < F.count("*")).alias("fewer"))
    keys = written(keys.filter("fewer"), "dropped")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    whole = rows.join(sent_if_small(keys.select("row_key")), "row_key", "left_anti")
    once = rows.join(sent_if_small(keys.filter("kept").select("row_key")), "row_key", "left_semi").dropDuplicates(["row_key"])
    return whole.union(once).select("doc.*")
