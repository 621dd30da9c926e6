"""Pack token sequences of mixed lengths into few sequences of one length.

Documents are cut only where they exceed a sequence.  The pieces, without
their text, are dealt at random into shards of bounded size, and each shard is
packed on its own: a sequence is filled with the longest pieces that fit, then
its smallest piece gives way to the two unpacked pieces that fill the gap best.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import durable
from sensorcast.llm.tokens import map_token_ids

END_ID = 1


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indexes into ``lengths``, grouped by sequence; every length is from 1 to ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    count = np.bincount(lengths, minlength=capacity + 1)
    last = np.cumsum(count)  # the unpacked pieces of a length end here in `order`
    sizes = np.arange(capacity + 1)
    #: The largest length up to each size that is still unpacked, 0 if none is.
    fit = np.maximum.accumulate(np.where(count > 0, sizes, 0))

    def take(n: int) -> None:
        count[n] -= 1
        if not count[n]:
            above = np.searchsorted(fit, n, "right")
            fit[n:above] = fit[n - 1]

    def give_back(n: int) -> None:
        count[n] += 1
        if count[n] == 1:
            fit[n : max(n, np.searchsorted(fit, n, "left"))] = n

    bins = []
    left = len(lengths)
    while left:
        used, gap = [], capacity
        while n := int(fit[gap]):
            take(n)
            used.append(n)
            gap -= n
        if gap and len(used) > 1:
            smallest = used[-1]
            room = gap + smallest
            one = sizes[1 : room // 2 + 1]
            one = one[count[one] > 0]
            two = fit[room - one]
            two = np.where((two == one) & (count[one] < 2), fit[one - 1], two)
            total = np.where(two > 0, one + two, 0)
            if len(total) and total.max() > smallest:
                k = int(total.argmax())
                pair = [int(two[k]), int(one[k])]
                for n in pair:
                    take(n)
                give_back(smallest)
                used[-1:] = pair
        left -= len(used)
        bins.append(used)
    free = last.copy()
    out = []
    for used in bins:
        indexes = []
        for n in used:
            free[n] -= 1
            indexes.append(int(order[free[n]]))
        out.append(indexes)
    return out


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, each ended by ``END_ID``."""
    end = np.array([END_ID], "<u4").tobytes()

    def rows(doc_ids, texts, ids):
        row, piece, start, length, crc = [], [], [], [], []
        for i, tokens in enumerate(ids):
            tokens += end
            for k in range(0, len(tokens), capacity * 4):
                part = tokens[k : k + capacity * 4]
                row.append(i)
                piece.append(k // 4 // capacity)
                start.append(k // 4)
                length.append(len(part) // 4)
                crc.append(zlib.crc32(part))
        return pa.record_batch(
            [doc_ids.take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
            ["doc_id", "piece", "start", "length", "ids_crc32"],
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_token_ids(docs, tokenizer_path, rows,
                         f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, shard_pieces: int = 30_000) -> DataFrame:
    """Place all of ``docs`` (doc_id, text, ...) in sequences of at most ``capacity`` tokens.

    Returns per piece doc_id, piece, start, length, ids_crc32, sequence_id and
    offset.  A null or empty text is a piece of one token, its end.  Repeated
    rows are packed as often as they occur.  Sequences of the same shard have
    no room for each other's pieces but for the last few, so sharding costs
    about one sequence in each ``shard_pieces`` pieces.
    """
    pieces = durable(cut_documents(docs, tokenizer_path, capacity))
    shards = max(1, math.ceil(pieces.count() / shard_pieces))
    columns = pieces.columns

    def pack(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        bins = best_two_fit(table.column("length").to_numpy(), capacity)
        table = table.select(columns).take(pa.array(np.concatenate(bins).astype(np.int64)))
        sizes = np.array([len(b) for b in bins])
        length = table.column("length").to_numpy()
        before = np.cumsum(length) - length
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        sequence = np.repeat(np.arange(len(bins)), sizes) + (shard << 32)
        return table.append_column("sequence_id", pa.array(sequence, pa.int64())).append_column(
            "offset", pa.array(before - before[first], pa.int64()))

    key = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(shards))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.withColumn("shard", key).groupBy("shard")
        .applyInArrow(pack, f"{schema}, sequence_id long, offset long")
    )
