"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.workspace import checkpoint_root, new_run_dir

#: ASCII white space, the separators between words.
SPACES = r"[ \t-\r]+"


def durable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Later steps neither repeat the work before this point nor depend on any
    single executor.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of ``column``, one row at least.

    Python objects made from a batch then stay small however long the texts are.
    Memory that Arrow would keep for later goes back after each batch, as Python
    workers stay alive, idle, beside the next jobs.
    """
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()):
            if size and size + n > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if batch.num_rows > start:
            yield batch.slice(start)
        del batch
        pa.default_memory_pool().release_unused()


def written(df: DataFrame, name: str) -> DataFrame:
    """Like ``durable`` for bulky tables: Parquet in the shared folder, so compressed and read by column."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df``, a narrow table, marked for broadcast if it has ``max_rows`` rows at most."""
    return F.broadcast(df) if df.count() <= max_rows else df


_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def scramble(x: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit numbers from others, one to one (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    grow = np.full(n, base, np.uint64)
    shrink = np.full(n, pow(base, -1, 1 << 64), np.uint64)
    grow[0] = shrink[0] = 1
    return np.cumprod(grow), np.cumprod(shrink)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2**64, of every run of ``length`` of the 64-bit word hashes."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    grow, shrink = _powers(1 << len(words).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(words * grow[: len(words)]))
    return scramble((sums[length:] - sums[:-length]) * shrink[: len(words) - length + 1])
