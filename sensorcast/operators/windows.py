"""Lag, rolling, change and label columns of sorted series, computed on whole Arrow batches.

Spark groups and sorts the rows by series.  Each task then reads its rows in
order and keeps only the few around a batch's edge, so a series of any length
needs no more memory than a short one, and a frame of n rows costs n array
operations for a whole batch instead of n steps for every row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _back(x: np.ndarray, n: int) -> np.ndarray:
    """``x`` moved ``n`` places towards the end of its last axis, zeros in front."""
    if not n:
        return x
    out = np.zeros_like(x)
    out[..., n:] = x[..., :-n]
    return out


def _starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """For each row, whether it starts a series."""
    starts = np.arange(table.num_rows) == 0
    for k in keys:
        codes = table.column(k).combine_chunks().dictionary_encode("encode").indices.to_numpy()
        starts[1:] |= codes[1:] != codes[:-1]
    return starts


def _newest(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """For each row, whether it has an ``aqi`` and no later row of its series in ``table`` has one."""
    present = np.flatnonzero(table.column("aqi").combine_chunks().is_valid().to_numpy(zero_copy_only=False))
    series = np.cumsum(_starts(table, keys))[present]
    newest = np.zeros(table.num_rows, bool)
    newest[present[np.append(series[1:] != series[:-1], True)[:len(present)]]] = True
    return newest


def _rolling(x: np.ndarray, windows: Sequence[int]) -> dict[int, dict[str, np.ndarray]]:
    """For each n of ``windows``: mean, sample deviation, maximum and minimum of the ``n`` values up to each place.

    Values are added from the oldest on, as Spark's own aggregates do.
    """
    reach, size = max(windows), x.shape[-1]
    padded = np.concatenate([np.zeros((*x.shape[:-1], reach)), x], axis=-1)
    back = [padded[..., reach - k:reach - k + size] for k in range(reach)]
    out = {}
    # Work arrays are used again for every value: new ones would cost more than the arithmetic.
    delta, step = np.empty_like(x), np.empty_like(x)
    for n in windows:
        total, mean, squares = np.zeros_like(x), np.zeros_like(x), np.zeros_like(x)
        for seen, k in enumerate(range(n - 1, -1, -1), 1):
            total += back[k]
            np.subtract(back[k], mean, out=delta)
            np.divide(delta, seen, out=step)
            mean += step
            np.subtract(delta, step, out=step)
            delta *= step
            squares += delta
        total /= n
        squares /= n - 1
        out[n] = {"mean": total, "std": np.sqrt(squares, out=squares)}
    high, low = x.copy(), x.copy()
    for n in range(1, reach + 1):
        np.maximum(high, back[n - 1], out=high)  # NaN counts as the largest value
        np.fmin(low, back[n - 1], out=low)
        if n in out:
            out[n] |= {"max": high.copy(), "min": low.copy()}
    return out


def add_window_features(rows: DataFrame, keys: Sequence[str], measures: Sequence[str], lags: Sequence[int],
                        windows: Sequence[int], horizons: Sequence[int], newest_only: bool = False) -> DataFrame:
    """``rows`` with the lags, rolling statistics, change rate and labels of their series by (timestamp, seq).

    Offsets count rows of a series.  A rolling statistic is null unless all rows
    of its frame have a value.  The change rate of ``aqi`` carries the last
    present value forward, and a change from 0 is null.  ``newest_only`` leaves out
    rows that are soon followed by another with an ``aqi``: each series' newest
    row with one stays, at times with a few before it.
    """
    reach, ahead = max(*lags, *windows), max(horizons)
    names = [f"{m}_lag_{n}" for m in measures for n in lags]
    names += [f"{m}_rolling_{s}_{n}" for m in measures for n in windows for s in ("mean", "std", "max", "min")]
    names += ["aqi_change_rate", *[f"target_aqi_{h}h" for h in horizons]]

    def features(table: pa.Table, carried: float | None) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
        """The new columns of consecutive rows, and the last aqi up to each row with whether there is one."""
        columns = [table.column(m).combine_chunks().cast(pa.float64()) for m in measures]
        known = np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in columns])
        x = np.stack([c.fill_null(0.0).to_numpy() for c in columns])
        at = np.arange(table.num_rows)
        starts = _starts(table, keys)
        start = np.maximum.accumulate(np.where(starts, at, 0))
        last = np.append(np.flatnonzero(starts)[1:], len(at))[np.cumsum(starts) - 1] - 1
        # How many rows in a row have a value, up to each.
        gap = np.maximum.accumulate(np.where(known, start - 1, at), axis=1)
        filled = at - gap
        out = {}
        with np.errstate(all="ignore"):
            for n in lags:
                values, missing = _back(x, n), ~(_back(known, n) & (at - start >= n))
                out |= {f"{m}_lag_{n}": pa.array(values[i], mask=missing[i]) for i, m in enumerate(measures)}
            for n, statistics in _rolling(x, windows).items():
                for s, values in statistics.items():
                    out |= {f"{m}_rolling_{s}_{n}": pa.array(values[i], mask=filled[i] < n) for i, m in enumerate(measures)}
            aqi, present = x[measures.index("aqi")], known[measures.index("aqi")]
            for h in horizons:
                then = np.minimum(at + h, len(at) - 1)
                out[f"target_aqi_{h}h"] = pa.array(aqi[then], mask=~(present[then] & (at + h <= last)))
            latest = np.maximum.accumulate(np.where(present, at, -1))
            found = latest >= start
            current = np.where(found, aqi[latest], 0.0)
            if carried is not None:
                first = ~found & (start == 0)
                current, found = np.where(first, carried, current), found | first
            before, had = _back(current, 1), _back(found, 1) & ~starts
            rate = np.where(present, aqi, before) / before - 1.0
            out["aqi_change_rate"] = pa.array(rate, mask=~had | (before == 0))
        return out, current, found

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows kept: those that a later row looks back to, then those whose labels are still to come.
        kept, done, carried = None, 0, None
        for batch in _and_none(batches):
            if batch is not None:
                new = pa.Table.from_batches([batch])
                kept = new if kept is None else pa.concat_tables([kept, new])
            if kept is None:
                return
            until = kept.num_rows - (ahead if batch is not None else 0)
            if until <= done:
                continue
            found, current, has = features(kept, carried)
            table = kept.append_column("_newest", pa.array(_newest(kept, keys))) if newest_only else kept
            table = table.slice(done, until - done)
            for n in names:
                table = table.append_column(n, found[n].slice(done, until - done))
            if newest_only:
                table = table.filter(table.column("_newest")).drop_columns("_newest")
            yield from table.combine_chunks().to_batches()
            cut = max(0, until - reach)
            if cut:
                same = not _starts(kept.slice(cut - 1, 2), keys)[-1]
                carried = float(current[cut - 1]) if same and has[cut - 1] else None
            kept, done = kept.slice(cut), until - cut

    schema = T.StructType([*rows.schema, *[T.StructField(n, T.DoubleType()) for n in names]])
    # A fixed number of tasks: merged by their small input, too few would share the work of the wide output.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys).sortWithinPartitions(*keys, "timestamp", "seq").mapInArrow(add, schema)


def _and_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches that have rows, then None."""
    yield from (b for b in batches if b.num_rows)
    yield None
