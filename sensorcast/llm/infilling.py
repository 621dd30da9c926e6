"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two units, a unit being a word with the blanks before it or
the blanks at the very end.  Finding the byte at which the k-th unit ends is a
select query on a bit string.  The UTF-8 bytes are read as 64-bit numbers,
arithmetic marks the last byte of each unit in all eight bytes at once, and
the marks are counted per number; a search in the running counts finds the
number that holds the k-th mark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_LOW = ~_HIGH


def _spaces(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space or one of the controls 9 to 13."""
    low = words & _LOW
    from_9 = low + _ONES * np.uint64(0x80 - 9)
    from_14 = low + _ONES * np.uint64(0x80 - 14)
    not_32 = (low ^ _ONES * np.uint64(32)) + _LOW
    return (from_9 & ~from_14 | ~not_32) & ~words & _HIGH


class Units:
    """The units of a text, given as UTF-8."""

    def __init__(self, text: bytes):
        self.size = len(text)
        # At least one space follows the text, so that its last word ends too.
        words = np.frombuffer(text.ljust(len(text) // 8 * 8 + 8), "<u8")
        spaces = _spaces(words)
        following = spaces >> np.uint64(8)
        following[:-1] |= spaces[1:] << np.uint64(56)
        following[-1] |= np.uint64(1 << 63)
        self.marks = ~spaces & following & _HIGH
        if text[-1:].isspace():
            self.marks[(self.size - 1) // 8] |= np.uint64(0x80 << (self.size - 1) % 8 * 8)
        self.through = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)

    def __len__(self) -> int:
        return int(self.through[-1])

    def end(self, k: int) -> int:
        """The number of bytes that the first ``k`` units take."""
        if k == 0:
            return 0
        i = int(np.searchsorted(self.through, k))
        marks = int(self.marks[i])
        for _ in range(k - int(self.through[i - 1] if i else 0) - 1):
            marks &= marks - 1  # drops the lowest mark
        return i * 8 + (marks & -marks).bit_length() // 8


def rearrange(text: bytes, draws: tuple[int, int, int, int], percent: int, suffix_first: int):
    """The number of units, the form, the output and the bytes of prefix and middle."""
    units = Units(text)
    n = len(units)
    if not text or draws[2] % 100 >= percent or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", text, None, None
    first, second = sorted((units.end(draws[0] % (n + 1)), units.end(draws[1] % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return n, form, b"".join(p if isinstance(p, bytes) else p.encode() for p in parts), prefix, middle


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``percent`` of the texts rearranged.

    Returns doc_id, n (units), form, prefix_chars, middle_chars and output.
    Of the rearranged texts ``suffix_first`` percent have the form ``spm``
    (suffix, prefix, middle), the others ``psm``.  Empty and null texts, and
    those that hold one of the markers, stay as they are: ``plain``, without
    lengths.  What is drawn depends on the seed and doc_id alone, so repeated
    rows give equal results.  An empty table gives an empty result.
    """

    def characters(part: bytes | None) -> int | None:
        return None if part is None else len(part.decode())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
                draws = tuple(np.frombuffer(digest, ">u4", 4).tolist())
                n, form, output, prefix, middle = rearrange(text.as_buffer().to_pybytes(), draws, percent, suffix_first)
                rows.append((n, form, characters(prefix), characters(middle), output))
            n, form, prefix, middle, output = zip(*rows)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), F.coalesce("text", F.lit("")).alias("text")
    ).mapInArrow(apply, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text, from an output of ``fill_in_middle`` and its form."""

    def parts(separator: str) -> tuple[Column, Column]:
        outer = F.substr(F.substring_index(output, MIDDLE, 1), F.lit(len(PREFIX) + 1))
        return F.substring_index(outer, separator, 1), F.substring_index(outer, separator, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    prefix, suffix = parts(SUFFIX)
    late_suffix, late_prefix = parts(PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(late_prefix, middle, late_suffix))
        .otherwise(output)
    )
