"""Find documents whose texts are equal but for white space.

Two passes over short digests keep the shuffle small.  The first counts how
often each position of a Bloom filter is hit and keeps the positions hit
twice or more as a bitmap.  A digest that occurs twice hits all its positions
twice, so in the second pass only rows whose positions are all in the bitmap
can have a copy.  Those rows are grouped by digest; the others stay where
they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import SPACES, durable

HASHES = 2


def _position(digest: Column, seed: int, filter_bits: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(filter_bits))


def _repeated_positions(digests: DataFrame, filter_bits: int) -> DataFrame:
    """Bitmaps, by bucket, of the filter positions that two or more rows hit."""
    hits = digests.select(
        F.explode(F.array(*[_position(F.col("text_sha256"), i, filter_bits) for i in range(HASHES)])).alias("position")
    )
    return (
        hits.groupBy("position").count().filter("count > 1")
        .groupBy(F.bitmap_bucket_number("position").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bits"))
    )


def _is_set(bits: Column, position: Column) -> Column:
    bit = F.bitmap_bit_position(position)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def flag_possible_copies(digests: DataFrame, filter_bits: int) -> DataFrame:
    """Add ``possible``: false only where no other row has the same ``text_sha256``.

    The bitmap is broadcast.  It takes ``filter_bits / 8`` bytes at most,
    whatever the number of rows.
    """
    bitmap = _repeated_positions(digests, filter_bits)
    possible = F.lit(True)
    flagged = digests
    for i in range(HASHES):
        position = _position(F.col("text_sha256"), i, filter_bits)
        part = F.broadcast(bitmap.select(F.col("bucket").alias(f"bucket{i}"), F.col("bits").alias(f"bits{i}")))
        flagged = flagged.join(part, F.bitmap_bucket_number(position) == F.col(f"bucket{i}"), "left")
        possible = possible & _is_set(F.col(f"bits{i}"), position)
    return flagged.select(*digests.columns, possible.alias("possible"))


def exact_copies(docs: DataFrame, filter_bits: int = 1 << 26) -> DataFrame:
    """Say for every row of ``docs`` (doc_id, text, ...) which row of equal text stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per
    input row.  Texts are equal when they are identical without white space.
    The longest original text stays, then the smallest doc_id (a null id
    comes last), then one of the repeated rows.  A null text counts as empty,
    and all empty texts are equal.  An empty table gives an empty result.

    ``filter_bits`` bounds the memory of the filter.  Above some
    ``filter_bits / 10`` rows, more rows without a copy take part in the
    shuffle; the result is the same.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = durable(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row_id"),
            F.length(text).alias("n_chars"),
            F.sha2(F.regexp_replace(text, SPACES, "").cast("binary"), 256).alias("text_sha256"),
        )
    )
    flagged = flag_possible_copies(digests, filter_bits)
    alone = flagged.filter(~F.col("possible")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )
    candidates = flagged.filter("possible")
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_id"))
    # Written out, so that the join below deals both sides anew and can split a large group's rows.
    groups = durable(candidates.groupBy("text_sha256").agg(F.min(order).alias("first"), F.count("*").alias("group_size")))
    grouped = candidates.join(groups, "text_sha256").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("first.row_id")).alias("kept"), "text_sha256",
    )
    return alone.unionByName(grouped)
