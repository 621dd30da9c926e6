"""Remove lines that recur across many sites, such as notices and menus.

A HyperLogLog sketch per line counts the sites it appears on.  Lines whose
estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import durable, sent_if_small

#: An estimate within this factor of the threshold is checked by an exact count.
NEAR = 1.25
SKETCH_BITS = 10
BLANKS = " \t\n\v\f\r"


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS))


def _key(line: Column, min_chars: int) -> Column:
    """A hash of the line; its lowest bit says whether the line is shorter than ``min_chars``."""
    short = (F.length(_bare(line)) < min_chars).cast("long")
    return F.xxhash64(_bare(line)).bitwiseAND(F.lit(-2)).bitwiseOR(short)


def repeated_lines(lines: DataFrame, min_sites: int, short_sites: int) -> DataFrame:
    """``line`` and ``first_id``, the smallest doc_id, of widespread lines, from (line, site, doc_id).

    These are on ``min_sites`` sites or more, short ones on ``short_sites``.
    """
    needed = F.when(F.col("line") % 2 == 0, min_sites).otherwise(short_sites)
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min("doc_id").alias("first_id"),
    )
    found = durable(spread.filter(F.col("sites") >= needed / NEAR))
    near = found.filter(F.col("sites") <= needed * NEAR)
    exact = (
        lines.join(sent_if_small(near.select("line")), "line", "left_semi").groupBy("line", "site").agg(F.lit(1).alias("one"))
        .groupBy("line").count().filter(F.col("count") < needed)
    )
    return found.join(exact, "line", "left_anti").select("line", "first_id")


def remove_repeated_lines(
    docs: DataFrame, min_sites: int = 8, min_chars: int = 10, short_sites: int = 16,
) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) without lines found on ``min_sites`` sources or more.

    Such a line stays in the document with the smallest id that has it, so
    that no text is lost altogether and one of several copies of a document
    stays whole.  Lines are compared without surrounding blanks.  Those shorter
    than ``min_chars`` are more often alike by chance and go from ``short_sites``
    sources on; without a letter, as brackets and rules, they stay.  Returns the columns of ``docs``, with
    ``n_chars``, if there, following the new text, and ``lines_removed``.  A
    null text stays null; rows without a source count as one site.  Rows that
    share a doc_id are treated as one document.
    """
    numbered = docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("site"),
        F.explode(F.array_distinct(F.transform(
            F.filter(F.split("text", "\n"), lambda line: (F.length(_bare(line)) >= min_chars) | line.rlike(r"\p{L}")),
            lambda line: _key(line, min_chars)))).alias("line"),
    )
    lines = durable(numbered)
    repeated = durable(repeated_lines(lines, min_sites, short_sites))
    removals = durable(
        lines.join(sent_if_small(repeated), "line").filter(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("gone"))
    )
    # Only the texts that lose a line are moved to the list of their lost lines.
    whole = docs.select(F.struct(*docs.columns).alias("row"))
    losing, same = sent_if_small(removals.select("id")), F.col("row.doc_id").eqNullSafe(F.col("id"))
    rows = whole.join(losing, same, "left_semi").join(removals, same).select("row", "gone").unionByName(
        whole.join(losing, same, "left_anti"), allowMissingColumns=True)
    old = F.col("row.text")
    stays = F.filter(F.split(old, "\n"), lambda line: ~F.array_contains("gone", _key(line, min_chars)))
    text = F.when(F.col("gone").isNull(), old).otherwise(F.array_join(stays, "\n"))
    removed = F.when(F.col("gone").isNull() | old.isNull(), 0).otherwise(F.size(F.split(old, "\n")) - F.size(stays))
    new = {"text": text, "n_chars": F.coalesce(F.length(text), F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return rows.select(
        *[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns if c != "lines_removed"],
        removed.cast("int").alias("lines_removed"),
    )
