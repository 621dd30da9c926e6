"""Mix the sources of a corpus to tempered weights.

A source's weight is its share of all tokens raised to an exponent: 1 keeps
the natural mix, 0 makes all sources equal.  The exponent is bisected until
the mix is as even as asked for and no source is repeated too often.  The
weights then become whole and partial passes over each source, each pass a new
permutation of blocks of documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.llm.common import durable

#: Rows of the mixing plan, one per block and pass, up to which it is sent to all tasks.
PLAN_ROWS = 200_000
STEPS = 20


def word_count(text: str | Column = "text") -> Column:
    """White-space separated words of a text and one token for its end."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long") + 1


def _bisect(holds: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 for which ``holds`` is true, as it is from there on."""
    if holds(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def temper(totals: DataFrame, max_passes: float, evenness: float | None, budget: int | None) -> DataFrame:
    """Add ``passes``, how often to read each source, to ``totals`` (source, tokens).

    The exponent is the smallest that repeats no source more than
    ``max_passes`` times and, where ``evenness`` is given, makes the mix no
    more even than that part of the largest possible entropy.  Without a
    ``budget`` of tokens the source that is read least is read once.  A budget
    that exceeds ``max_passes`` times the corpus keeps the natural mix.
    """
    logs = totals.withColumn("log", F.log("tokens"))

    def measure(exponent: float):
        power = F.exp(F.col("log") * exponent)
        return logs.agg(
            F.sum(power).alias("sum"), F.sum(power * F.col("log") * exponent).alias("weighted"), F.count("*").alias("n"),
            F.max(F.col("log") * (exponent - 1)).alias("most"), F.min(F.col("log") * (exponent - 1)).alias("least"),
        ).first()

    def passes_hold(exponent: float) -> bool:
        m = measure(exponent)
        most = math.exp(m["most"] - m["least"]) if budget is None else budget * math.exp(m["most"]) / m["sum"]
        return most <= max_passes

    def evenness_holds(exponent: float) -> bool:
        m = measure(exponent)
        return math.log(m["sum"]) - m["weighted"] / m["sum"] <= evenness * math.log(m["n"])

    exponent = _bisect(passes_hold)
    if evenness is not None:
        exponent = max(exponent, _bisect(evenness_holds))
    m = measure(exponent)
    scale = math.exp(-m["least"]) if budget is None else budget / m["sum"]
    return totals.withColumn("passes", F.exp(F.log("tokens") * (exponent - 1)) * scale)


def _plan(sized: DataFrame, sources: DataFrame, seed: int, whole: bool) -> DataFrame:
    """Which block of which source is read in which pass, and up to which document.

    Only blocks at which a source's budget runs out are read in part.  With
    ``whole`` the first pass has every block, however small the last one is.
    """
    blocks = sized.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens"))
    last = F.greatest(F.ceil(F.round("passes", 9)) - 1, F.lit(0))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("source", "block", "pass", F.lit(seed)), "block")
    read = durable(
        blocks.join(sources, "source")
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .withColumn("start", F.sum("block_tokens").over(order) - F.col("block_tokens"))
        .withColumn("left", (F.col("passes") - F.col("pass")) * F.col("tokens") - F.col("start"))
        .filter((F.col("left") > 1e-6 * F.col("tokens")) | (F.col("pass") == 0) & (F.lit(whole) | (F.col("start") == 0)))
    )
    runs_out = F.expr("left < block_tokens - 1e-6 * tokens")
    partial = read.filter(runs_out).select("source", "block", "pass", "left")
    before = Window.partitionBy("source", "block", "pass").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (
        sized.join(partial, ["source", "block"])
        .withColumn("through", F.sum("tokens").over(before))
        .filter("through - tokens < left")
        .groupBy("source", "block", "pass").agg(F.max("place").alias("last_place"))
    )
    return read.join(cuts, ["source", "block", "pass"], "left").select(
        "source", "block", "pass",
        F.when(runs_out, F.coalesce("last_place", F.lit(-1 << 63))).alias("last_place"),  # no document fits: before all
        ((F.col("pass") * F.col("tokens") + F.col("start")) / (F.col("passes") * F.col("tokens"))).alias("from"),
        (F.col("block_tokens") / (F.col("passes") * F.col("tokens"))).alias("width"),
    )


def mix_sources(
    docs: DataFrame, max_passes: float = 2.0, evenness: float | None = None, budget: int | None = None,
    tokens: Column | None = None, block_tokens: int = 1 << 20, seed: int = 0,
) -> DataFrame:
    """The mixed corpus: ``docs`` (doc_id, source, ...) with ``pass`` and ``position``.

    Every document comes once for each pass that includes it.  Sorted by
    ``position`` (0 to 1) the sources alternate in their weights throughout.
    Without a budget no document is left out.  ``tokens`` says how long a
    document is; by default its words are counted.  Documents without a source
    form one of their own.  Rows with the same doc_id and source are taken or
    left together.  An empty table gives an empty result.
    """
    source = F.coalesce(F.col("source"), F.lit(""))
    key = F.xxhash64("doc_id", F.lit(seed))
    sized = durable(docs.select(
        source.alias("source"), key.alias("key"), (word_count() if tokens is None else tokens).alias("tokens")))
    totals = durable(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    everything = totals.agg(F.sum("tokens")).first()[0]
    rows = docs.select(F.struct(*docs.columns).alias("row"), source.alias("source"), key.alias("key"))
    columns = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("pass", "position")]
    if everything is None:
        return rows.select(*columns, F.lit(0).cast("long").alias("pass"), F.lit(0.0).alias("position"))
    n_blocks = math.ceil(everything / block_tokens)

    def placed(frame: DataFrame) -> DataFrame:
        return frame.withColumn("block", F.pmod("key", F.lit(n_blocks))).withColumn("place", F.xxhash64("key"))

    plan = durable(_plan(placed(sized), temper(totals, max_passes, evenness, budget), seed, budget is None))
    if plan.count() <= PLAN_ROWS:
        plan = F.broadcast(plan)
    within = F.pmod(F.xxhash64("key", "pass"), F.lit(1 << 30)) / (1 << 30)
    return (
        placed(rows).join(plan, ["source", "block"])
        .filter("last_place is null or place <= last_place")
        .select(*columns, "pass", (F.col("from") + F.col("width") * within).alias("position"))
    )
