import math

import pytest
from pyspark.sql import functions as F

from sensorcast.llm.mixing import mix_sources

SIZES = {"big": 900, "middle": 90, "small": 10}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(s, i, 10 + i % 7, "x") for s, n in SIZES.items() for i in range(n)]
    return spark.createDataFrame(rows, "source string, doc_id long, size long, block string").withColumn(
        "doc_id", F.xxhash64("source", "doc_id"))


def mixed(docs, **options):
    found = mix_sources(docs, tokens=F.col("size"), block_tokens=500, **options)
    assert found.columns == [*docs.columns, "pass", "position"]
    return found.toPandas()


def test_no_document_is_left_out_or_repeated_too_often(docs):
    found = mixed(docs, max_passes=3)
    times = found.groupby(["source", "doc_id"]).size()
    assert len(times) == 1000 and times.max() == 3
    assert (times["big"] == 1).all() and (times["small"] >= 2).all()
    assert not found.duplicated(["doc_id", "pass"]).any()
    ratio = docs.groupBy("source").sum("size").toPandas().set_index("source")["sum(size)"]
    exponent = 1 - math.log(3) / math.log(ratio["big"] / ratio["small"])
    tokens = found.groupby("source")["size"].sum()
    assert tokens["middle"] / tokens["big"] == pytest.approx((ratio["middle"] / ratio["big"]) ** exponent, rel=0.03)


def test_a_tiny_document_among_very_long_ones_is_kept(spark):
    rows = [(f"s{s}", 10 * s + i, size) for s in range(12) for i, size in enumerate([10**7, 10**7, 10**7, 1])]
    docs = spark.createDataFrame(rows, "source string, doc_id long, size long")
    found = mix_sources(docs, max_passes=1.0, tokens=F.col("size"), block_tokens=10**5)
    assert found.count() == len(rows) and docs.exceptAll(found.select(docs.columns)).count() == 0


def test_budget_and_evenness(docs):
    found = mixed(docs, budget=6000, max_passes=1000, evenness=0.6)
    tokens = found.groupby("source")["size"].sum()
    assert tokens.sum() == pytest.approx(6000, rel=0.02)
    share = tokens / tokens.sum()
    assert -(share * share.map(math.log)).sum() == pytest.approx(0.6 * math.log(3), rel=0.03)


def test_sources_alternate(docs):
    found = mixed(docs, max_passes=1.0).sort_values("position")
    half = found.head(500).source.value_counts()
    assert half["big"] == pytest.approx(450, abs=25)
    assert len(found) == 1000


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "a b", None), (1, "a b", None), (2, None, "s"), (3, "", "s"), (4, "x " * 9000, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mix_sources(docs, max_passes=1.0).select(docs.columns).exceptAll(docs).count() == 0
    assert mix_sources(docs, max_passes=1.0).count() == 6
    assert mix_sources(docs.limit(0)).count() == 0


def test_repeated_rows_keep_to_the_budget(spark):
    docs = spark.createDataFrame([(1, "word " * 9, "a")] * 1000 + [(2, "word " * 9, "b")], "doc_id long, text string, source string")
    found = mix_sources(docs, budget=2000)
    assert found.count() * 10 <= 2000
