import math

import numpy as np
import pytest

from sensorcast.llm import topk


@pytest.mark.parametrize("shard_rows, block_rows", [(10_000, 10_000), (300, 17)])
def test_equals_brute_force(spark, monkeypatch, shard_rows, block_rows):
    monkeypatch.setattr(topk, "LEAF", 20)
    values = np.random.default_rng(1).normal(size=(900, 6)).round(1)
    values[100:200] = values[100]  # ties
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(values)]
    rows += [(5000, None, ""), (5001, [1.0, None] * 3, ""), (5020, [math.nan] * 6, ""), (5040, [math.inf] * 6, ""),
             (5060, [1.0, 2.0], ""), (None, [9.0] * 6, "")]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string"))
    found = topk.top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, 7, shard_rows, block_rows)
    whole = np.floor(values.astype(np.float32).astype(float) * 64).astype(int)
    expected = []
    for q in range(0, 900, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:7]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_few_or_no_rows(spark):
    vectors = topk.whole_vectors(spark.createDataFrame([(0, [1.0]), (1, [2.0]), (1, [2.0])], "vec_id long, embedding array<float>"))
    found = topk.top_inner_products(vectors, vectors, 20).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 8192), (0, 2, 1, 8192), (1, 1, 0, 8192)]
    assert topk.top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0
