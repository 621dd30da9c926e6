import numpy as np
import pytest

from sensorcast.llm import nearcopies
from sensorcast.llm.components import components


def groups_of(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_components(spark):
    random = np.random.default_rng(3)
    edges = [(int(a), int(b)) for a, b in random.integers(0, 300, (200, 2))] + [(i, i + 1) for i in range(1000, 1060)]
    edges += [(2000, i) for i in range(1990, 2100)]
    edges = [e for e in edges if e[0] != e[1]]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(groups_of(edges).items())
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_signatures_agree_as_often_as_sets_do():
    random = np.random.default_rng(5)
    elements = np.arange(60, dtype=np.uint32)
    a, b = random.integers(1, 5, 60) * 0.7, random.integers(1, 5, 60) * 0.7
    similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    agree = nearcopies.dart_signature(elements, a, 4000) == nearcopies.dart_signature(elements, b, 4000)
    assert agree.mean() == pytest.approx(similarity, abs=0.03)
    assert (nearcopies.dart_signature(elements[:1], np.ones(1), 280) > 0).all()


def test_pairs_equal_a_plain_comparison(monkeypatch):
    monkeypatch.setattr(nearcopies, "COLUMNS", 7)
    random = np.random.default_rng(6)
    bags = [dict(zip(random.choice(30, 20, False).tolist(), random.integers(1, 4, 20).tolist())) for _ in range(25)]
    sets = [np.array(sorted(b), np.uint32) for b in bags]
    counts = [np.array([b[k] for k in sorted(b)]) for b in bags]
    for use in (None, counts):
        weigh = lambda x: x if use else dict.fromkeys(x, 1)
        expected = [[(lambda x, y: sum(min(x.get(k, 0), y.get(k, 0)) for k in x | y)
                      / sum(max(x.get(k, 0), y.get(k, 0)) for k in x | y))(weigh(x), weigh(y)) >= 0.5 for y in bags] for x in bags]
        assert (nearcopies.similar_pairs(sets, use, 0.5) == expected).all()


@pytest.mark.parametrize("block", [1 << 20, 400])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nearcopies, "BLOCK", block)
    random = np.random.default_rng(7)
    texts = []
    for family in range(12):
        base = [f"w{x}" for x in random.integers(0, 3000, 120)]
        for changes in (0, 0, 1, 2, 3, 5, 9, 40):
            words = list(base)
            for at in random.integers(0, 120, changes):
                words[at] = f"n{random.integers(0, 10**6)}"
            texts.append(" ".join(words))
    rows = [(i, t.upper() if i % 5 == 0 else t, "x") for i, t in enumerate(texts)]
    odd = [(900, None, ""), (901, "", ""), (902, "...", ""), (903, "Two words!", ""), (904, "two words", ""), (905, "two", ""),
           (906, texts[0], ""), (906, texts[0], ""), (None, texts[0], None), (907, "long " * 30_000, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, component string")
    found = nearcopies.near_copies(docs).collect()
    assert len(found) == len(rows) + len(odd)
    sets = [set(zip(*[t.split()[i:] for i in range(5)])) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i + 1) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    expected = groups_of(links)
    by_id = {r.doc_id: r for r in found}
    assert {i: by_id[i].group_id for i in expected} == expected
    assert [by_id[i].group_id for i in range(900, 908)] == [900, 901, 902, 903, 903, 905, 0, 907]
    assert by_id[None].group_id == 0
    for group in {r.group_id for r in found}:
        own = [r for r in found if r.group_id == group]
        assert sum(r.kept for r in own) == 1 and {r.group_size for r in own} == {len(own)}


def test_empty_table(spark):
    assert nearcopies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
