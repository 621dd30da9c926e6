import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from sensorcast.llm.resampling import resample, words


def plain(docs, target, percent, min_words, longest, buckets):
    """The same with regular expressions, checksums of joined words and one sorted list."""

    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        joined = [" ".join(found[i : i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1)]
        return len(found), [crc32(f.encode()) % buckets for f in joined]

    own = [(i, *features(t)) for i, t, *_ in docs]
    s, t = Counter(b for *_, f in own for b in f), Counter(b for x in target for b in features(x)[1])
    rows = []
    for i, n, f in own:
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in f)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    order = sorted((r for r in rows if r[-1] >= min_words), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(order[: len(order) * percent // 100], 1):
        row[4] = place
    return sorted(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("longest, buckets, head", [(1, 10_000, 5), (2, 300, 40), (3, 100_000, 1000)])
def test_equals_a_plain_version(spark, longest, buckets, head):
    draw = np.random.default_rng(longest)
    vocabulary = ["The", "of", "naïve", "x1", "漢字", "İs", "a-b", "end.", *(f"w{i}" for i in range(60))]
    texts = [" ".join(draw.choice(vocabulary, draw.integers(0, 60))) for _ in range(300)]
    texts += ["", None, "Of THE of\x00the\x7fend", " ,. ", "many words " * 40_000]
    docs = [(i, t, "clash") for i, t in enumerate(texts)]
    target = ["the of x1 w1 w2", None, "w3 w1 w2 naïve"]
    found = resample(
        spark.createDataFrame(docs, "doc_id long, text string, rank string"),
        spark.createDataFrame([(t,) for t in target], "text string"),
        percent=30, longest=longest, buckets=buckets, head=head)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(docs, target, 30, 20, longest, buckets)


def test_prefers_texts_like_the_target(spark):
    draw = np.random.default_rng(0)
    like, unlike = [f"a{i}" for i in range(50)], [f"b{i}" for i in range(50)]
    docs = [(i, " ".join(draw.choice(unlike if i % 10 else like, 40))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(like),)], "text string")
    found = resample(spark.createDataFrame(docs, "doc_id long, text string"), target).filter("rank is not null").collect()
    assert len(found) == 40 and all(r["doc_id"] % 10 == 0 for r in found)


def test_odd_rows(spark):
    row = (None, "word " * 20, None)
    docs = spark.createDataFrame([row, row, (1, None, "x")], "doc_id long, text string, score string")
    target = docs.limit(0)
    found = resample(docs, target, percent=100).collect()
    assert sorted((r["doc_id"] or 0, r["n_features"], r["rank"] or 0) for r in found) == [(0, 20, 1), (0, 20, 2), (1, 0, 0)]
    assert resample(target, docs).count() == 0


def test_words():
    assert words("Élan-Vital 3rd_x\x00\x7fÀ".encode()) == ["Élan".encode(), b"vital", b"3rd", b"x", "À".encode()]
