import re
from collections import Counter

import numpy as np
import pytest

from sensorcast.llm.passages import remove_repeated_passages


def brute_force(rows, length):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, _ in rows]
    counts = Counter(tuple(w[i : i + length]) for w in texts for i in range(len(w) - length + 1))
    out = []
    for (doc_id, _, _), w in zip(rows, texts):
        gone = {j for i in range(len(w) - length + 1) if counts[tuple(w[i : i + length])] > 1 for j in range(i, i + length)}
        out.append((str(doc_id), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize("length, anchor", [(8, 3), (35, 12)])
def test_equals_brute_force(spark, length, anchor):
    random = np.random.default_rng(length)
    passage = [f"p{i}" for i in range(50)]
    rows = []
    for i in range(60):
        words = [f"w{x}" for x in random.integers(0, 5000, random.integers(0, 200))]
        if i % 3 == 0:
            a, b = sorted(random.integers(0, 51, 2))
            at = random.integers(0, len(words) + 1)
            words[at:at] = passage[a:b]
        rows.append((i, random.choice([" ", "\n", "\t "]).join(words), "x"))
    rows += [(100, "same " * 80, ""), (101, rows[7][1], ""), (101, rows[7][1], ""), (None, rows[8][1], None), (102, None, ""),
             (103, "", ""), (104, "a b \x1cc " * 3, ""), (105, "few words", ""), (106, "few words", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts string")
    found = remove_repeated_passages(docs, length, anchor).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == brute_force(rows, length)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
