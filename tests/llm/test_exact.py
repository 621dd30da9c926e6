import hashlib
import re

import pytest

from sensorcast.llm.exact import exact_copies, flag_possible_copies

ROWS = [
    (1, "a b c", "x"), (2, "abc", "y"), (3, "a  b\tc", None), (4, "other", "x"), (5, None, None), (6, " \n", "z"),
    (7, "é" * 5000, "x"), (8, "é" * 5000, "x"), (8, "é" * 5000, "x"), (None, "é" * 5000, "x"), (9, "a bc", "x"),
]


def brute_force(rows):
    groups = {}
    for i, (doc_id, text, _) in enumerate(rows):
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups.setdefault(digest, []).append((-len(text or ""), doc_id is None, doc_id or 0, i, doc_id))
    return sorted(
        (str(x[4]), str(min(g)[4]), len(g), x == min(g), digest) for digest, g in groups.items() for x in g
    )


@pytest.mark.parametrize("filter_bits", [1, 64, 1 << 26])
def test_equals_brute_force_whatever_the_filter_size(spark, filter_bits):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, kept string").coalesce(1)
    found = exact_copies(docs, filter_bits).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept, r.text_sha256) for r in found) == brute_force(ROWS)


def test_filter_lets_rows_without_copies_pass(spark):
    digests = spark.range(2000).selectExpr("cast(id % 1990 as string) as text_sha256")
    flagged = flag_possible_copies(digests, 1 << 26)
    assert flagged.filter("possible").count() == 20


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
