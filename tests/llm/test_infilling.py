import hashlib
import random
import re

from pyspark.sql import functions as F

from sensorcast.llm.infilling import Units, fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ALPHABET = " \t\n\x0b\r\x08\x0e\x1f!a~\x7f\x80é\xa0漢\U0001f600"
TEXTS = [
    "", " ", "a", "  \n", "a ", " a", "one two  three\n", "w" * 100, "é" * 9 + " ", "1234567 ", "12345678", "12345678 9",
    *("".join(random.Random(i).choices(ALPHABET, k=i)) for i in range(300)),
]


def plain(doc_id, text, percent=50, suffix_first=80):
    """The same by regular expression."""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < suffix_first else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_every_unit_end_equals_the_regular_expression():
    for text in TEXTS:
        units, ends = Units(text.encode()), [0]
        for unit in UNIT.findall(text):
            ends.append(ends[-1] + len(unit.encode()))
        assert [units.end(k) for k in range(len(units) + 1)] == ends, repr(text)


def test_outputs_equal_a_plain_version_and_restore_the_text(spark):
    texts = [*TEXTS, "a <S", "<S <M> b", "<P", "x <P <S < M", "long words " * 50_000, None]
    rows = [(i % 400, t, "clash") for i, t in enumerate(texts + texts[:90])] + [(None, "no id here", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    for percent, suffix_first in ((50, 80), (100, 30)):
        found = fill_in_middle(docs, percent, suffix_first).withColumn("text", restored(F.col("output"), F.col("form")))
        found = found.collect()
        wanted = [(i, *plain("" if i is None else i, t or "", percent, suffix_first), t or "") for i, t, _ in rows]
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
