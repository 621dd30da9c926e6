import os
import unicodedata
import sys
from pathlib import Path

import numpy as np
import pytest

from sensorcast.llm import tokens

DIR = Path(os.environ["TOKENIZER_DIR"])
SPACES = [chr(i) for i in range(sys.maxunicode) if chr(i).isspace()]
TEXTS = [
    "", " ", "Hello, world! it's 3rd: don't...", "".join(f"a{s}B{s}" for s in SPACES), "x<|endoftext|>y <|endoftext|>",
    "İstanbul ΟΔΟΣ ΟΔΟΣ. été ́a ½ ²x", "naïve café. CAFÉ, über! 漢字かな 한국어 " * 30, "\x00 \x1ca\x1c b",
    unicodedata.normalize("NFD", "Élève déjà vu, où ça?"), "a.b.c; d!? ?! ...", "\U0001f600‍ hi",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_equals_the_library(name, monkeypatch):
    content = (DIR / name).read_bytes()
    own = tokens.load(content)
    if name.endswith(".json"):
        plain = [e.ids for e in own.tokenizer.encode_batch(TEXTS, add_special_tokens=False)]
    else:
        plain = own.model.encode(TEXTS)
    assert [np.frombuffer(b, "<u4").tolist() for b in own.encode(TEXTS)] == plain
    monkeypatch.setattr(tokens, "MEMO", 3)
    assert [np.frombuffer(b, "<u4").tolist() for b in own.encode(TEXTS)] == plain


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("chunk, overlap", [(200, 80), (500, 130), (90, 70)])
def test_spliced_chunks_equal_the_whole(name, chunk, overlap):
    own = tokens.load((DIR / name).read_bytes())
    long_word = "w" * 700
    text = "  ".join(TEXTS[2:7]) + f" {long_word} <|endoftext|>" + " The end, it's here.\n\n  So" * 40
    whole = own._with_words(text)[0].tolist()
    assert tokens.splice(text, own._with_words, chunk, overlap).tolist() == whole


def test_counts_and_odd_rows(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, None, "x"), (2, "é " * 3000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = tokens.count_tokens(docs, str(DIR / "word_bpe_49k.json")).collect()
    assert sorted(map(str, found)) == sorted(
        f"Row(doc_id={i}, n_bytes={b}, n_tokens={n}, over_limit={o})"
        for i, b, n, o in [(1, 3, 2, False), (1, 3, 2, False), (None, 0, 0, False), (2, 9000, 3000, True)])
    assert tokens.count_tokens(docs.limit(0), str(DIR / "word_bpe_49k.json")).count() == 0
