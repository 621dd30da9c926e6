import os
from collections import defaultdict
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorcast.llm.packing import best_two_fit, pack_documents

TOKENIZER = str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_every_piece_once_and_no_sequence_too_long(lengths):
    bins = best_two_fit(np.array(lengths, int), 50)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in b) <= 50 for b in bins)
    assert len(bins) <= 1 + 2 * sum(lengths) // 50


def test_two_pieces_replace_the_smallest():
    lengths = np.array([60, 35, 20, 19])
    bins = [[int(lengths[i]) for i in b] for b in best_two_fit(lengths, 100)]
    assert bins == [[60, 20, 19], [35]]


def test_sequences_are_full():
    lengths = np.random.default_rng(0).integers(1, 3000, 5000)
    assert len(best_two_fit(lengths, 4096)) <= 1.002 * lengths.sum() / 4096 + 1


def test_pieces_cover_documents_without_gaps(spark):
    rows = [(i, "w " * (i * 7 % 50), "x") for i in range(60)] + [(1, None, "y"), (None, "a b c", None), (99, "z " * 345, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = pack_documents(docs, TOKENIZER, 100, 20).collect()
    assert sum(r.length for r in found) == sum(len((t or "").split()) + 1 for _, t, _ in rows)
    sequences, cut = defaultdict(list), []
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id == 99:
            cut.append((r.piece, r.start, r.length))
    assert sorted(cut) == [(0, 0, 100), (1, 100, 100), (2, 200, 100), (3, 300, 46)]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0
