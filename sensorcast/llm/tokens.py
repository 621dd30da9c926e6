"""Encode whole texts with a given tokenizer, however long they are.

Texts up to ``CHUNK`` characters are encoded at once.  Longer ones are encoded
in overlapping chunks and spliced where both chunks start a word at the same
character.  Splitting into words reads from left to right and a word's tokens
depend on that word alone, so from such a boundary on the later chunk gives
the tokens of the whole text.  When an overlap has no such boundary it is
doubled, up to the rest of the text.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorcast.llm.common import slices

CHUNK = 1 << 16
OVERLAP = 1 << 10
#: Characters before the end of a chunk whose words may still depend on what follows.
MARGIN = 64
#: Distinct bare words whose tokens a Python worker remembers, and those it encodes at once.
MEMO = 1 << 18
LEARNED_AT_ONCE = 1 << 13
#: Bytes of text whose words a worker holds at once.
TEXT_BYTES = 1 << 20

#: A split pattern none of whose matches holds white space.
SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The characters by which byte-level vocabularies name bytes that are not printable in Latin-1.
BYTE_NAMES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
#: Python takes these for white space, Unicode does not.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def splice(text: str, encode, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """Token ids of ``text``.

    ``encode`` gives, for a string, its ids, the character at which each token
    starts, and whether the token starts a word.
    """
    done: list[np.ndarray] = []

    def tokens(begin: int, end: int):
        ids, at, first = encode(text[begin:end])
        return ids, at + begin, first

    def since(cut: int, found):
        """The tokens from ``cut`` on, where a word starts."""
        ids, at, first = found
        k = np.flatnonzero(first & (at == cut))[0] if cut else 0
        return ids[k:], at[k:], first[k:]

    begin, cut, end = 0, 0, chunk
    ids, at, first = tokens(begin, end)
    while end < len(text):
        next_begin = max(cut, end - overlap)
        next_end = next_begin + chunk + overlap
        following = tokens(next_begin, next_end)
        common = np.intersect1d(at[first & (at < end - MARGIN)], following[1][following[2]])
        common = common[common > next_begin]
        if len(common):
            done.append(ids[: np.flatnonzero(first & (at == common[-1]))[0]])
            begin, cut, end = next_begin, common[-1], next_end
            ids, at, first = since(cut, following)
            continue
        if next_begin == cut:  # no word ends in this chunk: take a longer one
            end += end - begin
            ids, at, first = since(cut, tokens(begin, end))
        overlap *= 2
    return np.concatenate([*done, ids])


class JsonTokenizer:
    """A tokenizer of the ``tokenizers`` library, from the content of its JSON file."""

    def __init__(self, content: bytes):
        # Spark runs a task per core; threads of the library's own would each keep memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(content)
        split = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
        self.by_word = (
            split.get("pattern") == {"Regex": SPACELESS_PATTERN} and split.get("behavior") == "Removed"
            and self.tokenizer.normalizer.normalize_str("A") == "a"
        )
        self.memo: dict[str, bytes] = {}
        self.bare: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _with_words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
        at = np.array([a for a, _ in found.offsets], np.int64)
        return np.array(found.ids, "<u4"), at, np.diff(words, prepend=-2) != 0

    def _learn_bare(self, words: list[str]) -> None:
        """Remember the tokens of words without case and closing punctuation.

        Of lower-case letters in composed form the tokenizer changes nothing
        but how bytes are written, so these go to its model directly.
        """
        tokenize = self.tokenizer.model.tokenize
        letters = [w for w in words if w.isalpha() and w.islower() and is_normalized("NFC", w)]
        self.bare.update(
            (w, array("I", [t.id for t in tokenize(w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_NAMES))])
             .tobytes()) for w in letters)
        others = list(set(words).difference(letters))
        self.bare.update(zip(others, self._plain(others)))

    def _learn(self, words: list[str]) -> None:
        """Put the tokens of new words into the memo: those of the bare word, then those of the punctuation after it."""
        if len(self.bare) > MEMO:
            self.bare.clear()
        parts = []
        for word in words:
            bare = word.rstrip(".,;:!?")
            if bare.isalpha():
                # Python writes a capital sigma in two ways, the tokenizer in one.
                parts.append((bare if "Σ" in bare else bare.lower(), word[len(bare):]))
            else:
                parts.append((word, ""))
        self._learn_bare(list({p for pair in parts for p in pair}.difference(self.bare)))
        known = self.bare
        self.memo.update((word, known[bare] + known[end]) for word, (bare, end) in zip(words, parts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        out: list[bytes | None] = [None] * len(texts)
        split, plain = {}, []
        for i, text in enumerate(texts):
            if len(text) > CHUNK:
                out[i] = splice(text, self._with_words).tobytes()
            elif self.by_word and not any(c in text for c in SEPARATORS):
                split[i] = text.split()
            else:
                plain.append(i)
        for i, ids in zip(plain, self._plain([texts[i] for i in plain])):
            out[i] = ids
        if len(self.memo) > MEMO:
            self.memo.clear()
        new = list(set().union(*split.values()).difference(self.memo))
        for k in range(0, len(new), LEARNED_AT_ONCE):
            self._learn(new[k : k + LEARNED_AT_ONCE])
        for i, words in split.items():
            out[i] = b"".join(map(self.memo.__getitem__, words))
        return out


class PieceTokenizer:
    """A SentencePiece model, from the content of its file."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=content)

    def _with_words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pieces = self.model.encode(text, return_type="proto").pieces
        names = [p.piece for p in pieces]
        # No piece holds a letter before a space mark, so none spans these boundaries.
        first = [len(b) > 1 and b[0] == "▁" != b[1] and a[-1:] != "▁" for a, b in zip(["", *names], names)]
        starts_character = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        character = np.append(0, np.cumsum(starts_character))  # at each byte, as pieces count in bytes
        at = character[[p.begin for p in pieces]]
        return np.array([p.id for p in pieces], "<u4"), at, np.array(first, bool)

    def encode(self, texts: list[str]) -> list[bytes]:
        short = iter(self.model.encode([t for t in texts if len(t) <= CHUNK], num_threads=1))
        return [
            (np.array(next(short), "<u4") if len(t) <= CHUNK else splice(t, self._with_words)).tobytes() for t in texts
        ]


_loaded: dict[int, JsonTokenizer | PieceTokenizer] = {}


def load(content: bytes) -> JsonTokenizer | PieceTokenizer:
    """The tokenizer of a file's content, built once per Python worker."""
    key = hash(content)
    if key not in _loaded:
        _loaded[key] = (JsonTokenizer if content.lstrip()[:1] == b"{" else PieceTokenizer)(content)
    return _loaded[key]


def map_token_ids(docs: DataFrame, tokenizer_path: str, rows, schema: str) -> DataFrame:
    """Apply ``rows(doc_ids, texts, ids)`` to slices of ``docs`` (doc_id, text); a null text is empty.

    The tokenizer's file is read here and sent to the tasks, so that only this
    process needs to see it.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(content.value)
        for batch in slices(batches, "text", TEXT_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield rows(batch.column("doc_id"), texts, tokenizer.encode(texts))

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every whole text, one row per row of ``docs``.

    Returns doc_id, n_bytes, n_tokens and over_limit (more than ``limit``
    tokens).  A null or empty text has none.  Repeated rows and null ids are
    counted like any other row.
    """

    def rows(doc_ids, texts, ids):
        n = np.array([len(x) // 4 for x in ids], np.int64)
        return pa.record_batch(
            [doc_ids, pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(n), pa.array(n > limit)],
            ["doc_id", "n_bytes", "n_tokens", "over_limit"],
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_token_ids(docs, tokenizer_path, rows,
                         f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
