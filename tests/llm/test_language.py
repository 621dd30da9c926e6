from collections import Counter

import numpy as np

from sensorcast.llm import language

#: Everyday words from which the tests make up texts.
WORDS = {
    "en": "the of and to in is that it was for with as his on be at by this had not are but from or have an they which".split(),
    "fr": "le de un être et à il avoir ne je son que se qui ce dans en du elle au bien pouvoir tout plus où même peut nous".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat".split(),
}


def made_up(lang, seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], n))


def test_sequences_equal_a_plain_count():
    text = "Été 2024: l'été!  ab"
    plain, counts = " été l été ab ", Counter()
    for n in (1, 2, 3):
        counts.update(p for i in range(len(plain) - n + 1) if (p := plain[i : i + n]) != " ")
    keys, found = language.sequences(text)
    names = {}
    for k, c in zip(keys.tolist(), found.tolist()):
        parts = [k >> 42, k >> 21 & 0x1FFFFF, k & 0x1FFFFF]
        names["".join(chr(p) for p in parts if p)] = c
    assert names == counts


def test_held_out_texts_and_odd_rows(spark):
    rows = [(3 * i + j, made_up(lang, 3 * i + j), lang, "x") for i in range(60) for j, lang in enumerate(WORDS)]
    odd = [(1000, None, "en", ""), (1001, "12 -- 34!", "fr", ""), (1002, "", None, ""), (None, made_up("de", 1), None, ""),
           (1003, made_up("fr", 7, 30_000), None, ""), (1003, made_up("fr", 7, 30_000), None, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    found = language.identify_languages(docs).collect()
    assert len(found) == len(rows) + len(odd)
    true = {r[0]: r[2] for r in rows}
    held = [r for r in found if r.held_out and r.doc_id in true]
    assert len(held) > 30 and sum(r.lang_pred == true[r.doc_id] for r in held) >= 0.95 * len(held)
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in found}
    assert by_id[1000] == by_id[1001] == by_id[1002] == ("und", 0.0)
    assert by_id[None][0] == "de" and by_id[1003][0] == "fr"
    assert all(0 <= r.score <= 1 for r in found)
    assert language.identify_languages(docs.limit(0)).count() == 0
    unlabelled = docs.filter("lang is null")
    assert {r.lang_pred for r in language.identify_languages(unlabelled).collect()} == {"und"}
