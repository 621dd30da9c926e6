import numpy as np

from sensorcast.llm import toxicity

#: Made-up texts: neutral words, some with insults, plain or disguised.
NEUTRAL = [f"{a}{b}" for a in ("lor", "ipsu", "dol", "sita", "ame", "con", "sec", "tet") for b in ("em", "ur", "ing", "is", "ab")]
INSULTS = ["idiot", "moron", "1diot", "m0ron!!", "Idiots***"]


def made_up(i, toxic):
    random = np.random.default_rng(i)
    words = list(random.choice(NEUTRAL, 40))
    for at in random.integers(0, 40, 3 * toxic):
        words[at] = random.choice(INSULTS)
    return " ".join(words)


def test_stems_undo_disguises():
    assert {toxicity.stem(w) for w in ("idiot", "1D10T", "**Idiots!!", "idi0t")} == {"idiot"}
    assert toxicity.stem("...") == toxicity.stem("42") == ""


def test_features_of_a_text():
    own = toxicity.Reader({"idiot": 2.0}).features("You are an IDIOT, he said. x y z u v w an idiot")
    found = dict(zip(toxicity.FEATURES, own))
    assert found["stem_share"] == 2 / 14 and found["distinct_stems"] == 1 and found["stem_weight"] == 4 / 14
    assert found["near_second_person"] == 2 / 14  # "u" stands for you
    assert found["shouted_share"] == 1 / 14


def test_held_out_rows(spark):
    rows = [(i, made_up(i, i % 4 == 0), "x") for i in range(800)]
    docs = spark.createDataFrame(rows + [(900, None, ""), (901, "", ""), (None, "hello", None)], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(700)] + [(5, None, 1), (None, 1, 0)],
                                   "doc_id long, toxic int, fold int")
    found = toxicity.score_toxicity(docs, labels).collect()
    assert len(found) == 803 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    held = [r for r in found if r.doc_id is not None and r.doc_id < 800 and (r.held_out or r.doc_id >= 700)]
    assert len(held) > 150
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.97 * len(held)
    assert not any(r.predicted for r in found if r.doc_id in (900, 901, None))
    clean = toxicity.score_toxicity(docs, labels.filter("toxic = 0")).collect()
    assert {r.score for r in clean} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), labels.limit(0)).count() == 0
