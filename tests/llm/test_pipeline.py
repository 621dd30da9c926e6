import corpus_pipeline
from sensorcast.llm.nearcopies import without_near_copies


def test_stages_on_odd_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    odd = [(10**6, None, None, None, None), (10**6 + 1, "", "en", "src0", 0), (None, "a few words", None, None, 11)]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = corpus_pipeline.written(stage(spark, docs, data_dir), "test")
        assert docs.columns == columns
        after = docs.count()
        assert after >= before if name == "mix" else 0.8 * before < after <= before
    packed = corpus_pipeline.pack(spark, docs, data_dir)
    assert packed.filter("piece = 0").count() == docs.count()
    assert packed.agg({"offset": "max"}).first()[0] < 4096


def test_texts_in_a_script_without_a_profile_are_dropped(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test.
    docs = docs.union(spark.createDataFrame([(-1, "Это просто короткий текст.", None), (-2, "some words", None)], docs.schema))
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_languages(spark, docs, data_dir).filter("doc_id < 0").collect()}
    assert found.keys() == {-2} and found[-2]


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "y"), (1, "quite another text", "x"), (2, "A b c, d e f", None),
            (None, None, "x"), (None, None, "x"), (3, "", None)]
    found = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string, doc string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in found if r.text) == [("1", "a b c d e f"), ("1", "quite another text")]
    assert len(found) == 5


def test_whole_run_without_labels(spark, tmp_path):
    rows = [(i, f"word{i} " * 3 + " ".join(f"w{(i * j) % 97}" for j in range(1, 40)), None, f"site{i % 3}", 0) for i in range(60)]
    rows += [(100, "12 34", None, "site0", 5), (101, None, None, "site0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(range(60))
    spans = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    for (sequence, offset, length), (next_sequence, next_offset, _) in zip(spans, spans[1:]):
        assert next_offset == (offset + length if sequence == next_sequence else 0)
