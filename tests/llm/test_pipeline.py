import corpus_pipeline
from tests.llm.odd_rows import sentence


def test_every_stage_takes_effect(spark, tmp_path):
    good = [sentence(i, 80) for i in range(60)]
    junk = ["WIN!! $$$ CLICK@@ ### " * 30 + str(i) for i in range(30)]
    question = sentence(999, 40)
    texts = [*good, *junk, good[0], f" {good[0]}\n", question, "mail ann.lee7@mail.example.com " + sentence(998, 80)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    everything = set(range(len(texts)))
    assert left[0] == everything - set(range(60, 90))
    assert left[1] == left[0] - {90, 91}
    assert left[2] == left[3] == left[1] - {92}
    assert "ann.lee7" not in docs.where("doc_id = 93").first()["text"]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left[3]


def test_missing_and_repeated_ids_lose_no_text(spark, tmp_path):
    a, b, c, d, question = (sentence(seed, 80) for seed in (1, 2, 3, 4, 999))
    rows = [(None, a), (7, b), (7, c), (7, c), (None, d), (3, d), (5, question), (5, a + " " + b), (None, question + " the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path))
    assert sorted(map(repr, clean.collect())) == sorted(map(repr, docs.where(~docs.text.contains(question)).collect()))
    kept = {tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs.limit(6), str(tmp_path)).collect()}
    assert kept == {(None, a), (7, b), (7, c), (3, d)}
