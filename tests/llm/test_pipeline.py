"""The whole corpus pipeline on made-up documents: what it drops, and what it leaves as it was."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, fingerprint string, `key` string"


def _documents():
    rng = random.Random(9)
    english = "the cat and dog went home with some good friends after all that long day in town".split()
    german = "der Hund und die Katze gingen nach einem langen Tag mit guten Freunden heim in ihre Stadt".split()
    texts = [" ".join(rng.choices(english if i % 3 else german, k=80)) for i in range(60)]
    texts += [texts[0], texts[1] + " ", "12345 ...", None, " ".join(f"quiz{i}" for i in range(40)), texts[5] + " write to ann@example.com"]
    label = [None if i == 7 else "en" if i % 3 else "de" for i in range(len(texts))]
    return [(i, t, label[i], f"s{i % 2}", len(t or ""), -7.0 - i, f"own{i}", "f", "k") for i, t in enumerate(texts)]


def test_stages_keep_other_columns_and_drop_what_they_should(spark, tmp_path):
    rows = _documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    items = [("q1", " ".join(f"quiz{i}" for i in range(40)))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{n}")
        kept = spark.read.parquet(f"{tmp_path}/stage{n}")
        if n < len(corpus_pipeline.STAGES):
            assert kept.dtypes == docs.dtypes
        docs = kept
        for r in kept.collect():
            assert (r["score"], r["lang_pred"], r["fingerprint"], r["key"]) == rows[r["doc_id"]][5:]
            assert r["lang"] == ("en" if r["doc_id"] % 3 else "de") or r["doc_id"] >= 60
    before = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tmp_path}/stage4").collect()}
    assert {62, 63, 64}.isdisjoint(before) and len({0, 60} & set(before)) == 1 and len({1, 61} & set(before)) == 1
    assert "ann@example.com" not in "".join(before.values())


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
