"""The corpus pipeline's stages on a small table with nulls, repeated rows and other columns.
All texts, insults included, are made up."""

import random

import corpus_pipeline

ENGLISH = "the house river old bridge small boat goes down morning and near with from".split()
GERMAN = "das haus fluss alten brücke kleines boot fährt morgen hinab und dem ein".split()


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        lang, words = ("en", ENGLISH) if i % 2 else ("de", GERMAN)
        text = rng.choices(words, k=60)
        if i % 5 == 0:
            text[10:10] = ["zutterpok", "blagwurz", "zutterpok", "blagwurz"]
        rows.append((i, " ".join(text), lang if i % 3 else None, "web", i % 7, "more"))
    rows += [(400, None, None, None, None, None), (401, "", "en", "web", 0, None), (402, "12 -- 7", None, "web", 7, None)]
    rows += [(403, rows[1][1], "en", "web", 0, None), (404, rows[1][1], "en", "web", 0, None), rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, found string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept, by_stage = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, kept, str(tmp_path))
        out.write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        by_stage[name] = kept.collect()
        assert name == "packing" or kept.columns == docs.columns
    assert {r.doc_id for r in by_stage["language"]} == {*range(400), 403, 404}
    assert all(r.lang == ("en" if r.doc_id % 2 or r.doc_id == 404 else "de") for r in by_stage["language"])
    clean = {i for i in range(400) if i % 5} | {403, 404}
    assert {r.doc_id for r in by_stage["toxicity"]} == clean
    unique = [r.doc_id for r in by_stage["near_duplicates"]]
    assert not {403, 404} & set(unique) and 1 in unique and len(unique) > 0.9 * len(clean)
    assert {r.doc_id for r in by_stage["packing"]} == set(unique)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(by_stage["packing"])


def test_an_empty_table_stays_empty(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
