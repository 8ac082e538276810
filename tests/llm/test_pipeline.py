"""The corpus pipeline on a small folder of made-up documents."""

import corpus_pipeline


def test_repeated_rows_stay_once(spark, tmp_path):
    # Made-up texts.
    text = "this page tells how to bake plain bread with water and flour"
    docs = spark.createDataFrame([(1, text, "en"), (1, text, "de"), (2, text, "en"), (3, "another one", "en")],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept)) == [(1, text, "de"), (3, "another one", "en")]


def test_stages_take_effect(spark, tmp_path):
    # Made-up texts: a copy, a benchmark item, an address and one without letters.
    item = "how many red balls are left in the box when nine of the twenty fall out on the way home"
    text = "this page tells how to bake plain bread with water and flour and a little salt in it"
    rows = [(1, text, "en"), (2, text, "en"), (3, "see: " + item, "en"), (4, "123 456", "en"), (5, None, None),
            (6, "write to me at kim@mail.example.org about the old house by the lake", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {row.doc_id: row.decoded for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {1: text, 6: "write to me at <email> about the old house by the lake"}
