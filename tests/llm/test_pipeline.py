"""The corpus pipeline on small rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, tmp_path):
    # Texts and the address are made up for the test.
    english = "the other one and then they all left with what was there that day"
    texts = [(1, english), (2, english), (2, english), (3, None), (4, "12345"), (5, "write to some.one@post.example.com about the day"),
             (6, "this is one two three four five six seven eight nine ten of the test"), (None, english)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 77.0, 9, "z") for i, t in texts],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, n_replaced int, `a.b` string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {1, 5}
    assert rows[1].text == english and "some.one" not in rows[5].text and rows[5].n_chars == len(rows[5].text)
    assert rows[1].ids[-1] == 2
    assert all((r.score, r.n_replaced, r["a.b"], r.source) == (77.0, 9, "z", "s") for r in rows.values())


def test_stages_take_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
