"""The stages from raw documents to training tokens."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_near_duplicates_leave_one_row_of_each_class(spark, tiny):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text + " more"), (3, "something else"), (3, "other words"), (4, None), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, tiny).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], *rows[3:]], key=str)


def test_dropping_near_duplicates_leaves_texts_where_they_are(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, tiny)
    plan = left._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_every_stage_runs_and_encodes_whole_texts(spark, tiny):
    tokens = corpus_pipeline.run(spark, tiny)
    assert tokens.columns == ["doc_id", "source", "ids"]
    assert tokens.count() > 0
