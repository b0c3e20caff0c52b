from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.helpers import words


def test_each_stage_narrows_the_documents(spark, data_dir, scratch):
    for tables in ("sf0.001", "odd"):
        folder = f"{data_dir}/{tables}"
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, before = docs.columns, docs.count()
        for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
            stage(spark, docs, folder).write.parquet(f"{scratch}/{tables}-{i}")
            docs = spark.read.parquet(f"{scratch}/{tables}-{i}")
            assert docs.columns == columns, name
            assert 0.8 * before <= docs.count() <= before, name
            before = docs.count()
        packed = corpus_pipeline.run(spark, folder)
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_columns_of_any_name_come_through_and_work_tables_go(spark, scratch):
    # Names that the stages use themselves.
    names = ["number", "row", "copy", "of", "_id", "_row", "_sha256", "entry"]
    text = " ".join(words(3, 60))
    rows = [(1, text), (2, text.upper()), (2, text.upper()), (None, text), (3, " ".join(words(4, 60))), (None, None), (None, " ".join(words(5, 60)))]
    docs = spark.createDataFrame([(*r, *names) for r in rows], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    items = spark.createDataFrame([(1, " ".join(words(4, 60)))], "item_id long, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    made = []
    for name, function in corpus_pipeline.STAGES[1:4]:
        before = list(corpus_pipeline._work_tables)
        function(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert {tuple(r)[2:] for r in docs.collect()} == {tuple(names)}
        assert not any(map(os.path.exists, before))
        made += corpus_pipeline._work_tables
    assert sorted((r.doc_id or 0, r.text) for r in docs.where("text IS NOT NULL").collect()) == [(0, " ".join(words(5, 60))), (2, text.upper())]
    assert len(made) > 6
