"""The whole pipeline on one small database."""

from __future__ import annotations

import corpus_pipeline
from helpers import database
from pyspark.sql import functions as F


def test_pipeline_runs_and_keeps_columns(spark):
    root = database("sf0.001")
    docs = first = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, root), "stage")
        assert docs.columns == first.columns, name
        assert 0 < docs.count()
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert ids.count() == docs.count() and "ids" in ids.columns


def test_repeated_rows_leave_one_whole_document(spark):
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    near = text("a") + " more"
    rows = [(5, text("a")), (5, text("a")), (None, text("a")), (7, near), (None, text("b")), (None, text("b") + " more"), (8, text("c")), (9, None), (9, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)
    kept = corpus_pipeline.materialize(corpus_pipeline.drop_near_duplicates(spark, docs, ""), "stage")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.cut_repeats(spark, kept, "").collect()]
    assert len(got) == 5 and got.count((9, None)) == 2
    assert (5, text("a")) in got and (8, text("c")) in got
    assert [t for i, t in got if i is None] in ([text("b")], [text("b") + " more"])


def test_stages_take_odd_rows_and_columns_of_any_name(spark):
    root = database("odd")
    names = ["score", "copies", "target", "source_size", "whole", "cut", "n_words", "_spans", "_span_id", "_text", "_a"]
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(150)
    repeated = " ".join(f"w{i}" for i in range(60))
    made = spark.createDataFrame([(i, f"{i} {n} {repeated} {n * 7}", "en", "made", 0) for n, i in enumerate([None, None, 3, 3, 4])], docs.schema)
    docs = docs.unionByName(made).withColumns({n: F.lit(i) for i, n in enumerate(names)})
    docs = first = corpus_pipeline.materialize(docs, "odd-rows")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, root), "stage")
        assert docs.columns == first.columns, name
        assert [tuple(r) for r in docs.select(*names).distinct().collect()] == [tuple(range(len(names)))]
    assert corpus_pipeline.encode(spark, docs, root).count() == docs.count() > 0
