"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import numpy as np
from llm_rows import DOCS, documents, prose

import corpus_pipeline

SHARED = "\nThis line stands at the end of very many documents."


def test_each_stage_takes_effect(spark, tmp_path):
    rows = [(k, prose(k, 100) + SHARED) for k in range(10)]
    rows += [(20, prose(3, 100)), (21, prose(4, 99) + " edit"), (30, prose(90, 50) + " " + prose(91, 40)), (40, None), (41, "12 34"), (42, "")]
    spark.createDataFrame([(i, text, "en" if i % 2 else "de", "s", None) for i, text in rows], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(91, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        left.append({row.doc_id for row in docs.collect()})
        assert name == "packing" or docs.columns == before.columns
    clean = set(range(10))
    assert left == [clean | {20, 21, 30}, clean | {20, 21, 30}, clean | {30}, clean, clean]
    lines = spark.read.parquet(f"{tmp_path}/line_dedup").where("text like '%stands at the end%'").collect()
    assert [row.doc_id for row in lines] == [9] and lines[0].n_chars == len(lines[0].text)
    assert all(np.frombuffer(row.ids, "<u4").size == row.length for row in docs.collect())


def test_pipeline_over_a_folder(spark, tmp_path, documents):
    documents([(1, prose(1, 30)), (2, prose(2, 30))]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 2}


def test_rows_that_repeat_an_id_are_judged_one_by_one(spark, tmp_path):
    rows = [(1, prose(1, 100)), (1, prose(2, 100)), (2, prose(2, 100)), (3, prose(3, 100)), (3, prose(3, 100)), (None, prose(4, 100)), (None, prose(4, 100)),
            (None, prose(1, 100)), (4, prose(5, 100)), (4, prose(6, 100)), (None, prose(6, 100) + " end"), (5, None), (5, ""), (5, None)]
    spark.createDataFrame([(i, text, "en", "s", 0) for i, text in rows], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(6, 100))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    told = lambda found: sorted(((row.doc_id, row.text) for row in found.collect()), key=repr)
    once = [rows[k] for k in (0, 1, 3, 5, 8, 9, 11, 12, 13)]
    assert told(corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))) == sorted(once, key=repr)
    clean = [row for k, row in enumerate(rows) if k not in (9, 10)]
    assert told(corpus_pipeline.drop_benchmark_items(spark, docs, str(tmp_path))) == sorted(clean, key=repr)
