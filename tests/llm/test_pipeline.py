import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_run_on_each_other(spark, data_root, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder with byte_bpe_50k.json")
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        counts.append(docs.count())
        assert name == "packing" or docs.columns == columns
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0 and counts[5] > 0


def test_documents_keep_columns_of_any_name(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, "a", 1, 2, 3, 4, 5, 6, 7), (2, f"{text} and mail to someone@example.com", "a", 1, 2, 3, 4, 5, 6, 7), (3, None, None, 1, 2, 3, 4, 5, 6, 7)]
    names = "doc_id long, text string, source string, quality int, personal int, mix int, own int, _id int, row int, `a.b` int"
    docs = spark.createDataFrame(rows, names)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert {tuple(r)[3:] for r in found.collect()} == {(1, 2, 3, 4, 5, 6, 7)}


def test_run_on_no_documents(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder with byte_bpe_50k.json")
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()
