"""The whole pipeline on a small stored table with odd rows."""

import os

import corpus_pipeline


def test_pipeline_keeps_whole_documents(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    result = corpus_pipeline.run(spark, tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert result.columns == [*docs.columns, "ids", "n_tokens"]
    assert result.join(docs, ["doc_id", "text"], "left_anti").count() == 0
    copies = [row["count"] for row in result.groupBy("text").count().collect()]
    assert len(copies) > 500 and max(copies) == 2
