"""The corpus pipeline end to end, and each stage on its own on odd rows."""

import os

import corpus_pipeline


def test_stages_on_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = corpus_pipeline.run(spark, root)
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    assert found.count() == len(ids) and ids < {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(ids) > 0.7 * docs.count()
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0)], docs.schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, root).count() == 3
        assert stage(spark, odd.limit(0), root).count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd, root).columns == docs.columns
