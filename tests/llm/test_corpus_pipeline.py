"""All stages of the corpus pipeline on a small table."""

from pyspark.sql import functions as F

import corpus_pipeline
from partflow.tables import read_table


def test_stages_keep_good_documents_and_return_digests(spark, small_tables):
    docs = read_table(spark, small_tables, "documents")
    labels = {r.doc_id: r.quality for r in read_table(spark, small_tables, "labels").collect()}
    before, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables).checkpoint()
        assert docs.columns == columns, name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= before and len(left) > 0.5 * len(before), name
        if name == "quality":
            good = {i for i in before if labels.get(i) == 1}
            assert len(good & left) >= 0.95 * len(good)
        if name == "near_duplicates":
            assert docs.groupBy("text").count().where("count > 1").count() == 0
        before = left
    digests = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert digests.count() == docs.count() and digests.where(F.col("n_tokens") > 0).count() == docs.where("text != ''").count()
