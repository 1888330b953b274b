"""The corpus pipeline, stage by stage."""

import corpus_pipeline
from tests.conftest import data_dir
from tracelake.llm.tables import read_corpus


def test_pipeline_keeps_columns_and_packs_what_is_left(spark):
    tables = data_dir("sf0.01")
    docs = read_corpus(spark, tables, "documents")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0
    packed = corpus_pipeline.run(spark, tables)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_stages_on_odd_and_empty_tables(spark, odd_documents, no_documents):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, data_dir("sf0.001")).count() == 0, name
        kept = stage(spark, odd_documents, data_dir("sf0.001"))
        assert kept.count() > 0, name
        if name != "best-fit packing":
            assert kept.columns == odd_documents.columns, name
