"""The corpus pipeline from documents to sequences, with odd rows among them; their texts are made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.rows import DOCS, words


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, tiny_tables):
    """The small documents with repeated rows, rows without id and empty texts."""
    folder = tmp_path_factory.mktemp("corpus")
    docs = spark.read.parquet(f"{tiny_tables}/documents.parquet").select(*corpus_pipeline.COLUMNS)
    own, other = words(11, 80), words(12, 80)
    odd = [(7001, own), (7001, own), (None, other), (None, other), (None, None), (7002, None), (7003, ""), (7004, f"write to {words(3, 1)}@mail.example {words(13, 60)}")]
    rows = spark.createDataFrame([(i, t, "en", "odd", 1) for i, t in odd], DOCS)
    docs.union(rows).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{tiny_tables}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_near_copies_leave_one_row_each(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("source = 'odd'")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, tables).collect()
    texts = [r.text for r in kept]
    assert texts.count(words(11, 80)) == 1 and texts.count(words(12, 80)) == 1
    assert len([t for t in texts if not t]) == 1 and len(kept) == 4
    assert all(r.doc_id is not None for r in kept)


def test_whole_pipeline(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).select("doc_id", "start", "length", "doc_tokens").collect()
    sizes = {}
    for p in pieces:
        sizes.setdefault((p.doc_id, p.doc_tokens), []).append(p.length)
    assert all(sum(lengths) == tokens for (_, tokens), lengths in sizes.items())
    assert len({doc for doc, _ in sizes}) == len(sizes) > 50
    assert None not in {doc for doc, _ in sizes}


def test_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
