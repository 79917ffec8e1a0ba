"""The stages run one after another over a small folder and an odd one."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_on_a_table_folder(spark, tiny):
    out = corpus_pipeline.run(spark, tiny)
    rows = out.select("doc_id", "text", "decoded").collect()
    assert rows and all(r.text == r.decoded for r in rows)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_each_stage_takes_odd_rows_and_empty_tables(spark, tiny, name, stage):
    schema = spark.read.parquet(os.path.join(tiny, "documents.parquet")).schema
    odd = [(1, None, None, None, None), (1, None, None, None, None), (None, "a b c d e f", "en", None, 3),
           (2, "", "en", "src0", 0), (3, "long text " * 30_000, "xx", "src0", 300_000), (4, "long text " * 30_000, "xx", "src0", 1)]
    for rows in (odd, []):
        docs = spark.createDataFrame([dict(zip(("doc_id", "text", "lang", "source", "n_chars"), r)) for r in rows], schema)
        out = stage(spark, docs, tiny)
        assert out.columns[: len(docs.columns)] == docs.columns and out.count() <= 40
