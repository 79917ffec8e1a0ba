"""Shards hold every token once, at the places the index names."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken

from ghostwatch.llm.training_shards import (
    PATTERN, permute, read_ranks, read_sequences, record_bytes, write_training_shards,
)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation_covers_the_range(size):
    got = permute(np.arange(size), size, 9)
    assert sorted(got.tolist()) == list(range(size))
    if size > 100:
        assert got.tolist() != permute(np.arange(size), size, 10).tolist()


def test_documents_come_back_from_their_places(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = read_ranks(path)
    encode = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    texts = [None, "", "one two", " odd  space \n x", "Ünï " * 3000, *(f"text number {i} of many\nlines" for i in range(90))]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, slot int")
    # Written first: a table gives its rows in one order each time.
    df.repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    out, index = write_training_shards(docs, path, str(tmp_path / "out"), seq_tokens=32, shard_sequences=10, key=3)
    size = {"seq_tokens": 32, "shard_sequences": 10}
    records = {r.slot: r.tokens for r in read_sequences(spark, out, **size).collect()}
    assert sorted(records) == list(range(len(records)))
    found = {}
    for r in sorted(index.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.shard == r.slot // 10 and r.byte_offset == r.slot % 10 * record_bytes(32)
        found.setdefault(r.doc_id, []).extend(records[r.slot][r.start : r.start + r.n_tokens])
    assert found == {i: [*encode(t or ""), len(ranks)] for i, t in enumerate(texts)}
    assert min(r.slot for r in read_sequences(spark, out, from_slot=25, **size).collect()) == 25


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    _, index = write_training_shards(spark.createDataFrame([], "doc_id long, text string"), path)
    assert index.count() == 0
