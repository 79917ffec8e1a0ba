"""Packed sequences hold every token once, without gaps, and few places are wasted."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ghostwatch.llm.packing import OpenSequences, joined_sequences, pack_documents

SCHEMA = "doc_id long, text string, start int, ids string"


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    rng = random.Random(7)
    parts = [" ", "\n", "\t", " ", "　", "\x1c", "\x85", "The", "it's.", "'ll,", "é", "É", "é,", "İ", "İ", "ΑΣ", "日本",
             "½.", "1234,", "...", "),", "<|endoftext|>", "<|ENDOFTEXT|>", "<|end", "\U0001f600", "​", "Running,", "x" * 40]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(1500)]


def test_sequences_hold_the_ids_of_the_tokenizers_library(spark, tmp_path):
    texts = [None, "", *odd_texts(), "many words, all alike. " * 3000, "x y"]
    rows = [(i, t, 3, "kept") for i, t in enumerate(texts)] + [(None, "a b", 1, None), (5, "again", 1, None), (5, "again", 1, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    pack_documents(df, path(), size=64).write.parquet(str(tmp_path / "packed"))
    packed = spark.read.parquet(str(tmp_path / "packed"))
    sequences = {r.sequence_id: np.frombuffer(r.ids, np.uint32).tolist() for r in joined_sequences(packed).collect()}
    assert max(map(len, sequences.values())) == 64
    found: dict = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        if r.doc_id is not None and r.doc_id != 5:
            assert r.start == len(found.setdefault(r.doc_id, [])) and r.length == len(r.ids) // 4
            found[r.doc_id] += sequences[r.sequence_id][r.offset : r.offset + r.length]
    tokenizer = Tokenizer.from_file(path())
    want = [[*e.ids, 1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert not [(texts[i], ids, want[i]) for i, ids in found.items() if ids != want[i]][:3]
    assert packed.filter("doc_id is null").count() == 1 and packed.filter("doc_id = 5 and piece = 0").count() == 3
    total = packed.agg(F.sum("length")).first()[0]
    assert total == sum(map(len, sequences.values())) and len(sequences) <= total / 64 * 1.02 + 3


def test_the_tightest_fit_wins_and_the_fullest_closes():
    opened = OpenSequences(10, 2, 0)
    assert [opened.place(n) for n in (7, 5)] == [(0, 0), (1, 0)]
    assert opened.place(3) == (0, 7)  # fills the gap of 3, not that of 5
    assert [opened.place(n) for n in (6, 6)] == [(2, 0), (3, 0)]  # the second closes one of 4 free places
    assert opened.place(4) == (3, 6) and opened.place(5) == (1, 5)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), path()).count() == 0
