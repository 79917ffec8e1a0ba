"""BPE encoding against the tokenizers library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from ghostwatch.llm.bpe import Encoder, decode_ids, encode_text, encoding_digests, read_tables

import numpy as np


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(5)
    pieces = [" ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", "a", "aaaa", "The", "it's", "'ll", "é", "日本",
              "½", "²", "٣", "1234", "...", "!!", "<|endoftext|>", "<|end", "\U0001f600", "é", "​", "running"]
    return ["", " ", "<|endoftext|>", *("".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(3000))]


def test_ids_equal_the_tokenizers_library(path):
    texts = odd_texts()
    encoder = Encoder(read_tables(path))
    got = [np.frombuffer(x, np.int32).tolist() for x in encoder.encode(texts)]
    want = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    wrong = [(t, g, w) for t, g, w in zip(texts, got, want) if g != w]
    assert not wrong, wrong[:3]


def test_columns_round_trip(spark, path):
    texts = [None, *odd_texts()[:200], "word " * 50_000 + "x" * 30_000]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    coded = df.withColumn("tokens", encode_text(spark, "text", path))
    rows = coded.withColumn("decoded", decode_ids(spark, "tokens", path)).collect()
    assert len(rows) == len(texts) and all(r.decoded == (r.text or "") and r.ids == "kept" for r in rows)


def test_decoding_of_unknown_and_missing_ids(spark, path):
    tables = read_tables(path)
    half = tables["bytes"][0xC3]
    df = spark.createDataFrame([(0, None), (1, []), (2, [half, None, -5, 10**9])], "k int, tokens array<int>")
    got = {r.k: r.text for r in df.withColumn("text", decode_ids(spark, "tokens", path)).collect()}
    assert got == {0: "", 1: "", 2: "�"}


def test_empty_table(spark, path):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert df.withColumn("tokens", encode_text(spark, "text", path)).count() == 0


def test_digests_equal_the_tokenizers_library(spark, path):
    texts, library = [None, *odd_texts()[:300]], Tokenizer.from_file(path)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in encoding_digests(df, path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        plain = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), plain)]
        assert got[i] == (len(ids), *digests)
