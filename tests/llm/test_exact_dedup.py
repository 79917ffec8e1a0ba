"""Exact deduplication against a plain Python version."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ghostwatch.llm.exact_dedup import drop_exact_copies, exact_copies

SCHEMA = "doc_id long, text string, digest string, kept int"


def plain(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(plain(text), []).append((-len(text or ""), doc_id))
    out = []
    for doc_id, text, *_ in rows:
        members = groups[plain(text)]
        keep = min(members)[1]
        out.append((doc_id, keep, len(members), keep == doc_id,
                    hashlib.sha256(plain(text).encode()).hexdigest()))
    return sorted(out)


def sample():
    long = "word   \U0001f600" * 30_000
    texts = [None, "", " \n", "a b", "ab ", "\tab", "AB", "a b", long, long + " ", "é", "é"]
    rows = [(i * 7 % 101, t, "x", 1) for i, t in enumerate(texts)]
    return rows + [(200 + i, "the same  text", None, None) for i in range(60)]


def test_matches_plain_grouping(spark):
    rows = sample()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, exact_copies(df).collect())) == expected(rows)


def test_digest_collisions_keep_texts_apart(spark):
    rows = sample()
    df = spark.createDataFrame(rows, SCHEMA)
    got = exact_copies(df, digest=lambda text: F.lit("same"))
    want = [row[:4] for row in expected(rows)]
    assert sorted(tuple(r)[:4] for r in got.collect()) == want


def test_repeated_rows_and_null_ids_leave_one_row_for_each_text(spark):
    rows = [(1, "a", "x", 1), (1, "a", "x", 1), (None, "b", "y", 2), (None, "c", "y", 2), (3, "a ", "z", 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = drop_exact_copies(df)
    assert got.columns == df.columns
    assert sorted(got.collect(), key=str) == sorted(
        [(3, "a ", "z", 3), (None, "b", "y", 2), (None, "c", "y", 2)], key=str)


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert exact_copies(df).count() == 0 and drop_exact_copies(df).count() == 0
