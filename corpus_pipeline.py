"""Prepare a document corpus for training: filter, deduplicate, mix and tokenise.

Each stage takes a session, the documents its predecessor kept and the folder
of the input tables, and returns a DataFrame. ``run`` writes every stage's
result as Parquet and reads it again for the next, so a failed run loses one
stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghostwatch.llm.bpe import recode_text
from ghostwatch.llm.dart_minhash import drop_near_duplicates
from ghostwatch.llm.exact_dedup import drop_exact_copies
from ghostwatch.llm.source_mix import mix_sources
from ghostwatch.llm.toxicity import drop_toxic, fit_toxicity
from ghostwatch.session import run_dir
from ghostwatch.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity models, learned from all labels, do not reject."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each class of near-copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that small sources count for more, in random order."""
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids and the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = docs.select("*", recode_text(spark, "text", tokenizer).alias("_coded"))
    added = {"token_ids": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")}
    return coded.withColumns(added).drop("_coded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("source mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, root = read_table(spark, folder, "documents"), run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(root, f"stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
