"""The operators of this package applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghostwatch.llm import quality_rank
from ghostwatch.llm.bpe import encoding_digests
from ghostwatch.llm.chat_format import render_conversations
from ghostwatch.llm.collocations import collocations
from ghostwatch.llm.dart_minhash import near_duplicates
from ghostwatch.llm.exact_dedup import exact_copies
from ghostwatch.llm.importance import resample
from ghostwatch.llm.license_scan import license_report
from ghostwatch.llm.packing import pack_documents
from ghostwatch.llm.quality_rank import fit_quality, quality
from ghostwatch.llm.source_mix import mix_sources
from ghostwatch.llm.training_shards import write_training_shards
from ghostwatch.llm.vector_links import linked_vectors
from ghostwatch.sources.tables import read_table


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts, and how large the group is."""
    found = exact_copies(read_table(spark, folder, "documents"))
    return found.withColumnRenamed("text_digest", "text_sha256")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_report(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encoding_digests(read_table(spark, folder, "documents"), path)


def training_order_index(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as binary training shards; where each document's tokens lie in them."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return write_training_shards(read_table(spark, folder, "documents"), path)[1]


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one continues, rendered for training."""
    return render_conversations(read_table(spark, folder, "conversations"))


def mixed_sources(spark: SparkSession, folder: str, weights: dict[str, float] | None = None) -> DataFrame:
    """Documents repeated or left out so that every source gets its weight, by default the root of its size."""
    return mix_sources(read_table(spark, folder, "documents"), weights, copy_col="copy")


def _scored(docs: DataFrame, score: Column, held_out: Column, decision: float) -> DataFrame:
    rows = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= decision).cast("int"))


def _id_fold(folds: int) -> Column:
    """A fold number from the checksum of the id's text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learned from four fifths of the labelled ones."""
    docs, held_out = read_table(spark, folder, "documents"), _id_fold(5) == 0
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out))
    return _scored(docs, quality(spark, model, "text"), held_out, quality_rank.DECISION)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-copies that each document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-equal embeddings within each label."""
    return linked_vectors(read_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, folder, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts, among the weights of all."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"))
