"""Write a tokenised corpus as binary shards in the order training reads it.

Documents are tokenised, joined into one token stream per input partition and
cut into sequences of one length. A keyed Feistel permutation gives every
sequence its place in one global random order: walking its cycles keeps the
places dense, so they need no sort and no table. Each shard holds one range of
places as records of one size. A reader finds place p in shard
``p // shard_sequences`` at byte ``(p % shard_sequences) * record_bytes``, reads
on from there, and resumes from a place number alone.

The corpus is tokenised twice, first to count and then to write, which needs
less disk than keeping the tokens in between.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghostwatch.llm.bpe import blocks
from ghostwatch.session import run_dir, ship_package

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_RECORD = "\n\n"  # as wide as one token
ROUNDS = 4
CACHED_WORDS = 300_000
SPANS = "part int, doc_id long, start long, n_tokens long"


def record_bytes(seq_tokens: int) -> int:
    return 2 * seq_tokens + len(END_OF_RECORD)


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of ``range(size)`` chosen by ``key``, applied to an index array."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, bits = np.uint64((1 << half) - 1), np.uint64(half)
    out = index.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> bits, out[walking] & mask
        for r in range(ROUNDS):
            mixed = (right + np.uint64((key * ROUNDS + r + 1) % 2**64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << bits) | right
        walking = out >= size  # outside the range: one more step along the cycle
    return out.astype(np.int64)


class OddSpace(Exception):
    """A space that does not simply start the next word."""


class WordTokens(dict):
    """Token ids, as 16-bit integers, of words that follow a single space; each is encoded once."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise OddSpace
        tokens = self[word] = array("H", self.encode(" " + word)).tobytes()
        return tokens

    def of(self, text: str) -> bytes:
        """The token ids of a whole text."""
        if len(self) > CACHED_WORDS:
            self.clear()
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise OddSpace
            return array("H", self.encode(first)).tobytes() + b"".join(map(self.__getitem__, rest))
        except OddSpace:
            return array("H", self.encode(text)).tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    if max(ranks.values()) >= 2**16 - 1:
        raise ValueError("the vocabulary does not fit 16-bit tokens")
    return ranks


def write_training_shards(
    docs: DataFrame,
    tokenizer: str,
    path: str | None = None,
    seq_tokens: int = 2048,
    shard_sequences: int = 8192,
    key: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[str, DataFrame]:
    """Write shards under ``path`` (by default a new working folder) and index them.

    Returns the folder and one row per piece of a document in a sequence:
    ``doc_id, piece, slot, shard, byte_offset, start, n_tokens``; ``start`` is
    the piece's first token within its record. Every document ends with the
    first id past the vocabulary, so null and empty texts take one token. The
    last sequence of each input partition is filled up with that id. Repeated
    rows are written each time they occur; an empty table writes no shards.
    ``docs`` must give the same rows in the same order when it is read again,
    as tables do; the job fails if it does not.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(tokenizer))
    end_token = max(ranks.value.values()) + 1
    path = path or run_dir(spark, "training-shards")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("body"))

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
        tokens, end = WordTokens(ranks.value), np.uint16(end_token).tobytes()
        for batch in batches:
            ids, done = batch.column(0).to_pylist(), 0
            for block in blocks([t or "" for t in batch.column(1).to_pylist()]):
                yield ids[done : done + len(block)], [tokens.of(t) + end for t in block]
                done += len(block)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for ids, tokens in tokenised(batches):
            sizes = np.array([len(t) // 2 for t in tokens], np.int64)
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), pa.array(ids, pa.int64()), pa.array(starts), pa.array(sizes)],
                names=["part", "doc_id", "start", "n_tokens"],
            )

    spans = rows.mapInArrow(measure, SPANS).checkpoint()
    # One number per input partition: how many tokens it holds.
    totals = {r.part: r.n for r in spans.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    first, size = {}, 0
    for part in sorted(totals):
        first[part] = size
        size += -(-totals[part] // seq_tokens)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, width, rest, seen, done = TaskContext.get().partitionId(), 2 * seq_tokens, b"", 0, 0

        def records(data: bytes) -> pa.RecordBatch:
            nonlocal done
            n = len(data) // width
            slots = permute(first[part] + done + np.arange(n), size, key)
            done += n
            return pa.RecordBatch.from_arrays(
                [pa.array(slots), pa.array([data[i * width : (i + 1) * width] for i in range(n)], pa.binary())],
                names=["slot", "record"],
            )

        for _, tokens in tokenised(batches):
            data = b"".join([rest, *tokens])
            seen += sum(map(len, tokens)) // 2
            whole = len(data) - len(data) % width
            rest = data[whole:]
            if whole:
                yield records(data[:whole])
        if seen != totals.get(part, 0):
            raise RuntimeError("the documents changed between two reads; write them to a table first")
        if rest:
            yield records(rest + np.full((width - len(rest)) // 2, end_token, np.uint16).tobytes())

    if size:
        shard = F.floor(F.col("slot") / shard_sequences).cast("int")
        (
            rows.mapInArrow(cut, "slot long, record binary")
            .withColumn("shard", shard)
            .repartitionById(-(-size // shard_sequences), F.col("shard"))
            .sortWithinPartitions("shard", "slot")
            .select("shard", F.col("record").cast("string").alias("value"))
            .write.partitionBy("shard").option("lineSep", END_OF_RECORD).text(path)
        )

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, start, n = (batch.column(i).to_numpy() for i in (0, 2, 3))
            low, high = start // seq_tokens, (start + n - 1) // seq_tokens
            pieces = high - low + 1
            row = np.repeat(np.arange(len(part)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            seq = low[row] + piece
            begin = np.maximum(start[row], seq * seq_tokens)
            stop = np.minimum((start + n)[row], (seq + 1) * seq_tokens)
            base = np.array([first[p] for p in part.tolist()], np.int64)
            slot = permute(base[row] + seq, max(size, 1), key)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1).take(pa.array(row)), pa.array(piece), pa.array(slot),
                    pa.array((slot // shard_sequences).astype(np.int32)),
                    pa.array(slot % shard_sequences * record_bytes(seq_tokens)),
                    pa.array(begin - seq * seq_tokens), pa.array(stop - begin),
                ],
                names=["doc_id", "piece", "slot", "shard", "byte_offset", "start", "n_tokens"],
            )

    index = spans.mapInArrow(
        locate, "doc_id long, piece long, slot long, shard int, byte_offset long, start long, n_tokens long"
    )
    return path, index


def read_sequences(spark: SparkSession, path: str, from_slot: int = 0, seq_tokens: int = 2048,
                   shard_sequences: int = 8192) -> DataFrame:
    """The sequences from a place onwards: ``slot, tokens``. Earlier shards are not read."""
    ship_package(spark)
    width = record_bytes(seq_tokens)
    files = (
        spark.read.format("binaryFile").option("basePath", path).load(path)
        .filter(F.col("shard") >= from_slot // shard_sequences).select("shard", "content")
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = np.frombuffer(data, np.uint16).reshape(-1, width // 2)[:, :-1].astype(np.int32)
                ends = np.arange(len(tokens) + 1, dtype=np.int32) * seq_tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard * shard_sequences + np.arange(len(tokens))),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.ravel()))],
                    names=["slot", "tokens"],
                )

    return files.mapInArrow(unpack, "slot long, tokens array<int>").filter(F.col("slot") >= from_slot)
