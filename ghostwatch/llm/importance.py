"""Draw documents that resemble a target collection, by importance resampling.

Every word or run of words falls into one of a fixed number of buckets by the
CRC-32 of its bytes. The gain of a bucket is the logarithm of how much more
common it is in the target than in the corpus, and a document weighs the sum of
the gains of its features. Gumbel noise from a hash of the id is added to the
weights: taking the highest sums then draws without replacement, in proportion
to the weights.

CRCs are computed for many features at once. Distinct features of one length
form the rows of a byte matrix, and all their CRCs advance column by column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghostwatch.llm.bpe import blocks
from ghostwatch.llm.word_numbers import BETWEEN, WordNumbers, split_words, utf8
from ghostwatch.session import ship_package, work_dir

BUCKETS = 10_000
CACHED_FEATURES = 500_000


def crc_steps() -> np.ndarray:
    """What each low byte adds to a CRC-32 as it is shifted out."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (steps >> 1)
    return steps


CRC_STEPS = crc_steps()


def crc32s(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of every feature."""
    sizes = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(sizes, kind="stable")
    out = np.zeros(len(features), np.uint32)
    lengths, starts = np.unique(sizes[order], return_index=True)
    for length, rows in zip(lengths.tolist(), np.split(order, starts[1:])):
        letters = np.frombuffer(b"".join([features[i] for i in rows.tolist()]), np.uint8).reshape(len(rows), length)
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in letters.T:
            crc = CRC_STEPS[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[rows] = ~crc
    return out


class FeatureBuckets:
    """Finds the buckets of all features of a block of texts; remembers those of features met before."""

    def __init__(self, buckets: int, longest: int):
        self.buckets, self.longest = buckets, longest
        self.forget()

    def forget(self) -> None:
        self.numbers = WordNumbers({BETWEEN: 0})
        self.bucket = np.zeros(1, np.int64)

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bucket of each feature, the index of its text, and the number of words of each text."""
        if len(self.numbers) > CACHED_FEATURES:
            self.forget()
        words = split_words(texts)
        single = self.numbers.of(words)
        between = single == 0
        text = np.cumsum(between)
        n_words = np.bincount(text[~between], minlength=len(texts))
        found, owner = [single[~between]], [text[~between]]
        for run in range(2, min(self.longest, len(words)) + 1):
            starts = np.flatnonzero((text[: 1 - run] == text[run - 1 :]) & ~between[: 1 - run])
            found.append(self.numbers.of([b" ".join(words[i : i + run]) for i in starts.tolist()]))
            owner.append(text[starts])
        known = len(self.bucket)
        if len(self.numbers) > known:
            new = list(self.numbers)[known:]
            self.bucket = np.concatenate([self.bucket, crc32s(new).astype(np.int64) % self.buckets])
        return self.bucket[np.concatenate(found)], np.concatenate(owner), n_words


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, total = FeatureBuckets(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(utf8(batch.column(0))):
                total += np.bincount(features.of(block)[0], minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["bucket", "n"])

    sums = (
        texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long")
        .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # a row for each bucket at most
    )
    out = np.zeros(buckets, np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both smoothed distributions, rounded down."""
    buckets = len(corpus)
    above = (target + 1.0) * (float(corpus.sum()) + buckets)
    below = (corpus + 1.0) * (float(target.sum()) + buckets)
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable drawn by a hash of the id, rounded down; a null id counts as empty text."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def importance_weights(
    docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, n_words, n_features, weight`` for each row; a text without words weighs 0."""
    ship_package(docs.sparkSession)
    gains = bucket_gains(*(bucket_counts(df, text_col, buckets, longest) for df in (docs, target)))
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = FeatureBuckets(buckets, longest)
        for batch in batches:
            found = []
            for block in blocks(utf8(batch.column(1))):
                bucket, text, n_words = features.of(block)
                # Gains are integers far below 2**53, so sums in doubles are exact.
                weight = np.bincount(text, sent.value[bucket], len(block)).astype(np.int64)
                found.append(np.stack([n_words, np.bincount(text, minlength=len(block)), weight]))
            columns = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns)], names=["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("body"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long"
    return rows.mapInArrow(weigh, schema).withColumnRenamed("id", id_col)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    buckets: int = BUCKETS,
    longest: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Weigh all documents and draw ``percent`` of those with at least ``min_words`` words.

    Returns one row per input row: ``id_col, n_features, weight, score, rank``.
    ``rank`` counts the drawn rows from 1 by falling score, ties by rising id;
    it is null for all others. Features are runs of up to ``longest`` words.
    Rows that repeat an id are drawn each on their own. An empty target
    leaves every bucket's gain to how common the bucket is in the corpus.
    """
    work_dir(docs.sparkSession)
    scored = importance_weights(docs, target, buckets, longest, id_col, text_col).withColumn(
        "score", F.col("weight") + gumbel_noise(F.col(id_col), seed)).checkpoint()
    # Sorted over all tasks, a row's place is its place in its task plus the rows of earlier tasks.
    usable = (F.col("n_words") >= min_words).alias("usable")
    ordered = (
        scored.select("*", usable).orderBy(F.desc("usable"), F.desc("score"), F.asc(id_col))
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("at", 33)).withColumn("place", F.col("at").bitwiseAND((1 << 33) - 1))
        .checkpoint()
    )
    tasks = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.count_if("usable").alias("usable")).collect()
    before, seen = [], 0
    for task in sorted(tasks, key=lambda t: t.part):
        before.append((task.part, seen))
        seen += task.n
    drawn = sum(t.usable for t in tasks) * percent // 100
    offsets = docs.sparkSession.createDataFrame(before, "part long, before long")  # a row for each task
    rank = F.col("before") + F.col("place") + 1
    return ordered.join(F.broadcast(offsets), "part").select(
        id_col, "n_features", "weight", "score", F.when(F.col("usable") & (rank <= drawn), rank).alias("rank"))
