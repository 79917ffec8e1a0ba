"""Rank documents by quality with a Bradley-Terry model.

A document marked good is preferred to one marked bad. The model learns a
score, linear in features of the text, under which the better document of a
pair wins with the logistic probability of the difference of their scores. A
quantile of the scores then divides the corpus. Features describe the surface
of a whole text: how often each byte occurs, how long words and lines are and
how much of both repeats.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghostwatch.session import ship_package, work_dir

GROUP_ROWS = 10_000  # labelled documents that are compared with each other in one task, about
PAIRS = 30_000  # of each such group
BROADCAST_LABELS = 5_000_000  # rows of an id and a mark; with more, the join is left to the planner
STEPS = 400
RIDGE = 1e-3
DECISION = 0.3  # the score at the dividing quantile


def features(text: str | None) -> np.ndarray:
    text = text or ""
    data = np.frombuffer(text.encode(), np.uint8)
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    shares = np.bincount(data, minlength=256) / max(len(data), 1)
    shape = (
        math.log1p(len(data)),
        math.log1p(len(words)),
        len(data) / (len(words) + 1),
        len(set(words)) / (len(words) + 1),
        len(set(lines)) / (len(lines) + 1),
        math.log1p(len(words) / (len(lines) + 1)),
    )
    return np.concatenate([np.sqrt(shares), shape]).astype(np.float32)


@dataclass
class RankModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float = 0.0
    scale: float = 1.0

    def raw(self, rows: np.ndarray) -> np.ndarray:
        # Bounded, so that one odd feature cannot outweigh all others.
        return np.clip((rows - self.mean) / self.spread, -5, 5) @ self.weights

    def scores(self, texts: list[str | None]) -> np.ndarray:
        raw = np.array([self.raw(features(t)) for t in texts], float)
        shifted = (raw - self.cut) / self.scale + math.log(DECISION / (1 - DECISION))
        return 1 / (1 + np.exp(-np.clip(shifted, -50, 50)))


def learn_ranking(
    rows: np.ndarray, good: np.ndarray, quantile: float | None = None, seed: int = 0, like: RankModel | None = None
) -> RankModel:
    """Fit on random pairs of a good and a bad row; ``quantile`` defaults to the share of bad rows.

    The features are scaled as in ``like``, by default to the mean and spread of the rows.
    """
    mean, spread = (like.mean, like.spread) if like else (rows.mean(axis=0), np.maximum(rows.std(axis=0), 1e-3))
    model = RankModel(mean, spread, np.zeros(rows.shape[1], np.float32))
    if good.all() or not good.any():
        return model
    rng = np.random.default_rng(seed)
    better, worse = (rng.choice(np.flatnonzero(x), PAIRS) for x in (good, ~good))
    scaled = np.clip((rows - model.mean) / model.spread, -5, 5)
    difference = scaled[better] - scaled[worse]
    w, step, past = model.weights, 0.05, np.zeros((2, rows.shape[1]))
    for t in range(1, STEPS + 1):
        lost = 1 / (1 + np.exp(np.clip(difference @ w, -50, 50)))  # probability of the wrong winner
        slope = -(lost @ difference) / PAIRS + RIDGE * w
        past = np.stack([0.9 * past[0] + 0.1 * slope, 0.99 * past[1] + 0.01 * slope**2])
        w = (w - step * past[0] / (1 - 0.9**t) / (np.sqrt(past[1] / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
    model.weights = w
    raw = model.raw(rows)
    model.cut = float(np.quantile(raw, (~good).mean() if quantile is None else quantile))
    model.scale = float(raw.std()) / 4 or 1.0
    return model


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


def fit_quality(
    docs: DataFrame, labels: DataFrame, quantile: float | None = None,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> RankModel:
    """Learn from all documents that ``labels`` marks 1 (good) or 0 (bad); null labels are left out.

    A hash deals the documents into groups of about ``GROUP_ROWS``. Each group
    learns weights from its own pairs, and the model takes their mean. Scale
    and dividing quantile come from all documents. Without labels of both
    kinds all documents score the same.
    """
    work_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    marks = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("good"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("body"))
    marked = texts.join(F.broadcast(marks) if marks.count() <= BROADCAST_LABELS else marks, "id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), *batch.columns[1:]], names=["x", "good", "deal"])

    measured = marked.select("body", "good", F.xxhash64("id", "body").alias("deal")).mapInArrow(
        measure, "x binary, good boolean, deal long").checkpoint()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0)).astype(float)
                sums = np.stack([x.sum(axis=0), (x**2).sum(axis=0)]).tobytes()
                yield pa.RecordBatch.from_pydict({"n": [len(x)], "good": [sum(batch.column(1).to_pylist())], "sums": [sums]})

    parts = measured.mapInArrow(add_up, "n long, good long, sums binary").collect()
    n, good = sum(p.n for p in parts), sum(p.good for p in parts)
    width = len(features(""))
    total = sum((np.frombuffer(p.sums).reshape(2, width) for p in parts), np.zeros((2, width))) / max(n, 1)
    spread = np.sqrt(np.maximum(total[1] - total[0] ** 2, 1e-6))
    model = RankModel(total[0].astype(np.float32), spread.astype(np.float32), np.zeros(width, np.float32))
    if good in (0, n):
        return model

    def learn(group: pa.Table) -> pa.Table:
        group = group.sort_by([("deal", "ascending"), ("x", "ascending")])
        marks = np.array(group["good"].to_pylist(), bool)
        both = marks.any() and not marks.all()
        weights = learn_ranking(_matrix(group["x"]), marks, like=model).weights
        return pa.table({"n": [len(marks) if both else 0], "weights": [weights.astype(np.float32).tobytes()]})

    dealt = measured.withColumn("group", F.pmod("deal", F.lit(math.ceil(n / GROUP_ROWS))))
    learnt = dealt.groupBy("group").applyInArrow(learn, "n long, weights binary").filter("n > 0").orderBy("n", "weights").collect()
    if not learnt:
        return model
    weights = np.average([np.frombuffer(g.weights, np.float32) for g in learnt], axis=0, weights=[g.n for g in learnt])
    model = RankModel(model.mean, model.spread, weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(model.raw(_matrix(batch.column(0))), pa.float64())], names=["raw"])

    share = 1 - good / n if quantile is None else quantile
    cut, deviation = measured.mapInArrow(score, "raw double").agg(
        F.percentile_approx("raw", float(share), 10_000), F.stddev_pop("raw")).first()
    return RankModel(model.mean, model.spread, model.weights, cut, deviation / 4 or 1.0)


def quality(spark: SparkSession, model: RankModel, text: Column | str) -> Column:
    """Quality of a whole text between 0 and 1; ``DECISION`` lies at the model's quantile. Null counts as empty."""
    sent = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(sent.value.scores(batch.to_pylist()), pa.float64())

    return F.arrow_udf(run, "double")(text)
