"""Near-duplicate documents by weighted MinHash signatures made of darts.

A document is the collection of its five-word shingles, each weighing as much
as it occurs. Every unit of weight is a region into which hashed darts are
thrown at random times; a dart also picks one coordinate of the signature. The
earliest dart per coordinate is kept. Two documents keep the same dart with a
probability equal to their weighted Jaccard similarity, and a document needs
about as many darts as the signature has coordinates, however long it is.

Bands of coordinates bring similar documents together. In each shared band a
document is compared with leaders only, never with all others: first with one
leader that the whole group agrees on, then, where groups are still apart, with
leaders that differ from band to band. Two similar documents that no leader
resembles are still apart then. Wherever a band's group is not one class yet,
its documents also meet through their rarest shingles, of which any two similar
documents share one: first with one leader for each shingle, then, where their
classes are still apart, with each other. Similarities are computed from the
full shingles, and linked documents are joined into classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghostwatch.llm.bpe import blocks
from ghostwatch.llm.byte_words import mixed, word_hashes
from ghostwatch.operators.graph import connected_components
from ghostwatch.session import ship_package, work_dir

SHINGLE = 5
COORDINATES = 128
SIGNED_TOGETHER = 300  # texts; each takes about a thousand darts, even the shortest
BAND = 4  # coordinates per band: at similarity 0.8 all 32 bands miss once in 20 million pairs
COMMON_UNITS = 2**20  # the most frequent shingles, which are put in order; no result depends on how many
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_units(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per unit of weight (a shingle and its how-manieth occurrence), and the text it is in.

    A text of fewer than five words is one shingle. Units are ordered by text.
    """
    words, doc = word_hashes(texts)
    counts = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(counts) - counts
    place = np.arange(len(words)) - first[doc]
    short = counts[doc] < SHINGLE
    starts = np.flatnonzero(np.where(short, place == 0, place <= counts[doc] - SHINGLE))
    sums = np.zeros(len(starts), np.uint64)
    for j in range(SHINGLE):
        inside = place[starts] + j < counts[doc[starts]]
        word = words[np.minimum(starts + j, len(words) - 1)]
        sums = (sums * GOLDEN + np.where(inside, word, np.uint64(0))).astype(np.uint64)
    doc = doc[starts]
    own = mixed(sums ^ mixed(doc.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    fresh = np.ones(len(own), bool)
    fresh[1:] = own[order][1:] != own[order][:-1]
    run = np.maximum.accumulate(np.where(fresh, np.arange(len(own)), 0)) if len(own) else own
    nth = np.empty(len(own), np.uint64)
    nth[order] = (np.arange(len(own)) - run).astype(np.uint64)
    return mixed(sums + nth * GOLDEN), doc


def dart_signatures(units: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """The earliest dart for each coordinate; ``n_docs`` rows, 0 for texts without units."""
    out = np.zeros((n_docs, COORDINATES), np.uint64)
    weight = np.bincount(doc, minlength=n_docs)
    until = (math.log(COORDINATES) + 3) / np.maximum(weight, 1)
    left = weight > 0
    while left.any():
        chosen = left[doc]
        unit, owner = units[chosen], doc[chosen]
        time, darts, n = np.zeros(len(unit)), [], 0
        while len(unit):
            n += 1
            dart = mixed(unit + np.uint64(n * 0xD1B54A32D192ED03 % 2**64))
            time = time - np.log1p(-(dart >> np.uint64(11)).astype(float) / 2**53) / COORDINATES
            hit = time <= until[owner]
            unit, owner, time, dart = unit[hit], owner[hit], time[hit], dart[hit]
            darts.append((owner, time, dart))
        owner, time, dart = (np.concatenate(x) for x in zip(*darts))
        dart = mixed(dart)
        cell = owner * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64)
        order = np.argsort(-time, kind="stable")  # the earliest is written last
        out.reshape(-1)[cell[order]] = dart[order] | np.uint64(1)
        left &= (out == 0).any(axis=1)
        until = until * 2  # throw longer where a coordinate is still empty
    return out


def sign(docs: DataFrame) -> DataFrame:
    """``id, seal, seal2, bands`` from ``id, body``; equal seals mean equal shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column(0), 0
            for block in blocks([t or "" for t in batch.column(1).to_pylist()], SIGNED_TOGETHER):
                n = len(block)
                units, doc = shingle_units(block)
                seals = []
                for salt in (1, 2):
                    seal = np.zeros(n, np.uint64)
                    if len(units):
                        cuts = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
                        seal[doc[cuts]] = np.add.reduceat(mixed(units ^ np.uint64(salt)), cuts)
                    seals.append(pa.array(seal.view(np.int64)))
                bands = np.zeros((n, COORDINATES // BAND), np.uint64)
                signature = dart_signatures(units, doc, n).reshape(n, -1, BAND)
                for j in range(BAND):
                    bands = bands * GOLDEN + signature[:, :, j]
                bands = mixed(bands + np.arange(bands.shape[1], dtype=np.uint64))
                ends = np.arange(n + 1, dtype=np.int32) * bands.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(done, n), *seals,
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64)))],
                    names=["id", "seal", "seal2", "bands"],
                )
                done += n

    return docs.mapInArrow(run, "id long, seal long, seal2 long, bands array<long>")


def _shingle_sets(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column(0), 0
            for block in blocks([t or "" for t in batch.column(1).to_pylist()]):
                units, doc = shingle_units(block)
                cuts = np.searchsorted(doc, np.arange(1, len(block)))
                sets = [np.unique(u.astype(np.uint32)).tobytes() for u in np.split(units, cuts)]
                yield pa.RecordBatch.from_arrays([ids.slice(done, len(block)), pa.array(sets, pa.binary())], names=["id", "units"])
                done += len(block)

    return texts.mapInArrow(run, "id long, units binary")


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``src, dst`` whose similarity reaches the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(both >= threshold * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left, right = (sets.select(F.col("id").alias(k), F.col("units").alias(u)) for k, u in (("dst", "b"), ("src", "a")))
    return pairs.join(left, "dst").join(right, "src").select("src", "dst", "a", "b").mapInArrow(run, "src long, dst long")


def _common_units(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The units found in most documents, ascending, and in how many each is: at most ``COMMON_UNITS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for units in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(units.as_buffer(), np.int32))], names=["unit"])

    counts = sets.select("units").mapInArrow(run, "unit int").groupBy("unit").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.filter("n > 1").checkpoint()
    least, held = 2**62, 0
    for n, units in sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True):
        held += units
        if held > COMMON_UNITS:
            break
        least = n
    top = counts.filter(F.col("n") >= least).toPandas()
    units = top.unit.to_numpy(np.int32).view(np.uint32)
    order = np.argsort(units)
    return units[order], top.n.to_numpy(np.int64)[order]


def _rare_units(sets: DataFrame, threshold: float) -> DataFrame:
    """Where each document of ``id, group, units`` is looked up: ``unit, id, group, size, left``, for shared units.

    The units of every document are put in one common order, rare ones first.
    The first unit that two documents share bounds how many they can share in
    all: no more than either has left from there. So only the beginning of each
    document is looked up, and what a large family has in common lies behind it.
    Each row also has the ``leader`` of its unit, the document with most units left.
    """
    spark = sets.sparkSession
    common = spark.sparkContext.broadcast(_common_units(sets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, frequency = common.value
        for batch in batches:
            for id_, group, units in zip(*batch.columns):
                units = np.frombuffer(units.as_buffer(), np.uint32)
                n = np.zeros(len(units), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, units), len(known) - 1)
                    n = np.where(known[at] == units, frequency[at], 0)
                looked_up = len(units) - math.ceil(threshold * len(units) - 1e-6) + 1
                first = units[np.lexsort((units, n))[:looked_up]]
                size = len(first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first.view(np.int32)), pa.array(np.full(size, id_.as_py())), pa.array(np.full(size, group.as_py())),
                     pa.array(np.full(size, len(units), np.int32)), pa.array(len(units) - np.arange(size, dtype=np.int32))],
                    names=["unit", "id", "group", "size", "left"],
                )

    rows = sets.select("id", "group", "units").mapInArrow(run, "unit int, id long, group long, size int, left int").checkpoint()
    leaders = rows.groupBy("unit").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("left", "size", "id", "group")).alias("leader"))
    return rows.join(leaders.filter("n > 1").drop("n"), "unit").checkpoint()


def _able(a: str, b: str, threshold: float) -> Column:
    """Whether two documents of different groups that meet at a unit can reach the threshold."""
    left, size = F.least(f"{a}.left", f"{b}.left"), F.col(f"{a}.size") + F.col(f"{b}.size")
    return (F.col(f"{a}.group") != F.col(f"{b}.group")) & (left >= threshold / (1 + threshold) * size - 1e-6)


def _with_leaders(rows: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``src, dst`` of documents and leaders of their rare units: no more than there are rows."""
    met = rows.alias("a").filter(_able("a", "leader", threshold))
    return met.select(F.least("id", "leader.id").alias("src"), F.greatest("id", "leader.id").alias("dst")).distinct()


def _sharing_rare_units(rows: DataFrame, threshold: float) -> DataFrame:
    """All pairs ``src, dst`` of different groups that can reach the threshold."""
    # Two documents of n units or more share 2t / (1 + t) of n at least, so the smaller one is looked up by fewer.
    share = threshold / (1 + threshold)
    rows = rows.drop("leader")
    small = rows.filter(F.col("left") >= 2 * share * F.col("size") - 1e-6).alias("a")
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    ordered = (a("size") < b("size")) | ((a("size") == b("size")) & (a("id") < b("id")))
    met = small.join(rows.alias("b"), (a("unit") == b("unit")) & ordered & _able("a", "b", threshold))
    return met.select(F.least(a("id"), b("id")).alias("src"), F.greatest(a("id"), b("id")).alias("dst")).distinct()


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id, class_id, kept``.

    Documents are linked from a similarity of ``threshold`` and belong to one
    class if links connect them; ``class_id`` is its smallest id, and that
    document is kept. Null and empty texts have no words and are copies of
    each other. Rows that share an id count as one document. Rows without an
    id join no class but that of the same text, and are kept unless it has an
    id. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("body"))
    signed = sign(texts).checkpoint()
    # Equal shingles need no comparison: one document stands for them.
    alike = signed.groupBy("seal", "seal2").agg(F.min("id").alias("rep"))
    stands = signed.groupBy("seal", "seal2").agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "bands"))).alias("s"))
    buckets = stands.filter((F.col("seal") != 0) & F.col("s").isNotNull()).select(
        F.col("s.id").alias("id"), F.explode("s.bands").alias("bucket")
    )
    leaders = buckets.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"),
        F.min(F.struct(F.xxhash64("id"), "id"))["id"].alias("common"),
        F.min(F.struct(F.xxhash64("id", "bucket"), "id"))["id"].alias("own"),
    ).filter(F.col("members") > 1)
    met = buckets.join(leaders, "bucket").select("id", "bucket", "common", "own").checkpoint()

    def pair(other: str) -> list:
        return [F.least("id", other).alias("src"), F.greatest("id", other).alias("dst")]

    candidates = (
        met.select(*pair("own"), F.lit(False).alias("first"))
        .unionByName(met.groupBy("id").agg(F.min(F.struct(F.xxhash64("common"), "common"))["common"].alias("common"))
                     .select(*pair("common"), F.lit(True).alias("first")))
        .filter("src != dst").groupBy("src", "dst").agg(F.max("first").alias("first")).checkpoint()
    )
    involved = candidates.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    sets = _shingle_sets(texts.join(involved, "id", "left_semi")).groupBy("id").agg(F.max("units").alias("units")).checkpoint()

    links = _similar(candidates.filter("first").select("src", "dst"), sets, threshold).checkpoint()
    # Documents linked to one leader need no further comparison with each other.
    ends = [F.struct(F.col(a).alias("node"), F.col(b).alias("other")) for a in ("src", "dst") for b in ("src", "dst")]
    groups = links.select(F.explode(F.array(*ends)).alias("e")).groupBy("e.node").agg(
        F.min(F.struct(F.xxhash64("e.other"), "e.other"))["other"].alias("leader")
    )

    def group_of(column: str) -> DataFrame:
        return groups.select(F.col("node").alias(column), F.col("leader").alias(f"{column}_group"))

    apart = (
        candidates.filter("not first").join(group_of("src"), "src", "left").join(group_of("dst"), "dst", "left")
        .filter(F.coalesce("src_group", "src") != F.coalesce("dst_group", "dst"))
    )
    more = _similar(apart.select("src", "dst"), sets, threshold)
    known = connected_components(links.unionByName(more)).checkpoint()

    def grouped_by(classes: DataFrame, rows: DataFrame, otherwise: str) -> DataFrame:
        """The rows with the class of their document as ``group``, or another column where it has none."""
        found = rows.join(classes.withColumnRenamed("node", "id"), "id", "left")
        return found.withColumn("group", F.coalesce("component", otherwise)).drop("component")

    def joined(classes: DataFrame, pairs: DataFrame) -> DataFrame:
        """The classes after those of similar pairs became one."""
        stars = classes.select(F.col("node").alias("src"), F.col("component").alias("dst"))
        return connected_components(stars.unionByName(_similar(pairs, sets, threshold)))

    grouped = grouped_by(known, met.select("id", "bucket"), "id")
    mixed_buckets = grouped.groupBy("bucket").agg(F.min("group").alias("a"), F.max("group").alias("b")).filter("a != b")
    unsettled = grouped.join(mixed_buckets, "bucket", "left_semi").select("id", "group").distinct()
    rare = _rare_units(sets.join(unsettled, "id").checkpoint(), threshold)
    # Most classes of a family already meet through these leaders; only what is still apart is compared pair by pair.
    known = joined(known, _with_leaders(rare, threshold)).checkpoint()
    apart = _sharing_rare_units(grouped_by(known, rare, "group"), threshold)
    classes = joined(known, apart).select(F.col("node").alias("rep"), "component")
    return (
        signed.select("id", "seal", "seal2").join(alike, ["seal", "seal2"]).join(classes, "rep", "left")
        .select(F.col("id").alias("doc_id"), F.coalesce("component", "rep").alias("class_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input with one document for each class of :func:`near_duplicates`, columns unchanged."""
    dropped = near_duplicates(docs, threshold, id_col, text_col).filter(~F.col("kept") & F.col("doc_id").isNotNull())
    gone = dropped.select(F.col("doc_id").alias("_dropped_id")).distinct()
    return docs.join(gone, docs[id_col] == gone["_dropped_id"], "left_anti")
