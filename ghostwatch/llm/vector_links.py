"""Near-duplicate embeddings, found through small-world graphs.

Vectors are compared within their label only. Equal vectors are collapsed
first. The rest of a label is dealt to shards of bounded size, and each shard
gets a hierarchical navigable small-world graph. Every shard is searched with
all vectors of its label, one block of queries at a time. The search beam of a
block is widened until an audit against brute force finds nearly all true
matches. Links carry a cosine in double precision; each task returns only its
own components, no more rows than it has vectors, and these are united.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghostwatch.operators.graph import connected_components
from ghostwatch.session import ship_package, work_dir

SHARD_VECTORS = 16_384
RECALL = 0.99
QUERIES = 256  # searched at once
MARGIN = 1e-5  # single precision decides outside it


def _unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all members of linked components the smallest label, in place; every label is a position."""
    while True:
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while not np.array_equal(jumped := labels[labels], labels):
            labels[:] = jumped
        if np.array_equal(before, labels):
            return


def _search(world, ids, copies, vectors, query_ids, queries, least: float):
    """Links of each query, and the local component of every vector met."""
    small = queries.astype(np.float32)
    beam = world.audited_beam(small, least, RECALL)
    names, inverse = np.unique(np.concatenate([ids, query_ids]), return_inverse=True)
    nodes, asked = inverse[: len(ids)], inverse[len(ids) :]
    labels = np.arange(len(names))
    links = np.zeros(len(query_ids), np.int64)
    for start in range(0, len(queries), QUERIES):
        row, node = world.matches(small[start : start + QUERIES], least - MARGIN, beam)
        row += start
        sure = np.einsum("nd,nd->n", small[row], world.vectors[world.place[node]]) >= least + MARGIN
        close = np.flatnonzero(~sure)
        sure[close] = np.einsum("nd,nd->n", queries[row[close]], vectors[node[close]]) >= least
        sure &= asked[row] != nodes[node]
        row, node = row[sure], node[sure]
        links += np.bincount(row, copies[node], minlength=len(links)).astype(np.int64)
        if len(row):
            _unite(labels, asked[row], nodes[node])
    return links, names, names[labels]


def linked_vectors(
    embeddings: DataFrame, least: float = 0.93,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """One row per input row: ``vec_id, n_links, component_id, kept``.

    Two vectors of one label are linked from a cosine of ``least``. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id
    reachable, and that row is kept. Vectors that are null, empty, zero or hold
    null or non-finite components, and rows without a label or an id, have no
    links. Vectors of different lengths are never linked. Rows that repeat an
    id share their component. An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    work_dir(spark)
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("v"),
    )
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0), F.lit(False)
    )
    same = rows.filter(sound).groupBy("label", "v").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    same = same.withColumn("size", F.size("v")).checkpoint()
    shards = same.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).alias("shards"))
    dealt = same.join(shards, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("rep"), F.col("shards")))

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        from ghostwatch.llm.small_world import SmallWorld

        vectors = table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        # Scaled twice, so that very large and very small components keep their precision.
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        world = SmallWorld(vectors)
        world.place = np.argsort(world.order)
        packed = pickle.dumps((world, table["rep"].to_numpy(), table["copies"].to_numpy(), vectors))
        return pa.table({"label": pa.array([key[0].as_py()], table["label"].type), "size": pa.array([key[1].as_py()], pa.int32()),
                         "shard": [key[2].as_py()], "shards": [table["shards"][0].as_py()], "packed": [packed]})

    kind = dict(same.dtypes)["label"]
    graphs = dealt.groupBy("label", "size", "shard").applyInArrow(
        build, f"label {kind}, size int, shard long, shards long, packed binary"
    ).checkpoint()
    # Every shard's vectors are sent as queries to every shard of their label.
    asked = graphs.select(
        "label", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"), F.col("packed").alias("queries")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for graph, queries in zip(batch.column(0), batch.column(1)):
                _, query_ids, _, vectors = pickle.loads(queries.as_py())
                links, names, components = _search(*pickle.loads(graph.as_py()), query_ids, vectors, least)
                counted = np.zeros(len(names), np.int64)
                counted[np.searchsorted(names, query_ids)] = links
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(components), pa.array(counted)], names=["rep", "root", "links"])

    found = graphs.join(asked, ["label", "size", "shard"]).select("packed", "queries").mapInArrow(
        search, "rep long, root long, links long"
    ).checkpoint()
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("rep").alias("src"), F.col("root").alias("dst")))
    described = same.join(counts, "rep").join(components.withColumnRenamed("node", "rep"), "rep")
    known = described.select("label", "v", "component", (F.col("links") + F.col("copies") - 1).alias("links"))
    keyed = rows.withColumn("v", F.when(sound, F.col("v")))
    return keyed.join(known, ["label", "v"], "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
