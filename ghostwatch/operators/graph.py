"""Connected components on DataFrames, and vehicle blocks built from them.

Components are found by alternating two steps on the edge list until it stops
changing. Each step points the neighbours of a node at the smallest node it
knows: first the larger neighbours, then the smaller ones. Every edge list
left behind links the same nodes as before, ends as one star per component,
and gets there in a number of steps that grows with the logarithm of a
component's size. A step is a grouped minimum (combined before its shuffle)
and a join whose skewed keys adaptive execution can split, so a node with
very many neighbours does not land in one task. Each step is checkpointed to
the cluster's checkpoint folder, so lineage stays short and a lost executor
costs one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghostwatch.functions.columns import utc_date
from ghostwatch.session import work_dir

LEAST_TASKS = 8
EDGES_PER_TASK = 50_000


def _point_larger(edges: DataFrame, g: list[str], tasks: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(*g, F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(*g, "high").agg(F.min("low").alias("least"))
    least = least.select(*g, "high", F.least("high", "least").alias("least"))
    # Here (low, high) is an edge seen from its smaller end.
    seen = edges.select(*g, F.col("low").alias("high"), F.col("high").alias("neighbour"))
    return seen.join(least, [*g, "high"]).select(
        *g, F.col("neighbour").alias("high"), F.col("least").alias("low")
    ).coalesce(tasks).distinct().coalesce(tasks)


def _point_smaller(edges: DataFrame, g: list[str], tasks: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy(*g, "high").agg(F.min("low").alias("least"))
    moved = edges.join(least, [*g, "high"]).filter(F.col("low") != F.col("least")).select(
        *g, F.col("low").alias("high"), F.col("least").alias("low")
    )
    return moved.unionByName(least.withColumnRenamed("least", "low")).coalesce(tasks).distinct().coalesce(tasks)


def _fingerprint(edges: DataFrame, g: list[str]) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*g, "high", "low"))).first())


def connected_components(edges: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Label every node with the smallest node of its component, per group.

    ``edges`` has ``group_cols`` plus ``src`` and ``dst`` of one orderable type.
    Rows with a null end are ignored; a node that occurs only in edges to
    itself is a component of its own. Returns ``group_cols, node, component``.
    """
    work_dir(edges.sparkSession)
    g = list(group_cols or [])
    known = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    current = known.select(
        *g, F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    ).distinct().checkpoint()
    alone = current.filter(F.col("high") == F.col("low")).select(*g, F.col("low").alias("node"))
    current = current.filter(F.col("high") != F.col("low"))
    before = _fingerprint(current, g)
    while before[0]:
        tasks = LEAST_TASKS + before[0] // EDGES_PER_TASK
        current = _point_smaller(_point_larger(current.coalesce(tasks), g, tasks), g, tasks).checkpoint()
        after = _fingerprint(current, g)
        if after == before:
            break
        before = after
    members = current.select(*g, F.col("high").alias("node"), F.col("low").alias("component"))
    centres = alone.unionByName(current.select(*g, F.col("low").alias("node"))).select(
        *g, "node", F.col("node").alias("component")
    )
    return members.unionByName(centres).groupBy(*g, "node").agg(F.min("component").alias("component"))


def vehicle_blocks(positions: DataFrame) -> DataFrame:
    """Trips linked per UTC day through the vehicles that reported them.

    Nodes are trip and vehicle ids (both not ''); each position row is an
    edge between its vehicle and its trip. block_id is the smallest trip id
    of the component; trips sort before vehicles in the node encoding, so
    the component label is always a trip.
    """
    edges = (
        positions.filter((F.col("vehicle_id") != "") & (F.col("trip_id") != ""))
        .select(
            utc_date("collected_at").alias("poll_date"),
            F.concat(F.lit("0"), "trip_id").alias("src"),
            F.concat(F.lit("1"), "vehicle_id").alias("dst"),
        )
        .distinct()
    )
    comp = connected_components(edges, ["poll_date"])
    kind = F.substring("node", 1, 1)
    sizes = comp.groupBy("poll_date", "component").agg(
        F.count(F.when(kind == "0", 1)).alias("block_trips"),
        F.count(F.when(kind == "1", 1)).alias("block_vehicles"),
    )
    return (
        comp.filter(kind == "0")
        .join(sizes, ["poll_date", "component"])
        .select(
            "poll_date",
            F.expr("substring(node, 2)").alias("trip_id"),
            F.expr("substring(component, 2)").alias("block_id"),
            "block_trips",
            "block_vehicles",
        )
    )
