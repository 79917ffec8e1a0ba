"""The route dimension: scope, spine and operator of every listed route.

Both feeds are filtered and enriched by one broadcast join against this
dimension, built once from the route list and the agency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


UNKNOWN_OPERATOR = "Unknown"
LEGACY = "legacy"


def route_dimension(routes: DataFrame, agencies: DataFrame) -> DataFrame:
    """One row per listed route: route_id, agency_id, spine, operator, is_legacy.

    The operator comes from the route's agency (exact match); routes whose
    agency is not listed get 'Unknown'. Several agencies may share one operator.
    """
    return with_operator(routes.select("route_id", "agency_id", "spine"), agencies).select(
        "route_id", "agency_id", "spine", "operator", (F.col("spine") == F.lit(LEGACY)).alias("is_legacy")
    )


def with_operator(routes: DataFrame, agencies: DataFrame) -> DataFrame:
    """Add the operator of each route's agency, 'Unknown' if the agency is not listed."""
    return routes.join(agencies.select("agency_id", "operator"), "agency_id", "left").withColumn(
        "operator", F.coalesce("operator", F.lit(UNKNOWN_OPERATOR))
    )


def merge_route_lists(corridors: DataFrame, legacy: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    """One row per route of the hand-kept lists: ``route_id, spine, agency_id, lists``.

    ``corridors`` holds ``(route_id, spine)``; ``legacy`` holds ``(route_id,
    agency_id)``, one list per agency. A legacy entry decides alone (that of
    the highest agency id, if there are several). A route on the corridor list
    only gets the agency whose longest prefix in ``prefixes`` starts its id.
    ``lists`` counts the lists that name the route.
    """
    entries = corridors.select("route_id", "spine", F.lit(None).cast("string").alias("agency_id")).unionByName(
        legacy.select("route_id", F.lit(LEGACY).alias("spine"), "agency_id")
    ).distinct()
    by_prefix = F.coalesce(F.lit(None).cast("string"), *[
        F.when(F.col("route_id").startswith(p), F.lit(prefixes[p])) for p in sorted(prefixes, key=len, reverse=True)
    ])
    merged = entries.groupBy("route_id").agg(
        F.max(F.struct((F.col("agency_id").isNotNull()).alias("legacy"), "agency_id", "spine")).alias("e"),
        F.count(F.lit(1)).alias("lists"),
    )
    return merged.select(
        "route_id", "e.spine", F.when(F.col("e.legacy"), F.col("e.agency_id")).otherwise(by_prefix).alias("agency_id"), "lists"
    )


def in_scope(df: DataFrame, dimension: DataFrame, columns=("operator", "spine")) -> DataFrame:
    """Keep rows whose route_id is exactly a listed route, adding the dimension columns.

    The dimension is small and bounded, so this is a broadcast hash join with
    no shuffle of the feed.
    """
    dim = dimension.select("route_id", *columns)
    return df.join(dim, "route_id", "inner")


def out_of_scope(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Rows whose route_id is not exactly a listed route (null route ids included)."""
    return df.join(dimension.select("route_id"), "route_id", "left_anti")
