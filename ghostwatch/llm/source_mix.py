"""Mix sources to target weights by repeating documents a Poisson number of times.

A source that should make up share w of the result and holds n documents is
repeated w * total / n times on average. Each document inverts the Poisson
distribution of that mean at a uniform number hashed from its id and a seed,
so counts need no coordination and come out the same in every run. A large
mean is the sum of several draws with smaller ones. The copies
are then dealt out and ordered by a hash of their own: one global shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghostwatch.session import ship_package, work_dir

MOST_PER_DRAW = 32  # mean copies of one draw
BROADCAST_SOURCES = 10_000  # each with up to a hundred steps
BROADCAST_BYTES = 2**23  # of all their names together


def poisson_steps(mean: float) -> list[float]:
    """The distribution function at 0, 1, 2, ... up to where doubles end."""
    steps, total, k = [], 0.0, 0
    while k <= mean or steps[-1] < 1 - 2**-52 and steps[-1] != (steps[-2] if k > 1 else -1):
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean > 0 else float(k == 0)
        steps.append(min(total, 1.0))
        k += 1
    return steps


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def source_rates(
    docs: DataFrame, source: Column, weights: dict[str, float] | None, total: int | None, power: float
) -> DataFrame:
    """For every source how often its documents repeat: ``name, draws, steps``.

    The mean rate is split over as many ``draws`` as keep each one's
    distribution function (``steps``) short. Few sources are broadcast.
    """
    sizes = docs.groupBy(source.alias("name")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    listed = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col("name")] if weights else F.lit(None)
    sizes = sizes.withColumn("listed", listed.cast("double"))
    size = F.pow(F.col("n").cast("double"), F.lit(power if weights is None else 1.0))
    other = F.when(F.col("listed").isNull(), size)
    whole = sizes.agg(
        F.sum("n").alias("rows"), F.sum(other).alias("other"), F.count(F.lit(1)).alias("sources"),
        F.sum(F.octet_length("name")).alias("bytes"),
    ).first()
    rest = max(1 - sum((weights or {}).values()), 0.0)
    share = F.coalesce("listed", rest * size / F.lit(whole.other or 1.0))
    wanted = (whole.rows or 0) if total is None else total
    rates = sizes.select("name", (share * wanted / F.col("n")).alias("mean"))
    draws = F.greatest(F.ceil(F.col("mean") / MOST_PER_DRAW), F.lit(1)).cast("int")
    steps = F.udf(poisson_steps, "array<double>")(F.col("mean") / F.col("draws"))
    rates = rates.withColumn("draws", draws).select("name", "draws", steps.alias("steps"))
    few = whole.sources <= BROADCAST_SOURCES and (whole.bytes or 0) <= BROADCAST_BYTES
    return F.broadcast(rates) if few else rates


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    total: int | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    copy_col: str | None = None,
    power: float = 0.5,
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in random order.

    ``weights`` gives the shares of the named sources; all others, null
    included, share what is left to 1 by their size. Without ``weights`` every
    source weighs its size to the ``power``, so that small sources count for
    more than their size, and the weights are scaled to 1. ``total`` is the
    expected number of rows, by default that of the input. The columns stay as
    they are, with the copy's number (from 1) in ``copy_col`` if that is
    named; underscores follow its name if the input has such a column.
    Rows without an id draw by their text; repeated rows draw alike. A listed
    source without documents adds nothing, and an empty table stays empty.
    """
    if weights is not None and (min([0.0, *weights.values()]) < 0 or sum(weights.values()) > 1 + 1e-9):
        raise ValueError("weights must not be negative and must add up to 1 at most")
    ship_package(docs.sparkSession)
    work_dir(docs.sparkSession)
    while copy_col and copy_col.lower() in [c.lower() for c in docs.columns]:
        copy_col += "_"
    source = F.col(source_col).cast("string")
    rates = source_rates(docs, source, weights, total, power)
    key = F.xxhash64(F.lit(seed), F.coalesce(F.col(id_col).cast("string"), F.col(text_col)))
    # The input's columns travel as one struct, apart from the helpers.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), source.alias("source"), key.alias("key"))
    drawn = F.transform(F.sequence(F.lit(1), F.col("draws")), lambda i: uniform(F.col("key"), i))
    copies = F.aggregate(drawn, F.lit(0), lambda n, u: n + F.size(F.filter("steps", lambda step: step <= u)))
    repeated = (
        rows.join(rates, F.col("source").eqNullSafe(F.col("name")))
        .select("row", copies.alias("copies"))
        .filter(F.col("copies") > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("order", F.xxhash64(F.lit(seed), F.col(f"row.`{id_col}`"), F.col(f"row.`{text_col}`"), F.col("copy")))
    )
    shuffled = repeated.repartition("order").sortWithinPartitions("order")
    return shuffled.select("row.*", *([F.col("copy").alias(copy_col)] if copy_col else []))
