"""Writers for the audit's tables.

Every job writes to a path of its own and never overwrites a path it reads,
so a failed or repeated run cannot corrupt stored state. Written tables also
cut lineage: a lost executor recomputes from the files, not from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ghostwatch.functions.columns import utc_date
from pyspark.sql import functions as F

MAX_RECORDS_PER_FILE = 5_000_000


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write Parquet, optionally partitioned; files are capped in rows."""
    writer = df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a written table; with a schema, columns come back in its order (partition columns too)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def _rebalanced(df: DataFrame, *columns: str) -> DataFrame:
    # One shuffle on the partition columns, so each folder gets few files;
    # adaptive execution splits a partition that is too large for one task
    # and merges small ones. It adds no extra pass over the input.
    return df.hint("rebalance", *columns)


def write_observations(observations: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """The observation table, partitioned by service_date (sweeps read one partition)."""
    write_table(_rebalanced(observations, "service_date"), path, ["service_date"], mode)


def with_hour_partitions(positions: DataFrame) -> DataFrame:
    """Add UTC ``poll_date`` and ``poll_hour`` columns to partition positions by."""
    return positions.withColumn("poll_date", utc_date("collected_at")).withColumn(
        "poll_hour", (F.floor(F.unix_seconds("collected_at") / 3600) % 24).cast("int")
    )


def write_positions(positions: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Vehicle positions partitioned by UTC date and hour (retention drops whole hours)."""
    write_table(
        _rebalanced(with_hour_partitions(positions), "poll_date", "poll_hour"),
        path,
        ["poll_date", "poll_hour"],
        mode,
    )
