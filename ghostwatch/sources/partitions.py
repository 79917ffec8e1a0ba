"""Stored tables whose partitions change one by one.

Every load writes its Parquet files to a folder of its own, and nothing is
changed after that. A small manifest lists the folders that make up each
partition; a change writes a new manifest, which counts once it is complete.
An upsert therefore touches only the partitions it brings rows for, expiry
reads no data at all, and a job that fails half-way leaves the table as it was.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghostwatch.sources.sinks import write_table

MANIFEST = "partition string, load string"


def partition_name(by: list[str]) -> Column:
    """The folder of a row's partition, as ``name=value/name=value``."""
    return F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in by])


class PartitionTable:
    """A table under ``root`` with the columns of ``schema``, partitioned by the columns ``by``.

    The partition columns must never be null. They may be extra columns that
    ``schema`` lacks if ``derive`` adds them to the rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, by: list[str],
                 derive: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.schema, self.by, self.derive = spark, schema, by, derive
        self.data, self.manifests = os.path.join(root, "data"), os.path.join(root, "manifests")

    def _matching(self, pattern: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return [str(f.getPath()) for f in found or []]

    def _version(self) -> int:
        complete = self._matching(os.path.join(self.manifests, "version=*", "_SUCCESS"))
        return max([int(p.split("/")[-2].split("=")[1]) for p in complete], default=0)

    def entries(self) -> list[tuple[str, str]]:
        """The partitions and the loads that hold their rows: a row of metadata for each folder."""
        version = self._version()
        if not version:
            return []
        path = os.path.join(self.manifests, f"version={version:012d}")
        return sorted((r.partition, r.load) for r in self.spark.read.schema(MANIFEST).parquet(path).collect())

    def _commit(self, entries: list[tuple[str, str]]) -> None:
        path = os.path.join(self.manifests, f"version={self._version() + 1:012d}")
        self.spark.createDataFrame(entries, MANIFEST).coalesce(1).write.parquet(path)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """The partitions that some rows belong to."""
        return [r[0] for r in self.derive(rows).select(partition_name(self.by)).distinct().collect()]

    def read(self, partitions: list[str] | None = None) -> DataFrame:
        """The rows of the table, or of some partitions; no other folder is opened."""
        wanted = None if partitions is None else set(partitions)
        folders = [os.path.join(self.data, f"load={load}", p) for p, load in self.entries() if wanted is None or p in wanted]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.data).parquet(*folders)
        return rows.select(*self.schema.fieldNames())

    def add(self, rows: DataFrame, replace: bool = False) -> None:
        """Append rows; with ``replace`` they take the place of all rows of their partitions."""
        load = uuid.uuid4().hex
        path = os.path.join(self.data, f"load={load}")
        write_table(self.derive(rows).hint("rebalance", *self.by), path, self.by)
        folders = self._matching(os.path.join(path, *[f"{c}=*" for c in self.by]))
        new = ["/".join(f.split("/")[-len(self.by):]) for f in folders]
        kept = [e for e in self.entries() if not (replace and e[0] in new)]
        self._commit(kept + [(partition, load) for partition in new])

    def retire(self, old: Callable[[dict[str, str]], bool]) -> None:
        """Take partitions out of the table by the values of their columns."""
        def values(partition: str) -> dict[str, str]:
            return dict(part.split("=", 1) for part in partition.split("/"))

        self._commit([e for e in self.entries() if not old(values(e[0]))])
