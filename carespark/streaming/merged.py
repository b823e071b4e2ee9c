"""Keyed results that a stream keeps up to date by merging, without rewriting them whole.

A table is divided into buckets by the hash of its key. Each micro-batch is combined by
key, and only the buckets that hold its keys are read, merged and written again, as a new
version. The version's marker names the newest version of every bucket. A replayed
micro-batch starts from the version before it and writes the same rows again, so nothing
is lost or counted twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carespark.sources import warehouse as W


class MergedTable:
    """Rows of ``schema``, one for each value of ``keys``, under ``folder``.

    ``combine`` turns several rows of a key into one, in any order and grouping. Choose
    ``buckets`` so that a bucket fits a task; it stays the same for the life of a table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: list[str],
        combine: Callable[[DataFrame], DataFrame], buckets: int = 64,
    ):
        self.spark, self.folder, self.keys, self.combine, self.buckets = spark, folder, keys, combine, buckets
        self.schema = StructType.fromDDL(schema)

    def _places(self, before: str | None = None) -> dict[int, str]:
        """The newest version of each bucket, as of the last version (before ``before``)."""
        versions = [v for v in W.committed_children(self.spark, self.folder) if before is None or v < before]
        if not versions:
            return {}
        marker = W.read_marker(self.spark, f"{self.folder}/_committed/{max(versions)}")
        return {int(b): v for b, v in json.loads(marker["places"]).items()}

    def _rows(self, places: dict[int, str]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/{v}/bucket={b}" for b, v in places.items()])

    def read(self) -> DataFrame:
        return self._rows(self._places())

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge ``rows`` of the table's schema; usable as a ``foreachBatch`` function."""
        version = f"v={batch_id:012d}"
        new = self.combine(rows).persist()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        touched = [r[0] for r in new.select(bucket).distinct().collect()]  # at most ``buckets`` numbers
        places = self._places(before=version)
        if touched:
            old = self._rows({b: places[b] for b in touched if b in places})
            merged = self.combine(old.unionByName(new)).select("*", bucket.alias("bucket"))
            merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.folder}/{version}")
            places |= dict.fromkeys(touched, version)
        W.commit(self.spark, f"{self.folder}/{version}", places=json.dumps(places))
        new.unpersist()
