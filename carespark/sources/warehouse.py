"""Warehouse layout on a shared file system: raw batches, versioned marts and exports.

Nothing is ever overwritten in place, so a reader never sees a half-written
table and a restarted job can tell finished steps from unfinished ones:

* A raw table is a folder of batches, ``<root>/raw/<table>/batch=<id>/``.
  Appending writes a new batch; reading the table reads every committed batch.
* A mart or an export is a folder of versions, ``<root>/<layer>/<name>/v=<id>/``.
  Publishing writes a new version; readers take the newest committed one.
* A version is committed once its marker, a one-row JSON output under
  ``<folder>/_committed/v=<id>/``, exists; the marker is written after the data
  write has finished, so a failed or interrupted write is never read.

* A ``withdrawn=<id>`` marker beside them takes back all versions committed before it.

"Newest" is the version whose marker was written last. Markers are listed with
Spark's ``binaryFile`` source, which works on any Hadoop file system.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """A time-ordered, unique id for a run, batch or version."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def list_markers(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names (``<prefix>=<id>``) of the marker outputs directly under ``folder``, oldest first.

    The prefix ``*`` takes markers of every kind.
    """
    try:
        files = spark.read.format("binaryFile").load(f"{folder}/{prefix}=*/part-*").select("path", "modificationTime").collect()
    except AnalysisException:
        return []
    written: dict = {}
    for r in files:
        name = r.path.rstrip("/").split("/")[-2]
        written[name] = max(r.modificationTime, written.get(name, r.modificationTime))
    return sorted(written, key=lambda n: (written[n], n))


def marker_exists(spark: SparkSession, path: str) -> bool:
    try:
        return spark.read.format("binaryFile").load(f"{path}/part-*").limit(1).count() > 0
    except AnalysisException:
        return False


def committed_children(spark: SparkSession, folder: str, prefix: str = "v") -> list[str]:
    """Names of the committed versions of ``folder``, oldest first."""
    return list_markers(spark, f"{folder}/_committed", prefix)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when the version at ``path`` (``<folder>/v=<id>``) has its commit marker."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    return marker_exists(spark, f"{folder}/_committed/{name}")


def commit(spark: SparkSession, path: str, **fields) -> None:
    folder, name = path.rstrip("/").rsplit("/", 1)
    write_marker(spark, f"{folder}/_committed/{name}", version=name, **fields)


def withdraw(spark: SparkSession, folder: str, run_id: str) -> None:
    """Leave ``folder`` without a current version until the next commit; no files are removed."""
    write_marker(spark, f"{folder}/_committed/withdrawn={run_id}", run_id=run_id)


def write_version(df: DataFrame, folder: str, version: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as version ``version`` of ``folder`` and commit it.

    Rewriting an uncommitted version (after a failure) replaces only that
    version's own folder.
    """
    path = f"{folder}/v={version}"
    writer = df.write.mode("overwrite").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    commit(df.sparkSession, path)
    return path


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest committed version of ``folder``; None if there is none or it was withdrawn."""
    names = list_markers(spark, f"{folder}/_committed", "*")
    return f"{folder}/{names[-1]}" if names and names[-1].startswith("v=") else None


def read_latest(spark: SparkSession, folder: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    path = latest_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no committed version under {folder}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def batch_path(root: str, table: str, batch: str) -> str:
    return f"{root}/raw/{table}/batch={batch}"


def write_marker(spark: SparkSession, path: str, **fields) -> None:
    """Record a finished step as a one-row JSON output."""
    spark.createDataFrame([fields]).coalesce(1).write.mode("overwrite").json(path)


def read_marker(spark: SparkSession, path: str) -> dict | None:
    if not marker_exists(spark, path):
        return None
    rows = spark.read.json(path).collect()
    return rows[0].asDict() if rows else None
