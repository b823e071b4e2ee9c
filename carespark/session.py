"""Session settings and the shared workspace folder.

Jobs that write intermediate tables, stream checkpoints or exports put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Adaptive execution re-plans joins from runtime sizes, coalesces small
    # shuffle partitions and splits skewed ones (one patient or one encounter
    # type can hold a large share of all rows).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A skewed join is split even if the aggregate after it then needs a shuffle of its own.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams that remember every key ever seen keep them on disk, not in executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A number that outgrows its type is an error, not a NULL.
    "spark.sql.ansi.enabled": "true",
    # Month, year and date values are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on (UTC session zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/carespark/{name}-{uuid.uuid4().hex[:12]}"


def in_parallel(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent driver-side steps (each submits its own Spark jobs) concurrently.

    Spark schedules jobs from several driver threads at once, so independent
    tables or marts share the cluster instead of waiting for each other.
    Returns each task's result by key; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}
