"""Join helpers: broadcast a side only after checking its size, with a shuffle join beyond it.

A shuffle join of many rows gets more partitions, so that a task's memory doesn't grow with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is broadcast; beyond it the join shuffles
# (sort-merge, with adaptive skew splitting).
BROADCAST_MAX_ROWS = 200_000
# A task of a shuffle join sorts about so many rows of each side at most.
ROWS_PER_TASK = 250_000


def size_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` hinted for broadcast if it has at most ``max_rows`` rows, else unchanged.

    Use it for sides whose size is expected to stay small (reference tables,
    per-group statistics). The count reads at most ``max_rows + 1`` rows.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialized_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Write an aggregated side to the checkpoint folder, then size-check it.

    Checkpointing keeps the aggregate from being computed twice (once for the
    size check, once for the join) and cuts its lineage, so a lost executor
    does not force a rescan of the source.
    """
    return size_checked(df.checkpoint(eager=True), max_rows)


def spread(rows: int, keys: list[str], *sides: DataFrame) -> tuple[DataFrame, ...]:
    """``sides`` dealt out by ``keys`` to tasks of about ROWS_PER_TASK of the larger side's ``rows``.

    They stay as they are while the session's own number of shuffle partitions is enough.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks <= int(sides[0].sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return sides
    return tuple(df.repartition(tasks, *keys) for df in sides)
