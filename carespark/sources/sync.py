"""Bringing the raw layer in line with a newer full extract.

Old and new rows are compared by a hash of all their values, so only ids and hashes are
shuffled. The same count of both sides decides what is new, changed, gone or as before,
also where rows repeat. A table that changed is published anew; one that didn't is left
alone, and applying the same extract again therefore writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.session import in_parallel
from carespark.sources import schemas as S
from carespark.sources import warehouse as W
from carespark.sources.landing import accepted_path, read_raw_table, typed_batch

CHANGES = ["rows_inserted", "rows_updated", "rows_deleted", "rows_unchanged"]


def row_hash(columns: list[str]) -> Column:
    """A SHA-256 that tells all different rows apart; NULL equals NULL.

    JSON of the values as text names every value and leaves out NULLs.
    """
    values = F.struct(*[F.col(c).cast("string").alias(c) for c in columns])
    return F.unhex(F.sha2(F.to_json(values, {"ignoreNullFields": "true"}), 256))


def changes(old: DataFrame, new: DataFrame, key: str | None) -> DataFrame:
    """One row with the numbers of inserted, updated, deleted and unchanged rows between ``old`` and ``new``.

    Rows with the same ``key`` belong together; of those that differ, old and new ones
    pair off as updates. Without a key, equal rows pair off one to one and none is updated.
    """

    def hashed(df: DataFrame, before: int) -> DataFrame:
        return df.select(
            row_hash(old.columns).alias("row"), *([F.col(key).alias("key")] if key else []),
            F.lit(before).alias("before"), F.lit(1 - before).alias("after"),
        )

    keys = ["key"] if key else []
    rows = hashed(old, 1).union(hashed(new, 0)).groupBy("row", *keys).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    same = F.least("before", "after")
    rows = rows.select(*keys, (F.col("before") - same).alias("gone"), (F.col("after") - same).alias("new"), same.alias("same"))
    if key:
        rows = rows.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("gone", "new", "same")])
    updated = F.least("gone", "new") if key else F.lit(0)
    counts = [F.col("new") - updated, updated, F.col("gone") - updated, F.col("same")]
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in zip(counts, CHANGES)])


def sync_table(spark: SparkSession, extract: DataFrame, root: str, table: str, batch: str) -> tuple:
    """Make raw table ``table`` equal to ``extract`` (repeated rows included) and return what changed.

    Readers see either the old or the new table. ``batch`` must be new for each extract.
    """
    path = W.batch_path(root, table, batch)
    old = read_raw_table(spark, root, table)
    key = "id" if table in S.KEYED_TABLES else None
    found = changes(old, typed_batch(extract, table), key).first()
    if found["rows_inserted"] + found["rows_updated"] + found["rows_deleted"]:
        typed_batch(extract, table).write.mode("overwrite").parquet(path)
        W.write_marker(spark, accepted_path(root, table, batch, anew=True), table=table, rows=sum(found[c] for c in CHANGES) - found["rows_deleted"])
    return (table, *[found[c] for c in CHANGES])


def sync_tables(spark: SparkSession, extracts: dict[str, DataFrame], root: str, batch: str) -> DataFrame:
    """Sync several tables at the same time; one row of change counts per table."""
    done = in_parallel({t: (lambda t=t: sync_table(spark, extracts[t], root, t, batch)) for t in extracts})
    return spark.createDataFrame(
        [done[t] for t in extracts], "table_name string, " + ", ".join(f"{c} bigint" for c in CHANGES)
    )
