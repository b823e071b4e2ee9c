"""Loading clinical tables row by row: good rows to the raw layer, bad rows to quarantine.

Instead of rejecting a whole table for one bad row, each row gets the first
reason that applies, checked in this order:

1. ``required_null``: a required column is NULL;
2. ``unknown_patient``: the patient reference matches no patient id (any case);
3. ``duplicate_key``: the id is shared with another row, ignoring case
   (patients and encounters; every row of that id is bad);
4. ``unparsable_value``: an observation typed ``numeric`` whose value is not a number.

Repeated rows are not bad. The sets of unknown patient ids and repeated ids are
found with grouped, pre-aggregated scans and are small; they are broadcast
after a size check, so the row-level tagging never shuffles the fact table, and
a patient holding a third of all rows costs nothing extra.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators.joins import size_checked
from carespark.sources import schemas as S
from carespark.sources import warehouse as W
from carespark.sources.landing import accepted_path
from carespark.sources.tables import RawTables


def tag_rows(raw, table: str) -> DataFrame:
    """Rows of ``table`` with ids lower-cased and a ``reason`` (NULL for good rows)."""
    df = raw.table(table)
    uuid_cols = set(S.UUID_COLUMNS[table])
    df = df.select(*[X.lower_id(c).alias(c) if c in uuid_cols else F.col(c) for c in df.columns])
    reason = None

    def add(cond, label):
        nonlocal reason
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))

    add(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in S.REQUIRED[table]]), "required_null")
    if table != "patients":
        patients = raw.table("patients").select(X.lower_id("id").alias("patient")).distinct()
        unknown = (
            df.select("patient").where(F.col("patient").isNotNull()).distinct()
            .join(patients, "patient", "left_anti")
            .withColumn("_unknown_patient", F.lit(True))
        )
        df = df.join(size_checked(unknown), "patient", "left")
        add(F.coalesce(F.col("_unknown_patient"), F.lit(False)), "unknown_patient")
    if table in ("patients", "encounters"):
        repeated = (
            df.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("_c"))
            .where(F.col("_c") > 1)
            .select("id", F.lit(True).alias("_shared_id"))
        )
        df = df.join(size_checked(repeated), "id", "left")
        add(F.col("id").isNull() | F.coalesce(F.col("_shared_id"), F.lit(False)), "duplicate_key")
    if table == "observations":
        add(
            (F.col("type") == F.lit("numeric")) & F.col("value").isNotNull() & ~X.is_number_text("value"),
            "unparsable_value",
        )
    return df.select(*S.columns(table), reason.alias("reason"))


def load_with_quarantine(raw, root: str, batch: str, tables: list[str] = S.CLINICAL_TABLES) -> DataFrame:
    """Write good rows as an accepted raw batch and bad rows to quarantine; report counts per table."""
    from carespark.session import in_parallel

    spark: SparkSession = raw.spark

    def load(t: str) -> tuple:
        tagged = tag_rows(raw, t)
        kept_obs, bad_obs = Observation(), Observation()
        good = tagged.where(F.col("reason").isNull()).drop("reason")
        good.observe(kept_obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            W.batch_path(root, t, batch)
        )
        kept = int(kept_obs.get["rows"])
        W.write_marker(spark, accepted_path(root, t, batch), rows=kept, table=t)
        bad = tagged.where(F.col("reason").isNotNull()).select(
            F.lit(t).alias("table_name"),
            "reason",
            F.to_json(F.struct(*S.columns(t))).alias("record"),
        )
        bad.observe(bad_obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            f"{root}/quarantine/table={t}/batch={batch}"
        )
        return (t, kept, int(bad_obs.get["rows"]))

    done = in_parallel({t: (lambda t=t: load(t)) for t in tables})
    return spark.createDataFrame([done[t] for t in tables], "table_name string, rows_kept bigint, rows_quarantined bigint")


def run_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clinical tables of ``data_dir`` into a fresh warehouse under the checkpoint folder."""
    from carespark.session import workspace

    return load_with_quarantine(RawTables(spark, data_dir), workspace(spark, "quarantine-load"), W.new_run_id())
