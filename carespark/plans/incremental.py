"""Incremental maintenance: merge new rows into existing summaries and marts
instead of rebuilding them.

* ``upsert_patient_summary`` keeps per-patient encounter totals in a table
  bucketed by patient id. A new batch is aggregated per patient and merged
  with a full outer join; because the summary is bucketed on the join key, only
  the (small) batch aggregate is shuffled.
* ``refresh_marts`` brings the six marts up to date after rows arrive,
  recomputing only what the new rows can change: the affected patients, the
  affected months of the trends mart, the affected condition and drug codes,
  the affected peer groups of the cost scoring, and the affected class series
  of the volume scoring. Everything else is carried over from the previous
  marts. The result equals a full rebuild.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators.anomalies import (
    encounter_cost_anomalies,
    monthly_counts,
    score_monthly_counts,
)
from carespark.operators.joins import size_checked
from carespark.operators.marts import (
    condition_prevalence,
    encounter_trends,
    medication_utilization,
    patient_demographics,
)
from carespark.operators.staging import Staged
from carespark.session import configure, workspace
from carespark.sources import schemas as S
from carespark.sources import warehouse as W
from carespark.sources.tables import RawTables

SUMMARY_COLUMNS = [
    "patient_id", "total_encounters", "lifetime_claim_cost", "lifetime_oop",
    "first_encounter_date", "last_encounter_date",
]


def encounter_summary(encounters: DataFrame) -> DataFrame:
    """Per-patient encounter totals of a batch of raw encounters."""
    return encounters.groupBy(X.lower_id("patient").alias("patient_id")).agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.coalesce(F.sum("total_claim_cost"), F.lit(0)).cast("decimal(38,2)").alias("lifetime_claim_cost"),
        F.coalesce(F.sum(F.col("total_claim_cost") - F.col("payer_coverage")), F.lit(0))
        .cast("decimal(38,2)").alias("lifetime_oop"),
        X.utc_date(F.min("start_time")).alias("first_encounter_date"),
        X.utc_date(F.max("start_time")).alias("last_encounter_date"),
    )


def merge_summaries(summary: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert: patients in both are combined, new patients are inserted, the rest kept."""
    a, b = summary.alias("a"), batch.alias("b")
    zero = F.lit(0)
    return a.join(b, F.col("a.patient_id") == F.col("b.patient_id"), "full").select(
        F.coalesce("a.patient_id", "b.patient_id").alias("patient_id"),
        (F.coalesce("a.total_encounters", zero) + F.coalesce("b.total_encounters", zero)).cast("bigint")
        .alias("total_encounters"),
        (F.coalesce("a.lifetime_claim_cost", zero) + F.coalesce("b.lifetime_claim_cost", zero))
        .cast("decimal(38,2)").alias("lifetime_claim_cost"),
        (F.coalesce("a.lifetime_oop", zero) + F.coalesce("b.lifetime_oop", zero)).cast("decimal(38,2)")
        .alias("lifetime_oop"),
        F.least("a.first_encounter_date", "b.first_encounter_date").alias("first_encounter_date"),
        F.greatest("a.last_encounter_date", "b.last_encounter_date").alias("last_encounter_date"),
    )


def save_bucketed(df: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Write ``df`` as an external table bucketed and sorted by patient id."""
    df.write.mode("overwrite").bucketBy(buckets, "patient_id").sortBy("patient_id").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def upsert_patient_summary(
    spark: SparkSession, first: DataFrame, second: DataFrame, root: str, buckets: int | None = None
) -> DataFrame:
    """Build the summary from ``first``, then merge ``second`` into it; returns the merged summary."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = W.new_run_id().replace("-", "_")
    base = save_bucketed(encounter_summary(first), f"patient_summary_{run}_v1", f"{root}/summary/v=1", buckets)
    merged = merge_summaries(base, encounter_summary(second))
    return save_bucketed(merged, f"patient_summary_{run}_v2", f"{root}/summary/v=2", buckets)


def run_upsert_patient_summary(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01") -> DataFrame:
    """Summary of encounters before ``cutoff`` (UTC), then the later encounters merged in."""
    configure(spark)
    enc = RawTables(spark, data_dir).encounters
    boundary = F.lit(cutoff).cast("timestamp")
    return upsert_patient_summary(
        spark, enc.where(F.col("start_time") < boundary), enc.where(F.col("start_time") >= boundary),
        workspace(spark, "patient-summary"),
    )


# ------------------------------------------------------------------ mart refresh


class TableSet:
    """Raw tables given as DataFrames (the same interface as ``RawTables``)."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        self.spark = spark
        self.tables = tables

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        return self.spark.createDataFrame([], S.TABLES[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name in S.TABLES:
            return self.table(name)
        raise AttributeError(name)


def _keys_in(df: DataFrame, keys: DataFrame, cols: list[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``cols`` (NULL equal to NULL) are (or, with left_anti, are not) in ``keys``."""
    k = size_checked(keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).distinct())
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(k[f"_k_{c}"]) for c in cols])
    return df.join(k, cond, how)


def refresh_marts(
    spark: SparkSession,
    before: dict[str, DataFrame],
    arrived: dict[str, DataFrame],
    marts: dict[str, DataFrame],
    as_of=None,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Marts after ``arrived`` rows join the ``before`` rows, recomputing only affected keys.

    Returns ``(marts, recomputed)``: the refreshed marts and, per mart, the rows
    that were recomputed.
    """
    everything = TableSet(
        spark, {t: before[t].unionByName(arrived[t]) if t in arrived else before[t] for t in before}
    )
    new = Staged(TableSet(spark, arrived), as_of)
    full = Staged(everything, as_of)
    payers = everything.payers

    new_patients = new.patients.select("patient_id")
    touched_patients = (
        new.encounters.select("patient_id")
        .unionByName(new.conditions.select("patient_id"))
        .unionByName(new_patients)
        .distinct()
    )

    # Patient mart: recompute touched patients only.
    pd_new = patient_demographics(
        _keys_in(full.patients, touched_patients, ["patient_id"]),
        _keys_in(full.encounters, touched_patients, ["patient_id"]),
        _keys_in(full.conditions, touched_patients, ["patient_id"]),
    )
    pd = _keys_in(marts["patient_demographics"], touched_patients, ["patient_id"], "left_anti").unionByName(pd_new)
    bands = pd.select("patient_id", "age_band", "gender", "race", "state")

    # Encounters whose mart rows can change: new ones and those of patients with new demographics.
    enc_of_new_patients = _keys_in(full.encounters, new_patients, ["patient_id"])
    changed_enc = new.encounters.unionByName(enc_of_new_patients)

    # Trends: recompute the months that hold a changed encounter.
    months = changed_enc.select("encounter_month").distinct()
    trends_new = encounter_trends(_keys_in(full.encounters, months, ["encounter_month"]), bands, payers)
    trends = _keys_in(marts["encounter_trends"], months, ["encounter_month"], "left_anti").unionByName(trends_new)

    # Condition prevalence: recompute affected codes; every share is rescaled to the new population.
    linked = _keys_in(full.conditions, new.encounters.select("encounter_id"), ["encounter_id"])
    cond_codes = (
        new.conditions.select("snomed_code")
        .unionByName(linked.select("snomed_code"))
        .unionByName(_keys_in(full.conditions, new_patients, ["patient_id"]).select("snomed_code"))
        .distinct()
    )
    cp_new = condition_prevalence(
        _keys_in(full.conditions, cond_codes, ["snomed_code"]), bands, full.patients, full.encounters
    )
    population = full.patients.select(F.count_distinct("patient_id")).scalar()
    cp_kept = _keys_in(marts["condition_prevalence"], cond_codes, ["snomed_code"], "left_anti").withColumn(
        "prevalence_pct", X.ratio(F.col("patient_count") * F.lit(100), population, 2)
    )
    cp = cp_kept.select(*cp_new.columns).unionByName(cp_new)

    # Medication utilization: recompute affected drug codes.
    drug_codes = (
        new.medications.select("rxnorm_code")
        .unionByName(_keys_in(full.medications, new_patients, ["patient_id"]).select("rxnorm_code"))
        .distinct()
    )
    mu_new = medication_utilization(_keys_in(full.medications, drug_codes, ["rxnorm_code"]), bands, payers)
    mu = _keys_in(marts["medication_utilization"], drug_codes, ["rxnorm_code"], "left_anti").unionByName(mu_new)

    # Cost scoring: a peer group with a changed encounter is re-scored whole.
    groups = changed_enc.select(
        F.col("encounter_class"), F.col("description").alias("encounter_type")
    ).distinct()
    scope = _keys_in(
        full.encounters.withColumn("encounter_type", F.col("description")), groups, ["encounter_class", "encounter_type"]
    ).drop("encounter_type")
    changed_ids = changed_enc.select("encounter_id")
    ca_new = encounter_cost_anomalies(scope, bands)
    ca_kept = _keys_in(
        _keys_in(marts["encounter_cost_anomalies"], groups, ["encounter_class", "encounter_type"], "left_anti"),
        changed_ids, ["encounter_id"], "left_anti",
    )
    ca = ca_kept.unionByName(ca_new)

    # Volume scoring: recount changed class-months, re-score the classes they belong to.
    pairs = new.encounters.select("encounter_class", "encounter_month").distinct()
    recounted = monthly_counts(_keys_in(full.encounters, pairs, ["encounter_class", "encounter_month"]))
    old_counts = marts["monthly_volume_anomalies"].select(*recounted.columns)
    counts = _keys_in(old_counts, pairs, ["encounter_class", "encounter_month"], "left_anti").unionByName(recounted)
    classes = pairs.select("encounter_class").distinct()
    mv_new = score_monthly_counts(_keys_in(counts, classes, ["encounter_class"]))
    mv = _keys_in(marts["monthly_volume_anomalies"], classes, ["encounter_class"], "left_anti").unionByName(mv_new)

    refreshed = {
        "patient_demographics": pd, "encounter_trends": trends, "condition_prevalence": cp,
        "medication_utilization": mu, "encounter_cost_anomalies": ca, "monthly_volume_anomalies": mv,
    }
    recomputed = {
        "patient_demographics": pd_new, "encounter_trends": trends_new, "condition_prevalence": cp_new,
        "medication_utilization": mu_new, "encounter_cost_anomalies": ca_new, "monthly_volume_anomalies": mv_new,
    }
    return refreshed, recomputed


def build_all_marts(raw, as_of=None) -> dict[str, DataFrame]:
    """The six marts computed in full (the baseline an incremental refresh starts from)."""
    from carespark.operators.anomalies import monthly_volume_anomalies
    from carespark.operators.marts import patient_bands

    st = Staged(raw, as_of)
    pd = patient_demographics(st.patients, st.encounters, st.conditions)
    bands = patient_bands(st.patients)
    return {
        "patient_demographics": pd,
        "encounter_trends": encounter_trends(st.encounters, bands, raw.payers),
        "condition_prevalence": condition_prevalence(st.conditions, bands, st.patients, st.encounters),
        "medication_utilization": medication_utilization(st.medications, bands, raw.payers),
        "encounter_cost_anomalies": encounter_cost_anomalies(st.encounters, bands),
        "monthly_volume_anomalies": monthly_volume_anomalies(st.encounters),
    }
