"""The four descriptive marts: patient demographics, encounter trends, condition
prevalence and medication utilization.

Patient demographics join on the lower-cased patient id with a shuffle join
(patients grow with the data; adaptive execution splits a patient that holds many rows),
and the payer table, a small reference table, is broadcast after a size check.
All averages are exact decimal means, rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators.joins import size_checked
from carespark.operators.staging import Staged
from carespark.sources.tables import RawTables

DEMOGRAPHIC_COLUMNS = ["age_band", "gender", "race", "state"]


def patient_bands(stg_patients: DataFrame) -> DataFrame:
    """The narrow slice of the patient mart that fact marts join: id, band and demographics."""
    return stg_patients.select(
        "patient_id", X.age_band("age_years").alias("age_band"), "gender", "race", "state"
    )


def by_patient(facts: DataFrame, bands: DataFrame) -> DataFrame:
    """``facts`` with their patient's demographics; ``patient_id`` becomes its ``id_key``."""
    key = X.id_key("patient_id")
    return facts.withColumn("patient_id", key).join(bands.withColumn("patient_id", key), "patient_id", "left")


def payer_names(payers: DataFrame) -> DataFrame:
    """Payer id (lower-cased) to name; payers that share a name merge downstream."""
    return size_checked(payers.select(X.lower_id("id").alias("payer_id"), F.col("name").alias("payer_name")))


def patient_demographics(
    stg_patients: DataFrame, stg_encounters: DataFrame, stg_conditions: DataFrame
) -> DataFrame:
    """One row per patient: demographics, age band, lifetime encounter totals, condition counts."""
    enc = stg_encounters.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.sum("total_claim_cost").alias("lifetime_claim_cost"),
        F.sum("patient_oop").alias("lifetime_oop"),
        F.min("start_time").alias("_first"),
        F.max("start_time").alias("_last"),
    )
    cond = stg_conditions.groupBy("patient_id").agg(
        F.count_distinct("snomed_code").alias("unique_conditions"),
        F.count_if(F.col("is_active")).alias("active_conditions"),
    )
    zero = F.lit(0)
    return (
        stg_patients.join(enc, "patient_id", "left")
        .join(cond, "patient_id", "left")
        .select(
            "patient_id", "gender", "race", "ethnicity", "marital", "state", "city", "zip",
            "lat", "lon", "birthdate", "deathdate", "age_years", "is_deceased", "income",
            "healthcare_expenses", "healthcare_coverage",
            X.age_band("age_years").alias("age_band"),
            F.coalesce("total_encounters", zero).cast("bigint").alias("total_encounters"),
            F.coalesce("lifetime_claim_cost", zero).cast("decimal(38,2)").alias("lifetime_claim_cost"),
            F.coalesce("lifetime_oop", zero).cast("decimal(38,2)").alias("lifetime_oop"),
            X.utc_date("_first").alias("first_encounter_date"),
            X.utc_date("_last").alias("last_encounter_date"),
            F.coalesce("unique_conditions", zero).cast("bigint").alias("unique_conditions"),
            F.coalesce("active_conditions", zero).cast("bigint").alias("active_conditions"),
        )
    )


def left_join_nullable(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left join on a key that may be NULL: NULL-key rows skip the shuffle join.

    Rows with a NULL key can never match, yet a hash shuffle sends all of them
    to one partition; here they bypass the join and get NULL columns instead.
    """
    matched = df.where(F.col(key).isNotNull()).join(other, key, "left")
    missing = df.where(F.col(key).isNull())
    for f in other.schema.fields:
        if f.name != key:
            missing = missing.withColumn(f.name, F.lit(None).cast(f.dataType))
    return matched.unionByName(missing)


def encounter_trends(stg_encounters: DataFrame, bands: DataFrame, payers: DataFrame) -> DataFrame:
    """Encounter volume, cost and duration by month, class, type, payer name and demographics.

    Hardly any two encounters of a patient share a month and type, so encounters go to
    their patients as they are: summing them first would shuffle nearly all of them once more.
    """
    named = stg_encounters.join(payer_names(payers), "payer_id", "left").select(
        "patient_id", "payer_name", "encounter_year", "encounter_month", "encounter_class", "description",
        "total_claim_cost", "payer_coverage", "patient_oop", X.micros_between("start_time", "stop_time").alias("_us"),
    )
    rows = by_patient(named, bands)
    keys = [
        "encounter_year", "encounter_month", "encounter_class",
        F.col("description").alias("encounter_type"), "payer_name",
        "age_band", "gender", "race", "state",
    ]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.count_distinct("patient_id").alias("unique_patients"),
        X.round_div(X.units(F.sum("total_claim_cost")), F.count("total_claim_cost") * F.lit(100), 2).alias("avg_claim_cost"),
        X.round_half_up(F.sum("total_claim_cost"), 2).alias("total_claim_cost"),
        X.round_half_up(F.sum("payer_coverage"), 2).alias("total_payer_coverage"),
        X.round_half_up(F.sum("patient_oop"), 2).alias("total_patient_oop"),
        X.round_div(
            F.sum(F.col("_us").cast("decimal(38,0)")), F.count("_us") * F.lit(X.MICROS_PER_HOUR), 2
        ).alias("avg_duration_hours"),
    )


def condition_prevalence(
    stg_conditions: DataFrame, bands: DataFrame, stg_patients: DataFrame, stg_encounters: DataFrame
) -> DataFrame:
    """Patients, episodes, population share, duration and linked encounter cost by condition.

    The share's denominator is every distinct patient (living or dead), evaluated
    once as a scalar subquery. Episodes are summed per patient and condition key
    before demographics are joined.
    """
    population = stg_patients.select(F.count_distinct("patient_id")).scalar()
    key = X.id_key("encounter_id").alias("encounter_id")
    costs = stg_encounters.select(key, F.col("total_claim_cost").alias("_enc_cost"))
    episodes = stg_conditions.select(
        X.id_key("patient_id").alias("patient_id"), key, "snomed_code", "description", "is_active", "duration_days"
    )
    linked = left_join_nullable(episodes, costs, "encounter_id")
    per_patient = linked.groupBy("patient_id", "snomed_code", "description", "is_active").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("duration_days").alias("_days"), F.count("duration_days").alias("_days_n"),
        F.sum("_enc_cost").alias("_cost"), F.count("_enc_cost").alias("_cost_n"),
    )
    keys = [
        "snomed_code", F.col("description").alias("condition_name"),
        "age_band", "gender", "race", "state", "is_active",
    ]
    people = bands.withColumn("patient_id", X.id_key("patient_id"))
    return per_patient.join(people, "patient_id", "left").groupBy(*keys).agg(
        F.count_distinct("patient_id").alias("patient_count"),
        F.sum("_rows").cast("bigint").alias("episode_count"),
        X.round_div(F.sum("_days"), F.sum("_days_n"), 1).alias("avg_duration_days"),
        X.round_div(X.units(F.sum("_cost")), F.sum("_cost_n") * F.lit(100), 2).alias("avg_encounter_cost"),
    ).select(
        "snomed_code", "condition_name", "age_band", "gender", "race", "state", "is_active",
        "patient_count", "episode_count",
        X.ratio(F.col("patient_count") * F.lit(100), population, 2).alias("prevalence_pct"),
        "avg_duration_days", "avg_encounter_cost",
    )


def medication_utilization(stg_medications: DataFrame, bands: DataFrame, payers: DataFrame) -> DataFrame:
    """Prescriptions, patients, cost and coverage by drug, reason, payer, demographics and status.

    Prescriptions go to their patients as they are, like the encounters of the trends.
    """
    named = stg_medications.join(payer_names(payers), "payer_id", "left").select(
        "patient_id", "payer_name", "rxnorm_code", "description", "reason_description", "is_active",
        "total_cost", "payer_coverage", "patient_cost", "payer_coverage_pct",
    )
    rows = by_patient(named, bands.drop("race"))
    keys = [
        "rxnorm_code", F.col("description").alias("medication_name"), "reason_description",
        "payer_name", "age_band", "gender", "state", "is_active",
    ]
    return rows.groupBy(*keys).agg(
        F.count_distinct("patient_id").alias("unique_patients"),
        F.count(F.lit(1)).alias("prescription_count"),
        X.round_div(X.units(F.sum("total_cost")), F.count("total_cost") * F.lit(100), 2).alias("avg_total_cost"),
        X.round_half_up(F.sum("total_cost"), 2).alias("total_cost"),
        X.round_half_up(F.sum("payer_coverage"), 2).alias("total_payer_coverage"),
        X.round_half_up(F.sum("patient_cost"), 2).alias("total_patient_cost"),
        X.round_div(
            X.units(F.sum("payer_coverage_pct"), 1), F.count("payer_coverage_pct") * F.lit(10), 1
        ).alias("avg_payer_coverage_pct"),
    )


def run_patient_demographics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    st = Staged(RawTables(spark, data_dir), as_of)
    return patient_demographics(st.patients, st.encounters, st.conditions)


def run_encounter_trends(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    raw = RawTables(spark, data_dir)
    st = Staged(raw, as_of)
    return encounter_trends(st.encounters, patient_bands(st.patients), raw.payers)


def run_condition_prevalence(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    st = Staged(RawTables(spark, data_dir), as_of)
    return condition_prevalence(st.conditions, patient_bands(st.patients), st.patients, st.encounters)


def run_medication_utilization(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    raw = RawTables(spark, data_dir)
    st = Staged(raw, as_of)
    return medication_utilization(st.medications, patient_bands(st.patients), raw.payers)
