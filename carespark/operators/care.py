"""Care questions over patients' histories: allergies against prescriptions, the midnight census,
new cases of a condition, and conditions that occur together.

Each job first reduces a patient's rows to distinct facts (codes, days, onsets), so a patient
who holds a large share of all rows weighs no more than their distinct facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.sources.tables import RawTables, read_table

SEVERITIES = ["MILD", "MODERATE", "SEVERE"]


def allergy_conflicts(medications: DataFrame, allergies: DataFrame) -> DataFrame:
    """Prescriptions of a drug to which the patient had a recorded allergy on the day they start."""
    rank = [F.array_position(F.lit(SEVERITIES), F.upper(c)) for c in ("severity1", "severity2")]
    known = (
        allergies.where((F.col("system") == "RxNorm") & F.col("code").isNotNull())
        .groupBy(X.lower_id("patient").alias("patient_id"), "code", "start_time", "stop_time")
        .agg(F.max(F.greatest(*rank)).alias("severity"))
        .groupBy("patient_id", "code")
        .agg(F.collect_list(F.struct("start_time", "stop_time", "severity")).alias("allergies"))
    )
    day = X.utc_date("start_time")
    current = F.filter(
        "allergies", lambda a: (a.start_time <= day) & (a.stop_time.isNull() | (a.stop_time >= day))
    )
    worst = F.array_max(F.transform("current", lambda a: a.severity))
    return (
        medications.select(
            X.lower_id("patient").alias("patient_id"), X.lower_id("encounter").alias("encounter_id"),
            "code", "description", "start_time",
        )
        .join(known, ["patient_id", "code"])
        .withColumn("current", current)
        .where(F.size("current") > 0)
        .select(
            "patient_id", "encounter_id", F.col("code").alias("rxnorm_code"), "description", "start_time",
            F.array_min(F.transform("current", lambda a: a.start_time)).alias("allergy_since"),
            F.when(worst > 0, F.get(F.lit(SEVERITIES), (worst - 1).cast("int"))).alias("worst_severity"),
        )
    )


def midnight_census(encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    """Distinct patients in hospital at 00:00 UTC, per organization and day with at least one."""
    # A stay counts from the first midnight at or after its start to the last one before its stop.
    first = X.utc_date(F.timestamp_micros(F.unix_micros("start_time") + F.lit(X.MICROS_PER_DAY - 1)))
    last = X.utc_date(F.timestamp_micros(F.unix_micros("stop_time") - F.lit(1)))
    names = organizations.groupBy(X.lower_id("id").alias("organization_id")).agg(
        F.min("name").alias("organization_name")
    )
    return (
        encounters.where((F.col("encounterclass") == "inpatient") & (first <= last))
        .select(
            X.lower_id("organization").alias("organization_id"),
            X.lower_id("patient").alias("patient_id"),
            F.explode(F.sequence(first, last)).alias("census_date"),
        )
        .groupBy("organization_id", "census_date")
        .agg(F.count_distinct("patient_id").alias("patients_present"))
        .join(names, "organization_id", "left")
        .select("organization_id", "census_date", "organization_name", "patients_present")
    )


def comorbidity_pairs(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Pairs of codes held by one patient: patients with both and with each, and the lift over chance."""
    held = (
        conditions.where("code IS NOT NULL")
        .groupBy(X.lower_id("patient").alias("patient_id"))
        .agg(F.collect_set("code").alias("codes"))
        .select("codes", F.explode("codes").alias("code_a"))
    )
    holders = held.groupBy("code_a").agg(F.count("*").alias("patients_a"))
    pairs = (
        held.select("code_a", F.explode(F.filter("codes", lambda c: c > F.col("code_a"))).alias("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.count("*").alias("patients_both"))
    )
    by_chance = F.col("patients_a").cast("double") * F.col("patients_b")
    return (
        pairs.join(holders, "code_a")
        .join(holders.toDF("code_b", "patients_b"), "code_b")
        .select(
            "code_a", "code_b", "patients_both", "patients_a", "patients_b",
            (F.col("patients_both").cast("double") * F.lit(patients.count()) / by_chance).alias("lift"),
        )
    )


def incidence_rates(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """New cases of each condition per year, among the patients alive and still without it on 1 January.

    Those at risk are the living less the earlier cases among them. Both are running sums of
    yearly entries and exits, so no patient is paired with every year or condition.
    """
    lives = patients.select(
        X.lower_id("id").alias("patient_id"), F.year("birthdate").alias("born"), F.year("deathdate").alias("died")
    )
    onsets = (
        conditions.where("code IS NOT NULL")
        .groupBy(X.lower_id("patient").alias("patient_id"), F.col("code").alias("snomed_code"))
        .agg(F.year(F.min("start_time")).alias("onset_year"))
        .join(lives, "patient_id")
    )

    def entry_and_exit(since):
        """+1 in the year after ``since``, -1 in the year after death, nothing if death comes first."""
        change = F.array(
            F.struct((since + 1).alias("year"), F.lit(1).alias("n")),
            F.struct((F.col("died") + 1).alias("year"), F.lit(-1).alias("n")),
        )
        there = F.when(F.col("died").isNull() | (F.col("died") > since), change)
        return F.inline(F.filter(there, lambda c: c.year.isNotNull()))

    is_new = (F.col("born") < F.col("onset_year")) & (F.col("died").isNull() | (F.col("died") >= F.col("onset_year")))
    new = onsets.where(is_new).select("snomed_code", F.col("onset_year").alias("year"), F.lit(0).alias("n"), F.lit(1).alias("new"))
    earlier = onsets.select("snomed_code", entry_and_exit(F.greatest("onset_year", "born"))).withColumn("new", F.lit(0))
    by_year = Window.partitionBy("snomed_code").orderBy("year")
    cases = (
        new.unionByName(earlier)
        .groupBy("snomed_code", "year")
        .agg(F.sum("n").alias("n"), F.sum("new").alias("new_patients"))
        .withColumn("earlier_cases", F.sum("n").over(by_year))
        .where("new_patients > 0")
    )
    # One row per calendar year, so a single window over all of them stays small.
    alive = (
        lives.select(entry_and_exit(F.col("born")))
        .unionByName(new.select("year", "n").distinct())
        .groupBy("year")
        .agg(F.sum("n").alias("n"))
        .select("year", F.sum("n").over(Window.orderBy("year")).alias("alive"))
    )
    return cases.join(alive, "year").withColumn("at_risk_patients", F.col("alive") - F.col("earlier_cases")).select(
        "snomed_code",
        F.col("year").alias("onset_year"),
        "new_patients",
        "at_risk_patients",
        (F.lit(1000.0) * F.col("new_patients") / F.col("at_risk_patients")).alias("incidence_per_1000"),
    )


def care_summary(patients: DataFrame, encounters: DataFrame, current: dict[str, DataFrame]) -> DataFrame:
    """One row per living patient: the last encounter and, for each table of ``current``, its open codes.

    A row without a stop is open. Lists hold one entry per distinct code in code-point
    order, with the first of its trimmed descriptions; a patient without any has an empty
    list. Rows are reduced to distinct codes before they are collected, so no list grows
    with the number of a patient's rows.
    """
    parts = [
        df.where("stop_time IS NULL AND code IS NOT NULL").select(
            X.lower_id("patient").alias("patient_id"), F.lit(name).alias("kind"), "code", F.trim("description").alias("description")
        )
        for name, df in current.items()
    ]
    codes = reduce(DataFrame.unionByName, parts).groupBy("patient_id", "kind", "code").agg(F.min("description").alias("description"))
    entry = F.struct("code", "description")
    lists = codes.groupBy("patient_id").agg(
        *[F.sort_array(F.collect_list(F.when(F.col("kind") == name, entry))).alias(name) for name in current]
    )
    last = encounters.groupBy(X.lower_id("patient").alias("patient_id")).agg(F.max("start_time").alias("last_encounter"))
    none = F.array().cast("array<struct<code: string, description: string>>")
    return (
        patients.where("deathdate IS NULL")
        .select(X.lower_id("id").alias("patient_id"))
        .join(last, "patient_id", "left")
        .join(lists, "patient_id", "left")
        .select("patient_id", "last_encounter", *[F.coalesce(name, none).alias(name) for name in current])
    )


def run_patient_care_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    tables = ["conditions", "medications", "allergies", "careplans", "devices"]
    return care_summary(raw.patients, raw.encounters, {t: raw.table(t) for t in tables})


def run_allergy_prescription_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return allergy_conflicts(RawTables(spark, data_dir).medications, read_table(spark, data_dir, "allergies"))


def run_daily_inpatient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return midnight_census(raw.encounters, raw.organizations)


def run_condition_comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return comorbidity_pairs(raw.conditions, raw.patients)


def run_condition_incidence_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return incidence_rates(raw.conditions, raw.patients)
