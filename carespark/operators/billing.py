"""Billing checks: encounters against their claims, and against the patient's insurance history.

Transactions are summed per claim and claims per encounter before any join, and spells of
cover become one row per patient and year, so no join emits more rows than there are encounters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators.joins import spread
from carespark.sources.tables import RawTables, read_table


def _money(value: Column) -> Column:
    return value.cast("decimal(38,2)")


def reconcile_claims(encounters: DataFrame, claims: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per encounter: recorded cost and coverage, what its claims billed and the insurer paid, and a status.

    The status is 'unbilled' without a claim, 'repeated' with several, 'unknown' where a recorded
    value is missing, 'matched' where both agree, else 'differs'.
    """
    charged = F.when(F.col("type") == "CHARGE", F.col("amount"))
    paid = F.when((F.col("type") == "PAYMENT") & (F.col("method") == "ECHECK"), F.col("payments"))
    per_claim = transactions.groupBy(X.lower_id("claim_id").alias("claim")).agg(
        F.sum(charged).alias("charged"), F.sum(paid).alias("paid")
    )
    per_encounter = (
        claims.where("appointment_id IS NOT NULL")
        .select(X.lower_id("id").alias("claim"), X.lower_id("appointment_id").alias("encounter_id"))
        .join(per_claim, "claim", "left")
        .groupBy("encounter_id")
        .agg(F.count("*").alias("claims"), F.sum("charged").alias("charged"), F.sum("paid").alias("paid"))
    )
    status = (
        F.when(F.col("claim_count") == 0, "unbilled")
        .when(F.col("claim_count") > 1, "repeated")
        .when(F.col("cost_difference").isNull() | F.col("coverage_difference").isNull(), "unknown")
        .when((F.col("cost_difference") == 0) & (F.col("coverage_difference") == 0), "matched")
        .otherwise("differs")
    )
    return (
        encounters.select(
            X.lower_id("id").alias("encounter_id"),
            F.col("total_claim_cost").alias("recorded_cost"),
            F.col("payer_coverage").alias("recorded_coverage"),
        )
        .join(per_encounter, "encounter_id", "left")
        .select(
            "encounter_id",
            F.coalesce("claims", F.lit(0)).cast("bigint").alias("claim_count"),
            "recorded_cost",
            "recorded_coverage",
            _money(F.coalesce("charged", F.lit(0))).alias("billed_amount"),
            _money(F.coalesce("paid", F.lit(0))).alias("insurer_paid"),
        )
        .withColumn("cost_difference", _money(F.col("billed_amount") - F.col("recorded_cost")))
        .withColumn("coverage_difference", _money(F.col("insurer_paid") - F.col("recorded_coverage")))
        .withColumn("status", status)
    )


def outside_coverage(encounters: DataFrame, payer_transitions: DataFrame) -> DataFrame:
    """Encounters whose payer is not among those that covered the patient in the encounter's UTC year."""
    billed = encounters.where("payer IS NOT NULL").select(
        X.lower_id("id").alias("encounter_id"),
        X.lower_id("patient").alias("patient_id"),
        X.lower_id("payer").alias("payer_id"),
        "start_time",
        X.utc_year("start_time").alias("year"),
    )
    # Only years with encounters matter, which also bounds spells without an end.
    first, last, rows = billed.agg(F.min("year"), F.max("year"), F.count("*")).first()
    begin = F.greatest("start_year", F.lit(first))
    end = F.least(F.coalesce("end_year", F.lit(last)), F.lit(last))
    spells = payer_transitions.where(F.col("start_year").isNotNull() & (begin <= end))
    years = spells.agg(F.coalesce(F.sum((end - begin + 1).cast("bigint")), F.lit(0))).first()[0]
    yearly = spells.select(
        X.lower_id("patient").alias("patient_id"),
        F.explode(F.sequence(begin, end)).alias("year"),
        F.array(X.lower_id("payer"), X.lower_id("secondary_payer")).alias("payers"),
    )
    billed, yearly = spread(max(rows, years), ["patient_id", "year"], billed, yearly)
    covered = (
        yearly.select("patient_id", "year", F.explode("payers").alias("payer"))
        .groupBy("patient_id", "year")
        .agg(F.sort_array(F.collect_set("payer")).alias("payers"))
    )
    return (
        billed.join(covered, ["patient_id", "year"], "left")
        .withColumn("payers_on_record", F.coalesce("payers", F.array().cast("array<string>")))
        .where(~F.array_contains("payers_on_record", F.col("payer_id")))
        .select("encounter_id", "patient_id", "payer_id", "start_time", "payers_on_record")
    )


def run_reconcile_encounter_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    encounters = RawTables(spark, data_dir).encounters
    return reconcile_claims(
        encounters, read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "claims_transactions")
    )


def run_encounters_outside_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return outside_coverage(RawTables(spark, data_dir).encounters, read_table(spark, data_dir, "payer_transitions"))
