"""What organizations treat: encounters, patients, cost and anomalies per provider speciality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators.anomalies import encounter_cost_anomalies
from carespark.operators.joins import size_checked
from carespark.operators.staging import Staged
from carespark.sources.tables import RawTables


def provider_case_mix(scored: DataFrame, providers: DataFrame, organizations: DataFrame) -> DataFrame:
    """One row per organization and speciality, beside the organization's total and stated utilization.

    ``scored`` holds every encounter with its organization_id and ``is_cost_anomaly``. A
    busy organization's encounters are first added up per patient, so that distinct
    patients need no second pass; its total comes from the few rows of its specialities.
    """
    specialities = size_checked(providers.select(X.lower_id("id").alias("provider_id"), "speciality"))
    keys = ["organization_id", "speciality"]
    per_patient = (
        scored.join(specialities, "provider_id", "left")
        .groupBy(*keys, "patient_id")
        .agg(
            F.count("*").alias("n"), F.count_if("is_cost_anomaly").alias("flagged"),
            F.sum("total_claim_cost").alias("cost"), F.count("total_claim_cost").alias("costs"),
        )
    )
    mix = per_patient.groupBy(*keys).agg(
        F.sum("n").alias("encounter_count"), F.count("patient_id").alias("patient_count"),
        F.sum("flagged").alias("flagged"), F.sum("cost").alias("cost"), F.sum("costs").alias("costs"),
    )
    total = F.sum("encounter_count").over(Window.partitionBy("organization_id"))
    stated = size_checked(
        organizations.select(
            X.lower_id("id").alias("organization_id"), F.col("name").alias("organization_name"), F.col("utilization").alias("stated_utilization")
        )
    )
    return (
        mix.withColumn("organization_encounters", total)
        .join(stated, "organization_id", "left")
        .select(
            *keys,
            "organization_name",
            "encounter_count",
            "patient_count",
            X.round_div(X.units("cost"), F.col("costs") * 100, 2).alias("avg_claim_cost"),
            (F.col("flagged") / F.col("encounter_count")).alias("flagged_share"),
            "organization_encounters",
            "stated_utilization",
            F.try_divide(F.col("organization_encounters").cast("double"), F.col("stated_utilization")).alias("utilization_ratio"),
        )
    )


def run_provider_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    scored = encounter_cost_anomalies(Staged(raw).encounters, keep=["organization_id"])
    return provider_case_mix(scored, raw.providers, raw.organizations)
