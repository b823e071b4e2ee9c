"""Review tables over the marts: anomaly rates, top flagged rows, score points,
busiest classes and their monthly series, and per-provider / per-stratum roll-ups.

Top-k results sort with explicit tie-breakers, so they are stable; Spark plans
``orderBy(...).limit(k)`` as a distributed top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators.anomalies import encounter_cost_anomalies, monthly_volume_anomalies
from carespark.operators.joins import size_checked
from carespark.operators.marts import patient_bands, patient_demographics
from carespark.operators.staging import Staged, stage_encounters
from carespark.sources.tables import RawTables

def _flagged():
    """The cost flag with NULL counted as not flagged."""
    return F.coalesce(F.col("is_cost_anomaly"), F.lit(False))


def cost_anomaly_rate(cost_mart: DataFrame) -> DataFrame:
    """Flagged encounters, all encounters and the share (NULL for an empty mart)."""
    return cost_mart.agg(
        F.count_if(_flagged()).alias("flagged_count"),
        F.count(F.lit(1)).alias("encounter_count"),
    ).select(
        "flagged_count", "encounter_count",
        F.try_divide(F.col("flagged_count").cast("double"), F.nullif(F.col("encounter_count"), F.lit(0)))
        .alias("flagged_share"),
    )


def top_cost_anomalies(cost_mart: DataFrame, k: int = 20) -> DataFrame:
    """Flagged encounters by signed, rounded score (high outliers first)."""
    return (
        cost_mart.where(_flagged())
        .orderBy(F.desc_nulls_last("cost_z_score"), F.asc_nulls_last("encounter_id"))
        .limit(k)
        .select("encounter_id", "encounter_type", "state", "total_claim_cost", "peer_avg_cost", "cost_z_score")
    )


def cost_score_points(cost_mart: DataFrame) -> DataFrame:
    """Cost, score and flag of every encounter (the data behind a scatter plot)."""
    return cost_mart.select("encounter_id", "total_claim_cost", "cost_z_score", "is_cost_anomaly")


def anomalies_by_type(cost_mart: DataFrame, k: int = 10) -> DataFrame:
    """Encounter types with the most flags, pooled across classes."""
    return (
        cost_mart.where(_flagged() & F.col("encounter_type").isNotNull())
        .groupBy("encounter_type")
        .agg(F.count(F.lit(1)).alias("flagged_count"))
        .orderBy(F.desc("flagged_count"), F.asc("encounter_type"))
        .limit(k)
    )


def top_encounter_classes(volume_mart: DataFrame, k: int = 5) -> DataFrame:
    """Classes with the largest total monthly encounter count (NULL class dropped)."""
    return (
        volume_mart.where(F.col("encounter_class").isNotNull())
        .groupBy("encounter_class")
        .agg(F.sum("encounter_count").cast("bigint").alias("encounter_count"))
        .orderBy(F.desc("encounter_count"), F.asc("encounter_class"))
        .limit(k)
    )


def top_class_volume_series(volume_mart: DataFrame, k: int = 5) -> DataFrame:
    """Monthly counts and flags of the ``k`` busiest classes, in class rank then month order."""
    ranked = top_encounter_classes(volume_mart, k).select(
        "encounter_class",
        F.row_number()
        .over(Window.orderBy(F.desc("encounter_count"), F.asc("encounter_class")))
        .alias("_rank"),
    )
    return (
        volume_mart.join(F.broadcast(ranked), "encounter_class")
        .orderBy("_rank", "encounter_month")
        .select("encounter_class", "encounter_month", "encounter_count", "is_volume_anomaly")
    )


def volume_anomaly_rate(volume_mart: DataFrame) -> DataFrame:
    """Months, scored months and flagged months per class, plus an overall row."""
    aggs = [
        F.count(F.lit(1)).alias("months"),
        F.count("volume_z_score").alias("scored_months"),
        F.count_if(F.coalesce(F.col("is_volume_anomaly"), F.lit(False))).alias("flagged_months"),
    ]
    per_class = volume_mart.groupBy("encounter_class").agg(*aggs).select(
        F.lit("class").alias("scope"), "encounter_class", "months", "scored_months", "flagged_months"
    )
    overall = volume_mart.agg(*aggs).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("encounter_class"),
        "months", "scored_months", "flagged_months",
    )
    return per_class.unionByName(overall)


def provider_cost_anomaly_summary(cost_mart: DataFrame, providers: DataFrame) -> DataFrame:
    """Encounters, flagged anomalies and their share per provider, with the provider's name."""
    per_provider = cost_mart.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.count_if(_flagged()).alias("flagged_count"),
    )
    names = providers.select(
        X.lower_id("id").alias("provider_id"),
        F.col("name").alias("provider_name"),
        "speciality",
    )
    return per_provider.join(names, "provider_id", "left").select(
        "provider_id", "provider_name", "speciality", "encounter_count", "flagged_count",
        (F.col("flagged_count").cast("double") / F.col("encounter_count")).alias("flagged_share"),
    )


def cost_anomalies_by_state_band(cost_mart: DataFrame) -> DataFrame:
    """Encounters, flags, unscored rows and flagged cost per patient state and age band."""
    return cost_mart.groupBy("state", "age_band").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.count_if(_flagged()).alias("flagged_count"),
        F.count_if(F.col("is_cost_anomaly").isNull()).alias("unscored_count"),
        F.sum(F.when(_flagged(), F.col("total_claim_cost"))).cast("decimal(38,2)").alias("flagged_claim_cost"),
    )


def age_band_cost_profile(patient_mart: DataFrame) -> DataFrame:
    """Lifetime volume and cost per age band, gender and state, from the patient mart."""
    return patient_mart.groupBy("age_band", "gender", "state").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("is_deceased")).alias("deceased"),
        F.sum("total_encounters").cast("bigint").alias("total_encounters"),
        F.sum("lifetime_claim_cost").cast("decimal(38,2)").alias("lifetime_claim_cost"),
        F.sum("lifetime_oop").cast("decimal(38,2)").alias("lifetime_oop"),
        X.exact_mean("lifetime_claim_cost", 2).alias("avg_lifetime_claim_cost"),
    )


def _cost_mart(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    st = Staged(RawTables(spark, data_dir), as_of)
    return encounter_cost_anomalies(st.encounters, patient_bands(st.patients))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost mart without demographics, which spares the join with patients."""
    return encounter_cost_anomalies(stage_encounters(RawTables(spark, data_dir).encounters))


def _volume_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_volume_anomalies(stage_encounters(RawTables(spark, data_dir).encounters))


def run_cost_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_anomaly_rate(_scores(spark, data_dir))


def run_top_cost_anomalies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return top_cost_anomalies(_cost_mart(spark, data_dir), k)


def run_cost_score_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_score_points(_scores(spark, data_dir))


def run_anomalies_by_type(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return anomalies_by_type(_scores(spark, data_dir), k)


def run_top_encounter_classes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_encounter_classes(_volume_mart(spark, data_dir), k)


def run_top_class_volume_series(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_class_volume_series(_volume_mart(spark, data_dir), k)


def run_volume_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_anomaly_rate(_volume_mart(spark, data_dir))


def run_provider_cost_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return provider_cost_anomaly_summary(_scores(spark, data_dir), size_checked(raw.providers))


def run_cost_anomalies_by_state_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_anomalies_by_state_band(_cost_mart(spark, data_dir))


def run_age_band_cost_profile(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    st = Staged(RawTables(spark, data_dir), as_of)
    return age_band_cost_profile(patient_demographics(st.patients, st.encounters, st.conditions))
