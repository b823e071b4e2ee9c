"""Learned baselines: expected claim cost per encounter and a monthly volume forecast.

Both are Spark ML models (feature stages plus a linear regression), so fitting and scoring run on the executors:

* Expected cost: a linear model of log cost on encounter type, class, payer,
  patient age band and gender, and log duration, fitted with the Huber loss so
  the outliers it is meant to find barely pull the fit. An encounter is flagged
  when it costs at least ``min_ratio`` times the prediction and its log cost
  sits ``z`` robust scales above it.
* Volume forecast: one linear model over the monthly class series with a
  separate intercept, trend and month-of-year effect per class (interaction
  features), fitted on the small per-month table and extended ``horizon``
  months past each class's last observed month.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators.anomalies import monthly_counts
from carespark.operators.marts import patient_bands, payer_names
from carespark.operators.staging import Staged
from carespark.sources.tables import RawTables

COST_CATEGORIES = ["encounter_class", "encounter_type", "payer_name", "age_band", "gender"]


def cost_features(stg_encounters: DataFrame, bands: DataFrame, payers: DataFrame) -> DataFrame:
    """One row per encounter with the model's inputs; categorical NULLs become the value 'unknown'."""
    rows = stg_encounters.join(bands.select("patient_id", "age_band", "gender"), "patient_id", "left").join(
        payer_names(payers), "payer_id", "left"
    )
    rows = rows.withColumn("encounter_type", F.col("description"))
    return rows.select(
        "encounter_id", "encounter_class", "encounter_type", "total_claim_cost",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(f"_{c}") for c in COST_CATEGORIES],
        F.log1p(F.greatest(F.coalesce(F.col("duration_hours"), F.lit(0.0)), F.lit(0.0))).alias("_log_hours"),
        F.when(F.col("total_claim_cost") > 0, F.log(F.col("total_claim_cost").cast("double"))).alias("_log_cost"),
    )


def cost_model() -> Pipeline:
    cats = [f"_{c}" for c in COST_CATEGORIES]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
            VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["_log_hours"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="_log_cost", predictionCol="_pred",
                             loss="huber", epsilon=1.35, regParam=1e-4, maxIter=60, tol=1e-5),
        ]
    )


def fit_cost_model(features: DataFrame):
    return cost_model().fit(features.where(F.col("_log_cost").isNotNull()))


def score_costs(model, features: DataFrame, z: float = 3.0, min_ratio: float = 4.0) -> DataFrame:
    """Expected cost, ratio and robust residual score of every encounter with a positive cost.

    An encounter is an outlier when it costs at least ``min_ratio`` times its
    expected cost and its log cost lies ``z`` or more robust scales above the
    prediction (so it is both large in money and beyond the model's noise).
    """
    scale = float(model.stages[-1].scale)
    scored = model.transform(features.where(F.col("_log_cost").isNotNull()))
    resid = (F.col("_log_cost") - F.col("_pred")) / F.lit(scale)
    return scored.select(
        "encounter_id", "encounter_class", "encounter_type", "total_claim_cost",
        X.round_half_up(F.exp("_pred"), 2).alias("expected_cost"),
        (F.col("total_claim_cost").cast("double") / F.exp("_pred")).alias("cost_ratio"),
        resid.alias("residual_score"),
        ((resid >= F.lit(z)) & (F.col("_log_cost") - F.col("_pred") >= F.lit(math.log(min_ratio))))
        .alias("is_cost_outlier"),
    )


def learned_expected_cost_outliers(
    stg_encounters: DataFrame, bands: DataFrame, payers: DataFrame, z: float = 3.0, min_ratio: float = 4.0
) -> DataFrame:
    features = cost_features(stg_encounters, bands, payers).checkpoint(eager=True)
    return score_costs(fit_cost_model(features), features, z, min_ratio)


# ------------------------------------------------------------------ volume forecast


def series_features(monthly: DataFrame) -> DataFrame:
    """Class-month rows with a month index ``_t`` and month of year ``_moy``."""
    return monthly.select(
        F.coalesce("encounter_class", F.lit("unknown")).alias("encounter_class"),
        "encounter_month",
        F.col("encounter_count").cast("double").alias("_y"),
        (F.months_between("encounter_month", F.lit("2000-01-01").cast("date"))).cast("double").alias("_t"),
        F.month("encounter_month").cast("string").alias("_moy"),
    )


def forecast_model() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["encounter_class", "_moy"], outputCols=["_ci", "_mi"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["_ci", "_mi"], outputCols=["_cv", "_mv"], dropLast=False, handleInvalid="keep"),
            VectorAssembler(inputCols=["_t"], outputCol="_tv"),
            Interaction(inputCols=["_cv", "_tv"], outputCol="_ct"),
            Interaction(inputCols=["_cv", "_mv"], outputCol="_cm"),
            VectorAssembler(inputCols=["_cv", "_ct", "_cm"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="_y", predictionCol="_pred",
                             fitIntercept=False, regParam=1e-3, elasticNetParam=0.0),
        ]
    )


def future_months(monthly: DataFrame, horizon: int) -> DataFrame:
    """The ``horizon`` months after each class's last observed month."""
    last = monthly.groupBy(F.coalesce("encounter_class", F.lit("unknown")).alias("encounter_class")).agg(
        F.max("encounter_month").alias("_last")
    )
    return last.select(
        "encounter_class",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"),
        "_last",
    ).select(
        "encounter_class",
        F.add_months("_last", F.col("_h")).alias("encounter_month"),
        F.lit(None).cast("double").alias("_y"),
    ).select(
        "encounter_class", "encounter_month", "_y",
        F.months_between("encounter_month", F.lit("2000-01-01").cast("date")).cast("double").alias("_t"),
        F.month("encounter_month").cast("string").alias("_moy"),
    )


def volume_forecast(monthly: DataFrame, horizon: int = 6) -> DataFrame:
    """Fitted and forecast monthly counts per class; ``is_forecast`` marks months past the data."""
    observed = series_features(monthly)
    model = forecast_model().fit(observed)
    both = observed.withColumn("is_forecast", F.lit(False)).unionByName(
        future_months(monthly, horizon).withColumn("is_forecast", F.lit(True))
    )
    return model.transform(both).select(
        "encounter_class", "encounter_month",
        F.col("_y").cast("bigint").alias("observed_count"),
        F.greatest(F.col("_pred"), F.lit(0.0)).alias("forecast_count"),
        "is_forecast",
    )


def run_learned_expected_cost_outliers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    raw = RawTables(spark, data_dir)
    st = Staged(raw, as_of)
    return learned_expected_cost_outliers(st.encounters, patient_bands(st.patients), raw.payers)


def run_learned_volume_forecast(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    st = Staged(RawTables(spark, data_dir))
    return volume_forecast(monthly_counts(st.encounters), horizon)
