"""Fast approximate distinct counts and quantiles with stated error.

Distinct patients use Theta sketches and quantiles use Spark's Greenwald-Khanna
summaries (``percentile_approx``). Both are mergeable aggregates: each task builds a
sketch of bounded size per group and only sketches are shuffled, so a group holding a
third of all rows costs one sketch per task, and memory per group does not grow with
the data.

Error settings:

* ``SKETCH_BITS = 14``: a sketch keeps up to 2^14 hashes. Smaller groups are counted
  exactly; beyond that the relative standard deviation is below 1%.
* ``ACCURACY = 1000``: quantile rank error at most ``n / 1000``, a tenth of
  the stated 1% of n. Returned quantiles are values of the column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators.staging import stage_observations
from carespark.sources.tables import RawTables

SKETCH_BITS = 14
ACCURACY = 1000


def distinct_estimate(df: DataFrame, keys: list[str], value: str, extra: list | None = None) -> DataFrame:
    """Per group of ``keys``: ``patients_estimate`` of distinct ``value`` (plus ``extra`` aggregates).

    NULL key values are groups of their own; a group without any value has the estimate 0.
    """
    sketch = F.theta_sketch_agg(value, SKETCH_BITS)
    return df.groupBy(*keys).agg(
        *(extra or []), F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double").alias("patients_estimate")
    )


def approx_unique_patients_by_condition(conditions: DataFrame) -> DataFrame:
    """Estimated distinct patients per condition code (NULL codes ignored)."""
    rows = conditions.where(F.col("code").isNotNull()).select(
        F.col("code").alias("snomed_code"), X.lower_id("patient").alias("patient_id")
    )
    return distinct_estimate(rows, ["snomed_code"], "patient_id")


def approx_monthly_unique_patients(encounters: DataFrame) -> DataFrame:
    """Exact encounter count and estimated distinct patients per class and UTC month."""
    rows = encounters.select(
        F.col("encounterclass").alias("encounter_class"),
        X.utc_month("start_time").alias("encounter_month"),
        X.lower_id("patient").alias("patient_id"),
    )
    return distinct_estimate(
        rows, ["encounter_class", "encounter_month"], "patient_id",
        extra=[F.count(F.lit(1)).alias("encounter_count")],
    )


def approx_cost_percentiles_by_type(encounters: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile claim cost per class and type (non-NULL costs)."""
    q = F.percentile_approx("total_claim_cost", [0.5, 0.9, 0.99], accuracy)
    return (
        encounters.where(F.col("total_claim_cost").isNotNull())
        .groupBy(F.col("encounterclass").alias("encounter_class"), F.col("description").alias("encounter_type"))
        .agg(F.count(F.lit(1)).alias("cost_count"), q.alias("_q"))
        .select(
            "encounter_class", "encounter_type", "cost_count",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
        )
    )


def approx_observation_quantiles(stg_observations: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Median and 95th percentile of numeric observation values per code and unit."""
    q = F.percentile_approx("value_numeric", [0.5, 0.95], accuracy)
    return (
        stg_observations.where(F.col("value_numeric").isNotNull())
        .groupBy("loinc_code", "units")
        .agg(F.count(F.lit(1)).alias("value_count"), q.alias("_q"))
        .select(
            "loinc_code", "units", "value_count",
            F.col("_q")[0].cast("decimal(38,10)").alias("p50"),
            F.col("_q")[1].cast("decimal(38,10)").alias("p95"),
        )
    )


def approx_top_conditions(conditions: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` condition codes with the most distinct patients, by estimate (highest first)."""
    return (
        approx_unique_patients_by_condition(conditions)
        .orderBy(F.desc("patients_estimate"), F.asc("snomed_code"))
        .limit(k)
    )


def run_approx_unique_patients_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_unique_patients_by_condition(RawTables(spark, data_dir).conditions)


def run_approx_monthly_unique_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_monthly_unique_patients(RawTables(spark, data_dir).encounters)


def run_approx_cost_percentiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_cost_percentiles_by_type(RawTables(spark, data_dir).encounters)


def run_approx_observation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_observation_quantiles(stage_observations(RawTables(spark, data_dir).observations, strict=False))


def run_approx_top_conditions(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return approx_top_conditions(RawTables(spark, data_dir).conditions, k)
