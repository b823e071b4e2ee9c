"""Staging transforms: one row per raw row, renamed columns and derived fields.

Each transform is a narrow projection (no shuffle). Ids are lower-cased here so
every later join compares them as UUIDs, whatever their letter case in the
extract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.sources.tables import RawTables


def stage_patients(patients: DataFrame, as_of=None) -> DataFrame:
    """Patients without names, identity numbers or street address, plus age and flags.

    ``age_years`` is frozen at death; ``is_minor`` always uses ``as_of``, so a
    child who died long ago is not a minor.
    """
    today = X.as_of_lit(as_of)
    return patients.select(
        X.lower_id("id").alias("patient_id"),
        "birthdate", "deathdate", "gender", "race", "ethnicity", "marital", "city", "state",
        "zip", "lat", "lon", "income", "healthcare_expenses", "healthcare_coverage",
        X.completed_years("birthdate", F.coalesce(F.col("deathdate"), today)).alias("age_years"),
        F.col("deathdate").isNotNull().alias("is_deceased"),
        (X.completed_years("birthdate", today) < 18).alias("is_minor"),
    )


def stage_encounters(encounters: DataFrame) -> DataFrame:
    """Encounters with renamed keys, out-of-pocket cost, duration in hours, UTC month and year."""
    return encounters.select(
        X.lower_id("id").alias("encounter_id"),
        X.lower_id("patient").alias("patient_id"),
        X.lower_id("organization").alias("organization_id"),
        X.lower_id("provider").alias("provider_id"),
        X.lower_id("payer").alias("payer_id"),
        "start_time", "stop_time",
        F.col("encounterclass").alias("encounter_class"),
        "code", "description",
        F.col("reasoncode").alias("reason_code"),
        F.col("reasondescription").alias("reason_description"),
        "base_encounter_cost", "total_claim_cost", "payer_coverage",
        (F.col("total_claim_cost") - F.col("payer_coverage")).cast("decimal(11,2)").alias("patient_oop"),
        X.hours_between("start_time", "stop_time").alias("duration_hours"),
        X.utc_month("start_time").alias("encounter_month"),
        X.utc_year("start_time").alias("encounter_year"),
    )


def stage_conditions(conditions: DataFrame) -> DataFrame:
    """Conditions with an active flag (no stop date) and days from onset to resolution."""
    return conditions.select(
        X.lower_id("patient").alias("patient_id"),
        X.lower_id("encounter").alias("encounter_id"),
        F.col("code").alias("snomed_code"),
        "description",
        F.col("start_time").alias("onset_date"),
        F.col("stop_time").alias("resolved_date"),
        F.col("stop_time").isNull().alias("is_active"),
        F.datediff("stop_time", "start_time").cast("int").alias("duration_days"),
    )


def stage_medications(medications: DataFrame) -> DataFrame:
    """Medications with active flag, patient cost and payer coverage percent (1 place)."""
    pct = X.ratio(X.cents("payer_coverage") * F.lit(100), X.cents("totalcost"), 1)
    return medications.select(
        X.lower_id("patient").alias("patient_id"),
        X.lower_id("encounter").alias("encounter_id"),
        X.lower_id("payer").alias("payer_id"),
        F.col("code").alias("rxnorm_code"),
        "description", "start_time", "stop_time",
        F.col("reasoncode").alias("reason_code"),
        F.col("reasondescription").alias("reason_description"),
        "base_cost", "payer_coverage",
        F.col("totalcost").alias("total_cost"),
        "dispenses",
        F.col("stop_time").isNull().alias("is_active"),
        (F.col("totalcost") - F.col("payer_coverage")).cast("decimal(11,2)").alias("patient_cost"),
        pct.alias("payer_coverage_pct"),
    )


def stage_procedures(procedures: DataFrame) -> DataFrame:
    """Procedures with renamed keys, code and reason columns."""
    return procedures.select(
        X.lower_id("patient").alias("patient_id"),
        X.lower_id("encounter").alias("encounter_id"),
        F.col("code").alias("snomed_code"),
        "description", "start_time", "stop_time",
        F.col("reasoncode").alias("reason_code"),
        F.col("reasondescription").alias("reason_description"),
        "base_cost",
    )


def observation_numeric_value(strict: bool = True) -> Column:
    """Numeric value of an observation typed exactly ``numeric``.

    Strict mode raises on a numeric-typed, non-NULL value that is not a number;
    lenient mode gives NULL for it.
    """
    numeric = F.col("type") == F.lit("numeric")
    parsed = X.number_value("value")
    if strict:
        bad = numeric & F.col("value").isNotNull() & ~X.is_number_text("value")
        parsed = F.when(
            bad,
            F.raise_error(F.concat(F.lit("observation value is not a number: "), F.col("value"))),
        ).otherwise(parsed).cast("decimal(38,10)")
    return F.when(numeric, parsed).cast("decimal(38,10)")


def stage_observations(observations: DataFrame, strict: bool = True) -> DataFrame:
    """Observations with a decimal value where the type is ``numeric``; the text is kept."""
    return observations.select(
        X.lower_id("patient").alias("patient_id"),
        X.lower_id("encounter").alias("encounter_id"),
        F.col("date_time").alias("observed_at"),
        "category",
        F.col("code").alias("loinc_code"),
        "description", "value", "units", "type",
        observation_numeric_value(strict).alias("value_numeric"),
    )


class Staged:
    """The six staging transforms over one set of raw tables, built lazily."""

    def __init__(self, raw: RawTables, as_of=None, strict_observations: bool = False):
        self.raw = raw
        self.as_of = as_of
        self.strict_observations = strict_observations

    @property
    def patients(self) -> DataFrame:
        return stage_patients(self.raw.patients, self.as_of)

    @property
    def encounters(self) -> DataFrame:
        return stage_encounters(self.raw.encounters)

    @property
    def conditions(self) -> DataFrame:
        return stage_conditions(self.raw.conditions)

    @property
    def medications(self) -> DataFrame:
        return stage_medications(self.raw.medications)

    @property
    def procedures(self) -> DataFrame:
        return stage_procedures(self.raw.procedures)

    @property
    def observations(self) -> DataFrame:
        return stage_observations(self.raw.observations, self.strict_observations)

    def views(self) -> dict[str, DataFrame]:
        return {
            "stg_patients": self.patients,
            "stg_encounters": self.encounters,
            "stg_conditions": self.conditions,
            "stg_medications": self.medications,
            "stg_procedures": self.procedures,
            "stg_observations": self.observations,
        }


def run_stage_patients(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return stage_patients(RawTables(spark, data_dir).patients, as_of)


def run_stage_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_encounters(RawTables(spark, data_dir).encounters)


def run_stage_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_conditions(RawTables(spark, data_dir).conditions)


def run_stage_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_medications(RawTables(spark, data_dir).medications)


def run_stage_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_procedures(RawTables(spark, data_dir).procedures)


def run_stage_observations(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Lenient by default: unreadable numeric values become NULL instead of failing the job."""
    return stage_observations(RawTables(spark, data_dir).observations, strict)
