"""Utilization measures over event sequences: 30-day inpatient readmissions and
gaps between the periods in which a patient's prescriptions cover a drug.

A stay is readmitted when the same patient starts another inpatient encounter
after the stay's stop and within the window (30 days by default). The next
admission after a discharge is found without a self-join (which would emit
every pair of a patient's stays) and without one window per patient (which
would put a patient holding a third of all rows in one task):

1. admissions and discharges become events, bucketed by patient and UTC day;
2. inside a bucket, a window over the (small) bucket finds the next admission
   after each discharge;
3. for discharges with no later admission in their bucket, the earliest
   admission of the patient's later buckets comes from a window over the
   per-bucket table (one row per patient and day with any event, at most one
   row per calendar day however many rows the patient has).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators.staging import Staged
from carespark.sources.tables import RawTables

READMISSION_DAYS = 30


def next_admission_after_discharge(stays: DataFrame) -> DataFrame:
    """For each stay (``stay_id``, ``patient_id``, ``start_time``, ``stop_time``): ``next_start``, the
    earliest start among the patient's stays strictly after this stay's stop (NULL if none).
    """
    admissions = stays.select("patient_id", F.col("start_time").alias("t"), F.lit(0).alias("kind"),
                              F.lit(None).cast("string").alias("stay_id"))
    discharges = stays.where(F.col("stop_time").isNotNull()).select(
        "patient_id", F.col("stop_time").alias("t"), F.lit(1).alias("kind"), "stay_id")
    events = admissions.unionByName(discharges).withColumn("day", X.utc_date("t"))
    # Admissions sort before discharges at the same instant, so "after the stop" is strict.
    later_same_day = Window.partitionBy("patient_id", "day").orderBy("t", "kind").rowsBetween(
        1, Window.unboundedFollowing)
    discharge_rows = events.withColumn(
        "_in_day", F.min(F.when(F.col("kind") == 0, F.col("t"))).over(later_same_day)
    ).where(F.col("kind") == 1)
    # One row per patient and day with an event: the day's first admission (NULL if none).
    days = events.groupBy("patient_id", "day").agg(F.min(F.when(F.col("kind") == 0, F.col("t"))).alias("_first"))
    later_days = Window.partitionBy("patient_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    after = days.select("patient_id", "day", F.min("_first").over(later_days).alias("_after_day"))
    return discharge_rows.join(after, ["patient_id", "day"]).select(
        "stay_id", F.coalesce("_in_day", "_after_day").alias("next_start")
    )


def readmissions(stg_encounters: DataFrame, stg_patients: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Inpatient stays, readmitted stays and the readmission rate per year of the stay and age band.

    The band is that of the patient's age on the day of admission; stays of unknown patients have none.
    """
    stays = stg_encounters.where(F.col("encounter_class") == F.lit("inpatient")).select(
        F.monotonically_increasing_id().cast("string").alias("stay_id"),
        "encounter_id", "patient_id", "start_time", "stop_time", "encounter_year",
    ).checkpoint(eager=True)
    nxt = next_admission_after_discharge(stays)
    window_us = days * X.MICROS_PER_DAY
    flagged = stays.join(nxt, "stay_id", "left").withColumn(
        "readmitted",
        F.coalesce(F.unix_micros("next_start") - F.unix_micros("stop_time") <= F.lit(window_us), F.lit(False)),
    )
    age = X.completed_years("birthdate", X.utc_date("start_time"))
    patients = stg_patients.select("patient_id", "birthdate", F.lit(True).alias("_known"))
    return (
        flagged.join(patients, "patient_id", "left")
        .withColumn("_age", age)
        .withColumn("age_band", F.when(F.col("_known"), X.age_band("_age")))
        .groupBy("encounter_year", "age_band")
        .agg(
            F.count(F.lit(1)).alias("index_stays"),
            F.count_if("readmitted").alias("readmitted_stays"),
        )
        .withColumn("readmission_rate", F.col("readmitted_stays").cast("double") / F.col("index_stays"))
    )


GAP_DAYS = 30
DRUG_OF_PATIENT = ["patient_id", "rxnorm_code"]


def medication_gaps(stg_medications: DataFrame, interrupted_days: int = GAP_DAYS) -> DataFrame:
    """Per drug: periods in which patients were covered, the gaps between a patient's periods, their
    mean length in days, and how many are longer than ``interrupted_days``.

    Prescriptions of one drug that overlap or touch cover one period. One without a stop is
    ongoing, so no gap follows it; one that stops before it starts covers its start only. Rows
    without patient, drug or start take no part. ``description`` is the drug's first in text order.

    A gap ends at a start that lies after every earlier prescription's end. The latest such end is
    found within the day of the start and, over one row per day, for the days before, so a
    patient with many prescriptions makes no large window.
    """
    until = F.greatest("start_time", F.coalesce("stop_time", F.lit("9999-12-31T00:00:00Z").cast("timestamp")))
    starts = (
        stg_medications.dropna(subset=[*DRUG_OF_PATIENT, "start_time"])
        .groupBy(*DRUG_OF_PATIENT, "start_time")
        .agg(F.max(until).alias("until"), F.min("description").alias("description"))
        .withColumn("day", X.utc_date("start_time"))
        .checkpoint(eager=True)
    )
    same_day = Window.partitionBy(*DRUG_OF_PATIENT, "day").orderBy("start_time")
    by_day = Window.partitionBy(*DRUG_OF_PATIENT).orderBy("day")
    days = starts.groupBy(*DRUG_OF_PATIENT, "day").agg(F.max("until").alias("until")).select(
        *DRUG_OF_PATIENT, "day", F.max("until").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_before_day"))
    covered = F.greatest("_before_day", F.max("until").over(same_day.rowsBetween(Window.unboundedPreceding, -1)))
    gap_us = F.unix_micros("start_time") - F.unix_micros("_covered")
    rows = (
        starts.join(days, [*DRUG_OF_PATIENT, "day"])
        .withColumn("_covered", covered)
        .withColumn("_gap_us", F.when(F.col("start_time") > F.col("_covered"), gap_us))
    )
    return rows.groupBy("rxnorm_code").agg(
        F.min("description").alias("description"),
        F.count_if(F.col("_covered").isNull() | F.col("_gap_us").isNotNull()).alias("covered_periods"),
        F.count("_gap_us").alias("gaps"),
        X.round_div(F.sum(F.col("_gap_us").cast("decimal(38,0)")), F.count("_gap_us") * F.lit(X.MICROS_PER_DAY), 1)
        .alias("avg_gap_days"),
        F.count_if(F.col("_gap_us") > F.lit(interrupted_days * X.MICROS_PER_DAY)).alias("interrupted"),
    )


def run_medication_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    from carespark.operators.staging import stage_medications

    return medication_gaps(stage_medications(RawTables(spark, data_dir).medications))


def run_readmissions_within_30_days(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    st = Staged(RawTables(spark, data_dir), as_of)
    return readmissions(st.encounters, st.patients)
