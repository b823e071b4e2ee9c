"""Patient figures for the public: no ids, dates or places smaller than a state, and nobody in a small group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators.joins import size_checked
from carespark.operators.staging import Staged
from carespark.sources.tables import RawTables, written

GROUP = ["age_band", "gender", "race", "state"]
FIGURES = ["total_encounters", "lifetime_claim_cost"]


def _in_large_groups(people: DataFrame, k: int) -> DataFrame:
    """``people`` with ``large``: whether at least ``k`` rows, NULLs being equal, share the GROUP values."""
    large = size_checked(people.groupBy(*GROUP).count().where(F.col("count") >= k).drop("count").withColumn("large", F.lit(True)))
    same = reduce(lambda a, b: a & b, [people[c].eqNullSafe(large[c]) for c in GROUP])
    return people.join(large, same, "left").select(people["*"], F.coalesce("large", F.lit(False)).alias("large"))


def top_coded(people: DataFrame, figure: str, k: int) -> DataFrame:
    """``people`` with values of ``figure`` above the ``k``-th highest lowered to it."""
    highest = people.select(figure).orderBy(F.desc(figure)).limit(k)  # k rows
    bound = highest.agg(F.min(figure).alias("bound"))
    return people.join(F.broadcast(bound)).withColumn(figure, F.least(figure, "bound")).drop("bound")


def deidentified_patients(stg_patients: DataFrame, stg_encounters: DataFrame, k: int = 11) -> DataFrame:
    """One row per released patient; every combination of band, gender, race and state has at least ``k``.

    Patients in smaller combinations lose race and state; those still in a small one are
    withheld. Costs are rounded to thousands, and the highest values are lowered so that
    nobody stands out.
    """
    totals = stg_encounters.groupBy("patient_id").agg(F.count("*").alias("n"), F.sum("total_claim_cost").alias("cost"))
    people = stg_patients.join(totals, "patient_id", "left").select(
        X.age_band("age_years").alias("age_band"),
        "gender",
        F.lower(F.trim("race")).alias("race"),
        "state",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_encounters"),
        F.round(F.coalesce("cost", F.lit(0)).cast("decimal(38,2)"), -3).cast("decimal(38,0)").alias("lifetime_claim_cost"),
    )
    people = written(people, "people")
    for figure in FIGURES:
        people = top_coded(people, figure, k)
    marked = _in_large_groups(people, k)
    coarse = [F.when(F.col("large"), F.col(c)).alias(c) if c in ("race", "state") else c for c in GROUP]
    return _in_large_groups(marked.select(*coarse, *FIGURES), k).where("large").drop("large")


def run_deidentified_patient_release(spark: SparkSession, data_dir: str, as_of=None, k: int = 11) -> DataFrame:
    st = Staged(RawTables(spark, data_dir), as_of)
    return deidentified_patients(st.patients, st.encounters, k)
