"""Which patients will cost most next year, learned from the years before.

Encounters are counted by how many years before the cutoff they lie, in one pass. The same
columns then serve twice: moved by a year they are what was known a year ago, next to the
cost that followed, and a model of boosted trees learns from these; as they are, they are
what is known now. Nothing after the cutoff enters a feature.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.sources.tables import RawTables, written

CUTOFF = dt.date(2024, 1, 1)
YEARS = 4  # years of history that the model sees
ACUTE = ["emergency", "inpatient", "urgentcare"]


def _history(encounters: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per patient the cost, encounters and acute encounters of each year; year 0 follows the cutoff."""
    begins = [X.utc_midnight(F.add_months(F.lit(cutoff), -12 * k)) for k in range(-1, YEARS + 2)]
    sums = []
    for k in range(YEARS + 2):
        inside = (F.col("start_time") >= begins[k + 1]) & (F.col("start_time") < begins[k])
        sums += [
            F.sum(F.when(inside, F.col("total_claim_cost"))).alias(f"cost_{k}"),
            F.count_if(inside).alias(f"visits_{k}"),
            F.count_if(inside & F.col("encounterclass").isin(ACUTE)).alias(f"acute_{k}"),
        ]
    return encounters.groupBy(X.lower_id("patient").alias("patient_id")).agg(*sums)


def _known(ago: int, cutoff: dt.date) -> dict[str, Column]:
    """The features as they were ``ago`` years before the cutoff."""
    day = F.add_months(F.lit(cutoff), -12 * ago)
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    past = {f"{name}_{k}_ago": number(f"{name}_{k + ago}") for k in range(1, YEARS + 1) for name in ("cost", "visits", "acute")}
    return past | {
        "age": F.datediff(day, "birthdate") / 365.25,
        "female": F.when(F.col("gender") == "F", 1.0).when(F.col("gender") == "M", 0.0).otherwise(0.5),
        "conditions": number(f"conditions_{ago}"),
        "open_conditions": number(f"open_conditions_{ago}"),
    }


def _alive(ago: int, cutoff: dt.date) -> Column:
    day = F.add_months(F.lit(cutoff), -12 * ago)
    return (F.col("birthdate") < day) & (F.col("deathdate").isNull() | (F.col("deathdate") >= day))


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """``df`` with the place ``name`` of each row in ``order``, from 1, without sorting in a single task."""
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges = written(ranges, "ranges")
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))  # a row per range
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        ranges.withColumn("_place", inside)
        .join(F.broadcast(starts), "_range")
        .withColumn(name, F.col("_before") + F.col("_place"))
        .drop("_range", "_place", "_before")
    )


def next_year_costs(
    patients: DataFrame, encounters: DataFrame, conditions: DataFrame, cutoff: dt.date = CUTOFF, seed: int = 1
) -> DataFrame:
    """Per patient alive at the cutoff: the predicted cost of the year after it, its rank, and the actual cost.

    Predictions are never negative. Without anybody to learn from, all are 0.
    """
    counts = []
    for ago in (0, 1):
        day = F.add_months(F.lit(cutoff), -12 * ago)
        begun = F.col("start_time") < day
        still = F.col("stop_time").isNull() | (F.col("stop_time") >= day)
        counts += [F.count_if(begun).alias(f"conditions_{ago}"), F.count_if(begun & still).alias(f"open_conditions_{ago}")]
    people = (
        patients.withColumn("patient_id", X.lower_id("id"))
        .select("patient_id", "birthdate", "deathdate", "gender")
        .join(_history(encounters, cutoff), "patient_id", "left")
        .join(conditions.groupBy(X.lower_id("patient").alias("patient_id")).agg(*counts), "patient_id", "left")
    )
    people = written(people, "histories")
    now, before = _known(0, cutoff), _known(1, cutoff)
    # Always in the same order, so that the same history gives the same trees.
    parts = int(people.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lessons = people.where(_alive(1, cutoff)).select("patient_id", F.coalesce(F.col("cost_1").cast("double"), F.lit(0.0)).alias("label"), *[v.alias(n) for n, v in before.items()])
    lessons = written(lessons.repartition(parts, "patient_id").sortWithinPartitions("patient_id"), "lessons")
    known = people.where(_alive(0, cutoff)).select(
        "patient_id", F.coalesce("cost_0", F.lit(0)).cast("decimal(38,2)").alias("actual_cost"), *[v.alias(n) for n, v in now.items()]
    )
    if lessons.isEmpty():
        predicted = known.withColumn("prediction", F.lit(0.0))
    else:
        features = VectorAssembler(inputCols=list(now), outputCol="features")
        trees = GBTRegressor(maxIter=20, maxDepth=4, stepSize=0.1, subsamplingRate=1.0, seed=seed)
        predicted = trees.fit(features.transform(lessons)).transform(features.transform(known))
    predicted = predicted.select("patient_id", "actual_cost", F.greatest("prediction", F.lit(0.0)).alias("predicted_cost"))
    return numbered(predicted, "cost_rank", F.desc("predicted_cost"), F.asc("patient_id"))


def run_learned_next_year_patient_cost(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return next_year_costs(raw.patients, raw.encounters, raw.conditions, cutoff)
