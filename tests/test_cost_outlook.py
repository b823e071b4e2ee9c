"""The cost forecast looks only at what was known, and finds the patients who will cost most."""

from pyspark.sql import functions as F

from carespark.operators.cost_outlook import CUTOFF, next_year_costs
from carespark.sources.tables import RawTables


def test_forecast_ranks_costly_patients_first_and_ignores_later_rows(spark, data_root):
    raw = RawTables(spark, f"{data_root}/sf0.1")
    rows = next_year_costs(raw.patients, raw.encounters, raw.conditions).orderBy("cost_rank").collect()
    assert [r.cost_rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) > 1000
    assert rows == sorted(rows, key=lambda r: (-r.predicted_cost, r.patient_id)) and rows[-1].predicted_cost >= 0
    costs = [float(r.actual_cost) for r in rows]
    assert sum(costs[: len(costs) // 2]) >= 0.55 * sum(costs)

    later = F.col("start_time") >= F.lit(CUTOFF)
    unknown = lambda c: F.when(F.col(c) < F.lit(CUTOFF), F.col(c))
    past = next_year_costs(
        raw.patients.withColumn("deathdate", unknown("deathdate")),
        raw.encounters.where(~later),
        raw.conditions.where(~later).withColumn("stop_time", unknown("stop_time")),
    ).collect()
    assert {r.patient_id: r.predicted_cost for r in past} == {r.patient_id: r.predicted_cost for r in rows}
    assert {r.actual_cost for r in past} == {0}


def test_without_patients_there_is_no_forecast(spark, data_root):
    raw = RawTables(spark, f"{data_root}/sf0.001")
    nobody = next_year_costs(raw.patients.limit(0), raw.encounters, raw.conditions)
    assert nobody.collect() == []
