"""Care and billing queries return the rows that their SQL states."""

import pytest

from carespark.functions.sqltext import expected_sql
from carespark.operators import billing, care, case_mix, joins, release
from carespark.streaming import jobs as streams
from helpers import duck_views, same_rows

QUERIES = {
    "reconcile_encounter_claims": billing.run_reconcile_encounter_claims,
    "encounters_outside_coverage": billing.run_encounters_outside_coverage,
    "allergy_prescription_conflicts": care.run_allergy_prescription_conflicts,
    "daily_inpatient_census": care.run_daily_inpatient_census,
    "condition_comorbidity_pairs": care.run_condition_comorbidity_pairs,
    "condition_incidence_rates": care.run_condition_incidence_rates,
    "patient_care_summary": care.run_patient_care_summary,
    "deidentified_patient_release": release.run_deidentified_patient_release,
    "provider_case_mix": case_mix.run_provider_case_mix,
    "stream_claim_balances": streams.run_stream_claim_balances,
    "latest_observation_per_patient": streams.run_latest_observation_per_patient,
}
FURTHER_TABLES = ["allergies", "careplans", "claims", "claims_transactions", "devices", "payer_transitions"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_the_rows_its_sql_states(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck_views(data_dir)
    for table in FURTHER_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    df = QUERIES[name](spark, data_dir)
    assert folder == "odd" or df.count() > 0
    ok, why = same_rows(df, con, expected_sql(name))
    assert ok, why


def test_more_encounters_are_dealt_to_more_tasks(spark, monkeypatch):
    encounters = spark.createDataFrame(
        [(f"e{i}", f"p{i % 40}", "a" if i % 3 else "b", f"20{10 + i % 9}-05-01") for i in range(400)],
        "id string, patient string, payer string, day string",
    ).selectExpr("id", "patient", "payer", "CAST(day AS timestamp) AS start_time")
    spells = spark.createDataFrame(
        [(f"P{i}", 2012, None if i % 2 else 2015, "A", "c") for i in range(40)],
        "patient string, start_year int, end_year int, payer string, secondary_payer string",
    )
    plain = billing.outside_coverage(encounters, spells).collect()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) + 3
    monkeypatch.setattr(joins, "ROWS_PER_TASK", -(-400 // tasks))
    dealt = billing.outside_coverage(encounters, spells)
    assert dealt.rdd.getNumPartitions() == -(-400 // joins.ROWS_PER_TASK) >= tasks
    assert sorted(map(str, dealt.collect())) == sorted(map(str, plain)) and plain
