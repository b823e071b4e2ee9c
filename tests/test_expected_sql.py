"""Each query with a SQL statement of its result returns the same rows as that SQL on DuckDB."""

import pytest

from carespark.functions.sqltext import expected_sql
from carespark.operators import (
    anomalies, approx, file_order, marts, quality, review, staging, utilization,
)
from carespark.plans import incremental, refresh
from carespark.sources import quarantine
from carespark.streaming import jobs as streams
from helpers import duck_views, same_rows

QUERIES = {
    "stage_patients": staging.run_stage_patients,
    "stage_encounters": staging.run_stage_encounters,
    "stage_conditions": staging.run_stage_conditions,
    "stage_medications": staging.run_stage_medications,
    "stage_procedures": staging.run_stage_procedures,
    "stage_observations": staging.run_stage_observations,
    "patient_demographics": marts.run_patient_demographics,
    "encounter_trends": marts.run_encounter_trends,
    "condition_prevalence": marts.run_condition_prevalence,
    "medication_utilization": marts.run_medication_utilization,
    "encounter_cost_anomalies": anomalies.run_encounter_cost_anomalies,
    "monthly_volume_anomalies": anomalies.run_monthly_volume_anomalies,
    "cost_peer_statistics": anomalies.run_cost_peer_statistics,
    "cost_anomaly_rate": review.run_cost_anomaly_rate,
    "top_cost_anomalies": review.run_top_cost_anomalies,
    "cost_score_points": review.run_cost_score_points,
    "anomalies_by_type": review.run_anomalies_by_type,
    "top_encounter_classes": review.run_top_encounter_classes,
    "top_class_volume_series": review.run_top_class_volume_series,
    "volume_anomaly_rate": review.run_volume_anomaly_rate,
    "provider_cost_anomaly_summary": review.run_provider_cost_anomaly_summary,
    "cost_anomalies_by_state_band": review.run_cost_anomalies_by_state_band,
    "age_band_cost_profile": review.run_age_band_cost_profile,
    "row_counts": quality.run_row_counts,
    "check_required_columns": quality.run_check_required_columns,
    "check_primary_keys": quality.run_check_primary_keys,
    "check_foreign_keys": quality.run_check_foreign_keys,
    "uuid_case_audit": quality.run_uuid_case_audit,
    "repeated_fact_rows": quality.run_repeated_fact_rows,
    "run_data_tests": quality.run_data_tests,
    "observation_value_parse_failures": quality.run_observation_value_parse_failures,
    "publish_staging_layer": refresh.run_publish_staging_layer,
    "build_mart_tables": refresh.run_build_mart_tables,
    "export_marts_csv": refresh.run_export_marts_csv,
    "anomaly_review": refresh.run_anomaly_review,
    "cluster_fact_tables": refresh.run_cluster_fact_tables,
    "load_with_quarantine": quarantine.run_load_with_quarantine,
    "late_encounter_audit": file_order.run_late_encounter_audit,
    "restate_monthly_counts_for_late_rows": file_order.run_restate_monthly_counts_for_late_rows,
    "stream_cost_anomaly_alerts": streams.run_stream_cost_anomaly_alerts,
    "incremental_encounter_ingest": streams.run_incremental_encounter_ingest,
    "stream_observation_dedup": streams.run_stream_observation_dedup,
    "stream_monthly_volume_counts": streams.run_stream_monthly_volume_counts,
    "stream_encounter_trends": streams.run_stream_encounter_trends,
    "upsert_patient_summary": incremental.run_upsert_patient_summary,
    "readmissions_within_30_days": utilization.run_readmissions_within_30_days,
}

ORDERED = {
           "top_class_volume_series", "anomalies_by_type", "top_encounter_classes", "top_cost_anomalies"}
assert approx  # approximate queries are checked against exact counts in test_approx.py


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_returns_the_rows_its_sql_states(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = QUERIES[name](spark, data_dir)
    ok, why = same_rows(df, duck_views(data_dir), expected_sql(name))
    assert ok, f"{name} on {folder}: {why}"


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_reports_keep_their_order(spark, data_root, name):
    from helpers import norm

    data_dir = f"{data_root}/sf0.01"
    got = [tuple(norm(x) for x in r) for r in QUERIES[name](spark, data_dir).collect()]
    want = [tuple(norm(x) for x in r) for r in duck_views(data_dir).sql(expected_sql(name)).fetchall()]
    assert got == want
