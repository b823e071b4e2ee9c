"""Golden cases for staging, the patient mart and both anomaly detectors (made-up rows)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carespark.operators.anomalies import encounter_cost_anomalies, monthly_volume_anomalies
from carespark.operators.marts import patient_bands, patient_demographics
from carespark.operators.staging import (
    stage_conditions,
    stage_encounters,
    stage_medications,
    stage_observations,
    stage_patients,
)
from helpers import d, money, rows_of, ts, uid


def test_stage_patients_age_freezes_at_death_and_minor_uses_today(spark):
    p = rows_of(spark, "patients", [
        {"id": uid(1).upper(), "birthdate": d("2000-02-29")},
        {"id": uid(2), "birthdate": d("2010-05-01"), "deathdate": d("2012-05-01")},
        {"id": uid(3), "birthdate": d("1950-01-01"), "deathdate": d("2020-12-31")},
    ])
    got = {r.patient_id: r for r in stage_patients(p, "2018-02-28").collect()}
    assert got[uid(1)].age_years == 17 and got[uid(1)].is_minor and not got[uid(1)].is_deceased
    assert got[uid(2)].age_years == 2 and got[uid(2)].is_deceased and got[uid(2)].is_minor
    later = {r.patient_id: r for r in stage_patients(p, "2035-01-01").collect()}
    assert later[uid(2)].age_years == 2 and not later[uid(2)].is_minor
    assert later[uid(3)].age_years == 70


def test_stage_encounters_out_of_pocket_hours_and_utc_month(spark):
    e = rows_of(spark, "encounters", [
        {"id": uid(10), "patient": uid(1), "start_time": ts("2024-01-31T23:30:00"),
         "stop_time": ts("2024-02-01T01:00:00.000001"), "total_claim_cost": money(100), "payer_coverage": money(130)},
        {"id": uid(11), "patient": uid(1), "start_time": ts("2024-02-01T00:00:00"), "total_claim_cost": money(5)},
    ])
    got = {r.encounter_id: r for r in stage_encounters(e).collect()}
    a = got[uid(10)]
    assert a.patient_oop == Decimal("-30.00")
    assert a.duration_hours == pytest.approx(1.5 + 1 / 3.6e9, abs=1e-12)
    assert str(a.encounter_month) == "2024-01-01" and a.encounter_year == 2024
    assert got[uid(11)].duration_hours is None and got[uid(11)].patient_oop is None


def test_stage_conditions_and_medications(spark):
    c = rows_of(spark, "conditions", [
        {"patient": uid(1), "start_time": d("2020-01-01"), "stop_time": d("2099-01-01"), "code": "1"},
        {"patient": uid(1), "start_time": d("2020-01-01"), "code": "1"},
    ])
    rows = stage_conditions(c).orderBy("is_active").collect()
    assert [r.is_active for r in rows] == [False, True]
    assert rows[0].duration_days == (d("2099-01-01") - d("2020-01-01")).days and rows[1].duration_days is None
    m = rows_of(spark, "medications", [
        {"patient": uid(1), "start_time": ts("2020-01-01T00:00:00"), "totalcost": money(0), "payer_coverage": money(0)},
        {"patient": uid(1), "start_time": ts("2020-01-01T00:00:00"), "totalcost": money(3), "payer_coverage": money(1)},
        {"patient": uid(1), "start_time": ts("2020-01-01T00:00:00"), "totalcost": money(8), "payer_coverage": money(0.5)},
    ])
    pct = sorted((r.payer_coverage_pct for r in stage_medications(m).collect()), key=lambda v: (v is not None, v))
    assert pct == [None, Decimal("6.3"), Decimal("33.3")]


def test_stage_observations_strict_fails_and_lenient_gives_null(spark):
    # Made-up observation values, including junk text.
    o = rows_of(spark, "observations", [
        {"patient": uid(1), "date_time": ts("2020-01-01T00:00:00"), "value": " 98.6 ", "type": "numeric"},
        {"patient": uid(1), "date_time": ts("2020-01-01T00:00:00"), "value": "abc", "type": "numeric"},
        {"patient": uid(1), "date_time": ts("2020-01-01T00:00:00"), "value": "12", "type": "Numeric"},
        {"patient": uid(1), "date_time": ts("2020-01-01T00:00:00"), "value": None, "type": "numeric"},
    ])
    values = [r.value_numeric for r in stage_observations(o, strict=False).collect()]
    assert values == [Decimal("98.6000000000"), None, None, None]
    with pytest.raises(Exception, match="not a number"):
        stage_observations(o, strict=True).collect()


def test_patient_without_facts_gets_zeros_and_null_dates(spark):
    p = rows_of(spark, "patients", [{"id": uid(1), "birthdate": d("1980-01-01")},
                                    {"id": uid(2), "birthdate": d("1980-01-01")}])
    e = rows_of(spark, "encounters", [
        {"id": uid(10), "patient": uid(1).upper(), "start_time": ts("2020-01-01T10:00:00"),
         "total_claim_cost": money(10), "payer_coverage": money(4)},
        {"id": uid(11), "patient": uid(1), "start_time": ts("2021-06-01T10:00:00"), "total_claim_cost": None},
    ])
    c = rows_of(spark, "conditions", [
        {"patient": uid(1), "start_time": d("2020-01-01"), "code": "7"},
        {"patient": uid(1), "start_time": d("2020-01-01"), "code": "7"},
    ])
    m = {r.patient_id: r for r in patient_demographics(stage_patients(p), stage_encounters(e), stage_conditions(c)).collect()}
    a, b = m[uid(1)], m[uid(2)]
    assert (a.total_encounters, a.lifetime_claim_cost, a.lifetime_oop) == (2, Decimal("10.00"), Decimal("6.00"))
    assert (a.unique_conditions, a.active_conditions) == (1, 2)
    assert str(a.first_encounter_date) == "2020-01-01" and str(a.last_encounter_date) == "2021-06-01"
    assert (b.total_encounters, b.lifetime_claim_cost, b.unique_conditions) == (0, Decimal("0.00"), 0)
    assert b.first_encounter_date is None and a.age_band == "35–49"


def _encounters(spark, specs):
    rows = []
    for i, (cls, desc, cost) in enumerate(specs):
        rows.append({"id": uid(100 + i), "patient": uid(1), "start_time": ts("2020-01-01T00:00:00"),
                     "encounterclass": cls, "description": desc, "total_claim_cost": money(cost)})
    return stage_encounters(rows_of(spark, "encounters", rows))


def test_cost_anomaly_cases(spark):
    bands = patient_bands(stage_patients(rows_of(spark, "patients", [{"id": uid(1), "birthdate": d("1990-01-01")}])))
    specs = [("a", "big", 100)] * 11 + [("a", "big", 1000), ("a", "big", None)]  # 13 rows, 12 costs
    specs += [("a", "small", 1), ("a", "small", 2), ("a", "small", 300)]          # fewer than 10 peers
    specs += [("a", "flat", 5)] * 12                                              # sd = 0
    specs += [(None, "x", 5), ("a", None, 5)]                                     # no peer group
    out = {r.encounter_id: r for r in encounter_cost_anomalies(_encounters(spark, specs), bands).collect()}
    rows = [out[uid(100 + i)] for i in range(len(specs))]
    big_outlier, big_null = rows[11], rows[12]
    assert big_outlier.is_cost_anomaly is True and big_outlier.peer_encounter_count == 13
    assert big_outlier.cost_z_score == Decimal("3.18")
    assert big_null.is_cost_anomaly is None and big_null.cost_z_score is None
    assert rows[15].is_cost_anomaly is False and rows[15].cost_z_score != 0
    assert all(r.cost_z_score == 0 and r.is_cost_anomaly is False for r in rows[16:28])
    for r in rows[28:]:
        assert r.cost_z_score == 0 and r.is_cost_anomaly is False and r.peer_avg_cost is None


def test_volume_scoring_skips_empty_months_and_misses_spikes_after_flat_runs(spark):
    def month_rows(cls, month, n):
        return [{"id": f"{cls}-{month}-{i}", "patient": uid(i), "start_time": ts(f"{month}-15T12:00:00"),
                 "encounterclass": cls} for i in range(n)]
    rows = []
    for m, n in [("2020-01", 2), ("2020-02", 2), ("2020-03", 2), ("2020-09", 9)]:  # a gap, then a spike
        rows += month_rows("flat", m, n)
    for m, n in [("2020-01", 2), ("2020-02", 4), ("2020-03", 6)]:  # baseline 2, 4: mean 3, sd 1.414...
        rows += month_rows("tie", m, n)
    out = monthly_volume_anomalies(stage_encounters(rows_of(spark, "encounters", rows))).orderBy(
        "encounter_class", "encounter_month").collect()
    flat = [r for r in out if r.encounter_class == "flat"]
    assert len(flat) == 4  # the empty months have no row
    assert flat[-1].volume_z_score is None and flat[-1].is_volume_anomaly is False
    assert flat[0].rolling_avg_count is None and flat[1].rolling_stddev_count is None
    tie = [r for r in out if r.encounter_class == "tie"][-1]
    assert tie.volume_z_score == Decimal("2.12") and tie.is_volume_anomaly is True


def test_monthly_counts_add_up_to_all_encounters(spark, data_root):
    from carespark.sources.tables import RawTables

    raw = RawTables(spark, f"{data_root}/sf0.001")
    total = monthly_volume_anomalies(stage_encounters(raw.encounters)).agg(F.sum("encounter_count")).first()[0]
    assert total == raw.encounters.count()
