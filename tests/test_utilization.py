"""Readmissions against a plain loop over made-up stays, and against its SQL where readmissions exist."""

import datetime as dt
import random

from carespark.functions.sqltext import expected_sql
from carespark.operators.staging import stage_encounters, stage_medications, stage_patients
from carespark.operators.utilization import medication_gaps, readmissions, run_medication_gap_days, run_readmissions_within_30_days
from helpers import d, duck_views, rows_of, same_rows, ts, uid

UTC = dt.timezone.utc


def made_up_stays(seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2020, 1, 1, tzinfo=UTC)
    rows, n = [], 0
    for p in range(6):
        t = base
        for _ in range(60 if p == 0 else 6):  # patient 0 holds most stays
            t = t + dt.timedelta(hours=rnd.choice([0, 1, 5, 24 * 29, 24 * 30, 24 * 31, 24 * 45]))
            stop = t + dt.timedelta(hours=rnd.choice([0, 2, 30])) if rnd.random() > 0.05 else None
            rows.append({"id": uid(n), "patient": uid(1000 + p), "start_time": t, "stop_time": stop,
                         "encounterclass": "inpatient" if rnd.random() > 0.1 else "wellness"})
            n += 1
            if stop is not None and rnd.random() < 0.3:  # readmitted exactly at the stop, or exactly 30 days on
                gap = rnd.choice([dt.timedelta(0), dt.timedelta(days=30), dt.timedelta(days=30, microseconds=1)])
                rows.append({"id": uid(n), "patient": uid(1000 + p), "start_time": stop + gap,
                             "stop_time": stop + gap + dt.timedelta(hours=3), "encounterclass": "inpatient"})
                n += 1
            t = stop or t
    return rows


def loop_counts(rows):
    stays = [r for r in rows if r["encounterclass"] == "inpatient"]
    out = {}
    for s in stays:
        key = s["start_time"].year
        readm = s["stop_time"] is not None and any(
            o["patient"] == s["patient"] and o["start_time"] > s["stop_time"]
            and o["start_time"] - s["stop_time"] <= dt.timedelta(days=30) for o in stays)
        a, b = out.get(key, (0, 0))
        out[key] = (a + 1, b + int(readm))
    return out


def test_readmissions_match_a_loop(spark):
    rows = made_up_stays()
    patients = rows_of(spark, "patients", [{"id": uid(1000 + p), "birthdate": d("1970-01-01")} for p in range(6)])
    found = readmissions(stage_encounters(rows_of(spark, "encounters", rows)), stage_patients(patients)).collect()
    got = {}
    for r in found:
        a, b = got.get(r.encounter_year, (0, 0))
        got[r.encounter_year] = (a + r.index_stays, b + r.readmitted_stays)
    want = loop_counts(rows)
    assert got == want and sum(b for _, b in want.values()) > 5


def test_the_band_is_that_of_the_age_at_admission(spark):
    stays = [{"id": uid(i), "patient": uid(9), "encounterclass": "inpatient", "start_time": ts(t), "stop_time": ts(t)}
             for i, t in enumerate(["2005-05-31T23:00:00", "2005-06-01T00:00:00", "2022-06-01T00:00:00"])]
    patients = rows_of(spark, "patients", [{"id": uid(9), "birthdate": d("1987-06-01")}])
    found = readmissions(stage_encounters(rows_of(spark, "encounters", stays)), stage_patients(patients)).collect()
    assert {(r.encounter_year, r.age_band, r.index_stays, r.readmitted_stays) for r in found} == {
        (2005, "0–17", 1, 1), (2005, "18–34", 1, 0), (2022, "35–49", 1, 0)}


def test_readmissions_match_sql_where_they_occur(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    ok, why = same_rows(run_readmissions_within_30_days(spark, data_dir), duck_views(data_dir),
                        expected_sql("readmissions_within_30_days"))
    assert ok, why


def plain_gaps(prescriptions):
    """Covered periods and the gaps between them, from one patient's (start, stop) in hours."""
    periods = []
    for start, stop in sorted(prescriptions, key=lambda p: p[0]):
        stop = float("inf") if stop is None else max(start, stop)
        if periods and start <= periods[-1][1]:
            periods[-1][1] = max(periods[-1][1], stop)
        else:
            periods.append([start, stop])
    return len(periods), [b[0] - a[1] for a, b in zip(periods, periods[1:])]


def test_medication_gaps_lie_between_covered_periods(spark):
    rnd = random.Random(4)
    day = 24
    drugs = {
        "refilled": [[(0, 30 * day), (30 * day, 119 * day), (120 * day, 150 * day)]],  # touching, then one day
        "nested": [[(0, 90 * day), (5 * day, 10 * day), (130 * day, 140 * day)]],
        "open": [[(0, None), (400 * day, 410 * day)]],
        "none": [[(0, 10)], [(20, 30)]],  # two patients
    }
    for n in range(8):
        drugs[f"random{n}"] = [
            [(s, rnd.choice([None, s, s + 5, s + 5, s + 60, s - 3])) for s in (rnd.randrange(900) for _ in range(12))]
            for _ in range(3)]
    base = dt.datetime(2020, 1, 1, tzinfo=UTC)
    at = lambda h: None if h is None else base + dt.timedelta(hours=h)
    rows = [{"patient": uid(p), "code": drug, "description": drug, "start_time": at(a), "stop_time": at(b)}
            for drug, patients in drugs.items() for p, rx in enumerate(patients) for a, b in rx]
    rows += [{"patient": None, "code": "open", "start_time": base}, {"patient": uid(1), "code": None, "start_time": base}]
    got = {r.rxnorm_code: r for r in medication_gaps(stage_medications(rows_of(spark, "medications", rows))).collect()}
    assert set(got) == set(drugs) and float(got["refilled"].avg_gap_days) == 1.0
    for drug, patients in drugs.items():
        found = [plain_gaps(rx) for rx in patients]
        gaps = [g for _, some in found for g in some]
        r = got[drug]
        assert (r.covered_periods, r.gaps, r.interrupted) == (
            sum(n for n, _ in found), len(gaps), sum(g > 30 * day for g in gaps)), drug
        assert (r.avg_gap_days is None) == (not gaps)
        if gaps:
            assert abs(float(r.avg_gap_days) - sum(gaps) / len(gaps) / day) <= 0.05001


def test_medication_gaps_match_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        ok, why = same_rows(run_medication_gap_days(spark, data_dir), duck_views(data_dir),
                            expected_sql("medication_gap_days"))
        assert ok, f"{folder}: {why}"


def test_sequence_queries_use_partitioned_windows_and_no_pairs(spark, data_root):
    import contextlib
    import io

    from carespark.operators.utilization import run_medication_gap_days

    for run in (run_readmissions_within_30_days, run_medication_gap_days):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            run(spark, f"{data_root}/sf0.01").explain("formatted")
        plan = buf.getvalue()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "hashpartitioning(patient_id" in plan and "Python" not in plan
