"""Made-up landing files of the further extracts, and landing values that don't fit their type."""

import os

import pytest

from carespark.sources import landing
from carespark.sources import schemas as S
from helpers import d, rows_of, ts, uid


def land(folder, table, header, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{table}.csv", "w", encoding="utf-8") as file:
        file.write("\n".join([header, *lines]) + "\n")


def parents(spark, root):
    rows = {
        "patients": [{"id": uid(1), "birthdate": d("1990-01-01")}],
        "encounters": [{"id": uid(2), "patient": uid(1), "start_time": ts("2020-01-01")}],
        "payers": [{"id": uid(3), "name": "p"}],
        "providers": [{"id": uid(4), "name": "d"}],
    }
    for table, found in rows.items():
        assert landing.load_batch(spark, landing.typed_batch(rows_of(spark, table, found), table), root, table, "0")["accepted"]


CLAIM = "Id,PATIENTID,PROVIDERID,SERVICEDATE,OUTSTANDING1,NOTE"


def test_headers_without_underscores_find_their_columns(spark, scratch):
    parents(spark, scratch)
    land(f"{scratch}/in", "claims", CLAIM, f"{uid(5).upper()},{uid(1)},,2020-01-02,1.50,dropped")
    land(f"{scratch}/in", "claims_transactions", "ID,CLAIMID,TYPE,AMOUNT", f"{uid(6)},{uid(5)},CHARGE,3", f"{uid(7)},,NA,")
    land(f"{scratch}/in", "careplans", "Id,START,PATIENT", f",2020-01-01,{uid(1)}", f",2020-01-01,{uid(1)}")
    loaded = landing.load_tables(spark, f"{scratch}/in", scratch, "1", levels=S.FURTHER_LEVELS)
    assert dict(map(tuple, loaded.collect())) == {
        "allergies": 0, "careplans": 2, "devices": 0, "payer_transitions": 0, "claims": 1, "claims_transactions": 2,
    }
    claim = landing.read_raw_table(spark, scratch, "claims").first()
    assert (claim.id, claim.patient_id, str(claim.service_date), str(claim.outstanding1)) == (uid(5), uid(1), "2020-01-02", "1.50")


@pytest.mark.parametrize(
    "fault, line",
    [
        ("bad_values", f"{uid(5)},{uid(1)},,2020,1,"), ("bad_values", f"{uid(5)}x,{uid(1)},,,,"), ("null_required", f"{uid(5)},,,,,"),
        ("key_violations", f"{uid(9)},{uid(1)},,,,"), ("orphans", f"{uid(5)},{uid(8)},,,,"), ("orphans", f"{uid(5)},{uid(1)},{uid(8)},,,"),
    ],
)
def test_one_bad_row_rejects_the_table_and_its_children(spark, scratch, fault, line):
    parents(spark, scratch)
    land(f"{scratch}/in", "claims", CLAIM, f"{uid(9)},{uid(1)},,,,", line)
    report = landing.load_batch(spark, landing.read_landing(spark, f"{scratch}/in", "claims"), scratch, "claims", "1")
    assert not report["accepted"] and report[fault] > 0
    land(f"{scratch}/in", "claims_transactions", "ID,CLAIM_ID", f"{uid(6)},{uid(9)}")
    report = landing.load_batch(spark, landing.read_landing(spark, f"{scratch}/in", "claims_transactions"), scratch, "claims_transactions", "1")
    assert report["orphans"] == 1 and not report["accepted"]


def test_type_profile_counts_unfit_values_of_every_column(spark, scratch):
    land(
        scratch, "encounters", "Id,START,STOP,PATIENT,BASE_ENCOUNTER_COST",
        f"{uid(1)},2020-01-01T10:00:00Z,unknown,{uid(1)},$5", f"{uid(1)[1:]},2020,,{uid(2).upper()},12345678901", ",,,,1.25",
    )
    found = {r.column_name: (r.values_checked, r.bad_values) for r in landing.check_landing_types(spark, scratch, ["encounters"]).collect()}
    assert found.pop("id") == (2, 1) and found.pop("start_time") == (2, 1) and found.pop("stop_time") == (1, 1)
    assert found.pop("patient") == (2, 0) and found.pop("base_encounter_cost") == (3, 2)
    assert set(found.values()) == {(0, 0)} and len(found) == 10
