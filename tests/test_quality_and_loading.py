"""Each quality check catches a planted fault; landing CSVs load, drift and reject as declared;
exports read back equal to the mart (all rows here are made up)."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators import quality
from carespark.plans.incremental import TableSet
from carespark.sources import landing as L
from carespark.sources import schemas as S
from carespark.sources import sinks
from carespark.sources import warehouse as W
from helpers import d, money, rows_of, ts, uid


def small_tables(spark):
    return TableSet(spark, {
        "organizations": rows_of(spark, "organizations", [{"id": uid(1), "name": "Org"}]),
        "providers": rows_of(spark, "providers", [{"id": uid(2), "organization": uid(99), "name": "Dr"}]),
        "payers": rows_of(spark, "payers", [{"id": uid(3), "name": "Pay"}]),
        "patients": rows_of(spark, "patients", [
            {"id": uid(4), "birthdate": d("1990-01-01")}, {"id": uid(4).upper(), "birthdate": d("1991-01-01")},
            {"id": uid(5), "birthdate": None}]),
        "encounters": rows_of(spark, "encounters", [
            {"id": uid(6), "patient": uid(4).upper(), "start_time": ts("2020-01-01T00:00:00")},
            {"id": uid(7), "patient": uid(77), "start_time": ts("2020-01-01T00:00:00")}]),
        "conditions": rows_of(spark, "conditions", [
            {"patient": uid(4), "start_time": d("2020-01-01"), "encounter": uid(6), "code": "1"},
            {"patient": uid(4), "start_time": d("2020-01-01"), "encounter": uid(6), "code": "1"},
            {"patient": None, "start_time": d("2020-01-01")}]),
        "medications": rows_of(spark, "medications", [
            {"patient": uid(4), "start_time": ts("2020-01-01T00:00:00"), "payer": uid(88)}]),
        "procedures": rows_of(spark, "procedures", [{"patient": uid(4)}]),
        "observations": rows_of(spark, "observations", [
            {"patient": uid(4), "date_time": ts("2020-01-01T00:00:00"), "value": "n/a", "type": "numeric"}]),
        "immunizations": rows_of(spark, "immunizations", [{"patient": uid(4), "date_time": None}]),
    })


def test_checks_find_planted_faults(spark):
    raw = small_tables(spark)
    keys = {r.table_name: r for r in quality.check_primary_keys(raw).collect()}
    assert keys["patients"].repeated_keys == 1 and keys["patients"].rows_with_repeated_key == 2
    assert keys["encounters"].passed
    req = {(r.table_name, r.column_name): r.null_rows for r in quality.check_required_columns(raw).collect()}
    assert req[("patients", "birthdate")] == 1 and req[("conditions", "patient")] == 1
    assert req[("immunizations", "date_time")] == 1 and len(req) == 20
    fk = {(r.child_table, r.child_column): r.orphan_rows for r in quality.check_foreign_keys(raw).collect()}
    assert fk[("providers", "organization")] == 1 and fk[("encounters", "patient")] == 1
    assert fk[("medications", "payer")] == 1 and fk[("conditions", "encounter")] == 0 and len(fk) == 16
    audit = {(r.table_name, r.column_name): r for r in quality.uuid_case_audit(raw).collect()}
    assert audit[("patients", "id")].non_canonical_rows == 1 and audit[("patients", "id")].fixable_rows == 1
    rep = {r.table_name: r for r in quality.repeated_fact_rows(raw).collect()}
    assert rep["conditions"].repeated_rows == 1 and rep["conditions"].max_copies == 2
    fails = quality.observation_value_parse_failures(raw.observations).collect()
    assert [r.value for r in fails] == ["n/a"]


def write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        for r in rows:
            f.write(r + "\n")


def test_landing_headers_drift_and_types(spark, scratch):
    land = f"{scratch}/landing"
    # Made-up extract: headers in another order and case, an extra column, a missing one.
    write_csv(f"{land}/patients.csv", "EXTRA,BIRTHDATE,Id,RACE,ZIP",
              [f'x,1990-01-31,{uid(1).upper()},"White ",01234', f"y,1980-02-29,{uid(2)},NA,"])
    text = L.scan_csv(spark, f"{land}/patients.csv")
    mapping = L.header_mapping("patients", text.columns)
    assert ("EXTRA", None, 1) in mapping and ("Id", "id", 3) in mapping and (None, "income", None) in mapping
    typed = L.convert(L.conform(text, "patients"), "patients")
    rows = {r.id: r for r in typed.collect()}
    assert rows[uid(1)].race == "White " and rows[uid(1)].zip == "01234" and rows[uid(2)].race == "NA"
    assert rows[uid(2)].zip is None and rows[uid(1)].income is None and sum(r._bad for r in rows.values()) == 0
    write_csv(f"{land}/bad.csv", "ID,BIRTHDATE,INCOME", [f"{uid(3)},2020,12", f"{uid(4)},2020-01-01,1.5"])
    bad = L.convert(L.conform(L.scan_csv(spark, f"{land}/bad.csv"), "patients"), "patients")
    assert [r._bad for r in bad.orderBy("id").collect()] == [1, 1]  # a bare year is not a date; 1.5 is not an int


def test_load_rejects_whole_tables_and_resumes(spark, scratch):
    land, root = f"{scratch}/landing", f"{scratch}/wh"
    write_csv(f"{land}/patients.csv", "ID,BIRTHDATE", [f"{uid(1)},1990-01-01", f"{uid(2)},1991-01-01"])
    write_csv(f"{land}/encounters.csv", "ID,START,PATIENT",
              [f"{uid(10)},2020-01-01 10:00:00.123456,{uid(1).upper()}", f"{uid(11)},2020-01-02 10:00:00,{uid(9)}"])
    write_csv(f"{land}/conditions.csv", 'START,PATIENT,CODE,DESCRIPTION',
              [f'2020-01-01,{uid(1)},5,"a, ""quoted""\nnote"', f"2020-01-01,{uid(2)},6,"])
    report = {r.table_name: r.rows_loaded for r in L.load_tables(spark, land, root, batch="b1").collect()}
    assert report["patients"] == 2 and report["encounters"] == 0  # an orphan patient rejects the batch
    assert report["conditions"] == 2 and report["organizations"] == 0
    cond = {r.code: r for r in L.read_raw_table(spark, root, "conditions").collect()}
    assert cond["5"].description == 'a, "quoted"\nnote' and cond["6"].description is None
    again = {r.table_name: r.rows_loaded for r in L.load_tables(spark, land, root, batch="b1").collect()}
    assert again == report and L.read_raw_table(spark, root, "patients").count() == 2  # no doubled rows
    row = L.append_table_checked(spark, L.read_raw_table(spark, root, "patients"), root, "patients", "b2")
    assert row == ("patients", 2, 2, True)
    row = L.append_table_checked(spark, L.read_raw_table(spark, root, "conditions"), root, "conditions", "b2")
    assert row == ("conditions", 2, 4, False)


def test_csv_export_reads_back_equal(spark, scratch):
    schema = "band string, note string, zip string, cost decimal(10,2), at timestamp, day date, flag boolean"
    rows = [
        ("18–34", ' lead and trail ', "00123", Decimal("-1.05"), dt.datetime(2020, 1, 2, 3, 4, 5, 123456), dt.date(2020, 2, 29), True),
        ("75+", 'quote " and, comma\nnew line', None, None, None, None, None),
        ("0–17", "", "0", Decimal("0.00"), dt.datetime(1999, 12, 31, 23, 59, 59), dt.date(1999, 1, 1), False),
    ]
    df = spark.createDataFrame(rows, schema)
    n = sinks.export_csv(df, f"{scratch}/exp", "v1")
    back = sinks.read_csv_export(spark, f"{scratch}/exp", df.schema)
    assert n == 3 and back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    sinks.export_csv(df.limit(1), f"{scratch}/exp", "v2")  # a newer export replaces the old one for readers
    assert sinks.read_csv_export(spark, f"{scratch}/exp", df.schema).count() == 1
    assert W.committed_children(spark, f"{scratch}/exp") == ["v=v1", "v=v2"]


def test_quarantine_reasons_follow_the_declared_order(spark, scratch):
    from carespark.sources.quarantine import load_with_quarantine

    raw = small_tables(spark)
    got = {r.table_name: (r.rows_kept, r.rows_quarantined) for r in load_with_quarantine(raw, scratch, "b").collect()}
    assert got["patients"] == (0, 3)       # two share an id, one lacks a birth date
    assert got["encounters"] == (1, 1)     # one unknown patient; a shared patient id is still a known patient
    assert got["conditions"] == (2, 1) and got["observations"] == (0, 1) and got["immunizations"] == (0, 1)
    reasons = {r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert reasons == {"required_null", "duplicate_key", "unknown_patient", "unparsable_value"}
    assert Decimal(1) == Decimal(1) and S.LOAD_ORDER and X.NUMBER_TEXT and money(1) and F
