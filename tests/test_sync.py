from collections import Counter

from carespark.sources import sync
from carespark.sources.landing import accepted_batches, read_raw_table
from helpers import d, money, rows_of, ts, uid


def encounter(n, cost, patient=1):
    return {"id": uid(n), "patient": uid(patient), "start_time": ts("2020-01-01"), "total_claim_cost": money(cost)}


def condition(n, code):
    return {"patient": uid(n), "start_time": d("2020-01-01"), "code": code}


def test_sync_makes_tables_equal_to_the_extract_and_repeats_change_nothing(spark, scratch):
    old = {
        "encounters": rows_of(spark, "encounters", [encounter(n, 1) for n in (1, 2, 3)] + [encounter(4, None)]),
        "conditions": rows_of(spark, "conditions", [condition(1, "a")] * 3 + [condition(1, "b"), condition(1, None)]),
    }
    new = {
        "encounters": rows_of(spark, "encounters", [encounter(2, 1), encounter(3, 2), encounter(4, 0), encounter(5, 1), encounter(6, 1)]),
        "conditions": rows_of(spark, "conditions", [condition(1, "a")] * 2 + [condition(1, "b")] * 2 + [condition(1, None), condition(2, "a")]),
    }
    counts = lambda df: {r.table_name: tuple(r)[1:] for r in df.collect()}
    assert counts(sync.sync_tables(spark, old, scratch, "1")) == {"encounters": (4, 0, 0, 0), "conditions": (5, 0, 0, 0)}
    assert counts(sync.sync_tables(spark, new, scratch, "2")) == {"encounters": (2, 2, 1, 1), "conditions": (2, 0, 1, 4)}
    for table, rows in new.items():
        assert Counter(read_raw_table(spark, scratch, table).collect()) == Counter(rows.collect())
    assert counts(sync.sync_tables(spark, new, scratch, "3")) == {"encounters": (0, 0, 0, 5), "conditions": (0, 0, 0, 6)}
    assert accepted_batches(spark, scratch, "encounters") == ["2"]


def test_nulls_in_different_columns_differ(spark):
    old = rows_of(spark, "conditions", [{"patient": uid(1), "start_time": d("2020-01-01"), "code": "x"}])
    new = rows_of(spark, "conditions", [{"patient": uid(1), "start_time": d("2020-01-01"), "description": "x"}])
    assert tuple(sync.changes(old, new, None).first()) == (1, 0, 1, 0)
