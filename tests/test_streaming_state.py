"""Stateful streams fed in two files with a stop between them end equal to the batch answer."""

import glob
import os
import shutil

import pytest

from pyspark.sql import functions as F
from carespark.sources import warehouse as W
from carespark.streaming import jobs as J
from helpers import money, rows_of, ts, uid


def land(spark, rows, table, src, scratch, n):
    df = rows_of(spark, table, rows).coalesce(1)
    df.write.mode("overwrite").parquet(f"{scratch}/tmp{n}")
    target = f"{src}/{table}-{n}.parquet"
    shutil.copy(glob.glob(f"{scratch}/tmp{n}/part-*.parquet")[0], target)
    os.utime(target, (1_700_000_000 + n * 60, 1_700_000_000 + n * 60))


def test_monthly_count_stream_equals_batch_after_a_restart(spark, scratch):
    rows = [{"id": uid(i), "patient": uid(100 + i % 7).upper() if i % 5 == 0 else uid(100 + i % 7),
             "start_time": ts(f"2020-0{1 + i % 3}-1{i % 9}T10:00:00"),
             "encounterclass": None if i % 11 == 0 else ("a" if i % 2 else "b"),
             "total_claim_cost": None} for i in range(60)]
    src, out, chk = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/chk"
    os.makedirs(src)
    land(spark, rows[:25], "encounters", src, scratch, 0)
    for q in J.monthly_count_queries(J.file_stream(spark, src, "encounters"), out, chk):
        J.run_until_caught_up(q)
    land(spark, rows[25:], "encounters", src, scratch, 1)
    for q in J.monthly_count_queries(J.file_stream(spark, src, "encounters"), out, chk):
        J.run_until_caught_up(q)
    got = sorted(map(tuple, J.monthly_counts_result(spark, out).collect()), key=repr)
    want = {}
    for r in rows:
        key = (r["encounterclass"], r["start_time"].date().replace(day=1))
        n, pats = want.get(key, (0, set()))
        want[key] = (n + 1, pats | {r["patient"].lower()})
    assert got == sorted(((k[0], k[1], n, len(p), None) for k, (n, p) in want.items()), key=repr)


def test_trends_stream_equals_the_batch_mart_after_a_restart(spark, data_root, scratch):
    from carespark.operators.marts import encounter_trends, patient_bands
    from carespark.operators.staging import stage_encounters, stage_patients
    from carespark.sources.tables import RawTables

    raw = RawTables(spark, f"{data_root}/sf0.001")
    rows = [r.asDict() for r in raw.encounters.collect()]
    src, out, chk = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/chk"
    os.makedirs(src)
    bands = patient_bands(stage_patients(raw.patients))
    half = len(rows) // 2
    land(spark, rows[:half], "encounters", src, scratch, 0)
    for q in J.trend_queries(J.file_stream(spark, src, "encounters"), bands, raw.payers, out, chk):
        J.run_until_caught_up(q)
    land(spark, rows[half:], "encounters", src, scratch, 1)
    for q in J.trend_queries(J.file_stream(spark, src, "encounters"), bands, raw.payers, out, chk):
        J.run_until_caught_up(q)
    got = J.trends_result(spark, out)
    want = encounter_trends(stage_encounters(raw.encounters), bands, raw.payers).select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streams_read_tables_of_part_files(spark, data_root, scratch):
    from carespark.streaming import jobs

    rows = spark.read.parquet(f"{data_root}/sf0.001/encounters.parquet")
    rows.repartition(5).write.parquet(f"{scratch}/encounters.parquet")
    for folder in (scratch, f"{data_root}/sf0.001"):
        stream = jobs.file_stream(spark, folder, "encounters")
        name = "read_" + folder.replace("/", "_").replace("-", "_").replace(".", "_")
        jobs.run_until_caught_up(
            stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        )
        assert spark.table(name).count() == rows.count()


def test_claim_balances_are_the_same_for_any_batches_and_restarts(spark, scratch, monkeypatch):
    # Made-up transactions, with late, repeated and overpaid ones and some without a claim or amount.
    kinds = [("CHARGE", "amount"), ("PAYMENT", "payments"), ("ADJUSTMENT", "adjustments"), ("TRANSFERIN", "amount"), ("charge", "amount")]
    rows = []
    for i in range(90):
        kind, column = kinds[i * 7 % 5]
        claim = None if i % 17 == 0 else uid(i % 6).upper() if i % 4 == 0 else uid(i % 6)
        rows.append({"id": uid(i), "claim_id": claim, "type": kind, column: None if i % 13 == 0 else money(i)})
    want = {}
    for r in rows:
        if r["claim_id"]:
            sums = want.setdefault(r["claim_id"].lower(), [0, 0, 0, 0])
            sums[0] += 1
            for k, (kind, column) in enumerate(kinds[:3], 1):
                sums[k] += (r.get(column) or 0) if r["type"] == kind else 0
    want = sorted((c, n, a, b, e, a - b - e) for c, (n, a, b, e) in want.items())
    for cuts in ([0, 90], [0, 1, 30, 31, 90]):
        base = f"{scratch}/{len(cuts)}"
        os.makedirs(f"{base}/in")

        def run():
            stream = J.file_stream(spark, f"{base}/in", "claims_transactions", max_files_per_trigger=1)
            J.run_until_caught_up(J.claim_balance_query(stream, f"{base}/out", f"{base}/chk"))

        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            land(spark, rows[a:b], "claims_transactions", f"{base}/in", base, k)
            if k == 2:  # the batch is merged, but the stream stops before it notes that
                with monkeypatch.context() as broken:
                    merge = J.MergedTable.merge

                    def stop(self, df, batch_id):
                        merge(self, df, batch_id)
                        raise RuntimeError("stopped")

                    broken.setattr(J.MergedTable, "merge", stop)
                    with pytest.raises(Exception):
                        run()
            run()
        assert sorted(map(tuple, J.claim_balances(spark, f"{base}/out").collect())) == want


def test_a_merge_writes_only_the_buckets_it_touches(spark, scratch):
    table = J.claim_sums(spark, scratch)
    row = lambda claim: (claim, 1, money(5), money(0), money(0))
    table.merge(spark.createDataFrame([row(str(i)) for i in range(500)], table.schema), 0)
    table.merge(spark.createDataFrame([row("7")], table.schema), 1)
    assert len(glob.glob(f"{scratch}/v=*1/bucket=*")) == 1 < len(glob.glob(f"{scratch}/v=*0/bucket=*"))
    assert {r.claim_id: r.transaction_count for r in table.read().collect()} == {str(i): 1 + (i == 7) for i in range(500)}
