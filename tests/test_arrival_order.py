"""Arrival-order queries against plain Python loops over the same rows (made-up encounters)."""

import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from carespark.operators import file_order as FO
from carespark.operators.anomalies import iterative_cost_outliers
from helpers import money, rows_of, ts, uid


def made_up_encounters(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        day = 1 + i // 3 - (rnd.randint(40, 90) if rnd.random() < 0.08 else 0)  # some rows arrive late
        start = ts("2020-01-01T00:00:00").timestamp() + max(day, 0) * 86400 + rnd.randint(0, 86399)
        cls = rnd.choice(["a", "b", None]) if rnd.random() < 0.05 else rnd.choice(["a", "b"])
        cost = None if rnd.random() < 0.03 else round(rnd.gauss(100, 10) * (25 if rnd.random() < 0.03 else 1), 2)
        rows.append({
            "id": uid(i).upper() if i % 50 == 0 else uid(i), "patient": uid(1000 + i % 17),
            "start_time": ts("1970-01-01T00:00:00").fromtimestamp(start, tz=ts("2020-01-01T00:00:00").tzinfo),
            "encounterclass": cls, "description": rnd.choice(["x", "y"]),
            "total_claim_cost": money(abs(cost)) if cost is not None else None,
        })
    return rows


def in_order(spark, rows, folder, files=3, block_rows=16):
    """Write the rows as several files (names in arrival order) and read them back with positions."""
    per = math.ceil(len(rows) / files)
    for f in range(files):
        part = rows_of(spark, "encounters", rows[f * per:(f + 1) * per]).coalesce(1)
        part.write.mode("overwrite").parquet(f"{folder}/part{f}")
    df = spark.read.parquet(*[f"{folder}/part{f}" for f in range(files)]).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return FO.with_blocks(df, block_rows)


def test_late_audit_matches_a_loop(spark, scratch):
    rows = made_up_encounters(spark)
    got = {r.encounter_id: r for r in FO.late_encounter_audit(in_order(spark, rows, scratch)).collect()}
    newest, want = None, {}
    for pos, r in enumerate(rows, start=1):
        if newest is not None:
            late = (newest - r["start_time"]).total_seconds() / 3600
            if late > 30 * 24:
                want[r["id"].lower()] = (pos, late)
        newest = r["start_time"] if newest is None else max(newest, r["start_time"])
    assert set(got) == set(want) and len(want) > 5
    for k, (pos, late) in want.items():
        assert got[k].position == pos and abs(got[k].lateness_hours - late) < 1e-6


def test_restated_counts_match_a_loop(spark, scratch):
    rows = made_up_encounters(spark, seed=11)
    got = {(r.encounter_class, str(r.encounter_month)): (r.on_time_count, r.final_count)
           for r in FO.restate_monthly_counts(in_order(spark, rows, scratch)).collect()}
    newest, counts = None, {}
    for r in rows:
        late = newest is not None and (newest - r["start_time"]).total_seconds() > 30 * 86400
        key = (r["encounterclass"], r["start_time"].strftime("%Y-%m-01"))
        on, total = counts.get(key, (0, 0))
        counts[key] = (on + (0 if late else 1), total + 1)
        newest = r["start_time"] if newest is None else max(newest, r["start_time"])
    assert got == {k: v for k, v in counts.items() if v[0] != v[1]}


def loop_alerts(rows, z=3, min_n=10):
    seen, out = {}, {}
    for r in rows:
        key, c = (r["encounterclass"], r["description"]), r["total_claim_cost"]
        if key[0] is None or key[1] is None or c is None:
            continue
        x = int(c * 100)
        n, s, q = seen.get(key, (0, 0, 0))
        v = n * q - s * s
        if n >= min_n and v > 0 and (n * x - s) ** 2 * (n - 1) >= z * z * n * v:
            out[r["id"].lower()] = n
        seen[key] = (n + 1, s + x, q + x * x)
    return out


def test_cost_alerts_match_a_loop_across_blocks_and_files(spark, scratch):
    rows = made_up_encounters(spark, n=600, seed=3)
    got = {r.encounter_id: r.baseline_count for r in FO.cost_alerts(in_order(spark, rows, scratch)).collect()}
    want = loop_alerts(rows)
    assert got == want and len(want) > 3


def test_streamed_alerts_equal_the_batch_answer_after_a_restart(spark, scratch):
    from carespark.streaming import jobs as J

    rows = made_up_encounters(spark, n=600, seed=5)
    src = f"{scratch}/landing"
    per = 200
    for f in range(3):
        rows_of(spark, "encounters", rows[f * per:(f + 1) * per]).coalesce(1).write.mode("overwrite").parquet(
            f"{scratch}/tmp{f}")
    import glob
    import os
    import shutil

    os.makedirs(src)

    def arrive(f):
        """Copy file f into the landing folder with a later modification time than earlier files."""
        part = glob.glob(f"{scratch}/tmp{f}/part-*.parquet")[0]
        shutil.copy(part, f"{src}/encounters-{f}.parquet")
        os.utime(f"{src}/encounters-{f}.parquet", (1_700_000_000 + f * 60, 1_700_000_000 + f * 60))

    for f in range(2):  # two files arrive first
        arrive(f)
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    J.run_until_caught_up(J.alert_query(J.file_stream(spark, src, "encounters", max_files_per_trigger=1), out, chk))
    arrive(2)  # the last file arrives after a stop
    J.run_until_caught_up(J.alert_query(J.file_stream(spark, src, "encounters", max_files_per_trigger=1), out, chk))
    got = {r.encounter_id: r.baseline_count for r in J.alerts_result(spark, out).collect()}
    assert got == loop_alerts(rows)


def test_ingest_and_dedup_streams_survive_restarts_without_doubles(spark, scratch):
    from carespark.streaming import jobs as J
    import os

    rows = made_up_encounters(spark, n=120, seed=9)
    src = f"{scratch}/landing"
    os.makedirs(src)
    sink, chk = f"{scratch}/raw", f"{scratch}/chk"
    for f, chunk in enumerate([rows[:60], rows[40:120]]):  # overlapping batches repeat 20 ids
        df = rows_of(spark, "encounters", chunk).coalesce(1)
        df.write.mode("overwrite").parquet(f"{scratch}/f{f}")
        import glob
        import shutil

        shutil.copy(glob.glob(f"{scratch}/f{f}/part-*.parquet")[0], f"{src}/encounters-{f}.parquet")
        J.run_until_caught_up(J.ingest_encounters(J.file_stream(spark, src, "encounters"), sink, chk))
    J.run_until_caught_up(J.ingest_encounters(J.file_stream(spark, src, "encounters"), sink, chk))  # idle restart
    got = spark.read.parquet(sink)
    assert got.count() == 120 and got.select("encounter_id").distinct().count() == 120


def test_iterative_trimming_matches_a_loop(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(300):
        cost = round(rnd.gauss(100, 5), 2)
        if i % 37 == 0:
            cost *= 6
        if i % 53 == 0:
            cost *= 1.6
        rows.append({"id": uid(i), "patient": uid(1), "start_time": ts("2020-01-01T00:00:00"),
                     "encounterclass": "a", "description": "x" if i % 2 else "y", "total_claim_cost": money(cost)})
    got = {r.encounter_id: r.flagged_round for r in iterative_cost_outliers(rows_of(spark, "encounters", rows)).collect()}
    flagged, rnd_no = {}, 0
    while True:
        rnd_no += 1
        new = {}
        for g in ("x", "y"):
            pool = [r for r in rows if r["description"] == g and r["id"] not in flagged]
            xs = [int(r["total_claim_cost"] * 100) for r in pool]
            n, s, q = len(xs), sum(xs), sum(x * x for x in xs)
            v = n * q - s * s
            for r, x in zip(pool, xs):
                if n >= 10 and v > 0 and (n * x - s) ** 2 * (n - 1) >= 9 * n * v:
                    new[r["id"]] = rnd_no
        if not new or rnd_no >= 20:
            flagged.update(new)
            break
        flagged.update(new)
    assert got == flagged and max(flagged.values()) >= 2
    assert Decimal("0") is not None
