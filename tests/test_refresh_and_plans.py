"""Refresh restarts, export gating, incremental refresh against a full rebuild, and plan shapes."""

import pytest
from pyspark.sql import functions as F

from carespark.plans import incremental, refresh
from carespark.sources import landing as L
from carespark.sources import schemas as S
from carespark.sources import warehouse as W
from carespark.sources.sinks import write_table
from carespark.sources.tables import RawTables


def write_landing(spark, data_dir, out, patients_filter=None):
    """Landing CSVs (text, upper-case headers, START/STOP/DATE) built from a folder of Parquet tables."""
    alias = {"start_time": "START", "stop_time": "STOP", "date_time": "DATE"}
    raw = RawTables(spark, data_dir)
    for t in S.LOAD_ORDER:
        df = raw.table(t)
        if t == "patients" and patients_filter is not None:
            df = patients_filter(df)
        df.select(*[F.col(c).cast("string").alias(alias.get(c, c.upper())) for c in S.columns(t)]).coalesce(1) \
            .write.mode("overwrite").option("header", True).option("escape", '"').csv(f"{out}/{t}.csv")
    return out


def test_loaded_and_built_tables_are_written_with_zstandard(spark, data_root, scratch):
    land = write_landing(spark, f"{data_root}/sf0.001", f"{scratch}/landing")
    L.load_tables(spark, land, scratch, "b1", table="patients")
    write_table(L.read_raw_table(spark, scratch, "patients"), f"{scratch}/marts/people", "v1")
    for table in (L.read_raw_table(spark, scratch, "patients"), W.read_latest(spark, f"{scratch}/marts/people")):
        assert table.count() and all(f.endswith(".zstd.parquet") for f in table.inputFiles())


class Stop(Exception):
    pass


def test_restarted_refresh_equals_one_uninterrupted_run(spark, data_root, scratch):
    land = write_landing(spark, f"{data_root}/sf0.001", f"{scratch}/landing",
                         lambda p: p.withColumn("gender", F.coalesce("gender", F.lit("F"))))
    once = {r.mart_name: tuple(r) for r in refresh.full_refresh(spark, f"{scratch}/a", "r1", land).collect()}

    def stop_after_marts(step):
        if step == "mart:encounter_trends":
            raise Stop(step)

    with pytest.raises(Stop):
        refresh.full_refresh(spark, f"{scratch}/b", "r1", land, on_step=stop_after_marts)
    resumed = {r.mart_name: tuple(r) for r in refresh.full_refresh(spark, f"{scratch}/b", "r1", land).collect()}
    assert resumed == once and all(v[2] and v[3] for v in once.values())
    for m, v in resumed.items():  # SQL users read the newest build through the marts namespace
        assert spark.table(f"marts.{m}").count() == v[1]
    src = RawTables(spark, f"{data_root}/sf0.001")
    for t in S.LOAD_ORDER:
        assert L.read_raw_table(spark, f"{scratch}/b", t).count() == src.table(t).count()
    for m in refresh.MARTS:
        a = spark.read.parquet(f"{scratch}/a/marts/{m}/v=r1")
        b = spark.read.parquet(f"{scratch}/b/marts/{m}/v=r1")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        assert W.latest_version(spark, f"{scratch}/b/exports/{m}") is not None


def test_failing_data_test_blocks_the_export(spark, data_root, scratch):
    land = write_landing(spark, f"{data_root}/sf0.001", f"{scratch}/landing",
                         lambda p: p.withColumn("gender", F.lit(None).cast("string")))
    out = refresh.full_refresh(spark, f"{scratch}/wh", "r1", land).collect()
    assert all(r.rows > 0 or r.mart_name == "monthly_volume_anomalies" for r in out)
    assert not any(r.tests_passed or r.exported for r in out)
    for m in refresh.MARTS:
        assert W.latest_version(spark, f"{scratch}/wh/exports/{m}") is None
        assert W.latest_version(spark, f"{scratch}/wh/marts/{m}") is not None  # marts are still replaced


def test_a_repeated_refresh_repeats_its_result_and_a_failing_one_withdraws_exports(spark, data_root, scratch):
    source, root = f"{data_root}/sf0.001", f"{scratch}/wh"
    good = write_landing(spark, source, f"{scratch}/good", lambda p: p.withColumn("gender", F.coalesce("gender", F.lit("F"))))
    bad = write_landing(spark, source, f"{scratch}/bad", lambda p: p.withColumn("gender", F.lit(None).cast("string")))
    first, second = ({tuple(r) for r in refresh.full_refresh(spark, root, run, good).collect()} for run in ("r9", "r10"))
    assert first == second and all(r[3] for r in first)
    raw = RawTables(spark, source)
    for t in S.LOAD_ORDER:
        assert L.raw_row_count(spark, root, t) == L.read_raw_table(spark, root, t).count() == raw.table(t).count()
    exports = f"{root}/exports/encounter_trends"
    assert W.latest_version(spark, exports).endswith("v=r10")
    refresh.full_refresh(spark, root, "r11", bad)
    assert W.latest_version(spark, exports) is None
    refresh.full_refresh(spark, root, "r12", good)
    assert W.latest_version(spark, exports).endswith("v=r12")


def test_incremental_refresh_equals_a_full_rebuild(spark, data_root):
    raw = RawTables(spark, f"{data_root}/sf0.01")
    before, arrived = {}, {}
    for t in ["patients", "encounters", "conditions", "medications", "payers"]:
        df = raw.table(t)
        if t == "payers":
            before[t] = df
            continue
        col = "birthdate" if t == "patients" else S.EVENT_TIME[t]
        cut = F.lit("2012-01-01" if t == "patients" else "2018-06-01").cast(dict(df.dtypes)[col])
        before[t], arrived[t] = df.where(F.col(col) < cut), df.where(~(F.col(col) < cut))
    old = {k: v.checkpoint(eager=True) for k, v in incremental.build_all_marts(incremental.TableSet(spark, before)).items()}
    refreshed, recomputed = incremental.refresh_marts(spark, before, arrived, old)
    rebuilt = incremental.build_all_marts(raw)
    for m, df in refreshed.items():
        want = rebuilt[m].select(*df.columns)
        assert df.exceptAll(want).count() == 0 and want.exceptAll(df).count() == 0, m
    assert recomputed["patient_demographics"].count() < refreshed["patient_demographics"].count()


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_facts_are_shuffled_once_to_their_patients_and_once_to_their_groups(spark, data_root):
    from carespark.operators import marts

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        for run in (marts.run_encounter_trends, marts.run_medication_utilization):
            plan = formatted(run(spark, f"{data_root}/sf0.001"))
            assert plan.count("Arguments: hashpartitioning(") == 3  # facts, patients and groups
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
