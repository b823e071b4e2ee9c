"""Looking for one code in a clustered table reads only row groups that may hold it."""

from pyspark.sql import functions as F

from carespark.sources.sinks import write_clustered


def rows_scanned(df) -> int:
    """Rows that the file scan of ``df`` passes on."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().nonEmpty():
        plan = plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_row_groups_without_a_code_are_skipped(spark, scratch):
    rows = 200_000
    facts = spark.range(rows).select(
        F.lpad(F.col("id").cast("string"), 9, "0").alias("patient"),
        F.to_date(F.lit("2020-05-01")).alias("start_time"),
        # Nearly all codes differ and come in no order, as free codes of many sources do.
        F.sha2(F.col("id").cast("string"), 256).alias("code"),
    )
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        scanned = {}
        for codes in ((), ("code",)):
            path = write_clustered(facts.repartition(8), f"{scratch}/{len(codes)}", "1", "start_time", "patient", codes)
            sought = spark.read.parquet(path).where(F.col("code") == F.sha2(F.lit("12345"), 256))
            scanned[codes] = rows_scanned(sought.select("patient"))
            assert [r.patient for r in sought.collect()] == ["000012345"]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert scanned[()] == rows and scanned[("code",)] <= rows / 4
