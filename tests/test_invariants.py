"""Results do not depend on partitioning; headers match by name; type checks list bad values."""

from carespark.operators import anomalies, marts
from carespark.sources import landing as L


def test_marts_are_the_same_for_any_number_of_partitions(spark, data_root):
    d = f"{data_root}/odd"
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append([
                sorted(map(tuple, marts.run_encounter_trends(spark, d).collect()), key=repr),
                sorted(map(tuple, anomalies.run_encounter_cost_anomalies(spark, d).collect()), key=repr),
            ])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_headers_match_by_name_and_alias(spark):
    mapping = L.header_mapping("encounters", ["Id", "TOTALCLAIMCOST", "TOTAL_CLAIM_COST", "START", "NOTE"])
    assert ("TOTALCLAIMCOST", None, 2) in mapping and ("START", "start_time", 4) in mapping
    assert ("TOTAL_CLAIM_COST", "total_claim_cost", 3) in mapping
    assert ("NOTE", None, 5) in mapping and (None, "patient", None) in mapping


def test_type_check_lists_values_that_do_not_convert(spark):
    # Made-up landing text with a bare year, a fraction in an integer column and an overflowing amount.
    text = spark.createDataFrame(
        [
            ("a", "2020", "1.5", "12345678901234.00", "F"),
            ("00000000-0000-4000-8000-00000000000A", "2020-01-31", "7", "1.00", "FM"),
            ("00000000-0000-4000-8000-00000000000b\n", "2020-01-31", "7", "98.6\n", "M"),
        ],
        "id string, birthdate string, income string, healthcare_expenses string, gender string",
    )
    bad = {(r.column_name, r.value) for r in L.check_types(L.conform(text, "patients"), "patients").collect()}
    assert bad == {
        ("id", "a"), ("birthdate", "2020"), ("income", "1.5"), ("healthcare_expenses", "12345678901234.00"),
        ("gender", "FM"), ("id", "00000000-0000-4000-8000-00000000000b\n"), ("healthcare_expenses", "98.6\n"),
    }


def test_rates_do_not_read_patients(spark, data_root):
    from carespark.operators import review

    plan = review.run_cost_anomaly_rate(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "encounters.parquet" in plan and "patients.parquet" not in plan
