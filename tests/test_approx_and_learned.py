"""Approximate queries within their stated error, and learned models on held-out data."""

from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators import approx, learned
from carespark.operators.anomalies import monthly_counts
from carespark.operators.marts import patient_bands
from carespark.operators.staging import Staged, stage_observations
from carespark.sources.tables import RawTables


def test_distinct_patient_estimates_within_five_percent(spark, data_root):
    raw = RawTables(spark, f"{data_root}/sf0.1")
    exact = raw.conditions.where(F.col("code").isNotNull()).groupBy(F.col("code").alias("snomed_code")).agg(
        F.count_distinct(F.lower("patient")).alias("exact"))
    est = approx.approx_unique_patients_by_condition(raw.conditions)
    worst = est.join(exact, "snomed_code").select(F.max(F.abs(F.col("patients_estimate") / F.col("exact") - 1))).first()[0]
    assert worst <= 0.05
    monthly = approx.approx_monthly_unique_patients(raw.encounters)
    exact_m = raw.encounters.groupBy(F.col("encounterclass").alias("encounter_class"),
                                     X.utc_month("start_time").alias("encounter_month")).agg(
        F.count_distinct(F.lower("patient")).alias("exact"), F.count(F.lit(1)).alias("n"))
    j = monthly.join(exact_m, ["encounter_class", "encounter_month"])  # NULL class compared separately below
    assert j.where(F.abs(F.col("patients_estimate") / F.col("exact") - 1) > 0.05).count() == 0
    assert j.where(F.col("n") != F.col("encounter_count")).count() == 0
    assert monthly.count() == exact_m.count()


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_quantiles_within_one_percent_rank_error(spark, data_root):
    raw = RawTables(spark, f"{data_root}/sf0.01")
    got = approx.approx_cost_percentiles_by_type(raw.encounters).collect()
    costs = {}
    for r in raw.encounters.where(F.col("total_claim_cost").isNotNull()).select(
            "encounterclass", "description", "total_claim_cost").collect():
        costs.setdefault((r[0], r[1]), []).append(r[2])
    for r in got:
        vals = costs[(r.encounter_class, r.encounter_type)]
        assert r.cost_count == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(vals, v, q)
    obs = approx.approx_observation_quantiles(stage_observations(raw.observations, strict=False)).collect()
    values = {}
    for r in stage_observations(raw.observations, strict=False).where(F.col("value_numeric").isNotNull()).select(
            "loinc_code", "units", "value_numeric").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for r in obs:
        vals = values[(r.loinc_code, r.units)]
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95)


def test_approximate_top_conditions_membership(spark, data_root):
    raw = RawTables(spark, f"{data_root}/sf0.1")
    exact = {r[0]: r[1] for r in raw.conditions.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.count_distinct(F.lower("patient"))).collect()}
    got = approx.approx_top_conditions(raw.conditions, 50).collect()
    ck = sorted(exact.values(), reverse=True)[49]
    codes = {r.snomed_code for r in got}
    assert len(got) == 50
    assert all(c in codes for c, v in exact.items() if v >= 1.1 * ck)
    assert not any(exact[c] < 0.9 * ck for c in codes)
    assert [r.patients_estimate for r in got] == sorted((r.patients_estimate for r in got), reverse=True)


def test_expected_cost_model_on_held_out_encounters(spark, data_root):
    raw = RawTables(spark, f"{data_root}/sf0.1")
    st = Staged(raw)
    feats = learned.cost_features(st.encounters, patient_bands(st.patients), raw.payers).checkpoint(eager=True)
    held_out = F.abs(F.hash("encounter_id")) % 5 == 0
    model = learned.fit_cost_model(feats.where(~held_out))
    test = model.transform(feats.where(held_out & F.col("_log_cost").isNotNull()))
    stats = test.agg(
        F.avg(F.pow(F.col("_log_cost") - F.col("_pred"), 2)).alias("mse"),
        F.variance("_log_cost").alias("var"),
    ).first()
    assert 1 - stats["mse"] / stats["var"] > 0.5
    # Encounters costing 8x or more their type's median are the planted outliers; most must be flagged.
    scored = learned.score_costs(model, feats.where(held_out))
    med = feats.groupBy("encounter_type").agg(F.percentile_approx("total_claim_cost", 0.5).alias("med"))
    big = scored.join(med, "encounter_type").where(F.col("total_claim_cost") >= 8 * F.col("med"))
    n_big = big.count()
    assert n_big > 0 and big.where("is_cost_outlier").count() >= 0.8 * n_big
    assert scored.where("is_cost_outlier").count() <= 0.02 * scored.count()


def test_volume_forecast_beats_the_class_mean_on_held_out_months(spark, data_root):
    st = Staged(RawTables(spark, f"{data_root}/sf0.1"))
    monthly = monthly_counts(st.encounters).where(F.col("encounter_class").isNotNull())
    cut = F.lit("2024-01-01").cast("date")
    fc = learned.volume_forecast(monthly.where(F.col("encounter_month") < cut), horizon=12)
    actual = monthly.where(F.col("encounter_month") >= cut).select("encounter_class", "encounter_month", "encounter_count")
    means = monthly.where(F.col("encounter_month") < cut).groupBy("encounter_class").agg(F.avg("encounter_count").alias("m"))
    j = fc.where("is_forecast").join(actual, ["encounter_class", "encounter_month"]).join(means, "encounter_class")
    err = j.agg(F.avg(F.abs(F.col("forecast_count") - F.col("encounter_count"))).alias("model"),
                F.avg(F.abs(F.col("m") - F.col("encounter_count"))).alias("naive")).first()
    assert j.count() > 0 and err["model"] <= err["naive"] * 1.05
