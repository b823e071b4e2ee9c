"""Calendar, rounding and exact-threshold expressions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carespark.functions import expr as X


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "birth,end,years",
    [
        ("2000-02-29", "2018-02-28", 17),
        ("2000-02-29", "2018-03-01", 18),
        ("2000-02-29", "2020-02-29", 20),
        ("1990-06-15", "2025-06-14", 34),
        ("1990-06-15", "2025-06-15", 35),
        ("2024-12-31", "2025-01-01", 0),
    ],
)
def test_completed_years_follow_the_calendar(spark, birth, end, years):
    assert one(spark, X.completed_years(F.lit(birth).cast("date"), F.lit(end).cast("date"))) == years


@pytest.mark.parametrize(
    "age,mart,report",
    [(0, "0–17", "0-17"), (17, "0–17", "0-17"), (18, "18–34", "18-34"), (34, "18–34", "18-34"),
     (35, "35–49", "35-49"), (64, "50–64", "50-64"), (65, "65–74", "65-74"), (75, "75+", "75+"), (120, "75+", "75+")],
)
def test_age_bands_and_their_two_label_styles(spark, age, mart, report):
    assert one(spark, X.age_band(F.lit(age))) == mart
    assert one(spark, X.age_band(F.lit(age), X.REPORT_AGE_BANDS)) == report


@pytest.mark.parametrize(
    "num,den,places,expected",
    [
        (385, 1000, 2, "0.39"),       # a true tie rounds away from zero
        (-385, 1000, 2, "-0.39"),
        (384999999, 1000000000, 2, "0.38"),  # just below a tie is not rounded twice
        (1, 3, 4, "0.3333"),
        (2, 3, 1, "0.7"),
        (10000, 20001, 2, "0.50"),
        (5, 0, 2, None),
    ],
)
def test_round_div_is_exact_half_away_from_zero(spark, num, den, places, expected):
    got = one(spark, X.round_div(F.lit(num), F.lit(den), places))
    assert (None if got is None else str(got)) == expected


def test_exact_mean_of_many_small_values_is_not_rounded_early(spark):
    df = spark.createDataFrame([(Decimal("100.00"),)] + [(Decimal("0.00"),)] * 20000, "x decimal(10,2)")
    assert df.agg(X.exact_mean("x", 2).alias("m")).first()["m"] == Decimal("0.00")


def test_deviation_test_flags_values_exactly_on_the_threshold(spark):
    # Baseline 0, 0, ..., 0, 10 (n=11): the value placed exactly at z sample deviations.
    import math

    base = [0] * 10 + [10]
    n, s, q = len(base), sum(base), sum(v * v for v in base)
    sd = math.sqrt((n * q - s * s) / (n * (n - 1)))
    mean = s / n
    # Pick z so that x = 20 sits exactly at z deviations: z^2 = (n*x - s)^2 (n-1) / (n V).
    x = 20
    v = n * q - s * s
    z2 = Decimal((n * x - s) ** 2 * (n - 1)) / Decimal(n * v)
    z = float(z2.sqrt())
    cols = [F.lit(Decimal(c)).cast("decimal(38,0)") for c in (x, n, s, q)]
    spread, flag, score = X.exact_deviation_test(cols[0], F.lit(n), cols[2], cols[3], z)
    assert one(spark, spread) is True
    assert abs(one(spark, score) - (x - mean) / sd) < 1e-9
    exact = X.exact_deviation_test(cols[0], F.lit(n), cols[2], cols[3], 3.0)[1]
    assert one(spark, exact) == ((n * x - s) ** 2 * (n - 1) >= 9 * n * v)


@pytest.mark.parametrize(
    "text,ok",
    [(" 98.6 ", True), ("1e2", True), ("-.5", True), ("5.", True), ("72.5", True), ("", False), ("abc", False),
     ("NaN", False), ("<5", False), ("n/a", False), ("1e", False), ("\t1", False)],
)
def test_number_text(spark, text, ok):
    assert one(spark, X.is_number_text(F.lit(text))) is ok


def test_number_value_reads_exponents_and_spaces(spark):
    assert one(spark, X.number_value(F.lit(" 1e2 "))) == Decimal("100.0000000000")
    assert one(spark, X.number_value(F.lit("abc"))) is None


@pytest.mark.parametrize(
    "text,canonical",
    [("0a1b2c3d-0000-4000-8000-00000000abcd", True), ("0A1B2C3D-0000-4000-8000-00000000ABCD", False),
     ("0a1b2c3d00004000800000000000abcd", False), ("", False)],
)
def test_canonical_uuid(spark, text, canonical):
    assert one(spark, X.is_canonical_uuid(F.lit(text))) is canonical


def test_utc_month_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        t = F.lit("2024-03-01 02:00:00+00:00").cast("timestamp")
        assert str(one(spark, X.utc_month(t))) == "2024-03-01"
        assert one(spark, X.utc_year(F.lit("2025-01-01 01:00:00+00:00").cast("timestamp"))) == 2025
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_deviation_test_is_exact_for_small_and_very_large_groups(spark):
    import random
    from fractions import Fraction

    from pyspark.sql import functions as F

    from carespark.functions import expr as X

    rng, rows = random.Random(1), []
    for _ in range(2000):
        values = [rng.randrange(12) for _ in range(rng.randint(2, 8))]
        rows.append((rng.randrange(-20, 30), len(values), sum(values), sum(v * v for v in values)))
    n, mean, spread = 10**9, 50_000, 10_000  # moments of a billion costs around the exact threshold
    edge = (n, n * mean, n * mean**2 + (n - 1) * spread**2)
    rows += [(mean + k, *edge) for k in (3 * spread - 1, 3 * spread, 3 * spread + 1, -3 * spread, 1 - 3 * spread)]
    data = spark.createDataFrame([tuple(map(str, r)) for r in rows], "x string, n string, s string, q string")
    for z in (2.0, 2.5, 3.0):
        spread_col, flag, _ = X.exact_deviation_test(*(F.col(c).cast("decimal(38,0)") for c in "xnsq"), z)
        found = data.select(F.coalesce(spread_col & flag, F.lit(False))).collect()
        for (x, n, s, q), (got,) in zip(rows, found):
            v = n * q - s * s
            assert got == (v > 0 and Fraction((n * x - s) ** 2 * (n - 1)) >= Fraction(z) ** 2 * n * v), (x, n, s, q, z)


def test_id_keys_are_short_and_tell_ids_apart(spark):
    uuid = "0a1b2c3d-0000-4fff-8000-00000000000f"
    ids = [uuid, uuid.replace("-", ""), "0a1b2c3-d0000-4fff-8000-00000000000f", uuid + "\n", "sixteen letters!", "", "é", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", X.id_key("id").alias("key"))
    found = rows.select("id", "key", X.id_text("key").alias("again")).collect()
    assert all(r.again == r.id for r in found) and len({r.key and bytes(r.key) for r in found}) == len(ids)
    assert [len(r.key) == 16 for r in found[:-1]] == [True] + [False] * 6 and found[-1].key is None
