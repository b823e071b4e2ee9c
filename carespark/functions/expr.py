"""Column expressions for ids, calendar arithmetic, exact means and exact outlier tests.

All of these are built-in Spark expressions, so they stay inside whole-stage
codegen. Money is decimal throughout: averages are ``sum / count`` over decimals
(Spark's ``avg`` of a decimal rounds to 6 places first), and outlier flags are
decided on exact integer moments rather than on a floating-point deviation.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Age bands used by the marts: the labels use an en dash (U+2013).
MART_AGE_BANDS = ["0–17", "18–34", "35–49", "50–64", "65–74", "75+"]
# Age bands used by the living-population report: the labels use an ASCII hyphen.
REPORT_AGE_BANDS = ["0-17", "18-34", "35-49", "50-64", "65-74", "75+"]
# Lower bounds (exclusive upper bound of the previous band) of the age bands.
AGE_BAND_CUTS = [18, 35, 50, 65, 75]

# Canonical UUID text: 8-4-4-4-12 lower-case hex digits joined by hyphens.
CANONICAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# A decimal number as text: optional spaces, optional sign, digits with an
# optional fraction (or a point and digits), optional exponent, optional spaces.
NUMBER_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

DEFAULT_AS_OF = _dt.date(2025, 1, 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_lit(as_of: _dt.date | str | None) -> Column:
    """The reference date of age calculations; a literal, so results are repeatable."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def lower_id(c: str | Column) -> Column:
    """UUID text compared as a UUID: letter case does not matter."""
    return F.lower(col(c))


CANONICAL_UUID = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def id_key(c: str | Column) -> Column:
    """A lower-cased id as bytes that are equal where the texts are.

    A UUID takes 16 bytes in place of 36, so shuffles by id move about half as much. Other
    texts keep their bytes, behind a mark that makes them longer than any UUID.
    """
    text = col(c)
    other = F.concat(F.lit("-" * 17).cast("binary"), text.cast("binary"))
    return F.when(text.rlike(CANONICAL_UUID), F.unhex(F.replace(text, F.lit("-"), F.lit("")))).otherwise(other)


def id_text(key: str | Column) -> Column:
    """The lower-cased id that ``id_key`` was made from."""
    key, digits = col(key), F.lower(F.hex(key))
    uuid = F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.when(F.length(key) == 16, uuid).otherwise(F.substring(key, 18, 2**31 - 1).cast("string"))


def utc_date(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    day = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_date(ts))


def utc_midnight(d: str | Column) -> Column:
    """A calendar day as the timestamp of its 00:00 UTC."""
    return F.timestamp_micros(F.unix_date(col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def hours_between(start: str | Column, stop: str | Column) -> Column:
    """Elapsed hours as a double, keeping microseconds; NULL if either end is NULL."""
    return (F.unix_micros(col(stop)) - F.unix_micros(col(start))) / F.lit(float(MICROS_PER_HOUR))


def micros_between(start: str | Column, stop: str | Column) -> Column:
    return F.unix_micros(col(stop)) - F.unix_micros(col(start))


def completed_years(birth: str | Column, end: str | Column) -> Column:
    """Completed calendar years from ``birth`` to ``end``.

    A year completes on the same month and day; a 29 February birthday completes
    on 1 March in common years (born 2000-02-29: 17 on 2018-02-28, 18 on 2018-03-01).
    """
    b, e = col(birth), col(end)
    before_birthday = (F.month(e) * 100 + F.dayofmonth(e)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(e) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_band(age: str | Column, labels: list[str] = MART_AGE_BANDS) -> Column:
    """Six age bands cut at 18, 35, 50, 65 and 75 (a NULL age falls in the last band)."""
    a = col(age)
    expr = None
    for cut, label in zip(AGE_BAND_CUTS, labels):
        expr = F.when(a < cut, F.lit(label)) if expr is None else expr.when(a < cut, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def round_half_up(x: Column, places: int) -> Column:
    """Round to ``places`` (ties away from zero) and type as decimal(38, places)."""
    return F.round(x, places).cast(f"decimal(38,{places})")


def round_div(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded to ``places``, ties away from zero, decided on integers.

    ``num`` and ``den`` must be integer-valued (cents, counts, microseconds).
    Spark's decimal division keeps at most 38 digits and may cut the scale to
    6 places, which rounds twice (0.384999... to 0.385000 to 0.39); integer
    division does not. NULL when ``den`` is 0 or NULL.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.call_function(
        "div", F.abs(n) * F.lit(2 * 10**places) + F.abs(d), F.abs(d) * F.lit(2)
    ).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-places)) if places else F.lit(Decimal(1))
    return F.when(d != 0, (signed * unit).cast(f"decimal(38,{places})"))


def exact_mean(x: str | Column, places: int, scale: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL values of ``x``, rounded to ``places``.

    ``scale`` is the number of decimal places of ``x`` (2 for money, 0 for
    integers), so ``sum(x) * 10^scale`` is an exact integer. NULL when there is
    no non-NULL input.
    """
    c = col(x)
    total = (F.sum(c) * F.lit(10**scale)).cast("decimal(38,0)")
    count = F.count(c) * F.lit(10**scale)
    return round_div(total, count, places)


def ratio(num: Column, den: Column, places: int) -> Column:
    """Exact ratio of two integer-valued columns, rounded; NULL when ``den`` is 0 or NULL."""
    return round_div(num, den, places)


def cents(x: str | Column) -> Column:
    """Money as an exact integer number of cents (decimal(20,0))."""
    return (col(x) * F.lit(100)).cast("decimal(20,0)")


def units(x: str | Column, scale: int = 2) -> Column:
    """A decimal with ``scale`` places (or a sum of them) as an exact integer count of units."""
    return (col(x) * F.lit(10**scale)).cast("decimal(38,0)")


def _dec(v) -> Column:
    return F.lit(Decimal(str(v)))


def exact_deviation_test(
    x: Column, n: Column, s: Column, q: Column, z: float
) -> tuple[Column, Column, Column]:
    """Exact two-sided test ``|x - mean| >= z * sd`` on integer moments.

    ``x`` is the value, ``n`` the number of baseline values, ``s`` their sum and
    ``q`` their sum of squares, all exact integers (decimal(38,0)). With
    ``V = n*q - s^2`` the sample variance is ``V / (n (n - 1))`` and the test is
    ``V > 0 and (n*x - s)^2 * (n - 1) >= z^2 * n * V``, decided without rounding.

    The products of the last comparison would outgrow 38 digits in large groups. With
    ``V = (n - 1)*w + r`` and ``e = (n*x - s)^2 - z^2*n*w`` it is the same as
    ``e * (n - 1) >= z^2 * n * r``, which holds if ``e >= z^2*n`` and fails if ``e < 0``,
    so the product is only needed for small ``e``. A value too large even for this
    raises an error, as products do in ANSI mode (see ``session.configure``).

    Returns ``(positive_spread, flag, z_double)``: ``V > 0``, the exact test,
    and the score as a double for display.
    """
    whole = "decimal(38,0)"
    n0, x0, s0, q0 = (c.cast(whole) for c in (n, x, s, q))
    z2 = Decimal(str(z)) ** 2
    factor = 10 ** max(0, -z2.as_tuple().exponent)  # makes z^2 whole
    square = F.lit(Decimal(int(z2 * factor))).cast(whole)

    def times(a: Column, b: Column) -> Column:
        return (a * b).cast(whole)

    v = times(n0, q0) - times(s0, s0)
    others = F.greatest(n0 - 1, F.lit(1).cast(whole))
    rest = (v % others).cast(whole)
    part = ((v - rest) / others).cast(whole)
    dev = times(n0, x0) - s0
    bound = times(square, n0)
    e = times(F.lit(Decimal(factor)).cast(whole), times(dev, dev)) - times(bound, part)
    flag = F.when(e >= bound, True).when(e < 0, False).otherwise(times(e.cast(whole), others) >= times(bound, rest))
    sd = F.sqrt(v.cast("double") / (n.cast("double") * (n.cast("double") - 1)))
    score = (x.cast("double") - s.cast("double") / n.cast("double")) / sd
    return v > 0, F.when(x.isNotNull() & v.isNotNull(), flag), score


def sample_sd(n: Column, s: Column, q: Column) -> Column:
    """Sample standard deviation (double) from exact moments; NULL below two values."""
    nd = n.cast("decimal(38,0)")
    v = F.try_subtract(F.try_multiply(nd, q), F.try_multiply(s, s))
    return F.when(n >= 2, F.sqrt(v.cast("double") / (n.cast("double") * (n.cast("double") - 1))))


def is_canonical_uuid(c: str | Column) -> Column:
    return col(c).rlike(CANONICAL_UUID)


def is_number_text(c: str | Column) -> Column:
    return col(c).rlike(NUMBER_TEXT)


def number_value(c: str | Column, scale: int = 10) -> Column:
    """Decimal value of number text (rounded to ``scale`` places); NULL if not a number."""
    v = col(c)
    return F.when(is_number_text(v), F.trim(v).try_cast(f"decimal(38,{scale})"))
