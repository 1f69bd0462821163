"""Column expressions against exact arithmetic in Python."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from citylens.functions.numeric import decimal_difference, exact_mean, price_total, round_ratio
from citylens.functions.people import age_years


def half_away(x: Fraction, digits: int) -> float:
    scale = 10 ** digits
    q = (abs(x) * scale * 2 + 1) // 2
    return float((q if x >= 0 else -q) / Fraction(scale))


def test_round_ratio_is_exact(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(-10**6, 10**6), rng.randint(1, 2000)) for _ in range(3000)]
    pairs += [(29, 200), (1, 8), (-1, 8), (5, 1000), (0, 7), (3, 0)]
    df = spark.createDataFrame(pairs, "num long, den long")
    got = df.select("num", "den", round_ratio(F.col("num"), F.col("den")).alias("r")).collect()
    for r in got:
        want = None if r.den == 0 else half_away(Fraction(r.num, r.den), 2)
        assert r.r == want, (r.num, r.den, r.r, want)


def test_exact_mean_of_decimal_prices(spark):
    rng = random.Random(5)
    groups = []
    for g in range(400):
        n = rng.randint(1, 9)
        groups += [(g, round(rng.uniform(-50, 500), rng.choice([0, 1, 2, 3]))) for _ in range(n)]
    # Made-up groups whose exact mean sits on a half cent.
    groups += [(1000, 1.00), (1000, 1.01), (1001, 10.006), (1002, 0.005), (1003, -0.005)]
    df = spark.createDataFrame(groups, "g int, price double").repartition(7)
    got = {r.g: r.m for r in df.groupBy("g").agg(
        exact_mean(price_total("price"), F.count("price")).alias("m")).collect()}
    sums: dict = {}
    for g, p in groups:
        s, n = sums.get(g, (Fraction(0), 0))
        sums[g] = (s + Fraction(Decimal(repr(p))), n + 1)
    for g, (s, n) in sums.items():
        assert got[g] == half_away(s / n, 2), g
    assert got[1000] == 1.01 and got[1001] == 10.01 and got[1002] == 0.01 and got[1003] == -0.01


def test_price_difference_on_decimals(spark):
    df = spark.createDataFrame([(1.015, 0.01), (999.99, 0.5), (50.0, 10.0)], "hi double, lo double")
    got = [r.d for r in df.select(decimal_difference("hi", "lo").alias("d")).collect()]
    assert got == [1.01, 999.49, 40.0]


def test_age_rounds_half_years_by_days(spark):
    as_of = 19291
    births = list(range(as_of - 365 * 90, as_of + 365 * 2, 37)) + [8341, 8158, 8159, -2609, None]
    df = spark.createDataFrame([(b,) for b in births], "b long")
    got = [r.age for r in df.select(age_years("b").alias("age")).collect()]
    for b, age in zip(births, got):
        want = None if b is None else int(half_away(Fraction(as_of - b, 365), 0))
        assert age == want, (b, age, want)
