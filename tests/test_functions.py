"""Typing of raw texts and exact decimal rates."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from epiframe.functions import is_unparsable, lenient_double, lenient_doubles, lenient_long, lenient_longs, scaled_rate, typed_date


@pytest.mark.parametrize(
    "text, as_double, as_long",
    [
        ("123.0", 123.0, 123),
        ("2.7", 2.7, 2),
        ("-2.7", -2.7, -2),
        ("1e3", 1000.0, 1000),
        ("1.234500e+03", 1234.5, 1234),
        ("  12  ", 12.0, 12),
        (".5", 0.5, 0),
        ("5.", 5.0, 5),
        ("+7", 7.0, 7),
        ("", None, None),
        ("n/a", None, None),
        ("N/A", None, None),
        ("-", None, None),
        ("..", None, None),
        ("NaN", None, None),
        ("null", None, None),
        ("unknown", None, None),
        ("1,000", None, None),
        ("1_000", None, None),
        ("1d", None, None),
        ("1f", None, None),
        ("inf", None, None),
        ("Infinity", None, None),
        ("1e400", None, None),
        ("12\n", None, None),
        (None, None, None),
    ],
)
def test_lenient_numbers(spark, text, as_double, as_long):
    row = (
        spark.createDataFrame([(text,)], "t string")
        .select(lenient_double("t").alias("d"), lenient_long("t").alias("l"), is_unparsable("t").alias("bad"))
        .first()
    )
    assert row["d"] == as_double
    assert row["l"] == as_long
    assert row["bad"] == (text is not None and as_double is None)


def test_typed_date_accepts_time_suffix_and_fails_otherwise(spark):
    df = spark.createDataFrame([("2021-01-02",), ("2021-01-02 10:00:00",), (" 2021-01-02",), (None,)], "d string")
    got = [r[0] for r in df.select(typed_date("d")).collect()]
    assert [str(g) if g else None for g in got] == ["2021-01-02"] * 3 + [None]
    bad = spark.createDataFrame([("1/2/2021",)], "d string")
    with pytest.raises(Exception):
        bad.select(typed_date("d")).collect()


def _half_up(n: int, d: int, scale: int) -> Decimal | None:
    if d == 0:
        return None
    return (Decimal(scale) * Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_scaled_rate_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(7)
    cases = [(201, 20000, 100), (1, 8, 100), (-1, 8, 100), (5, 0, 100), (100, 2000000, 100), (300, 3500000, 1_000_000)]
    for _ in range(3000):
        d = rng.choice([rng.randint(1, 50), rng.randint(1, 10**6), rng.randint(1, 2 * 10**9)])
        n = rng.randint(-d, 3 * d)
        cases.append((n, d, rng.choice([100, 1_000_000])))
    df = spark.createDataFrame(cases, "n long, d long, s long")
    exprs = [
        F.when(F.col("s") == 100, scaled_rate("n", "d", 100, 20)).otherwise(scaled_rate("n", "d", 1_000_000, 22)).alias("r")
    ]
    got = [r["r"] for r in df.select("n", "d", "s", *exprs).collect()]
    for (n, d, s), g in zip(cases, got):
        assert g == _half_up(n, d, s), (n, d, s, g)


def test_scaled_rate_null_operands(spark):
    df = spark.createDataFrame([(None, 5), (5, None), (0, 5)], "n long, d long")
    got = [r[0] for r in df.select(scaled_rate("n", "d", 100, 10)).collect()]
    assert got == [None, None, Decimal("0.00")]


def test_numbers_beyond_a_type_cost_one_value(spark):
    texts = spark.createDataFrame([("9007199254740993",), ("1e30",), ("-9223372036854775808",), ("9223372036854775808",)], "t string")
    assert [r[0] for r in texts.select(lenient_long("t")).collect()] == [9007199254740993, None, -(2**63), None]
    rates = spark.createDataFrame([(10**12, 1), (1, 4)], "n long, d long").select(scaled_rate("n", "d", 100, 10))
    assert [r[0] for r in rates.collect()] == [None, Decimal("25.00")]


def test_columns_typed_together_are_typed_like_one(spark):
    texts = [" 12 ", "2.7", "1e400", "-1e400", "1e30", "9007199254740993", "9223372036854775808", "1d", "NaN", "", "-0.0", "12\n", None]
    df = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    together = df.select(lenient_doubles(["a", "b"]), lenient_longs(["a", "b"])).collect()
    alone = df.select(F.array(lenient_double("a"), lenient_double("b")), F.array(lenient_long("a"), lenient_long("b"))).collect()
    assert [tuple(r) for r in together] == [tuple(r) for r in alone]
