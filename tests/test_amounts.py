"""Exact sums against Python's decimal arithmetic, including odd values."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.amounts import ExactAmount, exact_sum, exact_total

MICRO = Decimal("0.000001")


def _exact(values):
    finite = [v for v in values if v is not None and math.isfinite(v)]
    bad = [v for v in values if v is not None and not math.isfinite(v)]
    if not finite and not bad:
        return None
    total = sum((Decimal(repr(v)).quantize(MICRO, rounding=ROUND_HALF_UP) for v in finite), Decimal(0))
    result = float(total)
    for v in bad:
        result += v
    return result


def _groups():
    rng = random.Random(7)
    groups = {
        "cents": [round(rng.uniform(-1e6, 1e6), 2) for _ in range(500)],
        "large": [1e9 + 0.5, -1e9 - 0.25, 1e12, -3.0, 4.5e12 + 0.125, -9.9e13],
        "many_decimals": [123.456789123, 0.0000005, -0.0000005, 1.0000004999, 2.5e-7],
        "negative_micro": [-0.000001, -0.000002, 0.000001],
        "nan": [1.0, float("nan"), 2.0],
        "inf": [float("inf"), 1.0],
        "inf_minus_inf": [float("inf"), float("-inf")],
        "nulls": [None, None],
        "null_and_value": [None, 0.1, 0.2],
        "tiny": [0.1, 0.2, -0.3],
    }
    groups["wide"] = [rng.choice([1, -1]) * rng.uniform(0, 1e9) for _ in range(300)]
    return groups


def _frame(spark):
    rows = [(name, v) for name, values in _groups().items() for v in values]
    return spark.createDataFrame(rows, "g string, x double")


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_exact_total_matches_decimal_arithmetic(spark):
    got = {r["g"]: r["t"] for r in _frame(spark).groupBy("g").agg(exact_total("x").alias("t")).collect()}
    for name, values in _groups().items():
        assert _same(got[name], _exact(values)), (name, got[name], _exact(values))


def test_sum_parts_survive_a_shuffle_of_partials(spark):
    df = _frame(spark).repartition(5)
    sums = df.groupBy("g").agg(*exact_sum("x", "s"))
    got = {r["g"]: r["v"] for r in sums.select(
        "g", ExactAmount.from_columns("s").as_double().alias("v")).collect()}
    for name, values in _groups().items():
        assert _same(got[name], _exact(values)), name


def test_flag_rules_on_exact_totals(spark):
    df = spark.createDataFrame([("a", 0.005), ("b", 0.0049), ("c", 0.0051), ("d", -0.005),
                                ("e", float("nan")), ("f", 100.005), ("f", -100.0)],
                               "g string, x double")
    sums = df.groupBy("g").agg(*exact_sum("x", "s"))
    total = ExactAmount.from_columns("s")
    got = {r["g"]: (r["up"], r["even"], r["tol"]) for r in sums.select(
        "g", total.abs_rounds_above_zero("half_up").alias("up"),
        total.abs_rounds_above_zero("half_even").alias("even"),
        total.abs_above("0.00001").alias("tol")).collect()}
    assert got == {"a": (True, False, True), "b": (False, False, True), "c": (True, True, True),
                   "d": (True, False, True), "e": (True, True, True), "f": (True, False, True)}


def test_fill_and_nan_rules(spark):
    df = spark.createDataFrame([("n", None), ("nan", float("nan")), ("one", 1.0)], "g string, x double")
    sums = df.groupBy("g").agg(*exact_sum("x", "s"))
    total = ExactAmount.from_columns("s")
    got = {r["g"]: (r["raw"], r["zero"], r["nan0"]) for r in sums.select(
        "g", total.as_double().alias("raw"), total.fill_zero().as_double().alias("zero"),
        total.nan_to_zero().as_double().alias("nan0")).collect()}
    assert got["n"] == (None, 0.0, 0.0)
    assert math.isnan(got["nan"][0]) and math.isnan(got["nan"][1]) and got["nan"][2] == 0.0
    assert got["one"] == (1.0, 1.0, 1.0)
    assert df.where(F.col("g") == "one").count() == 1
