"""Scalar expressions: strict parsing, rounding, ratios, clamping, formatting, t helpers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from paneltide.functions import (
    clamp_scale,
    format_decimal,
    format_grouped,
    parse_numeric,
    round_half_even,
    round_half_up,
    safe_ratio,
)
from paneltide.functions.tdist import t_quantile, t_two_sided_p


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_numeric_accepts_plain_numbers(spark):
    got = _one_col(spark, ["1,234,000", " 12 ", "2.05", "1e3", "-3", "+.5", "7.", "\t8\n"], parse_numeric)
    assert got == [1234000.0, 12.0, 2.05, 1000.0, -3.0, 0.5, 7.0, 8.0]


def test_parse_numeric_rejects_codes_and_junk(spark):
    junk = [" (D)", "(D) ", "(NA)", "(Z)", "", None, "nan", "inf", "1d", "1_000", "0x10", "1e", "--1", "1.2.3"]
    assert _one_col(spark, junk, parse_numeric) == [None] * len(junk)


def test_round_half_up_and_half_even(spark):
    assert _one_col(spark, [0.125, 2.5, -2.5, 1.005, -0.125], lambda c: round_half_up(c, 2), "double") == [
        0.13, 2.5, -2.5, 1.01, -0.13
    ]
    assert _one_col(spark, [0.125, 0.135, 2.5], lambda c: round_half_even(c, 2), "double") == [0.12, 0.14, 2.5]
    assert _one_col(spark, [2.5, 3.5], lambda c: round_half_even(c, 0), "double") == [2.0, 4.0]


def test_round_never_returns_negative_zero(spark):
    (v,) = _one_col(spark, [-0.04], lambda c: round_half_up(c, 1), "double")
    assert math.copysign(1.0, v) == 1.0


def test_settled_rounding_treats_float_noise_as_a_tie(spark):
    # 3.60875 computed as a sum of floats can land just below the tie.
    assert _one_col(spark, [3.6087499999999997], lambda c: round_half_up(c, 4), "double") == [3.6088]
    assert _one_col(spark, [3.6087499999999997], lambda c: round_half_even(c, 4), "double") == [3.6088]


def test_safe_ratio_gives_null_for_zero_denominator(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio("a", "b", 100.0)).collect()] == [None, None, 150.0]


def test_clamp_scale(spark):
    got = _one_col(spark, [1.0, 2.725, 9.0, None], lambda c: clamp_scale(c, 1.90, 3.55), "double")
    assert got[0] == 0.0 and got[2] == 1.0 and got[3] is None
    assert got[1] == pytest.approx(0.5)


def test_format_decimal_and_grouped(spark):
    assert _one_col(spark, [12.345, -0.004, None], lambda c: format_decimal(c, 2, prefix="$"), "double") == [
        "$12.35", "$0.00", None
    ]
    assert _one_col(spark, [1234567, 7, None], lambda c: format_grouped(c), "bigint") == ["1,234,567", "7", None]


def test_student_t_helpers_match_tables():
    assert t_quantile(0.975, 4) == pytest.approx(2.776445, abs=1e-6)
    assert t_quantile(0.975, 1) == pytest.approx(12.706205, abs=1e-6)
    assert t_quantile(0.975, 30) == pytest.approx(2.042272, abs=1e-6)
    assert t_two_sided_p(2.776445105, 4) == pytest.approx(0.05, abs=1e-8)
    assert t_two_sided_p(0.0, 7) == pytest.approx(1.0)
    assert t_two_sided_p(1.0, 1) == pytest.approx(0.5)
    assert t_two_sided_p(1.959964, 1e6) == pytest.approx(0.05, abs=1e-5)


def test_round_columns_by_mode_and_per_column_digits(spark):
    from paneltide.operators.report import round_columns

    df = spark.createDataFrame([("a", 2.5, 0.125, 3)], "k string, x double, y double, n int")
    assert round_columns(df, 0).collect()[0] == ("a", 2.0, 0.0, 3)
    assert round_columns(df, 0, "half_up").collect()[0] == ("a", 3.0, 0.0, 3)
    assert round_columns(df, {"y": 2}, "half_up").collect()[0] == ("a", 2.5, 0.13, 3)
    assert round_columns(df, {"y": 2}).columns == ["k", "x", "y", "n"]
    with pytest.raises(ValueError):
        round_columns(df, 1, "ceiling")


def test_parse_numeric_matches_a_plain_python_rule_on_random_text(spark):
    import random
    import re

    from paneltide.functions.numeric import NUMBER_PATTERN, WHITE_SPACE

    def rule(text):
        if text is None:
            return None
        t = text.replace(",", "").strip(WHITE_SPACE)
        return float(t) if re.fullmatch(NUMBER_PATTERN.strip("^$"), t) else None

    rng = random.Random(7)
    alphabet = "0123456789,,..  +-eE\t\nDdn(x_"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    texts += [None, "", " ", "1,2,3", "1e+5", "-.5e-2", "\u000b7\f"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    got = {r.i: r.v for r in df.select("i", parse_numeric("x").alias("v")).collect()}
    assert sum(v is not None for v in got.values()) > 200
    for i, t in enumerate(texts):
        want = rule(t)
        assert (got[i] is None and want is None) or got[i] == pytest.approx(want, rel=1e-15), (t, got[i], want)
