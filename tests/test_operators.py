"""Operators on small panels built here, against values worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paneltide.operators import concentration, quality, regression, reshape, scoring, summary, windows
from paneltide.operators.clean import add_log, complete_cases, exclude_entities, fill_missing

PANEL_DDL = (
    "area_code string, year int, volume double, capacity double, unit_yield double, revenue double, price double"
)
# A tie (B and C in 2001), a calendar gap (B in 2003) and a row with volume
# but no yield or capacity (C in 2003).
PANEL_ROWS = [
    ("A", 2001, 600.0, 10.0, 60.0, 1200.0, 2.0),
    ("A", 2002, 500.0, 10.0, 50.0, 1000.0, 2.0),
    ("A", 2003, 400.0, 10.0, 40.0, 800.0, 2.0),
    ("A", 2004, 300.0, 10.0, 30.0, 600.0, 2.0),
    ("B", 2001, 200.0, 10.0, 20.0, 600.0, 3.0),
    ("B", 2002, 300.0, 10.0, 30.0, 900.0, 3.0),
    ("B", 2004, 500.0, 10.0, 50.0, 1500.0, 3.0),
    ("C", 2001, 200.0, 5.0, 40.0, 1000.0, 5.0),
    ("C", 2002, 200.0, 5.0, 40.0, 1000.0, 5.0),
    ("C", 2003, 100.0, None, None, 500.0, 5.0),
    ("C", 2004, 200.0, 5.0, 40.0, 1000.0, 5.0),
]


@pytest.fixture(scope="module")
def panel(spark):
    return windows.share_within(spark.createDataFrame(PANEL_ROWS, PANEL_DDL), "volume", "year", "share")


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_entity_summary_small_panel(panel):
    s = _by(summary.entity_summary(panel, min_periods=3, min_points=3), "area_code")
    assert s["A"]["mean_yield"] == pytest.approx(45)
    assert s["B"]["mean_yield"] == pytest.approx(33.333333, abs=1e-6)
    assert s["A"]["sd_yield"] == pytest.approx(12.909944, abs=1e-6)
    assert s["B"]["sd_yield"] == pytest.approx(15.275252, abs=1e-6)
    assert s["C"]["sd_yield"] == pytest.approx(0)
    assert s["C"]["mean_volume"] == pytest.approx(175)
    assert s["A"]["cv_yield"] == pytest.approx(0.286888, abs=1e-6)
    assert s["B"]["cv_yield"] == pytest.approx(0.458258, abs=1e-6)
    assert s["A"]["yield_slope"] == pytest.approx(-10)
    assert s["B"]["yield_slope"] == pytest.approx(10)
    assert s["C"]["yield_slope"] == pytest.approx(0)
    assert s["A"]["share"] == pytest.approx(0.469565, abs=1e-6)
    assert s["C"]["share"] == pytest.approx(0.182609, abs=1e-6)
    assert sum(r["share"] for r in s.values()) == pytest.approx(1.0)


def test_entity_summary_needs_min_periods(spark):
    rows = [("X", 2000 + i, 1.0, 1.0, float(i), 1.0, 1.0) for i in range(6)]
    rows += [("Y", 2000 + i, 1.0, 1.0, float(i), 1.0, 1.0) for i in range(7)]
    panel = spark.createDataFrame(rows, PANEL_DDL)
    got = [r.area_code for r in summary.entity_summary(panel, min_periods=7).collect()]
    assert got == ["Y"]


def test_scale_report_population_variance(panel, spark):
    r = _by(summary.entity_scale_report(panel, min_periods=3, divisor=1.0), "area_code")
    assert r["C"]["mean_volume_m"] == pytest.approx(200)
    assert r["A"]["var_yield"] == pytest.approx(125)
    big = spark.createDataFrame(
        [("Z", 2000 + i, 1.0, 1.0, 1e9 + i, 1.0, 1.0) for i in (1, 2, 3)], PANEL_DDL
    )
    assert summary.entity_scale_report(big, min_periods=3).first().var_yield == pytest.approx(0.7)


def test_exposure_scores_small_panel(panel, spark):
    summ = summary.entity_summary(panel, min_periods=3, min_points=3)
    s = _by(scoring.exposure_score(summ), "area_code")
    assert s["A"]["exposure"] == pytest.approx(0.749447, abs=1e-6)
    assert s["B"]["exposure"] == pytest.approx(0.67, abs=1e-9)
    assert s["C"]["exposure"] == pytest.approx(0.165, abs=1e-9)


def test_minmax_constant_and_null(spark):
    df = spark.createDataFrame([(4.0,), (4.0,), (None,)], "x double")
    assert [r.x for r in windows.minmax_scale(df, "x").collect()] == [0.0, 0.0, None]


def test_top_k_share_and_ties(panel):
    top1 = _by(concentration.top_k_share(panel, k=1), "year")
    assert {y: round(r["top1_share"], 6) for y, r in top1.items()} == {2001: 0.6, 2002: 0.5, 2003: 0.8, 2004: 0.5}
    top2 = concentration.top_k_per_group(panel, "volume", "year", 2).where("year = 2001").orderBy("rank")
    assert [r.area_code for r in top2.collect()] == ["A", "B"]


def test_concentration_laws(panel):
    for r in concentration.concentration_ratios(panel, (1, 2)).collect():
        assert r.top1_pct <= r.top2_pct <= 100.0


def test_top_k_appearances_sum_law(panel):
    got = concentration.top_k_appearances(panel, 2).collect()
    per_year = {y: min(2, n) for y, n in [(2001, 3), (2002, 3), (2003, 2), (2004, 3)]}
    assert sum(r.years_in_top2 for r in got) == sum(per_year.values())
    assert [r.area_code for r in got][0] == "A"


def test_period_totals_pooled_ratios(panel, spark):
    t = _by(summary.period_totals(panel), "year")
    assert t[2003]["unit_yield"] == pytest.approx(50)
    assert t[2001]["price"] == pytest.approx(2.8)
    assert t[2004]["price"] == pytest.approx(3.1)
    zero = spark.createDataFrame([("Q", 2001, 10.0, 0.0, None, None, None)], PANEL_DDL)
    assert summary.period_totals(zero).first().unit_yield is None


def test_rolling_mean_counts_rows_not_years(panel):
    rows = windows.rolling_mean(panel, "unit_yield", rows=3, out="m").where("area_code = 'B'").orderBy("year")
    got = [(r.year, round(r.m, 6)) for r in rows.collect()]
    assert got == [(2001, 20.0), (2002, 25.0), (2004, 33.333333)]


def test_headline_spread(panel):
    summ = summary.entity_summary(panel, min_periods=3, min_points=3)
    r = summary.headline_spread(summ).first()
    assert (r.min_area, r.max_area) == ("A", "C")
    assert r.ratio == pytest.approx(2.5) and r.difference == pytest.approx(3.0)


def test_first_value_ignores_missing_under_any_partitioning(spark):
    df = spark.createDataFrame([("k", 1, None), ("k", 2, 5.0), ("k", 3, 7.0)], "k string, seq long, value double")
    for n in (1, 3, 7):
        got = reshape.first_per_key(df.repartition(n), ["k"], "value", "seq").first().first_value
        assert got == 5.0


def test_pivot_drops_keys_with_only_missing_measures(spark):
    obs = spark.createDataFrame(
        [("A", 1, "vol", 1, None), ("A", 1, "cents", 2, 205.0), ("B", 1, "vol", 3, 7.0)],
        "area_code string, year int, short_desc string, row_seq long, value double",
    )
    wide = reshape.pivot_first(obs, {"volume": "vol", "cents": "cents"}, require=["volume"])
    assert [r.area_code for r in wide.collect()] == ["B"]


def test_fill_missing_keeps_present_values(spark):
    df = spark.createDataFrame([(None, 2.05), (2.0, 2.05)], "price double, price_alt double")
    assert [r.price for r in fill_missing(df, "price", "price_alt").collect()] == [2.05, 2.0]
    twice = fill_missing(fill_missing(df, "price", "price_alt"), "price", "price_alt")
    assert [r.price for r in twice.collect()] == [2.05, 2.0]


def test_overlap_check_states(spark):
    ddl = "a double, b double"
    none = spark.createDataFrame([(1.0, None), (None, 2.0)], ddl)
    same = spark.createDataFrame([(2.0, 2.0)], ddl)
    diff = spark.createDataFrame([(2.0, 2.05)], ddl)
    assert quality.overlap_check(none, "a", "b").first().overlap_status == "no_overlap"
    assert quality.overlap_check(same, "a", "b").first().overlap_status == "agree"
    assert quality.overlap_check(diff, "a", "b").first().overlap_status == "disagree"
    with pytest.raises(Exception):
        quality.overlap_check(none, "a", "b", strict=True).collect()


def test_implied_ratio_exact_quantiles(spark):
    df = spark.createDataFrame([(e, 0.0, 1.0) for e in (1.0, 2.0, 4.0, 10.0)], "price double, revenue double, volume double")
    r = quality.implied_ratio_check(df).first()
    assert r.implied_median_abs_err == pytest.approx(3.0)
    assert r.implied_p90_abs_err == pytest.approx(8.2)


def test_exclude_unknown_key_is_noop(panel):
    assert exclude_entities(panel, ["nope"]).count() == panel.count()


def test_log_of_zero_is_dropped(spark):
    df = spark.createDataFrame([("A", 0.0), ("B", 10.0)], "area_code string, mean_volume double")
    kept = complete_cases(add_log(df, "mean_volume", "log_volume"), ["log_volume"])
    assert [r.area_code for r in kept.collect()] == ["B"]


def test_attach_labels_fails_on_two_names(spark):
    df = spark.createDataFrame([("A",)], "area_code string")
    labels = spark.createDataFrame([("A", "ONE"), ("A", "TWO")], "area_code string, area_name string")
    with pytest.raises(Exception, match="several names"):
        scoring.attach_labels(df, labels).collect()
    ok = spark.createDataFrame([("A", "ONE")], "area_code string, area_name string")
    assert scoring.attach_labels(df, ok).first().area_name == "ONE"


REG_ROWS = [(1, 2, 3), (2, 1, 4), (3, 4, 8), (4, 3, 8), (5, 7, 13), (6, 5, 12), (7, 8, 17)]


def test_ols_matches_published_small_regression(spark):
    df = spark.createDataFrame([tuple(map(float, r)) for r in REG_ROWS], "x1 double, x2 double, y double")
    got = _by(regression.ols_inference(df, "y", ["x1", "x2"]), "term")
    expected = {
        "intercept": (0.146116, 0.356460, 0.409910, 0.702875, -0.843574, 1.135806),
        "x1": (1.237914, 0.163058, 7.591860, 0.001615, 0.785192, 1.690636),
        "x2": (0.977186, 0.137409, 7.111505, 0.002066, 0.595677, 1.358695),
    }
    for term, vals in expected.items():
        row = got[term]
        for col, v in zip(["coef", "std_err", "t", "p", "ci_low", "ci_high"], vals, strict=True):
            assert row[col] == pytest.approx(v, abs=2e-6), (term, col)


def test_ols_agrees_with_numpy_least_squares(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 2)) * [3.0, 50.0] + [10.0, 1000.0]
    y = 1.5 - 0.4 * x[:, 0] + 0.01 * x[:, 1] + rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    got = _by(regression.ols_inference(df, "y", ["a", "b"]), "term")
    design = np.column_stack([np.ones(200), x])
    beta, res, *_ = np.linalg.lstsq(design, y, rcond=None)
    sigma2 = res[0] / (200 - 3)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(design.T @ design)))
    for i, term in enumerate(["intercept", "a", "b"]):
        assert got[term]["coef"] == pytest.approx(beta[i], rel=1e-8)
        assert got[term]["std_err"] == pytest.approx(se[i], rel=1e-6)


def test_ols_collinear_gives_null_estimates(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, float(i % 3)) for i in range(10)], "x1 double, x2 double, y double")
    rows = regression.ols_inference(df, "y", ["x1", "x2"]).collect()
    assert len(rows) == 3 and all(r.coef is None for r in rows)


def test_ols_too_few_rows_gives_null_inference(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.5)], "x double, y double")
    rows = _by(regression.ols_inference(df, "y", ["x"]), "term")
    assert rows["x"]["coef"] == pytest.approx(1.5)
    assert rows["x"]["std_err"] is None and rows["x"]["p"] is None


def test_compare_models_and_log_effect(spark):
    df = spark.createDataFrame([tuple(map(float, r)) for r in REG_ROWS], "x1 double, x2 double, y double")
    cmp = regression.compare_models(df, "y", "x1", ["x2"]).first()
    assert cmp.coef_controlled == pytest.approx(1.237914, abs=1e-6)
    assert cmp.coef_ratio == pytest.approx(cmp.coef_controlled / cmp.coef_simple)
    coefs = regression.ols_inference(df, "y", ["x1", "x2"])
    eff = regression.log_effect(coefs, "x2", 10.0).first()
    assert eff.effect == pytest.approx(0.977186 * np.log(10.0), abs=1e-5)


def test_coverage_crosstab_zero_fills(spark):
    rows = spark.createDataFrame([("S", 1), ("S", 2), ("C", 2), ("C", 2)], "source_desc string, year int")
    got = {(r.source_desc, r.year): r.rows for r in reshape.coverage_crosstab(rows).collect()}
    assert got == {("S", 1): 1, ("S", 2): 1, ("C", 1): 0, ("C", 2): 2}


def test_chart_data_scales(panel):
    summ = summary.entity_summary(panel, min_periods=3, min_points=3)
    r = _by(scoring.chart_data(summ), "area_code")
    assert r["A"]["size"] == pytest.approx(1.0)
    assert r["A"]["price_pos"] == pytest.approx((2 - 1.9) / 1.65)
    assert r["C"]["price_pos"] == 1.0
    assert all(v["labelled"] for v in r.values())


def test_share_within_sums_to_one(panel):
    for r in panel.groupBy("year").agg(F.sum("share").alias("s")).collect():
        assert r.s == pytest.approx(1.0)


def test_nested_models_equal_fits_of_their_own(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 3))
    data = [(*map(float, r), float(r @ [1, -2, 0.5] + e)) for r, e in zip(x, rng.normal(size=40), strict=True)]
    df = spark.createDataFrame([*data, (1.0, None, 2.0, 3.0)], "a double, b double, c double, y double")
    fits = regression.nested_models(df, "y", ["a", "b", "c"]).collect()
    for k in (1, 2, 3):
        own = regression.ols_inference(df.dropna(), "y", ["a", "b", "c"][:k]).collect()
        assert [tuple(r)[1:-1] for r in fits if r["predictors"] == k] == [pytest.approx(tuple(r)[1:]) for r in own]
