"""Model robustness against plain least squares, and checks that no narrow select can skip."""

from __future__ import annotations

import time

import numpy as np
import pytest

from paneltide.operators import quality, regression
from paneltide.operators.scoring import attach_labels
from paneltide.plans import reports, studies


def test_leaving_one_area_out_equals_a_refit(spark, sf0001):
    frame = reports.model_frame(spark, sf0001).toPandas()
    found = {r.area_code: r for r in studies.area_exclusion_sensitivity(spark, sf0001).collect()}
    assert set(found) == set(frame.area_code)
    design = lambda f: np.column_stack([np.ones(len(f)), f.mean_yield, f.log_volume])
    fit = lambda f: np.linalg.lstsq(design(f), f.mean_price, rcond=None)[0][1]
    for area, row in found.items():
        assert row.coef == pytest.approx(fit(frame[frame.area_code != area]), rel=1e-7)
        assert row.full_coef == pytest.approx(fit(frame), rel=1e-7)
    without = reports.controlled_fit_without_areas(spark, sf0001).where("term = 'mean_yield'").first()
    assert (found["S0000000"].coef, found["S0000000"].p) == pytest.approx((without.coef, without.p), rel=1e-7)


def test_a_predictor_that_only_the_left_out_row_moves_has_no_coefficient(spark):
    rows = [(f"A{i}", 1.0 + i, 5.0 if i else 9.0, float(i * i)) for i in range(6)]
    found = regression.leave_one_out(spark.createDataFrame(rows, "area_code string, y double, a double, b double"), "y", ["a", "b"])
    assert {r.area_code: r.coef is None for r in found.collect()} == {f"A{i}": i == 0 for i in range(6)}


def test_many_rows_are_refitted_at_once():
    """100,000 refits end within seconds and equal those that start from the moments of the rows that remain."""
    random = np.random.default_rng(3)
    rows = random.normal(size=(100_000, 3)) @ np.array([[1.0, 0.4, 0.2], [0.0, 1.0, -0.3], [0.0, 0.0, 2.0]]) + [5.0, 40.0, 2.0]
    start = time.process_time()
    coef, p = regression.refits_without(rows, len(rows), rows.mean(0), np.cov(rows.T, bias=True))
    assert time.process_time() - start < 60
    for i in (0, 777, 99_999):
        left = np.delete(rows, i, axis=0)
        means, moments = left.mean(0), np.cov(left.T, bias=True)
        row = {"n": len(left)} | {f"m{a}": means[a] for a in range(3)} | {f"c{a}_{b}": moments[a, b] for a in range(3) for b in range(a, 3)}
        fit = regression.solve_moments(row, 2, ["intercept", "a", "b"], 0.05)[1]
        assert (coef[i], p[i]) == pytest.approx((fit["coef"], fit["p"]), rel=1e-7)


def test_area_and_year_effects_equal_a_fit_with_indicators(spark, sf0001):
    panel = reports.panel_from_feed(spark, sf0001).where("price IS NOT NULL AND unit_yield IS NOT NULL AND volume > 0").toPandas()
    effects = [panel.area_code == a for a in panel.area_code.unique()] + [panel.year == y for y in panel.year.unique()]
    design = np.column_stack([panel.unit_yield, np.log(panel.volume), *effects]).astype(float)
    beta, _, rank, _ = np.linalg.lstsq(design, panel.price, rcond=None)
    rest = panel.price - design @ beta
    errors = np.sqrt(np.diag(np.linalg.pinv(design.T @ design)) * (rest @ rest) / (len(panel) - rank))
    found = studies.price_fixed_effects_fit(spark, sf0001).collect()
    assert [r.term for r in found] == ["unit_yield", "log_volume"]
    assert [r.coef for r in found] == pytest.approx(beta[:2], rel=1e-6)
    assert [r.std_err for r in found] == pytest.approx(errors[:2], rel=1e-5)
    assert {r.observations for r in found} == {len(panel)}


def test_effects_that_explain_a_predictor_leave_no_estimate(spark):
    rows = [(f"A{a}", y, float(a * y), float(a), float(a + y * y)) for a in range(4) for y in (2015, 2016, 2017)]
    df = spark.createDataFrame(rows, "area string, year int, y double, fixed double, other double")
    found = regression.two_way_effects(df, "y", ["fixed", "other"], "area", "year", range(2015, 2018)).collect()
    assert [(r.coef, r.p, r.observations) for r in found] == [(None, None, 12)] * 2
    none = regression.two_way_effects(df.limit(0), "y", ["fixed", "other"], "area", "year", range(2015, 2018)).collect()
    assert [(r.coef, r.observations) for r in none] == [(None, 0)] * 2


@pytest.mark.parametrize("read", [lambda df: df.count(), lambda df: df.select(df.columns[0]).collect()])
def test_checks_fail_whichever_columns_are_read(spark, sf001, read):
    units = spark.createDataFrame([(1.0, 2.0)], "price double, price_alt double")
    with pytest.raises(Exception, match="do not agree"):
        read(quality.overlap_check(units, "price", "price_alt", strict=True))
    with pytest.raises(Exception, match="do not agree"):
        read(reports.price_repair_audit(spark, sf001, strict=True))
    labels = spark.createDataFrame([("A", "ONE"), ("A", "TWO")], "area_code string, area_name string")
    with pytest.raises(Exception, match="several names"):
        read(attach_labels(spark.createDataFrame([("A", 1)], "area_code string, n int"), labels))


def test_unit_check_stops_on_an_empty_overlap_and_allows_a_tolerance(spark):
    units = spark.createDataFrame([(1.0, 1.02), (None, 3.0)], "a double, b double")
    assert quality.require_unit_overlap(units, "a", "b", 0.05)["overlap_rows"] == 1
    for rows, tolerance in ((units, 0.0), (units.where("a IS NULL"), 1.0)):
        with pytest.raises(quality.UnitsDisagree):
            quality.require_unit_overlap(rows, "a", "b", tolerance)
