"""Cleaning, quality, scaling, ordering and report operators on small rows built here.

Each case includes odd rows (NULLs, ties, repeated keys, zero totals) and
checks against values worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from paneltide.operators import concentration, quality, regression, report, scoring, summary, windows
from paneltide.operators.clean import (
    add_placeholders,
    convert_unit,
    finalize_panel,
    major_entities,
    rename_measures,
    select_series,
)
from paneltide.operators.reshape import attach_series
from paneltide.schemas import FEED_SCHEMA, VOLUME_LABEL, YIELD_LABEL
from paneltide.sources.feed import filter_condition, read_observations

OBS_DDL = "row_seq long, source_desc string, area_code string, year int, short_desc string, value double"


def _feed_row(seq, area, year, label, text, source="SURVEY", commodity="HONEY", level="STATE"):
    row = {f.name: None for f in FEED_SCHEMA.fields}
    row.update(
        row_seq=seq,
        extract_id=1,
        source_desc=source,
        commodity_desc=commodity,
        agg_level_desc=level,
        area_code=area,
        area_name=f"Area {area}",
        year=year,
        short_desc=label,
        value_text=text,
    )
    return tuple(row[f.name] for f in FEED_SCHEMA.fields)


def test_read_observations_filters_and_parses(spark, tmp_path):
    rows = [
        _feed_row(1, "01", 2015, VOLUME_LABEL, "1,000"),
        _feed_row(2, "01", 2014, VOLUME_LABEL, "900"),
        _feed_row(3, "02", 2016, VOLUME_LABEL, " (D)"),
        _feed_row(4, "02", 2016, VOLUME_LABEL, "5", commodity="BEESWAX"),
        _feed_row(5, "03", 2016, VOLUME_LABEL, "7", level="COUNTY"),
    ]
    path = str(tmp_path / "feed")
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(path)
    default = {r["row_seq"]: r["value"] for r in read_observations(spark, path).collect()}
    assert default == {1: 1000.0, 3: None}
    picked = read_observations(spark, path, columns=["row_seq"], commodity_desc="HONEY", year__LT=2016)
    assert sorted(r[0] for r in picked.collect()) == [1, 2]
    members = read_observations(spark, path, columns=["row_seq"], agg_level_desc=["COUNTY", "NONE"])
    assert [r[0] for r in members.collect()] == [5]


def test_filter_condition_operators(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "x int")

    def kept(**f):
        return sorted(r[0] for r in df.where(filter_condition(**f)).collect())

    assert kept(x__GE=2) == [2, 3]
    assert kept(x__GT=2) == [3]
    assert kept(x__LE=2) == [1, 2]
    assert kept(x__LT=2) == [1]
    assert kept(x__NE=2) == [1, 3]
    assert kept(x__EQ=2) == [2]
    assert kept(x=(1, 3)) == [1, 3]


def test_select_series_matches_labels_exactly(spark):
    obs = spark.createDataFrame(
        [
            (1, "SURVEY", "A", 2020, VOLUME_LABEL, 1.0),
            (2, "SURVEY", "A", 2020, YIELD_LABEL, 2.0),
            (3, "CENSUS", "A", 2020, VOLUME_LABEL, 3.0),
            (4, "SURVEY", None, 2020, VOLUME_LABEL, 4.0),
        ],
        OBS_DDL,
    )
    # The volume label is a prefix of the yield label; only the exact label counts.
    assert [r.row_seq for r in select_series(obs, [VOLUME_LABEL]).collect()] == [1]
    assert sorted(r.row_seq for r in select_series(obs, [VOLUME_LABEL], source=None).collect()) == [1, 3]


def test_rename_measures_ignores_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_measures(df, {"a": "x", "zz": "y"}).columns == ["x", "b"]


def test_convert_unit_first_value_per_key(spark):
    label = "PRICE IN CENTS"
    obs = spark.createDataFrame(
        [
            (5, "SURVEY", "A", 2020, label, 250.0),
            (3, "SURVEY", "A", 2020, label, None),
            (7, "SURVEY", "A", 2020, label, 300.0),
            (1, "SURVEY", "B", 2020, label, None),
            (2, "CENSUS", "C", 2020, label, 100.0),
        ],
        OBS_DDL,
    )
    got = {(r.area_code, r.year): r.price_alt for r in convert_unit(obs, label, 100.0).collect()}
    assert got == {("A", 2020): 2.5, ("B", 2020): None}


def test_finalize_panel_cut_off_and_required_measure(spark):
    wide = spark.createDataFrame(
        [("A", 2023, 1.0, 9.0), ("A", 2024, 1.0, 9.0), ("B", 2020, None, 9.0)],
        "area_code string, year int, volume double, price_alt double",
    )
    out = finalize_panel(wide, end_period=2023)
    assert out.columns == ["area_code", "year", "volume"]
    assert [tuple(r) for r in out.collect()] == [("A", 2023, 1.0)]


def test_major_entities_is_strict_and_placeholders_are_null_doubles(spark):
    df = spark.createDataFrame([("A", 0.02), ("B", 0.021), ("C", None)], "area_code string, share double")
    assert [r.area_code for r in major_entities(df, 0.02).collect()] == ["B"]
    out = add_placeholders(df, ["p1", "p2"])
    assert dict(out.dtypes)["p1"] == "double"
    assert out.where(F.col("p1").isNotNull() | F.col("p2").isNotNull()).count() == 0


def test_attach_series_keeps_left_keys_only(spark):
    wide = spark.createDataFrame([("A", 2020, 1.0), ("A", 2021, 2.0)], "area_code string, year int, v double")
    other = spark.createDataFrame([("A", 2020, 9.0), ("Z", 2020, 8.0)], "area_code string, year int, w double")
    got = {(r.area_code, r.year): r.w for r in attach_series(wide, other).collect()}
    assert got == {("A", 2020): 9.0, ("A", 2021): None}


def test_attach_trend_volatility_and_trend_slope(spark):
    panel = spark.createDataFrame(
        [
            ("A", 2001, 10.0),
            ("A", 2002, 12.0),
            ("A", 2003, 14.0),
            ("B", 2001, 5.0),
            ("B", 2002, None),
            ("C", 2005, 3.0),
            ("C", 2005, 4.0),
        ],
        "area_code string, year int, unit_yield double",
    )
    slopes = {r.area_code: (r.points, r.yield_slope) for r in summary.trend_slope(panel, 2).collect()}
    # B has one point (absent); C's periods are all equal (NULL slope).
    assert slopes == {"A": (3, pytest.approx(2.0)), "C": (2, None)}
    base = spark.createDataFrame([("A", 2.0, 4.0), ("B", 1.0, 0.0)], "area_code string, sd_yield double, mean_yield double")
    cv = {r.area_code: r.cv_yield for r in summary.volatility(base).collect()}
    assert cv == {"A": 0.5, "B": None}
    joined = {r.area_code: r.yield_slope for r in summary.attach_trend(base, summary.trend_slope(panel, 2)).collect()}
    assert joined == {"A": pytest.approx(2.0), "B": None}


def test_table_profile_exact_and_approximate(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 2), ("b", None)], "s string, n int")
    exact = quality.table_profile(df, {"distinct_s": "s", "distinct_n": "n"}).first()
    assert (exact.rows, exact.distinct_s, exact.distinct_n) == (4, 2, 2)
    approx = quality.table_profile(df, {"distinct_s": "s"}, exact=False).first()
    assert (approx.rows, approx.distinct_s) == (4, 2)


def test_null_counts_value_range_fill_audit_and_gap_profile(spark):
    df = spark.createDataFrame(
        [(None, 1.5, None), (2.0, None, None), (None, None, 7.0), (4.0, 3.0, 1.0)],
        "price double, price_alt double, revenue double",
    )
    nulls = {r.measure: (r.nulls, r.rows) for r in quality.null_counts(df, ["price", "revenue"]).collect()}
    assert nulls == {"price": (2, 4), "revenue": (2, 4)}
    rng = quality.value_range(df, "price_alt").first()
    assert (rng.values, rng.min_value, rng.max_value) == (2, 1.5, 3.0)
    audit = quality.fill_audit(df, "price", "price_alt").first()
    assert (audit.rows, audit.price_missing_before, audit.price_missing_after) == (4, 2, 1)
    gaps = quality.gap_profile(df, "price", {"revenue_nulls": "revenue", "alt_nulls": "price_alt"}).first()
    assert (gaps.rows, gaps.revenue_nulls, gaps.alt_nulls) == (2, 1, 1)


def test_rank_within_breaks_ties_and_drops_nulls(spark):
    df = spark.createDataFrame(
        [("B", 2020, 5.0), ("A", 2020, 5.0), ("C", 2020, 9.0), ("D", 2020, None), ("A", 2021, 1.0)],
        "area_code string, year int, volume double",
    )
    got = {(r.area_code, r.year): r.rank for r in windows.rank_within(df).collect()}
    assert got == {("C", 2020): 1, ("A", 2020): 2, ("B", 2020): 3, ("A", 2021): 1}


def test_share_of_total_and_sqrt_max_scale(spark):
    df = spark.createDataFrame([("A", 1.0), ("B", 3.0), ("C", None)], "k string, x double")
    share = {r.k: r.share for r in windows.share_of_total(df, "x").collect()}
    assert share == {"A": 0.25, "B": 0.75, "C": None}
    zeros = spark.createDataFrame([("A", 0.0), ("B", 0.0)], "k string, x double")
    assert [r.share for r in windows.share_of_total(zeros, "x").collect()] == [None, None]
    size = {r.k: r.size for r in windows.sqrt_max_scale(df, "x", "size").collect()}
    assert size["B"] == 1.0 and size["A"] == pytest.approx((1 / 3) ** 0.5) and size["C"] is None
    assert [r.x for r in windows.sqrt_max_scale(zeros, "x").collect()] == [None, None]


def test_top_n_and_sort_rows(spark):
    df = spark.createDataFrame(
        [("C", 2.0), ("A", 2.0), ("B", None), ("D", 5.0)], "area_code string, share double"
    )
    top = [(r.area_code, r.position) for r in concentration.top_n(df, "share", 3).collect()]
    assert top == [("D", 1), ("A", 2), ("C", 3)]
    assert [r.area_code for r in concentration.top_n(df, "share", 10, position=None).collect()] == ["D", "A", "C", "B"]
    ordered = concentration.sort_rows(df, ["share", "area_code"], [False, True])
    assert [r.area_code for r in ordered.collect()] == ["D", "A", "C", "B"]
    ascending = concentration.sort_rows(df, ["share", "area_code"], [True, False])
    assert [r.area_code for r in ascending.collect()] == ["C", "A", "D", "B"]


def test_ols_without_equals_fit_on_remaining_rows(spark):
    rows = [("A", 1.0, 2.1), ("B", 2.0, 3.9), ("C", 3.0, 6.2), ("D", 4.0, 7.8), ("E", 5.0, 30.0)]
    df = spark.createDataFrame(rows, "area_code string, x double, y double")
    dropped = {r.term: r.coef for r in regression.ols_without(df, "y", ["x"], ["E", "ZZ"]).collect()}
    kept = spark.createDataFrame(rows[:4], "area_code string, x double, y double")
    direct = {r.term: r.coef for r in regression.ols_simple(kept, "y", "x").collect()}
    assert dropped == pytest.approx(direct)
    assert regression.ols_multiple(df, "y", ["x"]).collect() == regression.ols_simple(df, "y", "x").collect()


def test_entity_labels_are_distinct_pairs(spark):
    obs = spark.createDataFrame(
        [("A", "Alpha"), ("A", "Alpha"), ("A", "ALPHA"), (None, "Nowhere")], "area_code string, area_name string"
    )
    pairs = sorted(tuple(r) for r in scoring.entity_labels(obs).collect())
    assert pairs == [("A", "ALPHA"), ("A", "Alpha")]


def test_format_report_texts(spark):
    df = spark.createDataFrame(
        [("A", 0.2404, 70.06, 1.905, 0.11749, 1234)],
        "area_code string, share double, mean_yield double, mean_price double, cv_yield double, periods_reported long",
    )
    r = report.format_report(df).first()
    assert (r.share_text, r.yield_text, r.price_text, r.cv_text, r.periods_text) == (
        "24.0%",
        "70.1",
        "$1.91",
        "0.117",
        "1,234",
    )


def test_report_document_nests_sorted_rounded_periods(spark, tmp_path):
    periods = spark.createDataFrame(
        [(2021, 2.00049, None), (2020, 1.23456, 3.0)], "year int, volume double, price double"
    )
    doc = report.report_document(
        periods, dt.date(2024, 5, 1), "statistics feed", 2021, {"cv": 0.67, "trend": 0.33}, "areas.jsonl"
    )
    row = doc.first()
    assert row.meta.generated == "2024-05-01" and row.meta.latest_period == 2021
    assert row.meta.weights == {"cv": 0.67, "trend": 0.33} and row.meta.entities_path == "areas.jsonl"
    assert [(p.year, p.volume, p.price) for p in row.periods] == [(2020, 1.235, 3.0), (2021, 2.0, None)]
    out = str(tmp_path / "doc")
    doc.coalesce(1).write.option("ignoreNullFields", False).json(out)
    text = spark.read.text(out).first()[0]
    assert json.loads(text)["periods"][1]["price"] is None
