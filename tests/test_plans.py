"""Shapes of the physical plans: what would hold or break on a very large feed.

Every batch job is planned without pair-producing joins or row-at-a-time
Python, slice filters reach the Parquet scan, per-year top-k is limited per
task before its shuffle, and reports over the panel scan the feed once.
"""

from __future__ import annotations

import re

import pytest

from paneltide.plans import reports
from paneltide.plans.panel import feed_observations, load_feed

BATCH_JOBS = [
    "feed_profile",
    "approx_feed_profile",
    "coverage_crosstab",
    "unparseable_value_counts",
    "alternate_unit_range",
    "area_labels",
    "area_name_conflicts",
    "cell_first_values",
    "cell_revision_conflicts",
    "census_survey_gap",
    "cents_price_by_key",
    "publication_lag_profile",
    "extract_reconciliation",
    "price_filled_wide",
    "wide_null_counts",
    "price_repair_audit",
    "remaining_gap_profile",
    "approx_implied_price_quantiles",
    "panel_profile",
    "period_counts",
    "concentration_ratios",
    "top5_appearances",
    "top_k_share",
    "top_k_per_period",
    "rank_within_period",
    "area_scale_report",
    "rolling_yield_mean",
    "period_totals",
    "period_totals_report",
    "yield_trend_slopes",
    "major_areas",
    "top_n_areas",
    "headline_spread",
    "area_chart_data",
    "formatted_area_table",
    "exposure_scores",
    "model_frame",
    "price_yield_simple_fit",
    "price_yield_controlled_fit",
    "controlled_fit_without_areas",
    "model_comparison",
    "log_volume_effect",
]


def _executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _feed_scans(plan: str) -> int:
    """Feed scans in the plan that ran (adaptive plans also print their initial form)."""
    final = plan.split("\n+- == Initial Plan ==")[0]
    return len(re.findall(r"Scan parquet [^\n]*stat_feed", final))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_pair_joins_or_row_python(spark, sf0001, name):
    plan = _executed_plan(getattr(reports, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_slice_filters_and_pruning_reach_the_scan(spark, sf0001):
    obs = feed_observations(spark, sf0001).select("area_code", "value")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = obs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "EqualTo(commodity_desc,HONEY)" in scan
    assert "EqualTo(agg_level_desc,STATE)" in scan
    assert "GreaterThanOrEqual(year,2015)" in scan
    read_schema = scan.split("ReadSchema:")[1]
    assert "load_time" not in read_schema and "footnote" not in read_schema


def test_per_year_top_k_is_limited_before_the_shuffle(spark, sf0001):
    plan = _executed_plan(reports.concentration_ratios(spark, sf0001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "name", ["concentration_ratios", "top5_appearances", "exposure_scores", "price_yield_controlled_fit"]
)
def test_panel_reports_scan_the_feed_once(spark, sf0001, name):
    # The panel is checkpointed (the test session has a checkpoint folder), so
    # the report's own plan reads it, not the feed; only the area labels of
    # the exposure table read the feed again.
    plan = _executed_plan(getattr(reports, name)(spark, sf0001))
    assert _feed_scans(plan) <= (1 if name == "exposure_scores" else 0)


def test_feed_reader_keeps_fixed_schema(spark, sf0001):
    assert [f.name for f in load_feed(spark, sf0001).schema.fields][:3] == ["row_seq", "extract_id", "source_desc"]


def test_saved_panel_sql_equals_the_dataframe_reports(spark, sf001, out_root):
    """The SQL reports over the saved table give the rows of the DataFrame reports."""
    from paneltide.plans import pipeline, reports

    table = "panel_for_sql_reports"
    pipeline.saved_panel_sql_reports(spark, sf001, out_root, table).count()
    for name, df in pipeline.panel_sql_reports(spark, table).items():
        expected = getattr(reports, name)(spark, sf001)
        got = df.select(*expected.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect())), name
    spark.sql(f"DROP TABLE {table}")


def test_csv_keeps_outer_blanks(spark, out_root):
    from paneltide.sources.sinks import read_csv, write_csv

    df = spark.createDataFrame([(" A ", 1)], "name string, n int")
    write_csv(df, f"{out_root}/blanks")
    assert read_csv(spark, f"{out_root}/blanks", df.schema).collect() == df.collect()
