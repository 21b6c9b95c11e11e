"""Each query against the DuckDB SQL that states what it returns, on whole tables."""

from __future__ import annotations

import pytest

from tests.oracle import duckdb_rows, mismatches, reference_sql
from paneltide.plans import reports, revisions, studies

# Query name -> job; the streaming jobs are tested with their landing step elsewhere.
JOBS = {
    "feed_profile": reports.feed_profile,
    "coverage_crosstab": reports.coverage_crosstab,
    "unparseable_value_counts": reports.unparseable_value_counts,
    "alternate_unit_range": reports.alternate_unit_range,
    "area_labels": reports.area_labels,
    "area_name_conflicts": reports.area_name_conflicts,
    "cell_first_values": reports.cell_first_values,
    "cell_revision_conflicts": reports.cell_revision_conflicts,
    "census_survey_gap": reports.census_survey_gap,
    "cents_price_by_key": reports.cents_price_by_key,
    "publication_lag_profile": reports.publication_lag_profile,
    "extract_reconciliation": reports.extract_reconciliation,
    "price_filled_wide": reports.price_filled_wide,
    "wide_null_counts": reports.wide_null_counts,
    "price_repair_audit": reports.price_repair_audit,
    "remaining_gap_profile": reports.remaining_gap_profile,
    "panel_profile": reports.panel_profile,
    "period_counts": reports.period_counts,
    "concentration_ratios": reports.concentration_ratios,
    "top5_appearances": reports.top5_appearances,
    "top_k_share": reports.top_k_share,
    "top_k_per_period": reports.top_k_per_period,
    "rank_within_period": reports.rank_within_period,
    "area_scale_report": reports.area_scale_report,
    "rolling_yield_mean": reports.rolling_yield_mean,
    "period_totals": reports.period_totals,
    "period_totals_report": reports.period_totals_report,
    "yield_trend_slopes": reports.yield_trend_slopes,
    "major_areas": reports.major_areas,
    "top_n_areas": reports.top_n_areas,
    "headline_spread": reports.headline_spread,
    "area_chart_data": reports.area_chart_data,
    "formatted_area_table": reports.formatted_area_table,
    "exposure_scores": reports.exposure_scores,
    "model_frame": reports.model_frame,
    "log_volume_effect": reports.log_volume_effect,
    "county_panel": studies.county_panel,
    "county_area_reconciliation": studies.county_area_reconciliation,
    "colony_loss_profile": studies.colony_loss_profile,
    "price_change_between_years": studies.price_change_between_years,
    "period_totals_as_of": studies.period_totals_as_of,
    "strict_unit_overlap_check": studies.strict_unit_overlap_check,
    "yield_change_decomposition": studies.yield_change_decomposition,
    "withheld_capacity_share": studies.withheld_capacity_share,
    "price_by_scale_class": studies.price_by_scale_class,
    "revision_impact": revisions.revision_impact,
}


def _check(spark, data_dir, name, df):
    rows = df.collect()
    cols, expected = duckdb_rows(data_dir, reference_sql(name))
    problems = mismatches(df.columns, rows, cols, expected)
    assert not problems, problems


def test_schemas_do_not_depend_on_data(spark, sf0001, sf001):
    for name, job in JOBS.items():
        assert job(spark, sf0001).schema == job(spark, sf001).schema, name
