"""Feed audits, panel reports, summaries and models, each as a job over a data folder.

Every job takes the Spark session and the folder holding the feed tables
(``stat_feed``, ``feed_extracts``, ``series_catalog``) and returns a
DataFrame. Tables that a report reads more than once are written to the checkpoint
folder first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.config import materialize
from paneltide.functions.numeric import round_half_up
from paneltide.operators import concentration, quality, regression, report, scoring, summary, windows
from paneltide.operators.clean import convert_unit, major_entities
from paneltide.plans.panel import (
    area_year_panel,
    feed_observations,
    labels_from_observations,
    load_extracts,
    load_feed,
    model_frame as model_inputs,
    panel_from_feed,
    price_filled_wide as fill_wide,
    summary_from_feed,
    wide_before_fill,
)
from paneltide.schemas import COLONIES_LABEL, PRICE_CENTS_LABEL
from paneltide.sources.feed import target_rows

CELL_KEYS = ["area_code", "year", "source_desc", "short_desc"]
DEFAULT_OUTLIERS = ("S0000000",)


# ---------------------------------------------------------------- feed audits


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and exact distinct series, areas and years of the target slice."""
    rows = target_rows(load_feed(spark, data_dir))
    return quality.table_profile(
        rows, {"distinct_series": "short_desc", "distinct_areas": "area_code", "distinct_years": "year"}
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct counts of series, areas and cells."""
    rows = target_rows(load_feed(spark, data_dir))
    cell = "CASE WHEN area_code IS NOT NULL THEN struct(area_code, year, source_desc, short_desc) END"
    return quality.table_profile(
        rows,
        {"distinct_series": "short_desc", "distinct_areas": "area_code", "distinct_cells": cell},
        exact=False,
        rsd=0.01,
    )


def coverage_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by collection method and year, zero-filled, over the target slice."""
    from paneltide.operators.reshape import coverage_crosstab as crosstab

    return crosstab(target_rows(load_feed(spark, data_dir)), "source_desc", "year", "rows")


def unparseable_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures that do not parse, counted by their trimmed published text."""
    return quality.unparseable_counts(feed_observations(spark, data_dir))


def alternate_unit_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum and maximum of the raw cents-per-pound survey price."""
    obs = feed_observations(spark, data_dir)
    rows = obs.where((F.col("source_desc") == "SURVEY") & (F.col("short_desc") == PRICE_CENTS_LABEL))
    return quality.value_range(rows)


def area_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct area code and display-name pairs, before source and series filters."""
    return labels_from_observations(feed_observations(spark, data_dir))


def area_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area codes carrying two or more display names."""
    return scoring.entity_name_conflicts(area_labels(spark, data_dir))


def cell_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """First published value, row count and first row_seq of every feed cell."""
    return quality.cell_first_values(feed_observations(spark, data_dir), CELL_KEYS)


def cell_revision_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose repeated rows carry different numbers."""
    return quality.cell_revision_conflicts(feed_observations(spark, data_dir), CELL_KEYS)


def census_survey_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census against survey colony counts for area-years having both."""
    return quality.method_gap(feed_observations(spark, data_dir), COLONIES_LABEL)


def cents_price_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cents price converted to dollars, one value per area-year."""
    return convert_unit(feed_observations(spark, data_dir), PRICE_CENTS_LABEL, 100.0)


def publication_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows, areas and first and last publication time per reference year."""
    rows = target_rows(load_feed(spark, data_dir)).where(F.col("source_desc") == "SURVEY")
    return quality.publication_lag(rows)


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest against landed rows: landed, distinct and declared counts and flags."""
    return quality.extract_reconciliation(load_feed(spark, data_dir), load_extracts(spark, data_dir))


# ------------------------------------------------------------- wide and repair


def price_filled_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-year table of first survey values with dollar price filled from cents."""
    return fill_wide(feed_observations(spark, data_dir))


def wide_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per measure of the wide table, before the price fill."""
    wide = wide_before_fill(feed_observations(spark, data_dir))
    measures = ["volume", "unit_yield", "revenue", "price", "capacity", "price_alt"]
    return quality.null_counts(wide, measures, "measure")


def price_repair_audit(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """One-row audit of the dollar-from-cents repair.

    Overlap uses the dollar price before the fill (an overlap of the filled
    column with itself would always agree); the implied check uses the
    filled price. ``strict=True`` fails unless the units agree.
    """
    wide = materialize(wide_before_fill(feed_observations(spark, data_dir)))
    implied = quality.implied_ratio_check(wide.withColumn("price", F.coalesce("price", "price_alt")))
    audit = quality.fill_audit(wide, "price", "price_alt")
    overlap = quality.overlap_check(wide, "price", "price_alt", strict=strict)
    filled, errors = (part.select(F.struct("*")).scalar() for part in (audit, implied))
    return overlap.select(
        *(filled[c].alias(c) for c in audit.columns), *overlap.columns, *(errors[c].alias(c) for c in implied.columns)
    )


def remaining_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among area-years still missing price after the fill, how many miss each other measure."""
    wide = fill_wide(feed_observations(spark, data_dir))
    others = {
        "revenue_nulls": "revenue",
        "volume_nulls": "volume",
        "yield_nulls": "unit_yield",
        "capacity_nulls": "capacity",
    }
    return quality.gap_profile(wide, "price", others)


def approx_implied_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quantiles (0.5, 0.9, 0.99) of |price - revenue / volume|."""
    wide = fill_wide(feed_observations(spark, data_dir))
    return quality.implied_error_quantiles(wide, (0.5, 0.9, 0.99))


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct areas and years, and column count of the wide table and the panel."""
    filled = materialize(fill_wide(feed_observations(spark, data_dir)))
    panel = area_year_panel(filled)
    cols = {"areas": "area_code", "years": "year"}

    def stage(name: str, df: DataFrame) -> DataFrame:
        prof = quality.table_profile(df, cols)
        return prof.select(
            F.lit(name).alias("stage"), "rows", "areas", "years", F.lit(len(df.columns)).alias("columns")
        )

    return stage("wide", filled).unionByName(stage("panel", panel))


# -------------------------------------------------------------- panel reports

# The reports that also serve as views over a saved panel table.
PANEL_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "concentration_ratios": lambda panel: concentration.concentration_ratios(panel, (5, 10)),
    "top5_appearances": lambda panel: concentration.top_k_appearances(panel, 5),
    "area_scale_report": lambda panel: summary.entity_scale_report(panel, 7, 1e6),
    "rolling_yield_mean": lambda panel: windows.rolling_mean(panel, "unit_yield", rows=3, out="_mean").select(
        "area_code", "year", "unit_yield", round_half_up("_mean", 1).alias("yield_3yr_mean")
    ),
    "period_totals_report": lambda panel: summary.period_totals_report(panel, 1e6),
}


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting areas per year."""
    return summary.period_counts(panel_from_feed(spark, data_dir), "year", "areas")


def concentration_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, percentage of volume held by the five and ten largest areas."""
    return PANEL_REPORTS["concentration_ratios"](panel_from_feed(spark, data_dir))


def top5_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years each area ranks among the five largest, most first."""
    return PANEL_REPORTS["top5_appearances"](panel_from_feed(spark, data_dir))


def top_k_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, combined fraction of volume of the five largest areas."""
    return concentration.top_k_share(panel_from_feed(spark, data_dir), 5, out="top5_share")


def top_k_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest areas of each year with rank and share."""
    top = concentration.top_k_per_group(panel_from_feed(spark, data_dir), "volume", "year", 5)
    return top.select("year", "rank", "area_code", "volume", "share")


def rank_within_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with its rank by volume within the year and its share."""
    ranked = windows.rank_within(panel_from_feed(spark, data_dir), "volume", "year", "area_code")
    return ranked.select("area_code", "year", "volume", "rank", "share")


def area_scale_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area with seven yield years: rounded scale, yield, price and yield variance."""
    return PANEL_REPORTS["area_scale_report"](panel_from_feed(spark, data_dir))


def rolling_yield_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield per colony with a three-row rolling mean per area."""
    return PANEL_REPORTS["rolling_yield_mean"](panel_from_feed(spark, data_dir))


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded yearly sums with pooled yield and implied price."""
    return summary.period_totals(panel_from_feed(spark, data_dir))


def period_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded yearly totals: volume in millions, pooled yield, implied price."""
    return PANEL_REPORTS["period_totals_report"](panel_from_feed(spark, data_dir))


def yield_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares yield trend per area with at least five yield years."""
    return summary.trend_slope(panel_from_feed(spark, data_dir), 5)


# ------------------------------------------------------------ area summaries


def major_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarised areas holding more than two percent of summed mean volume."""
    return major_entities(summary_from_feed(spark, data_dir), 0.02)


def top_n_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen summarised areas with the largest share."""
    return concentration.top_n(summary_from_feed(spark, data_dir), "share", 15, "area_code", "position")


def headline_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest mean price among summarised areas."""
    return summary.headline_spread(summary_from_feed(spark, data_dir), "area_code", "mean_price")


def area_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart inputs per summarised area: size, price colour position, label flag."""
    return scoring.chart_data(summary_from_feed(spark, data_dir), (1.90, 3.55), 0.02)


def formatted_area_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text columns per summarised area."""
    return report.format_report(summary_from_feed(spark, data_dir))


def exposure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure score per summarised area with display names and placeholders."""
    labels = labels_from_observations(feed_observations(spark, data_dir))
    return scoring.exposure_table(summary_from_feed(spark, data_dir), labels, (0.67, 0.33))


# --------------------------------------------------------------------- models


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression inputs per summarised area, complete cases only."""
    return model_inputs(summary_from_feed(spark, data_dir))


def price_yield_simple_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of mean price on mean yield with full inference."""
    return regression.ols_inference(model_frame(spark, data_dir), "mean_price", ["mean_yield"])


def price_yield_controlled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of mean price on mean yield and log mean volume with full inference."""
    return regression.ols_inference(model_frame(spark, data_dir), "mean_price", ["mean_yield", "log_volume"])


def controlled_fit_without_areas(
    spark: SparkSession, data_dir: str, exclude: tuple[str, ...] = DEFAULT_OUTLIERS
) -> DataFrame:
    """The controlled fit after dropping named outlier areas (summary not recomputed)."""
    return regression.ols_without(
        model_frame(spark, data_dir), "mean_price", ["mean_yield", "log_volume"], list(exclude)
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield coefficient and p-value with and without the log-volume control."""
    return regression.compare_models(model_frame(spark, data_dir), "mean_price", "mean_yield", ["log_volume"])


def log_volume_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price change implied by a tenfold larger volume."""
    return regression.log_effect(price_yield_controlled_fit(spark, data_dir), "log_volume", 10.0)

