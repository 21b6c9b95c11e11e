"""Building blocks of the area-year panel, shared by every analysis job.

The chain is: landed feed -> target slice -> parsed observations -> wide
area-year table (first value per measure) -> dollar price repaired from the
cents series -> cut-off and yearly share -> per-area summary. Each step is a
lazy DataFrame, so a job that needs only the early steps never pays for the
later ones, and Catalyst prunes columns and pushes the slice filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.config import materialize
from paneltide.operators.clean import add_log, complete_cases, fill_missing, finalize_panel, select_series
from paneltide.operators.reshape import pivot_first
from paneltide.operators.scoring import entity_labels
from paneltide.operators.summary import entity_summary
from paneltide.operators.windows import share_within
from paneltide.schemas import LAST_YEAR, PANEL_SCHEMA_COLUMNS, PANEL_SERIES, PRICE_CENTS_LABEL
from paneltide.sources.feed import observations, read_catalog, read_extracts, read_feed, target_rows

WIDE_COLUMNS = ["area_code", "year", "volume", "unit_yield", "revenue", "price", "capacity", "price_alt"]


def table_path(data_dir: str, table: str) -> str:
    """Location of one feed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "stat_feed"))


def load_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extracts(spark, table_path(data_dir, "feed_extracts"))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog(spark, table_path(data_dir, "series_catalog"))


def feed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed observations of the target slice (honey, area totals, 2015 on)."""
    return observations(target_rows(load_feed(spark, data_dir)))


def wide_before_fill(
    obs: DataFrame,
    source: str = "SURVEY",
    cents_label: str = PRICE_CENTS_LABEL,
    cents_divisor: float = 100.0,
) -> DataFrame:
    """Area-year table of first values per measure, with the cents price as ``price_alt``.

    The cents series is pivoted in the same aggregation as the five panel
    measures (one shuffle), but does not by itself create a row.
    """
    rows = select_series(obs, [*PANEL_SERIES.values(), cents_label], source=source)
    wide = pivot_first(rows, {**PANEL_SERIES, "_cents": cents_label}, require=list(PANEL_SERIES))
    return wide.withColumn("price_alt", F.col("_cents") / F.lit(float(cents_divisor))).select(*WIDE_COLUMNS)


def price_filled_wide(obs: DataFrame) -> DataFrame:
    """The wide table with missing dollar price filled from the cents series."""
    return fill_missing(wide_before_fill(obs), "price", "price_alt").select(*WIDE_COLUMNS)


def area_year_panel(filled: DataFrame, end_period: int = LAST_YEAR) -> DataFrame:
    """Rows with volume up to the cut-off, each with its share of the year's volume."""
    panel = finalize_panel(filled, end_period=end_period)
    return share_within(panel, "volume", "year", "share").select(*PANEL_SCHEMA_COLUMNS)


def panel_from_feed(spark: SparkSession, data_dir: str, end_period: int = LAST_YEAR) -> DataFrame:
    """The area-year panel of a data folder, with the feed scanned once.

    The panel is read several times (yearly totals for shares, then the
    reports' own totals and whole-table statistics), so the price-filled wide
    table under it is materialized first. It holds at most one row per
    area-year however large the feed grows.
    """
    return area_year_panel(materialize(price_filled_wide(feed_observations(spark, data_dir))), end_period)


def area_summary_table(panel: DataFrame, min_periods: int = 7, min_points: int = 5) -> DataFrame:
    return entity_summary(panel, min_periods=min_periods, min_points=min_points)


def summary_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_summary_table(panel_from_feed(spark, data_dir))


def labels_from_observations(obs: DataFrame) -> DataFrame:
    """Code and name pairs of the target slice, before any source or series filter."""
    return entity_labels(obs)


def model_frame(summary: DataFrame) -> DataFrame:
    """Regression inputs per area: mean price, mean yield and log mean volume, complete cases."""
    framed = add_log(summary, "mean_volume", "log_volume")
    kept = complete_cases(framed, ["mean_price", "mean_yield", "log_volume"])
    return kept.select("area_code", "mean_price", "mean_yield", "mean_volume", "log_volume")
