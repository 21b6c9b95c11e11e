"""Further studies of the feed: counties, past knowledge of the totals, unit checks and model robustness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.config import materialize
from paneltide.functions.numeric import parse_numeric, safe_ratio
from paneltide.operators import quality, regression
from paneltide.operators.clean import fill_missing, finalize_panel, select_series
from paneltide.operators.ordering import numbered
from paneltide.operators.reshape import first_per_key, pivot_first
from paneltide.plans.ingest import merge_wide, wide_delta, wide_state_panel_form
from paneltide.plans.panel import feed_observations, load_extracts, load_feed, panel_from_feed, price_filled_wide, wide_before_fill
from paneltide.plans.reports import model_frame
from paneltide.schemas import FIRST_YEAR, LAST_YEAR, PANEL_SERIES, PRICE_CENTS_LABEL
from paneltide.sources.feed import observations, target_rows

LOSS_LABEL = "HONEY, COLONIES - LOSS, MEASURED IN PCT OF COLONIES"
COUNTY_KEYS = ("area_code", "county_name", "year")


# ------------------------------------------------------------------- counties


def county_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-value panel at county level, with each county's share of its area's yearly volume."""
    rows = target_rows(load_feed(spark, data_dir), level="COUNTY")
    rows = rows.select(*COUNTY_KEYS, "source_desc", "short_desc", "row_seq", parse_numeric("value_text").alias("value"))
    rows = select_series(rows, [*PANEL_SERIES.values(), PRICE_CENTS_LABEL], source="SURVEY")
    wide = pivot_first(rows, {**PANEL_SERIES, "cents": PRICE_CENTS_LABEL}, keys=COUNTY_KEYS, require=list(PANEL_SERIES))
    wide = fill_missing(wide.withColumn("cents", F.col("cents") / 100.0), "price", "cents")
    panel = materialize(finalize_panel(wide, LAST_YEAR, drop=("cents",)))
    totals = panel.groupBy("area_code", "year").agg(F.sum("volume").alias("total"))
    shared = panel.join(totals, ["area_code", "year"]).withColumn("share", safe_ratio("volume", "total"))
    return shared.select(*COUNTY_KEYS, *PANEL_SERIES, "share")


def county_area_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and year, how much of the area's published volume and colonies its counties cover."""
    counties = county_panel(spark, data_dir).groupBy("area_code", "year").agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum("volume").alias("county_volume"),
        F.sum("capacity").alias("county_capacity"),
    )
    areas = panel_from_feed(spark, data_dir).select(
        "area_code", "year", F.col("volume").alias("area_volume"), F.col("capacity").alias("area_capacity")
    )
    return counties.join(areas, ["area_code", "year"], "left").select(
        "area_code",
        "year",
        "counties",
        "county_volume",
        "area_volume",
        safe_ratio("county_volume", "area_volume").alias("volume_coverage"),
        "county_capacity",
        "area_capacity",
        safe_ratio("county_capacity", "area_capacity").alias("capacity_coverage"),
    )


# ------------------------------------------------------------ changes over time


def colony_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the latest percent of colonies lost and its change since the year reported before."""
    rows = select_series(feed_observations(spark, data_dir), [LOSS_LABEL], source="SURVEY")
    rows = rows.where(F.col("area_code").isNotNull() & (F.col("year") <= LAST_YEAR))
    yearly = first_per_key(rows, ["area_code", "year"], out="loss").where("loss IS NOT NULL")
    # One entry per calendar year, so the list stays short.
    years = yearly.groupBy("area_code").agg(F.sort_array(F.collect_list(F.struct("year", "loss")), asc=False).alias("y"))
    latest, previous = F.get("y", F.lit(0)), F.get("y", F.lit(1))
    return years.select(
        "area_code",
        latest["year"].alias("latest_year"),
        latest["loss"].alias("recent_pct_lost"),
        previous["year"].alias("previous_year"),
        (latest["loss"] - previous["loss"]).alias("loss_change_pp"),
    )


def price_change_between_years(
    spark: SparkSession, data_dir: str, from_year: int = FIRST_YEAR, to_year: int = LAST_YEAR
) -> DataFrame:
    """Change and ratio of price between two years, for areas with a price in both."""
    panel = panel_from_feed(spark, data_dir).where(F.col("year").isin(from_year, to_year))
    prices = panel.groupBy("area_code").agg(
        F.max(F.when(F.col("year") == from_year, F.col("price"))).alias("from_price"),
        F.max(F.when(F.col("year") == to_year, F.col("price"))).alias("to_price"),
    )
    return prices.where("from_price IS NOT NULL AND to_price IS NOT NULL").select(
        "area_code",
        F.lit(from_year).alias("from_year"),
        F.lit(to_year).alias("to_year"),
        "from_price",
        "to_price",
        (F.col("to_price") - F.col("from_price")).alias("change"),
        safe_ratio("to_price", "from_price").alias("ratio"),
    )


def area_years_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-years with a volume as they stood at the end of each calendar year in which extracts landed.

    Every area-year is first reduced to its first values per landing year. Only
    these few rows are repeated for the later year-ends that know them, once all
    rows of an area-year are in one place, so that the repeats are not shuffled.
    """
    landed = F.year(F.to_utc_timestamp("landed_at", F.current_timezone()))
    extracts = load_extracts(spark, data_dir).select("extract_id", landed.alias("landed_year"))
    year_ends = F.array(*[F.lit(r[0]) for r in extracts.distinct().select("landed_year").distinct().orderBy("landed_year").collect()])
    obs = observations(target_rows(load_feed(spark, data_dir))).where("area_code IS NOT NULL").join(extracts, "extract_id")
    # With a fixed number of parts, Spark does not merge small ones, which grow when their rows are repeated.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = wide_delta(obs, ("landed_year", "area_code", "year")).repartition(parts, "area_code", "year")
    known = known.withColumn("as_of_year", F.explode(F.filter(year_ends.cast("array<int>"), lambda y: y >= F.col("landed_year"))))
    state = merge_wide(known, ("as_of_year", "area_code", "year"))
    return wide_state_panel_form(state, "as_of_year").where("volume IS NOT NULL")


def period_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals as they stood at the end of each calendar year in which extracts landed."""
    panel = area_years_as_of(spark, data_dir)
    keys = ["as_of_year", "year"]
    totals = panel.groupBy(*keys).agg(F.count(F.lit(1)).alias("areas"), *[F.sum(c).alias(c) for c in ("volume", "capacity", "revenue")])
    return totals.select(
        *keys, "areas", "volume", "capacity", "revenue",
        safe_ratio("volume", "capacity").alias("unit_yield"), safe_ratio("revenue", "volume").alias("price"),
    )


def yield_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's change in pooled yield, split into yields within areas, colonies shifting between areas, and turnover.

    An area-year counts for its own year and as the starting point of the next one.
    The weighted sums over continuing areas then need one aggregation per year.
    """
    panel = panel_from_feed(spark, data_dir).where("capacity > 0")
    sides = panel.select("area_code", "volume", "capacity", F.posexplode(F.array(F.col("year"), F.col("year") + 1)).alias("earlier", "year"))
    pick = lambda c, earlier: F.max(F.when(F.col("earlier") == earlier, F.col(c)))
    areas = sides.groupBy("area_code", "year").agg(
        pick("volume", 0).alias("v1"), pick("capacity", 0).alias("c1"), pick("volume", 1).alias("v0"), pick("capacity", 1).alias("c0")
    )
    rise, height = F.col("v1") / F.col("c1") - F.col("v0") / F.col("c0"), F.col("v1") / F.col("c1") + F.col("v0") / F.col("c0")
    continuing = F.col("c0").isNotNull() & F.col("c1").isNotNull()
    # An average over continuing areas, weighted by the colonies of one of the two years.
    mean = lambda x, weight: F.coalesce(safe_ratio(F.sum(x * F.col(weight)), F.sum(F.when(continuing, F.col(weight)))), F.lit(0.0))
    years = areas.groupBy("year").agg(
        (F.sum("v0") / F.sum("c0")).alias("previous_yield"),
        (F.sum("v1") / F.sum("c1")).alias("pooled_yield"),
        ((mean(rise, "c1") + mean(rise, "c0")) / 2).alias("within"),
        ((mean(height, "c1") - mean(height, "c0")) / 2).alias("shift"),
    )
    change = F.col("pooled_yield") - F.col("previous_yield")
    return years.where("previous_yield IS NOT NULL AND pooled_yield IS NOT NULL").select(
        "year", "previous_yield", "pooled_yield", change.alias("change"), "within", "shift",
        (change - F.col("within") - F.col("shift")).alias("turnover"),
    )


def withheld_capacity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the share of colonies in area-years that the panel leaves out because their volume is missing."""
    wide = price_filled_wide(feed_observations(spark, data_dir)).where(F.col("year") <= LAST_YEAR)
    dropped = F.col("volume").isNull()
    years = wide.groupBy("year").agg(
        F.count(F.lit(1)).alias("areas"),
        F.count_if(dropped).alias("dropped_areas"),
        F.coalesce(F.sum("capacity"), F.lit(0.0)).alias("capacity"),
        F.coalesce(F.sum(F.when(dropped, F.col("capacity"))), F.lit(0.0)).alias("dropped_capacity"),
    )
    return years.withColumn("dropped_share", safe_ratio("dropped_capacity", "capacity"))


# ---------------------------------------------------------------- unit checks


def strict_unit_overlap_check(spark: SparkSession, data_dir: str, tolerance: float = 0.0) -> DataFrame:
    """The verdict of the check that stops a run when the dollar and the cents price disagree."""
    wide = wide_before_fill(feed_observations(spark, data_dir))
    try:
        verdict = quality.require_unit_overlap(wide, "price", "price_alt", tolerance)
    except quality.UnitsDisagree as stopped:
        verdict = stopped.verdict
    return spark.createDataFrame([verdict], quality.OVERLAP_VERDICT)


# --------------------------------------------------------------------- models


def area_exclusion_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The controlled price model's yield coefficient with each area left out in turn."""
    frame = materialize(model_frame(spark, data_dir))
    return regression.leave_one_out(frame, "mean_price", ["mean_yield", "log_volume"])


def price_fixed_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price on yield and log volume over all area-years, with an effect for each area and each year."""
    panel = panel_from_feed(spark, data_dir).where("price IS NOT NULL AND unit_yield IS NOT NULL AND volume > 0")
    rows = panel.withColumn("log_volume", F.log("volume"))
    return regression.two_way_effects(rows, "price", ["unit_yield", "log_volume"], "area_code", "year", range(FIRST_YEAR, LAST_YEAR + 1))


def price_by_scale_class(spark: SparkSession, data_dir: str, classes: int = 10) -> DataFrame:
    """Price, yield and their correlation within classes of areas of similar volume, the smallest areas first."""
    placed = numbered(model_frame(spark, data_dir), [], [F.col("mean_volume").asc(), F.col("area_code").asc()])
    number = F.floor((F.col("position") - 1) * classes / F.col("group_rows")) + 1
    varies = lambda c: F.min(c) < F.max(c)
    spread = F.sqrt(F.var_pop("mean_yield")) * F.sqrt(F.var_pop("mean_price"))
    return placed.groupBy(number.cast("int").alias("scale_class")).agg(
        F.count(F.lit(1)).alias("areas"),
        F.min("mean_volume").alias("min_volume"),
        F.max("mean_volume").alias("max_volume"),
        F.avg("mean_price").alias("mean_price"),
        F.avg("mean_yield").alias("mean_yield"),
        F.when(varies("mean_yield") & varies("mean_price"), safe_ratio(F.covar_pop("mean_yield", "mean_price"), spread)).alias("yield_price_corr"),
    )
