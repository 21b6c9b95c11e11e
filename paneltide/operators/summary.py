"""Per-entity and per-period summaries: level, volatility, trend and pooled totals.

Each summary is one grouped aggregation (partial aggregation before the
shuffle), so it never holds a group's rows in memory. Trends use Spark's
``regr_*`` aggregates, which merge centred moments and stay accurate for
large levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.functions.numeric import round_half_up, safe_ratio


def entity_summary(
    panel: DataFrame,
    min_periods: int = 7,
    min_points: int = 5,
    entity: str = "area_code",
    period: str = "year",
    measure: str = "unit_yield",
    scale: str = "volume",
    price: str = "price",
) -> DataFrame:
    """Level, sample volatility, scale, price, share and trend of each entity.

    Over the entity's panel rows: mean, sample standard deviation and count
    of non-null ``measure``; mean ``scale``; mean non-null ``price``. Entities
    with fewer than ``min_periods`` measured periods are dropped. Then
    ``cv_yield = sd / mean`` (NULL for a zero mean), ``share`` = mean scale over
    the sum of mean scales of the kept entities, and ``yield_slope`` = the
    least-squares slope of the measure on the period when at least
    ``min_points`` points exist and their periods differ.
    """
    y, x = F.col(measure), F.col(period).cast("double")
    grouped = panel.groupBy(entity).agg(
        F.count(y).alias("periods_reported"),
        F.avg(y).alias("mean_yield"),
        F.stddev_samp(y).alias("sd_yield"),
        F.avg(scale).alias("mean_volume"),
        F.avg(price).alias("mean_price"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_count(y, x).alias("_points"),
        F.regr_sxx(y, x).alias("_sxx"),
    )
    kept = grouped.where(F.col("periods_reported") >= min_periods)
    slope = F.when((F.col("_points") >= min_points) & (F.col("_sxx") > 0), F.col("_slope"))
    total = kept.select(F.sum("mean_volume")).scalar()
    return kept.select(
        entity,
        F.col("periods_reported").cast("long"),
        "mean_yield",
        "sd_yield",
        "mean_volume",
        "mean_price",
        safe_ratio("sd_yield", "mean_yield").alias("cv_yield"),
        F.try_divide(F.col("mean_volume"), total).alias("share"),
        slope.alias("yield_slope"),
    )


def volatility(summary: DataFrame, sd: str = "sd_yield", mean: str = "mean_yield", out: str = "cv_yield") -> DataFrame:
    """Coefficient of variation, ``sd / mean``; NULL for a zero mean."""
    return summary.withColumn(out, safe_ratio(sd, mean))


def trend_slope(
    panel: DataFrame,
    min_points: int = 5,
    entity: str = "area_code",
    period: str = "year",
    measure: str = "unit_yield",
) -> DataFrame:
    """Least-squares slope of ``measure`` on ``period`` per entity with enough points.

    Entities with fewer than ``min_points`` non-null points are absent; the
    slope is NULL when all of an entity's periods are equal.
    """
    y, x = F.col(measure), F.col(period).cast("double")
    g = panel.where(y.isNotNull() & x.isNotNull()).groupBy(entity).agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_sxx(y, x).alias("_sxx"),
    )
    return g.where(F.col("points") >= min_points).select(
        entity,
        F.col("points").cast("long"),
        F.when(F.col("_sxx") > 0, F.col("_slope")).alias("yield_slope"),
    )


def attach_trend(summary: DataFrame, slopes: DataFrame, entity: str = "area_code") -> DataFrame:
    """Look up each entity's slope; NULL when it has none."""
    return summary.join(slopes.select(entity, "yield_slope"), on=entity, how="left")


def entity_scale_report(
    panel: DataFrame,
    min_periods: int = 7,
    divisor: float = 1e6,
    entity: str = "area_code",
    measure: str = "unit_yield",
    scale: str = "volume",
    price: str = "price",
) -> DataFrame:
    """Per entity over rows with a measured yield: count, rounded means and population variance.

    Sorted by the rounded mean scale, largest first, then by entity.
    """
    rows = panel.where(F.col(measure).isNotNull())
    g = rows.groupBy(entity).agg(
        F.count(F.lit(1)).alias("years"),
        F.avg(scale).alias("_scale"),
        F.avg(measure).alias("_yield"),
        F.avg(price).alias("_price"),
        F.var_pop(measure).alias("_var"),
    )
    report = g.where(F.col("years") >= min_periods).select(
        entity,
        F.col("years").cast("long"),
        round_half_up(F.col("_scale") / F.lit(float(divisor)), 1).alias("mean_volume_m"),
        round_half_up("_yield", 1).alias("mean_yield"),
        round_half_up("_price", 2).alias("mean_price"),
        round_half_up("_var", 1).alias("var_yield"),
    )
    return report.orderBy(F.col("mean_volume_m").desc_nulls_last(), F.col(entity).asc())


def period_counts(panel: DataFrame, period: str = "year", out: str = "areas") -> DataFrame:
    """Reporting entities (rows) per period."""
    return panel.groupBy(period).agg(F.count(F.lit(1)).cast("long").alias(out))


def period_totals(
    panel: DataFrame,
    period: str = "year",
    volume: str = "volume",
    capacity: str = "capacity",
    revenue: str = "revenue",
) -> DataFrame:
    """Yearly sums, each skipping its own NULLs, with pooled ratios of sums.

    ``unit_yield = sum(volume) / sum(capacity)`` and ``price = sum(revenue) /
    sum(volume)``; a ratio is NULL when its denominator is 0 or NULL. Entity
    ratios are never averaged.
    """
    g = panel.groupBy(period).agg(
        F.sum(volume).cast("double").alias("volume"),
        F.sum(capacity).cast("double").alias("capacity"),
        F.sum(revenue).cast("double").alias("revenue"),
    )
    return g.select(
        period,
        "volume",
        "capacity",
        "revenue",
        safe_ratio("volume", "capacity").alias("unit_yield"),
        safe_ratio("revenue", "volume").alias("price"),
    )


def period_totals_report(panel: DataFrame, divisor: float = 1e6, period: str = "year") -> DataFrame:
    """Rounded yearly totals: volume in units of ``divisor``, pooled yield and implied price."""
    t = period_totals(panel, period=period)
    return t.select(
        period,
        round_half_up(F.col("volume") / F.lit(float(divisor)), 1).alias("volume_m"),
        round_half_up("unit_yield", 1).alias("pooled_yield"),
        round_half_up("price", 3).alias("implied_price"),
    ).orderBy(period)


def headline_spread(df: DataFrame, key: str = "area_code", measure: str = "mean_price") -> DataFrame:
    """Lowest and highest value, the key holding each (smallest key on ties), ratio and difference.

    One row; all NULL when the measure has no value.
    """
    v, k = F.col(measure), F.col(key)
    rows = df.where(v.isNotNull())
    g = rows.agg(
        F.min(v).alias("min_value"),
        F.min_by(k, F.struct(v, k)).alias("min_area"),
        F.max(v).alias("max_value"),
        F.min_by(k, F.struct(-v, k)).alias("max_area"),
    )
    return g.select(
        "min_area",
        F.col("min_value").cast("double"),
        "max_area",
        F.col("max_value").cast("double"),
        safe_ratio("max_value", "min_value").alias("ratio"),
        (F.col("max_value") - F.col("min_value")).cast("double").alias("difference"),
    )
