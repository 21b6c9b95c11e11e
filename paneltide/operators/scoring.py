"""Display labels, exposure scores and chart scalers for summarised entities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.functions.numeric import clamp_scale
from paneltide.operators.clean import add_placeholders
from paneltide.operators.windows import scale_between, sqrt_max_scale


def entity_labels(rows: DataFrame, entity: str = "area_code", name: str = "area_name") -> DataFrame:
    """Distinct (code, name) pairs, compared exactly; rows without a code are skipped."""
    return rows.where(F.col(entity).isNotNull()).select(entity, name).distinct()


def entity_name_conflicts(labels: DataFrame, entity: str = "area_code", name: str = "area_name") -> DataFrame:
    """Codes that carry two or more distinct names, with the names in code-point order."""
    g = labels.groupBy(entity).agg(
        F.count_distinct(name).cast("long").alias("names"),
        F.sort_array(F.collect_set(name)).alias("name_list"),
    )
    return g.where(F.col("names") >= 2)


def attach_labels(df: DataFrame, labels: DataFrame, entity: str = "area_code", name: str = "area_name") -> DataFrame:
    """Look up each code's display name; the query fails when a code has two, whichever columns are read.

    A lookup must never multiply rows, so an ambiguous code is an error rather
    than a silent fan-out. The check is a filter after the join, since Spark
    would skip one inside a column that nobody reads.
    """
    names = labels.where(F.col(entity).isNotNull()).groupBy(entity).agg(F.min(name).alias(name), F.max(name).alias("_last"))
    message = F.concat(F.lit("area code has several names: "), F.col(entity))
    single = F.when(F.col(name) != F.col("_last"), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return df.join(names, on=entity, how="left").where(single).drop("_last")


def exposure_score(
    summary: DataFrame,
    weights: tuple[float, float] = (0.67, 0.33),
    cv: str = "cv_yield",
    slope: str = "yield_slope",
    out: str = "exposure",
) -> DataFrame:
    """``w0 * minmax(cv) + w1 * minmax(-slope)``; higher means more volatile or falling faster.

    A missing slope counts as 0 before scaling; a missing cv gives a missing
    score. Both scalers use the whole table's minimum and maximum, taken in
    one scalar subquery.
    """
    tmp = summary.withColumns(
        {"_cv": F.col(cv), "_neg_slope": -F.coalesce(F.col(slope), F.lit(0.0))}
    )
    stats = tmp.select(
        F.struct(
            F.min("_cv").alias("cv_lo"),
            F.max("_cv").alias("cv_hi"),
            F.min("_neg_slope").alias("s_lo"),
            F.max("_neg_slope").alias("s_hi"),
        )
    ).scalar()
    scaled = tmp.withColumns(
        {
            "_cv": scale_between(F.col("_cv"), stats["cv_lo"], stats["cv_hi"]),
            "_neg_slope": scale_between(F.col("_neg_slope"), stats["s_lo"], stats["s_hi"]),
        }
    )
    score = F.lit(float(weights[0])) * F.col("_cv") + F.lit(float(weights[1])) * F.col("_neg_slope")
    return scaled.withColumn(out, score).drop("_cv", "_neg_slope")


def exposure_table(
    summary: DataFrame,
    labels: DataFrame,
    weights: tuple[float, float] = (0.67, 0.33),
    placeholders: Sequence[str] = ("recent_pct_lost", "loss_change_pp"),
) -> DataFrame:
    """Summary with display names, exposure score and NULL placeholder measures.

    The score is computed before the names are attached, so the whole-table
    statistics it needs never repeat the name lookup.
    """
    named = attach_labels(exposure_score(summary, weights), labels)
    columns = [*summary.columns, "area_name", "exposure"]
    return add_placeholders(named.select(*columns), placeholders)


def chart_data(
    summary: DataFrame,
    price_range: tuple[float, float] = (1.90, 3.55),
    label_share: float = 0.02,
) -> DataFrame:
    """Per entity: square-root size, clamped price colour position and a label flag."""
    sized = sqrt_max_scale(summary, "share", "size")
    return sized.select(
        "area_code",
        "mean_yield",
        "cv_yield",
        "share",
        "size",
        clamp_scale("mean_price", *price_range).alias("price_pos"),
        (F.col("share") > label_share).alias("labelled"),
    )
