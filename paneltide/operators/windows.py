"""Shares, ranks, rolling means and whole-column scalers.

Period totals come from a grouped aggregation joined back by broadcast: the
number of periods is bounded by the calendar, so that side has a proven size
bound, and shares never move a period's rows into one task. Neither do ranks:
they come from ranges of the sort order and the counts of earlier ranges.
Whole-table statistics are uncorrelated scalar subqueries, computed once and
inlined as constants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneltide.functions.numeric import safe_ratio
from paneltide.operators.ordering import numbered


def group_totals(df: DataFrame, measure: str, by: str = "year", out: str = "_total") -> DataFrame:
    """Sum of ``measure`` per group, one row per group."""
    return df.groupBy(by).agg(F.sum(measure).alias(out))


def share_within(
    df: DataFrame,
    measure: str = "volume",
    by: str = "year",
    out: str = "share",
) -> DataFrame:
    """Each row's fraction of its group's total; NULL when that total is 0.

    ``by`` must be a low-cardinality key such as a period: its totals are
    broadcast to every task.
    """
    totals = group_totals(df, measure, by, "_total")
    joined = df.join(F.broadcast(totals), on=by, how="left")
    return joined.withColumn(out, safe_ratio(measure, "_total")).drop("_total")


def rank_within(
    df: DataFrame,
    measure: str = "volume",
    by: str = "year",
    tiebreak: str = "area_code",
    out: str = "rank",
) -> DataFrame:
    """Descending position of ``measure`` within each group; ties get distinct numbers.

    Ties are broken by ``tiebreak`` ascending and rows with a NULL measure are
    dropped first, so ranks 1..n are distinct and reproducible. A group may be
    larger than one task can sort.
    """
    rows = df.where(F.col(measure).isNotNull())
    placed = numbered(rows, [by], [F.col(measure).desc(), F.col(tiebreak).asc()], out, "_size")
    return placed.withColumn(out, F.col(out).cast("int")).drop("_size")


def rolling_mean(
    df: DataFrame,
    measure: str = "unit_yield",
    entity: str = "area_code",
    order: str = "year",
    rows: int = 3,
    out: str = "rolling_mean",
) -> DataFrame:
    """Mean over this row and up to ``rows - 1`` preceding rows of the same entity.

    Missing values are dropped first. The frame counts rows, not periods, so
    it spans calendar gaps, and opening rows average fewer values.
    """
    w = (
        Window.partitionBy(entity)
        .orderBy(F.col(order).asc())
        .rowsBetween(-(rows - 1), Window.currentRow)
    )
    return df.where(F.col(measure).isNotNull()).withColumn(out, F.avg(measure).over(w))


def share_of_total(df: DataFrame, measure: str, out: str = "share") -> DataFrame:
    """Each row's fraction of the whole column's sum (NULL if that sum is 0)."""
    total = df.select(F.sum(measure)).scalar()
    return df.withColumn(out, F.try_divide(F.col(measure).cast("double"), total))


def minmax_scale(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """``(x - min) / (max - min)`` over the column's non-null values.

    A constant column scales to 0; a missing value stays missing.
    """
    stats = df.select(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi"))).scalar()
    return df.withColumn(out or col, scale_between(F.col(col), stats["lo"], stats["hi"]))


def scale_between(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``, 0 when ``hi == lo``, NULL for NULL ``x``."""
    x = x.cast("double")
    span = hi - lo
    scaled = F.when(span != 0, (x - lo) / span).otherwise(x * 0.0)
    return F.when(x.isNotNull(), scaled)


def sqrt_max_scale(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """``sqrt(x / max(x))``: NULL for NULL x or when the maximum is 0."""
    hi = df.select(F.max(col)).scalar()
    return df.withColumn(out or col, F.sqrt(F.try_divide(F.col(col).cast("double"), hi)))
