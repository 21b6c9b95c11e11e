"""Market concentration: top-k per period, concentration ratios and rankings.

Ranking uses ``row_number`` with a filter on the rank, which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle: each task forwards at most k
rows per period, so the per-period window sees k x tasks rows, never the
whole period. Totals and counts come from partial-plus-final aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneltide.functions.numeric import round_half_up, safe_ratio


def top_k_per_group(
    df: DataFrame,
    measure: str = "volume",
    by: str = "year",
    k: int = 5,
    tiebreak: str = "area_code",
    out: str = "rank",
) -> DataFrame:
    """At most ``k`` largest rows per group, with their rank (ties by ``tiebreak``)."""
    place = F.row_number().over(Window.partitionBy(by).orderBy(F.col(measure).desc(), F.col(tiebreak).asc()))
    return df.where(F.col(measure).isNotNull()).withColumn(out, place).where(F.col(out) <= k)


def _period_stats(panel: DataFrame, measure: str, by: str) -> DataFrame:
    return panel.where(F.col(measure).isNotNull()).groupBy(by).agg(
        F.sum(measure).alias("_total"), F.count(F.lit(1)).alias("_rows")
    )


def top_k_share(
    panel: DataFrame,
    k: int = 5,
    measure: str = "volume",
    by: str = "year",
    tiebreak: str = "area_code",
    out: str | None = None,
) -> DataFrame:
    """Per group, the combined fraction of ``measure`` held by the ``k`` largest rows."""
    out = out or f"top{k}_share"
    top = top_k_per_group(panel, measure, by, k, tiebreak)
    top_sum = top.groupBy(by).agg(F.sum(measure).alias("_top"))
    stats = _period_stats(panel, measure, by)
    return top_sum.join(stats, on=by).select(by, safe_ratio("_top", "_total").alias(out))


def concentration_ratios(
    panel: DataFrame,
    ks: Sequence[int] = (5, 10),
    measure: str = "volume",
    by: str = "year",
    tiebreak: str = "area_code",
    count_col: str = "reporting_areas",
) -> DataFrame:
    """Per group: percentage held by the top-k rows for each k (1 decimal), and the row count.

    Shares are taken of the group's total over rows with a non-null measure.
    """
    ks = sorted(set(ks))
    top = top_k_per_group(panel, measure, by, max(ks), tiebreak, out="_rank")
    stats = _period_stats(panel, measure, by)
    with_share = top.join(F.broadcast(stats), on=by).withColumn(
        "_share", safe_ratio(measure, "_total")
    )
    aggs = [
        round_half_up(F.sum(F.when(F.col("_rank") <= k, F.col("_share"))) * 100.0, 1).alias(
            f"top{k}_pct"
        )
        for k in ks
    ]
    sums = with_share.groupBy(by).agg(*aggs, F.max("_rows").alias(count_col))
    return sums.select(by, *[f"top{k}_pct" for k in ks], F.col(count_col).cast("long"))


def top_k_appearances(
    panel: DataFrame,
    k: int = 5,
    measure: str = "volume",
    by: str = "year",
    entity: str = "area_code",
    out: str | None = None,
) -> DataFrame:
    """Number of groups in which each entity ranks in the top ``k``; most first.

    Entities never in the top ``k`` are absent.
    """
    out = out or f"years_in_top{k}"
    top = top_k_per_group(panel, measure, by, k, entity)
    counts = top.groupBy(entity).agg(F.count(F.lit(1)).alias(out))
    return counts.orderBy(F.col(out).desc(), F.col(entity).asc())


def top_n(
    df: DataFrame,
    measure: str,
    n: int = 15,
    tiebreak: str = "area_code",
    position: str | None = "position",
) -> DataFrame:
    """The ``n`` largest rows overall (NULLs last, ties by ``tiebreak``), with their position.

    Planned as a single ``TakeOrderedAndProject``: each task keeps its own
    top ``n`` and only those rows move.
    """
    order = [F.col(measure).desc_nulls_last(), F.col(tiebreak).asc()]
    top = df.orderBy(*order).limit(n)
    if position is None:
        return top
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def sort_rows(df: DataFrame, keys: Sequence[str], ascending: Sequence[bool]) -> DataFrame:
    """Multi-key sort with a direction per key; NULLs sort last either way."""
    order = [
        F.col(k).asc_nulls_last() if asc else F.col(k).desc_nulls_last()
        for k, asc in zip(keys, ascending, strict=True)
    ]
    return df.orderBy(*order)
