"""Positions and exact quantiles of tables too large to sort in one task.

Rows are dealt to tasks by ranges of the sort order and each task sorts its own
range. A row's position is then its place in that range plus the rows of its
group in all earlier ranges, of which there is one count per range and group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneltide.config import materialize

RANGE_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low bits


def numbered(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    out: str = "position",
    size: str = "group_rows",
) -> DataFrame:
    """``df`` with each row's position in its group, from 1, and the group's number of rows.

    Rows of a missing key form a group of their own. Rows that are equal in
    ``order`` get distinct positions, in no fixed order among them, and share one
    task, so end ``order`` with a column that tells rows apart. The sorted rows
    are written to the checkpoint folder once, which keeps the ranges the same
    when a task is run again.
    """
    keys = [F.col(c).asc() for c in by] + list(order)
    dealt = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = materialize(dealt.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", RANGE_BITS)

    counts = dealt.groupBy(part.alias("_part"), *by).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("_part"),
        *(F.col(c).alias(f"_by{i}") for i, c in enumerate(by)),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
        F.sum("_rows").over(group).alias("_size"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_by{i}")) for i, c in enumerate(by)]
    placed = dealt.join(starts, reduce(Column.__and__, same, part == F.col("_part")))
    return placed.select(*df.columns, (F.col("_at") + F.col("_shift")).alias(out), F.col("_size").alias(size))


def exact_quantiles(df: DataFrame, value: Column, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row: the number of non-null values as ``rows``, and their linearly interpolated quantiles.

    Only the two values around each quantile are kept once all are numbered.
    Without values the quantiles are NULL. Repeated values are dealt to several
    tasks, however many there are.
    """
    values = df.select(value.cast("double").alias("_value")).where("_value IS NOT NULL")
    values = values.withColumn("_spread", F.pmod(F.monotonically_increasing_id(), F.lit(4096)))
    placed = numbered(values, [], [F.col("_value"), F.col("_spread")], "_place", "_size")
    spots = [(F.col("_size") - 1) * F.lit(float(p)) for p in probs]
    around = [(F.floor(s) + 1, F.ceil(s) + 1) for s in spots]
    wanted = reduce(Column.__or__, [F.col("_place").isin(lo, hi) for lo, hi in around])
    found = placed.where(wanted | (F.col("_place") == 1)).agg(
        F.max("_size").alias("_size"),
        *(F.max(F.when(F.col("_place") == lo, F.col("_value"))).alias(f"_lo{i}") for i, (lo, _) in enumerate(around)),
        *(F.max(F.when(F.col("_place") == hi, F.col("_value"))).alias(f"_hi{i}") for i, (_, hi) in enumerate(around)),
    )

    def between(i: int, spot: Column) -> Column:
        low, high = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        return F.when(low == high, low).otherwise((F.ceil(spot) - spot) * low + (spot - F.floor(spot)) * high)

    return found.select(
        F.coalesce("_size", F.lit(0)).cast("long").alias("rows"),
        *(between(i, spot).alias(name) for i, (spot, name) in enumerate(zip(spots, names, strict=True))),
    )
