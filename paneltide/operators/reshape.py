"""Reshaping: first-value rule, long-to-wide pivot and zero-filled crosstabs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_value(value: Column | str, order: Column | str) -> Column:
    """The first non-missing ``value`` by ascending ``order``, as an aggregate.

    The ordering is masked where the value is missing, so a missing figure
    never wins. With a unique (or copy-only) ordering column the result does
    not depend on partitioning, shuffle order or file layout.
    """
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    return F.min_by(v, F.when(v.isNotNull(), o))


def first_per_key(
    df: DataFrame,
    keys: list[str],
    value: str = "value",
    order_by: str = "row_seq",
    out: str = "first_value",
) -> DataFrame:
    """First non-missing value per key; a key whose values are all missing keeps a NULL."""
    return df.groupBy(*keys).agg(first_value(value, order_by).alias(out))


def pivot_first(
    obs: DataFrame,
    series: Mapping[str, str],
    keys: tuple[str, ...] = ("area_code", "year"),
    value: str = "value",
    order_by: str = "row_seq",
    series_col: str = "short_desc",
    require: list[str] | None = None,
) -> DataFrame:
    """Long to wide: one column per measure holding its first non-missing value.

    ``series`` maps output column -> exact series label. One aggregation with
    a conditional first-value per measure takes a single shuffle on the keys,
    and partial aggregation collapses hot keys before the shuffle. Keys with a
    NULL part are dropped, as are keys where none of the ``require`` measures
    (default: all of them) has a value.
    """
    v = F.col(value)
    label = F.col(series_col)
    aggs = [
        F.min_by(v, F.when((label == lab) & v.isNotNull(), F.col(order_by))).alias(name)
        for name, lab in series.items()
    ]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    rows = obs.where(cond & label.isin(list(series.values())))
    wide = rows.groupBy(*keys).agg(*aggs)
    needed = require if require is not None else list(series)
    any_value = F.lit(False)
    for name in needed:
        any_value = any_value | F.col(name).isNotNull()
    return wide.where(any_value)


def coverage_crosstab(
    rows: DataFrame,
    row_key: str = "source_desc",
    col_key: str = "year",
    out: str = "rows",
) -> DataFrame:
    """Row counts for every (row_key, col_key) pair that occurs on either axis, zero-filled.

    Counting is a partial-plus-final aggregation, and the only one that reads ``rows``.
    """
    counts = rows.groupBy(row_key, col_key).agg(F.count(F.lit(1)).alias(out))
    return zero_fill(counts, row_key, col_key, out)


def zero_fill(
    counts: DataFrame,
    row_key: str,
    col_key: str,
    value: str,
) -> DataFrame:
    """Long counts completed with 0 for every pair of an occurring row and column value.

    Both axes are few, such as methods and periods, so all counts fit one row. The
    pairs are laid out from there, without a join and without reading the counts again.
    """
    cell = F.struct(F.col(row_key).alias("r"), F.col(col_key).alias("c"), F.col(value).cast("long").alias("n"))
    cells = counts.agg(F.collect_list(cell).alias("cells"))
    axis = lambda name: F.array_distinct(F.transform("cells", lambda x: F.struct(x[name].alias("v"))))
    rows = cells.select("cells", axis("c").alias("columns"), F.explode(axis("r")).alias("r"))
    pairs = rows.select("cells", "r", F.explode("columns").alias("c"))
    same = lambda x: x["r"].eqNullSafe(F.col("r.v")) & x["c"].eqNullSafe(F.col("c.v"))
    count = F.coalesce(F.get(F.filter("cells", same), F.lit(0))["n"], F.lit(0))
    return pairs.select(F.col("r.v").alias(row_key), F.col("c.v").alias(col_key), count.alias(value))


def attach_series(wide: DataFrame, other: DataFrame, keys: tuple[str, ...] = ("area_code", "year")) -> DataFrame:
    """Add another keyed series to the wide table; keys only on the right are dropped."""
    return wide.join(other, on=list(keys), how="left")
