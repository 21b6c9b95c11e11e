"""Report outputs: formatted text tables and the nested report document."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.functions.numeric import round_half_even
from paneltide.functions.text import format_decimal, format_grouped


def format_report(summary: DataFrame, entity: str = "area_code") -> DataFrame:
    """Text columns for a report table: share in percent, yield, price in dollars, cv, counts."""
    return summary.select(
        entity,
        format_decimal(F.col("share") * 100.0, 1, suffix="%").alias("share_text"),
        format_decimal("mean_yield", 1).alias("yield_text"),
        format_decimal("mean_price", 2, prefix="$").alias("price_text"),
        format_decimal("cv_yield", 3).alias("cv_text"),
        format_grouped("periods_reported", 0).alias("periods_text"),
    )


def round_columns(
    df: DataFrame,
    digits: int | Mapping[str, int],
    mode: str = "half_even",
) -> DataFrame:
    """Round numeric columns, keeping column order.

    ``digits`` is one count for every DOUBLE column, or a mapping from column
    name to its count (other columns are left as they are). ``mode`` is
    ``"half_even"``, as dataframe exports round, or ``"half_up"`` (half away
    from zero), as SQL reports round.
    """
    from paneltide.functions.numeric import round_half_up

    fns = {"half_even": round_half_even, "half_up": round_half_up}
    if mode not in fns:
        raise ValueError(f"unknown rounding mode {mode!r}")
    fn = fns[mode]
    if isinstance(digits, Mapping):
        plan = dict(digits)
    else:
        plan = {c: digits for c, t in df.dtypes if t == "double"}
    return df.select(*[fn(c, plan[c]).alias(c) if c in plan else F.col(c) for c in df.columns])


def round_doubles(df: DataFrame, digits: int, half_even: bool = True) -> DataFrame:
    """Round every DOUBLE column (half to even by default), keeping column order."""
    return round_columns(df, digits, "half_even" if half_even else "half_up")


def report_document(
    periods: DataFrame,
    generated: dt.date,
    source: str,
    latest_period: int,
    weights: Mapping[str, float],
    entities_path: str | None = None,
    period: str = "year",
    digits: int = 3,
) -> DataFrame:
    """One-row nested report: metadata plus the per-period records.

    Period records are rounded half to even and sorted by period; the number
    of periods is bounded by the calendar, so they fit one document. Entity
    records grow with the data and are written as JSON Lines instead; the
    document names where (``entities_path``).
    """
    records = round_doubles(periods, digits).select(F.struct(*periods.columns).alias("_r"))
    weight_map = F.create_map(
        *[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))]
    )
    meta = F.struct(
        F.date_format(F.lit(generated).cast("date"), "yyyy-MM-dd").alias("generated"),
        F.lit(source).alias("source"),
        F.lit(int(latest_period)).alias("latest_period"),
        weight_map.alias("weights"),
        F.lit(entities_path).cast("string").alias("entities_path"),
    )
    doc = records.agg(F.sort_array(F.collect_list("_r")).alias("periods"))
    return doc.select(meta.alias("meta"), "periods")
