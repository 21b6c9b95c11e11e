"""Cleaning steps: series selection, unit conversion, filling, cut-offs, complete cases."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.operators.reshape import first_per_key


def select_series(
    obs: DataFrame,
    series: Iterable[str],
    source: str | None = "SURVEY",
    entity: str = "area_code",
    series_col: str = "short_desc",
    source_col: str = "source_desc",
) -> DataFrame:
    """Keep one collection method and an exact list of series labels.

    Census and survey figures never mix, labels match exactly (one label may
    be a prefix of another), and rows without an entity key are dropped.
    """
    cond = F.col(series_col).isin(list(series)) & F.col(entity).isNotNull()
    if source is not None:
        cond = cond & (F.col(source_col) == source)
    return obs.where(cond)


def rename_measures(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename long labels or key columns to short names; unknown names are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def complete_cases(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows missing any of the listed columns."""
    return df.dropna(how="any", subset=list(cols))


def convert_unit(
    obs: DataFrame,
    series_label: str,
    divisor: float = 100.0,
    keys: tuple[str, ...] = ("area_code", "year"),
    out: str = "price_alt",
    source: str | None = "SURVEY",
    order_by: str = "row_seq",
) -> DataFrame:
    """One value per key of an alternate-unit series, rescaled to the panel unit.

    The first non-missing figure of each key (smallest ``order_by``) is divided
    by ``divisor``; a key whose figures are all missing stays, with NULL.
    """
    rows = select_series(obs, [series_label], source=source, entity=keys[0])
    firsts = first_per_key(rows, list(keys), value="value", order_by=order_by, out="first")
    return firsts.select(*keys, (F.col("first") / F.lit(float(divisor))).alias(out))


def fill_missing(df: DataFrame, col: str, fallback: str | float, out: str | None = None) -> DataFrame:
    """Fill gaps in ``col`` from another column or a constant; a present value always wins."""
    other = F.col(fallback) if isinstance(fallback, str) else F.lit(fallback)
    return df.withColumn(out or col, F.coalesce(F.col(col), other))


def finalize_panel(
    wide: DataFrame,
    end_period: int = 2023,
    required: str = "volume",
    drop: Iterable[str] = ("price_alt",),
    period: str = "year",
) -> DataFrame:
    """Require the main measure, drop helper columns and cut periods after ``end_period``."""
    kept = wide.where(F.col(required).isNotNull() & (F.col(period) <= end_period))
    return kept.drop(*[c for c in drop if c in wide.columns])


def major_entities(summary: DataFrame, min_share: float = 0.02, share: str = "share") -> DataFrame:
    """Entities whose share is strictly above ``min_share``."""
    return summary.where(F.col(share) > min_share)


def exclude_entities(df: DataFrame, keys: Iterable[str], entity: str = "area_code") -> DataFrame:
    """Drop the named entities; names that do not occur are ignored."""
    keys = list(keys)
    return df.where(~F.col(entity).isin(keys)) if keys else df


def add_log(df: DataFrame, col: str, out: str) -> DataFrame:
    """Natural log of ``col``; NULL when the value is not positive."""
    return df.withColumn(out, F.when(F.col(col) > 0, F.log(F.col(col))))


def add_placeholders(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Add all-NULL DOUBLE columns for measures that were not collected."""
    return df.withColumns({c: F.lit(None).cast("double") for c in cols})
