"""Data-quality audits: profiles, missing counts, unit checks, repair audits, reconciliation.

Every audit is one or two grouped aggregations that return a bounded table
(one row, or one row per group of a small key), never the audited rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from paneltide.functions.numeric import trim_space
from paneltide.operators.ordering import exact_quantiles
from paneltide.operators.reshape import first_value


def table_profile(df: DataFrame, distinct_cols: dict[str, str], exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Row count and distinct non-null counts, as one row.

    ``distinct_cols`` maps output name -> column (or a SQL expression). With
    ``exact=False`` HyperLogLog++ estimates (relative error ``rsd``) replace
    the exact counts, which keeps memory flat on very large inputs.
    """
    def distinct(expr: str):
        c = F.expr(expr)
        return F.count_distinct(c) if exact else F.approx_count_distinct(c, rsd)

    return df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        *[distinct(expr).cast("long").alias(name) for name, expr in distinct_cols.items()],
    )


def null_counts(df: DataFrame, cols: Sequence[str], name_col: str = "measure") -> DataFrame:
    """Missing values per column, as one row per column (with the total row count)."""
    one = df.agg(
        F.count(F.lit(1)).cast("long").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols],
    )
    return one.unpivot(["_rows"], list(cols), name_col, "nulls").select(
        name_col, "nulls", F.col("_rows").alias("rows")
    )


def overlap_check(df: DataFrame, a: str, b: str, tolerance: float = 0.0, strict: bool = False) -> DataFrame:
    """Rows carrying both measures, their largest absolute difference and the outcome of the check.

    ``overlap_status`` is ``no_overlap`` when no row has both, ``agree`` when the
    largest difference is within ``tolerance``, else ``disagree``. With
    ``strict=True`` evaluating the result fails unless the status is ``agree``:
    an empty overlap is not agreement.
    """
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    g = df.agg(
        F.count_if(both).cast("long").alias("overlap_rows"),
        F.max(F.when(both, F.abs(F.col(a) - F.col(b)))).alias("overlap_max_abs_diff"),
    )
    status = (
        F.when(F.col("overlap_rows") == 0, F.lit("no_overlap"))
        .when(F.col("overlap_max_abs_diff") <= F.lit(float(tolerance)), F.lit("agree"))
        .otherwise(F.lit("disagree"))
    )
    g = g.withColumn("overlap_status", status)
    return g.where(agreed("overlap_status", f"{a} and {b} do not agree: ")) if strict else g


def agreed(status: str, message: str) -> Column:
    """A filter that fails the query unless ``status`` is ``agree``, whichever columns are read."""
    return F.when(F.col(status) == "agree", F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(message), F.col(status))).cast("boolean")
    )


OVERLAP_VERDICT = "tolerance double, overlap_rows long, disagreeing_rows long, max_abs_diff double, failed boolean"


class UnitsDisagree(RuntimeError):
    """Two units of one measure disagree, or no row carries both; ``verdict`` tells the figures."""

    def __init__(self, verdict: Row):
        super().__init__(f"the two units of a measure are not confirmed to agree: {verdict}")
        self.verdict = verdict


def require_unit_overlap(df: DataFrame, a: str, b: str, tolerance: float = 0.0) -> Row:
    """Compare two units of a measure where both are present, and stop with ``UnitsDisagree`` unless they agree."""
    gap = F.abs(F.col(a) - F.col(b))
    g = df.agg(
        F.lit(float(tolerance)).alias("tolerance"),
        F.count(gap).alias("overlap_rows"),
        F.count_if(gap > tolerance + 1e-9).alias("disagreeing_rows"),
        F.max(gap).alias("max_abs_diff"),
    )
    verdict = g.withColumn("failed", (F.col("disagreeing_rows") > 0) | (F.col("overlap_rows") == 0)).first()
    if verdict["failed"]:
        raise UnitsDisagree(verdict)
    return verdict


def value_range(obs: DataFrame, value: str = "value") -> DataFrame:
    """Count of non-null values (repeats included) and their minimum and maximum."""
    return obs.agg(
        F.count(value).cast("long").alias("values"),
        F.min(value).cast("double").alias("min_value"),
        F.max(value).cast("double").alias("max_value"),
    )


def implied_ratio_check(
    df: DataFrame,
    col: str = "price",
    num: str = "revenue",
    den: str = "volume",
    probs: Sequence[float] = (0.5, 0.9),
    names: Sequence[str] = ("implied_median_abs_err", "implied_p90_abs_err"),
) -> DataFrame:
    """Compare ``col`` with ``num / den`` on complete cases with a non-zero denominator.

    Returns the row count and exact, linearly interpolated quantiles of the
    absolute error. The errors are sorted in ranges by many tasks.
    """
    usable = F.col(col).isNotNull() & F.col(num).isNotNull() & F.col(den).isNotNull() & (F.col(den) != 0)
    error = F.when(usable, F.abs(F.col(col) - F.col(num) / F.col(den)))
    return exact_quantiles(df, error, probs, names).withColumnRenamed("rows", "implied_rows")


def implied_error_quantiles(
    df: DataFrame,
    probs: Sequence[float] = (0.5, 0.9, 0.99),
    col: str = "price",
    num: str = "revenue",
    den: str = "volume",
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of the absolute implied-ratio error, one row per probability.

    Uses Spark's mergeable quantile sketch, so memory stays bounded however
    many rows there are; ``accuracy`` 10,000 keeps rank error within 0.01%.
    """
    rows = df.where(
        F.col(col).isNotNull() & F.col(num).isNotNull() & F.col(den).isNotNull() & (F.col(den) != 0)
    )
    err = F.abs(F.col(col) - F.col(num) / F.col(den))
    probs = [float(p) for p in probs]
    one = rows.select(err.alias("_err")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.percentile_approx("_err", probs, accuracy).alias("_q"),
    )
    exploded = one.select(
        "rows",
        F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_i", "probability"),
        "_q",
    )
    return exploded.select(
        "probability",
        "rows",
        F.when(F.col("rows") > 0, F.col("_q")[F.col("_i")]).cast("double").alias("value"),
    )


def fill_audit(df: DataFrame, col: str = "price", fallback: str = "price_alt") -> DataFrame:
    """Total rows and rows missing ``col`` before and after filling it from ``fallback``."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col(col).isNull()).cast("long").alias(f"{col}_missing_before"),
        F.count_if(F.coalesce(F.col(col), F.col(fallback)).isNull()).cast("long").alias(
            f"{col}_missing_after"
        ),
    )


def gap_profile(df: DataFrame, col: str, others: dict[str, str]) -> DataFrame:
    """Among rows still missing ``col``, how many also miss each other measure.

    ``others`` maps output name -> measure column.
    """
    rows = df.where(F.col(col).isNull())
    return rows.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        *[F.count_if(F.col(c).isNull()).cast("long").alias(name) for name, c in others.items()],
    )


def unparseable_counts(obs: DataFrame, text: str = "value_text", value: str = "value") -> DataFrame:
    """Rows whose figure did not parse, counted by their trimmed published text."""
    rows = obs.where(F.col(value).isNull())
    return rows.groupBy(trim_space(text).alias("value_code")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


def extract_reconciliation(feed: DataFrame, extracts: DataFrame) -> DataFrame:
    """Landed, distinct and declared row counts per manifest extract, with flags.

    ``check`` is ``unknown`` without a declared count, else ``complete``,
    ``short`` or ``over``; ``repeated`` flags extracts landed more than once.
    The landed rows are pre-aggregated per (extract, row_seq) before the
    per-extract count, so a hot extract never holds its rows in one task.
    """
    per_row = feed.groupBy("extract_id", "row_seq").agg(F.count(F.lit(1)).alias("_copies"))
    per_extract = per_row.groupBy("extract_id").agg(
        F.sum("_copies").cast("long").alias("landed_rows"),
        F.count("row_seq").cast("long").alias("distinct_rows"),
    )
    joined = extracts.select("extract_id", "declared_rows").join(per_extract, "extract_id", "left")
    landed = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("long")
    declared = F.col("declared_rows")
    check = (
        F.when(declared.isNull(), F.lit("unknown"))
        .when(distinct == declared, F.lit("complete"))
        .when(distinct < declared, F.lit("short"))
        .otherwise(F.lit("over"))
    )
    return joined.select(
        "extract_id",
        landed.alias("landed_rows"),
        distinct.alias("distinct_rows"),
        declared.cast("long").alias("declared_rows"),
        check.alias("check"),
        (landed > distinct).alias("repeated"),
    )


CELL_KEYS = ["area_code", "year", "source_desc", "short_desc"]


def cell_first_values(obs: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """First non-missing value, row count and first row_seq of every cell."""
    rows = obs.where(F.col(keys[0]).isNotNull())
    return rows.groupBy(*keys).agg(
        first_value("value", "row_seq").alias("first_value"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("row_seq").alias("first_row_seq"),
    )


def cell_revision_conflicts(obs: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Cells whose non-missing values differ: first and last value and distinct count.

    Values are first reduced per (cell, value), so hot cells are collapsed
    by partial aggregation before the per-cell shuffle.
    """
    rows = obs.where(F.col(keys[0]).isNotNull() & F.col("value").isNotNull())
    per_value = rows.groupBy(*keys, "value").agg(
        F.min("row_seq").alias("_first"), F.max("row_seq").alias("_last")
    )
    cells = per_value.groupBy(*keys).agg(
        F.min_by("value", "_first").alias("first_value"),
        F.max_by("value", "_last").alias("last_value"),
        F.count(F.lit(1)).cast("long").alias("distinct_values"),
    )
    return cells.where(F.col("distinct_values") >= 2)


def method_gap(
    obs: DataFrame,
    series_label: str,
    first: str = "SURVEY",
    second: str = "CENSUS",
    keys: Sequence[str] = ("area_code", "year"),
    names: tuple[str, str] = ("survey_capacity", "census_capacity"),
) -> DataFrame:
    """First values of one series under two collection methods, for keys having both."""
    rows = obs.where(
        (F.col("short_desc") == series_label)
        & F.col(keys[0]).isNotNull()
        & F.col("source_desc").isin(first, second)
    )
    v, seq, src = F.col("value"), F.col("row_seq"), F.col("source_desc")
    g = rows.groupBy(*keys).agg(
        F.min_by(v, F.when((src == first) & v.isNotNull(), seq)).alias(names[0]),
        F.min_by(v, F.when((src == second) & v.isNotNull(), seq)).alias(names[1]),
    )
    both = g.where(F.col(names[0]).isNotNull() & F.col(names[1]).isNotNull())
    return both.select(
        *keys,
        names[0],
        names[1],
        (F.col(names[1]) - F.col(names[0])).alias("difference"),
        F.try_divide(F.col(names[1]), F.col(names[0])).alias("ratio"),
    )


def publication_lag(rows: DataFrame, period: str = "year") -> DataFrame:
    """Per period: rows, distinct entities and the first and last publication times."""
    return rows.groupBy(period).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("area_code").cast("long").alias("areas"),
        F.min("load_time").alias("first_load"),
        F.max("load_time").alias("last_load"),
    )
