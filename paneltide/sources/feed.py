"""Reading the landed statistics feed.

The feed lands as any number of extract files. They are always read with an
explicit schema, so a file with a missing or extra column never changes the
types downstream, and filters are plain column predicates that Catalyst
pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paneltide.functions.numeric import parse_numeric
from paneltide.schemas import (
    CATALOG_SCHEMA,
    EXTRACTS_SCHEMA,
    FEED_SCHEMA,
    FIRST_YEAR,
    OBSERVATION_COLUMNS,
    TARGET_COMMODITY,
    TARGET_LEVEL,
)
from paneltide.sources.published_csv import read_published_csv

_OPERATORS = {
    "GE": lambda c, v: c >= v,
    "GT": lambda c, v: c > v,
    "LE": lambda c, v: c <= v,
    "LT": lambda c, v: c < v,
    "NE": lambda c, v: c != v,
    "EQ": lambda c, v: c == v,
}


def _reader(spark: SparkSession, schema: StructType, fmt: str, options: dict | None):
    reader = spark.read.schema(schema).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def read_feed(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "parquet",
    schema: StructType = FEED_SCHEMA,
    options: dict | None = None,
) -> DataFrame:
    """Read landed feed extracts (one path, a glob or a list) with a fixed schema.

    CSV files are matched by column name (see ``read_published_csv``).
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "csv":
        return read_published_csv(spark, paths)
    return _reader(spark, schema, fmt, options).load(paths)


def read_extracts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the extract manifest with its fixed schema."""
    return _reader(spark, EXTRACTS_SCHEMA, fmt, None).load(path)


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the series catalog with its fixed schema."""
    return _reader(spark, CATALOG_SCHEMA, fmt, None).load(path)


def filter_condition(**filters) -> Column:
    """Build a predicate from ``col=value`` and ``col__GE=value`` style keywords.

    Suffixes ``__GE``, ``__GT``, ``__LE``, ``__LT``, ``__NE`` and ``__EQ`` pick the
    comparison; a list or tuple value means membership. Comparisons are exact.
    """
    cond = F.lit(True)
    for key, value in filters.items():
        name, _, op = key.partition("__")
        column = F.col(name)
        if op:
            pred = _OPERATORS[op.upper()](column, value)
        elif isinstance(value, (list, tuple, set, frozenset)):
            pred = column.isin(list(value))
        else:
            pred = column == value
        cond = cond & pred
    return cond


def apply_filters(df: DataFrame, **filters) -> DataFrame:
    """Keep rows matching every keyword filter (see :func:`filter_condition`)."""
    return df.where(filter_condition(**filters)) if filters else df


def target_rows(
    feed: DataFrame,
    commodity: str = TARGET_COMMODITY,
    level: str = TARGET_LEVEL,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """The slice of the feed the analysis studies: one commodity, area totals, recent years."""
    return apply_filters(
        feed, commodity_desc=commodity, agg_level_desc=level, year__GE=first_year
    )


def observations(rows: DataFrame) -> DataFrame:
    """Project feed rows to the observation table and parse each published figure."""
    return rows.select(
        *[c for c in OBSERVATION_COLUMNS if c != "value"],
        parse_numeric("value_text").alias("value"),
    )


def read_observations(
    spark: SparkSession,
    path: str | list[str],
    columns: list[str] | None = None,
    fmt: str = "parquet",
    **filters,
) -> DataFrame:
    """Read feed extracts, filter them and return the parsed observation table.

    Without filters the default target slice is used. ``columns`` narrows the
    output to the listed observation columns.
    """
    feed = read_feed(spark, path, fmt=fmt)
    rows = apply_filters(feed, **filters) if filters else target_rows(feed)
    obs = observations(rows)
    return obs.select(*columns) if columns else obs
