"""How published figures change: the history of every cell, panels per landing year, and what revisions alter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneltide.config import materialize, new_output_path
from paneltide.functions.numeric import parse_numeric, safe_ratio
from paneltide.operators.clean import select_series
from paneltide.operators.concentration import top_k_share
from paneltide.operators.quality import CELL_KEYS
from paneltide.plans.panel import feed_observations, load_feed
from paneltide.plans.studies import area_years_as_of
from paneltide.schemas import LAST_YEAR, PANEL_SERIES, PRICE_CENTS_LABEL
from paneltide.sources.feed import target_rows
from paneltide.sources.versions import current_version, version_path, write_version


def cell_value_history(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Every value a feed cell has had, with the time span in which it was current; written as a table.

    Suppressed and missing figures end nothing. Figures published at the same time
    count as one, the last to land. A value that returns after another one starts a
    new span. The figures of one time are combined before cells are put in order, so
    a cell that is republished in many extracts stays short.
    """
    rows = target_rows(load_feed(spark, data_dir)).where("area_code IS NOT NULL")
    rows = rows.select(*CELL_KEYS, "load_time", "row_seq", parse_numeric("value_text").alias("value"))
    times = rows.where("value IS NOT NULL").groupBy(*CELL_KEYS, "load_time").agg(F.max_by("value", "row_seq").alias("value"))
    cell = Window.partitionBy(*CELL_KEYS).orderBy("load_time")
    starts = times.withColumn("before", F.lag("value").over(cell)).where("NOT value <=> before")
    history = starts.select(
        *CELL_KEYS,
        F.row_number().over(cell).cast("long").alias("version"),
        "value",
        F.col("load_time").alias("valid_from"),
        F.lead("load_time").over(cell).alias("valid_to"),
    )
    return spark.read.parquet(write_version(history, new_output_path(spark, "cell_history", output_root)))


def _differs(pairs: list[tuple[str, str]]) -> Column:
    """Whether any pair of columns differs, where NULL equals NULL."""
    return reduce(Column.__or__, [~F.col(a).eqNullSafe(F.col(b)) for a, b in pairs])


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's volume, price and top-5 share under first and under latest published values.

    One aggregation takes both values of every measure, so the feed is read once.
    """
    series = {**PANEL_SERIES, "cents": PRICE_CENTS_LABEL}
    rows = select_series(feed_observations(spark, data_dir), list(series.values()), source="SURVEY")
    values = []
    for name, label in series.items():
        known = F.when((F.col("short_desc") == label) & F.col("value").isNotNull(), F.col("row_seq"))
        values += [F.min_by("value", known).alias(f"first_{name}"), F.max_by("value", known).alias(f"latest_{name}")]
    both = rows.where(f"area_code IS NOT NULL AND year <= {LAST_YEAR}").groupBy("area_code", "year").agg(*values)
    for edition in ("first", "latest"):
        filled = F.coalesce(F.col(f"{edition}_price"), F.col(f"{edition}_cents") / 100.0)
        both = both.withColumn(f"{edition}_price", filled).drop(f"{edition}_cents")
    both = materialize(both.where("first_volume IS NOT NULL"))

    revised = _differs([(f"first_{m}", f"latest_{m}") for m in PANEL_SERIES])
    sums = [F.sum(f"{e}_{m}").alias(f"{e}_{m}") for e in ("first", "latest") for m in ("volume", "revenue")]
    years = both.groupBy("year").agg(F.count(F.lit(1)).alias("areas"), F.count_if(revised).alias("revised_areas"), *sums)
    for edition in ("first", "latest"):
        share = top_k_share(both, 5, f"{edition}_volume", out=f"{edition}_top5_share")
        years = years.join(share, "year").withColumn(f"{edition}_price", safe_ratio(f"{edition}_revenue", f"{edition}_volume"))
    return years.select(
        "year", "areas", "revised_areas", "first_volume", "latest_volume",
        "first_price", "latest_price", "first_top5_share", "latest_top5_share",
    )


# ------------------------------------------------------ panels per landing year


def save_release_panels(spark: SparkSession, data_dir: str, root: str) -> None:
    """Save the panel as each landing year's extracts left it, all years as one new version below ``root``.

    Readers keep the earlier version until the new one is whole.
    """
    rows = materialize(area_years_as_of(spark, data_dir).where(F.col("year") <= LAST_YEAR))
    # At most one row for each pair of calendar years, however many areas there are.
    totals = F.broadcast(rows.groupBy("as_of_year", "year").agg(F.sum("volume").alias("total")))
    panels = rows.repartitionByRange("as_of_year", "area_code").join(totals, ["as_of_year", "year"])
    panels = panels.select("as_of_year", "area_code", "year", *PANEL_SERIES, safe_ratio("volume", "total").alias("share"))
    write_version(panels.sortWithinPartitions("as_of_year"), root)


def release_panels(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    """The saved panels of all landing years, or the panel as one of them left it."""
    panels = spark.read.parquet(version_path(root, current_version(spark, root)))
    return panels if as_of_year is None else panels.where(F.col("as_of_year") == as_of_year).drop("as_of_year")


def panel_release_changes(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The area-years that each landing year added to the panel or changed, with their new measures.

    The panels themselves are saved first; ``release_panels`` reads them. Shares are
    not compared, since they move with every other area.
    """
    root = new_output_path(spark, "release_panels", output_root)
    save_release_panels(spark, data_dir, root)
    versions = Window.partitionBy("area_code", "year").orderBy("as_of_year")
    before = {f"{m}_before": F.lag(m).over(versions) for m in ("as_of_year", *PANEL_SERIES)}
    changed = _differs([(m, f"{m}_before") for m in PANEL_SERIES])
    change = F.when(F.col("as_of_year_before").isNull(), "added").when(changed, "changed")
    changes = release_panels(spark, root).withColumns(before).withColumn("change", change)
    return changes.where("change IS NOT NULL").select("as_of_year", "area_code", "year", "change", *PANEL_SERIES)
