"""End-to-end analysis run and the panel reports as SQL over the saved table.

``full_analysis_run`` goes from landed extracts to every output: observation
table and quarantine, extract reconciliation, repair audit, panel table and
CSV, the five SQL reports, area summary CSV, models, scored areas as JSON
Lines and the report document. Each stage reads the stored output of the
one before, so lineage stays short and a failed stage can be rerun alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paneltide.config import new_output_path
from paneltide.operators import quality, regression, scoring, summary
from paneltide.operators.clean import fill_missing
from paneltide.operators.report import report_document, round_doubles
from paneltide.plans.exports import (
    PANEL_TABLE,
    by_year,
    read_observation_table,
    save_panel,
    write_by_year,
)
from paneltide.plans import reports
from paneltide.plans.panel import (
    area_summary_table,
    area_year_panel,
    labels_from_observations,
    load_extracts,
    load_feed,
    model_frame,
    panel_from_feed,
    wide_before_fill,
)
from paneltide.schemas import LAST_YEAR, PRICE_CENTS_LABEL
from paneltide.sources.feed import observations, target_rows
from paneltide.sources.sinks import read_csv, write_csv, write_json

MANIFEST_SCHEMA = StructType(
    [
        StructField("artifact", StringType()),
        StructField("path", StringType()),
        StructField("rows", LongType()),
    ]
)


def panel_sql_reports(spark: SparkSession, table: str) -> dict[str, DataFrame]:
    """The panel reports of a saved panel table, each registered as a view of its name for use in SQL."""
    panel = spark.table(table)
    for name, report in reports.PANEL_REPORTS.items():
        report(panel).createOrReplaceTempView(name)
    return {name: spark.sql(f"SELECT * FROM {name}") for name in reports.PANEL_REPORTS}


def saved_panel_sql_reports(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    table_name: str = PANEL_TABLE,
) -> DataFrame:
    """Save the panel as a table, query the five reports over it in SQL, and return them stacked.

    Each output row is one report row: the report name and the row as JSON.
    """
    save_panel(panel_from_feed(spark, data_dir), new_output_path(spark, "saved_panel", output_root), table_name)
    rows = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in panel_sql_reports(spark, table_name).items()
    ]
    return reduce(DataFrame.unionByName, rows)


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    generated: dt.date | None = None,
    end_period: int = LAST_YEAR,
    weights: tuple[float, float] = (0.67, 0.33),
    exclude: tuple[str, ...] = ("S0000000",),
) -> DataFrame:
    """Run the whole analysis and return a manifest of what was written (artifact, path, rows).

    Rows are counted as they are written; nothing is read again to count it.
    """
    out = new_output_path(spark, "analysis", output_root)
    manifest: list[tuple[str, str, int]] = []

    def keep(name: str, df: DataFrame, write: Callable[[DataFrame, str], None], folder: str | None = None) -> str:
        path, seen = f"{out}/{folder or name}", Observation()
        write(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
        manifest.append((name, path, seen.get["rows"]))
        return path

    def stored(df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").parquet(path)

    # 1. Landed extracts -> observation table and quarantine.
    feed = load_feed(spark, data_dir)
    keep("observations", by_year(observations(target_rows(feed))), write_by_year)
    obs = read_observation_table(spark, f"{out}/observations")
    keep("quarantine", obs.where("value IS NULL"), stored)
    keep("extract_reconciliation", quality.extract_reconciliation(feed, load_extracts(spark, data_dir)), stored)

    # 2. Wide table and the checks of its price repair (before the cut-off).
    wide = spark.read.parquet(keep("wide", wide_before_fill(obs), stored))
    filled = fill_missing(wide, "price", "price_alt")
    cents = obs.where((F.col("source_desc") == "SURVEY") & (F.col("short_desc") == PRICE_CENTS_LABEL))
    gaps = {f"{c}_nulls": c for c in ("revenue", "volume", "unit_yield", "capacity")}
    checks = {
        "fill_audit": quality.fill_audit(wide, "price", "price_alt"),
        "overlap_check": quality.overlap_check(wide, "price", "price_alt"),
        "cents_range": quality.value_range(cents),
        "implied_price_check": quality.implied_ratio_check(filled),
        "remaining_gaps": quality.gap_profile(filled, "price", gaps),
    }
    for name, df in checks.items():
        keep(name, df, stored)

    # 3. Panel: saved table and CSV.
    panel = area_year_panel(filled, end_period)
    keep("panel", panel, lambda df, path: save_panel(df, path, PANEL_TABLE))
    panel = spark.table(PANEL_TABLE)

    # 4. The five reports in SQL over the saved table.
    for name, df in panel_sql_reports(spark, PANEL_TABLE).items():
        keep(f"report_{name}", df, write_csv, f"reports/{name}")

    # 5. Area summary, models, scores and the report document.
    summ = area_summary_table(panel)
    summ = read_csv(spark, keep("area_summary", summ, write_csv), summ.schema)
    frame, xs = model_frame(summ), ["mean_yield", "log_volume"]
    keep("model_simple", regression.ols_simple(frame, "mean_price", xs[0]), write_csv, "models/simple")
    controlled = keep("model_controlled", regression.ols_multiple(frame, "mean_price", xs), write_csv, "models/controlled")
    controlled = read_csv(spark, controlled, regression.COEFFICIENT_SCHEMA)
    models = {
        "model_controlled_without": regression.ols_without(frame, "mean_price", xs, list(exclude)),
        "log_volume_effect": regression.log_effect(controlled, "log_volume", 10.0),
        "model_comparison": regression.compare_models(frame, "mean_price", xs[0], xs[1:]),
    }
    for name, df in models.items():
        keep(name, df, write_csv, f"models/{name.removeprefix('model_')}")
    scored = scoring.exposure_table(summ, labels_from_observations(obs), weights)
    entities = keep("entities", round_doubles(scored, 4), write_json)
    doc = report_document(
        summary.period_totals(panel),
        generated or dt.date.today(),
        "statistics feed, survey rows",
        end_period,
        {"cv_yield": weights[0], "yield_decline": weights[1]},
        entities_path=entities,
    )
    keep("report_document", doc.coalesce(1), write_json)
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)
