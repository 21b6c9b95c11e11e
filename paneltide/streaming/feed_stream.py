"""Streaming feed jobs: landed extract files are processed as they arrive.

Each is restartable from its checkpoint without losing or doubling rows. No
watermark is set, so no row is dropped for arriving late, and every key's state is
kept.

All are Structured Streaming aggregates. That of first values (the area-year wide
table behind yearly totals and concentration) returns an area-year only when a
figure changes one of its first values.

Each micro-batch's changed keys go to a folder of its own, which a repeated batch
writes again. Readers take each key's latest batch. Every so many batches all
changes are folded into one numbered version, so that reading stays cheap however
long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paneltide.config import materialize, new_output_path, path_exists
from paneltide.operators.clean import select_series
from paneltide.operators.concentration import concentration_ratios
from paneltide.operators.quality import CELL_KEYS
from paneltide.operators.reshape import first_value, zero_fill
from paneltide.operators.summary import period_totals
from paneltide.plans.ingest import STATE_SERIES, wide_delta_schema, wide_state_panel_form
from paneltide.plans.panel import area_year_panel, table_path
from paneltide.schemas import FEED_SCHEMA
from paneltide.sources.feed import observations, target_rows
from paneltide.sources.versions import current_version, version_path, write_version

FOLD_EVERY = 50  # micro-batches
DEFAULT_FILES_PER_TRIGGER = 1000


def feed_stream(
    spark: SparkSession, landing_path: str, max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Landed extract files as a stream, oldest first, with the fixed feed schema.

    No file is too old to be read, however late it arrives after a restart.
    """
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .option("maxFileAge", "36500d")
        .parquet(landing_path)
    )


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _changes_writer(root: str, keys: list[str], fold_every: int = FOLD_EVERY) -> Callable[[DataFrame, int], None]:
    """Writes each micro-batch's changed keys, and now and then folds all changes so far into one version.

    A batch that is run again after a stop writes the same folders again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, schema = batch.sparkSession, batch.schema
        batch.write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")
        if batch_id % fold_every == fold_every - 1:
            write_version(latest_changes(spark, root, keys, schema), f"{root}/folded", batch_id)

    return write


def latest_changes(spark: SparkSession, root: str, keys: list[str], schema: StructType) -> DataFrame:
    """Each key's row from its latest micro-batch: those of the last fold and of the batches after it."""
    if not path_exists(spark, f"{root}/changes"):
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(f"{root}/changes")
    folded = current_version(spark, f"{root}/folded")
    if folded is not None:
        last = spark.read.schema(schema).parquet(version_path(f"{root}/folded", folded))
        changes = changes.where(F.col("batch_id") > folded).unionByName(last.withColumn("batch_id", F.lit(folded).cast("long")))
    values = [c for c in schema.names if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


# ------------------------------------------------------------ counting state


def cell_first_values_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: first value, row count and first row_seq per feed cell."""
    obs = observations(target_rows(stream)).where(F.col("area_code").isNotNull())
    return obs.groupBy(*CELL_KEYS).agg(
        first_value("value", "row_seq").alias("first_value"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("row_seq").alias("first_row_seq"),
    )


def start_cell_first_values(
    spark: SparkSession,
    landing_path: str,
    root: str,
    available_now: bool = True,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
):
    """Run the cell first-value stream into ``root`` (checkpoint in ``root/_checkpoint``)."""
    agg = cell_first_values_stream(feed_stream(spark, landing_path, max_files_per_trigger))
    writer = agg.writeStream.outputMode("update").foreachBatch(_changes_writer(root, list(CELL_KEYS)))
    return _run(writer, f"{root}/_checkpoint", available_now)


def read_cell_first_values(spark: SparkSession, root: str) -> DataFrame:
    ddl = "area_code string, year int, source_desc string, short_desc string, first_value double, rows long, first_row_seq long"
    schema = spark.createDataFrame([], ddl).schema
    return latest_changes(spark, root, list(CELL_KEYS), schema)


def coverage_counts_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: rows per collection method and year of the target slice."""
    return target_rows(stream).groupBy("source_desc", "year").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def start_coverage_counts(
    spark: SparkSession,
    landing_path: str,
    root: str,
    available_now: bool = True,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
):
    """Run the coverage count stream into ``root`` (checkpoint in ``root/_checkpoint``)."""
    agg = coverage_counts_stream(feed_stream(spark, landing_path, max_files_per_trigger))
    writer = agg.writeStream.outputMode("update").foreachBatch(_changes_writer(root, ["source_desc", "year"]))
    return _run(writer, f"{root}/_checkpoint", available_now)


def read_coverage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current counts, zero-filled over the methods and years seen so far."""
    schema = spark.createDataFrame([], "source_desc string, year int, rows long").schema
    counts = latest_changes(spark, root, ["source_desc", "year"], schema)
    return zero_fill(counts, "source_desc", "year", "rows")


# ---------------------------------------------------------- first-value state


def first_values_stream(stream: DataFrame) -> DataFrame:
    """Area-years whose first values change, with their state columns.

    A figure with a smaller row_seq than the one kept replaces it, however late it
    arrives. Each first value carries the time of the micro-batch that brought it, so
    an area-year to which a batch brings only copies and later figures is left out.
    """
    rows = select_series(observations(target_rows(stream)), list(STATE_SERIES.values()), source="SURVEY")
    now = F.current_timestamp()  # the same throughout a micro-batch, also when it is run again
    figures = rows.where("area_code IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL").withColumn("arrived", now)
    figure = F.struct("row_seq", "arrived", "value")
    firsts = figures.groupBy("area_code", "year").agg(
        *[F.min(F.when(F.col("short_desc") == label, figure)).alias(name) for name, label in STATE_SERIES.items()]
    )
    changed = reduce(or_, [F.col(name)["arrived"].eqNullSafe(now) for name in STATE_SERIES])
    columns = [c for m in STATE_SERIES for c in (F.col(m)["value"].alias(m), F.col(m)["row_seq"].alias(f"{m}_seq"))]
    return firsts.where(changed).select("area_code", "year", *columns)


def start_wide_table(
    spark: SparkSession,
    landing_path: str,
    root: str,
    available_now: bool = True,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
):
    """Keep the area-year wide table under ``root`` current as extracts stream in."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        changed = first_values_stream(feed_stream(spark, landing_path, max_files_per_trigger))
        writer = changed.writeStream.outputMode("update").foreachBatch(_changes_writer(root, ["area_code", "year"]))
        return _run(writer, f"{root}/_checkpoint", available_now)
    finally:
        spark.conf.set(setting, before)


def read_panel_report(spark: SparkSession, root: str, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``report`` over the panel as the streamed figures have it now."""
    state = latest_changes(spark, root, ["area_code", "year"], wide_delta_schema(spark))
    return report(area_year_panel(materialize(wide_state_panel_form(state))))


def concentration_report(panel: DataFrame) -> DataFrame:
    return concentration_ratios(panel, (5, 10))


# ------------------------------------------------------------------- the jobs


def _streamed(spark: SparkSession, data_dir: str, name: str, output_root: str | None, start: Callable) -> str:
    """Run ``start`` over what has landed in the feed since the last call with this ``output_root``."""
    root = new_output_path(spark, name, output_root)
    start(spark, table_path(data_dir, "stat_feed*"), root)  # a pattern, since the feed may be one file or a folder
    return root


def streaming_feed_ingest(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """First value, row count and first row_seq of every cell, from the feed read as a stream."""
    root = _streamed(spark, data_dir, "streaming_feed_ingest", output_root, start_cell_first_values)
    return read_cell_first_values(spark, root)


def streaming_coverage_counts(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Feed rows by collection method and year, from the feed read as a stream."""
    root = _streamed(spark, data_dir, "streaming_coverage_counts", output_root, start_coverage_counts)
    return read_coverage_counts(spark, root)


def streaming_concentration(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Yearly top-five and top-ten shares, from the feed read as a stream."""
    root = _streamed(spark, data_dir, "streaming_wide_table", output_root, start_wide_table)
    return read_panel_report(spark, root, concentration_report)


def streaming_period_totals(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Yearly totals with pooled yield and price, from the feed read as a stream."""
    root = _streamed(spark, data_dir, "streaming_wide_table", output_root, start_wide_table)
    return read_panel_report(spark, root, period_totals)
