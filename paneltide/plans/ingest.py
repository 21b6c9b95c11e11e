"""Incremental ingest: apply newly landed extracts run after run, exactly once.

A ledger of applied extracts (Parquet, one row per extract with the batch
that applied it) sits beside each target table. A run takes the extracts
missing from the ledger, all of them unless told otherwise, writes their rows
in one pass over the feed, and only then records them. Both tables are
partitioned by a batch label that follows from the extracts' ids, and readers
keep only batches that the ledger holds. So a batch written but never recorded
is invisible, and a rerun replaces its files instead of doubling them.

The observation table holds the batches' rows. The wide table holds, for each
batch, the first value per area-year and measure with the row_seq it came from;
reading it takes the minimum by row_seq over all batches. A run thus writes only
what its own extracts change, however large the table has grown. Every so many
batches are folded into one version, so that reading stays cheap too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from paneltide.config import new_output_path, path_exists
from paneltide.operators.clean import select_series
from paneltide.operators.quality import CELL_KEYS, extract_reconciliation
from paneltide.plans.panel import WIDE_COLUMNS, load_extracts, load_feed
from paneltide.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, PANEL_SERIES, PRICE_CENTS_LABEL
from paneltide.sources.feed import observations, target_rows
from paneltide.sources.versions import current_version, version_path, write_version

FOLD_EVERY = 16  # batches of the wide table

LEDGER_SCHEMA = StructType(
    [
        StructField("extract_id", LongType()),
        StructField("ingest_batch", StringType()),
        StructField("applied_at", TimestampType()),
    ]
)

# Measures kept in the wide state, with the cents price as a helper column.
STATE_SERIES = {**PANEL_SERIES, "price_cents": PRICE_CENTS_LABEL}


# ---------------------------------------------------------------- the ledger


def applied_extracts(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Extracts recorded as applied (empty before the first run)."""
    if not path_exists(spark, ledger_path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def next_batch(manifest: DataFrame, applied: DataFrame, max_extracts: int | None) -> DataFrame:
    """Unapplied extracts in landing order, at most ``max_extracts`` of them."""
    pending = manifest.select("extract_id", "landed_at").join(
        applied.select("extract_id"), "extract_id", "left_anti"
    )
    ordered = pending.orderBy("landed_at", "extract_id")
    batch = ordered.limit(max_extracts) if max_extracts else ordered
    return batch.select("extract_id")


def batch_label(batch: DataFrame) -> tuple[str, int]:
    """A label determined by the batch's extract ids, and its size (one-row aggregate)."""
    row = batch.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("extract_id").alias("lo"),
        F.max("extract_id").alias("hi"),
        F.bit_xor(F.xxhash64("extract_id")).alias("h"),
    ).first()
    if not row["n"]:
        return "", 0
    return f"{row['lo']}-{row['hi']}-{row['n']}-{row['h'] & 0xFFFFFFFF:08x}", int(row["n"])


def record_applied(batch: DataFrame, label: str, ledger_path: str) -> None:
    """Append the batch's extracts to the ledger.

    A batch is one file, which appears in the ledger whole or not at all.
    """
    rows = batch.select(
        F.col("extract_id").cast("long"),
        F.lit(label).alias("ingest_batch"),
        F.current_timestamp().alias("applied_at"),
    )
    rows.coalesce(1).write.mode("append").parquet(ledger_path)


def apply_pending(
    feed: DataFrame,
    manifest: DataFrame,
    root: str,
    rows_of: Callable[[DataFrame], DataFrame],
    max_extracts: int | None = None,
) -> int:
    """Write ``rows_of`` the pending extracts' feed rows as one batch at ``root``, then record it.

    Returns the number of extracts applied (0 when nothing is pending).
    """
    spark, ledger = feed.sparkSession, f"{root}/_applied"
    batch = next_batch(manifest, applied_extracts(spark, ledger), max_extracts).persist()
    try:
        label, size = batch_label(batch)
        if size:
            low, high = batch.agg(F.min("extract_id"), F.max("extract_id")).first()
            landed = feed.where(F.col("extract_id").between(low, high)).join(batch, "extract_id", "left_semi")
            (
                rows_of(landed)
                .withColumn("ingest_batch", F.lit(label))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("ingest_batch")
                .parquet(f"{root}/data")
            )
            record_applied(batch, label, ledger)
        return size
    finally:
        batch.unpersist()


def read_applied(spark: SparkSession, root: str, schema: StructType, batches: list[str] | None = None) -> DataFrame:
    """The rows at ``root`` of every batch that the ledger holds, or of the named ``batches`` alone."""
    if not path_exists(spark, f"{root}/data"):
        return spark.createDataFrame([], schema)
    with_batch = StructType([*schema.fields, StructField("ingest_batch", StringType())])
    data = spark.read.schema(with_batch).parquet(f"{root}/data")
    if batches is not None:
        return data.where(F.col("ingest_batch").isin(batches)).select(*schema.names)
    recorded = applied_extracts(spark, f"{root}/_applied").select("ingest_batch").distinct()
    return data.join(recorded, "ingest_batch", "left_semi").select(*schema.names)


# ----------------------------------------------------- observation table


def observation_ingest_run(
    feed: DataFrame, manifest: DataFrame, root: str, max_extracts: int | None = None
) -> int:
    """Append the pending extracts to the observation table at ``root``; returns extracts applied."""
    return apply_pending(feed, manifest, root, lambda rows: observations(target_rows(rows)), max_extracts)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The observation table: rows of every batch recorded in the ledger."""
    return read_applied(spark, root, OBSERVATION_SCHEMA)


def incremental_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    max_extracts: int | None = None,
) -> DataFrame:
    """Bring the observation table under ``output_root`` up to date with all landed extracts."""
    root = new_output_path(spark, "incremental_observations", output_root)
    feed, manifest = load_feed(spark, data_dir), load_extracts(spark, data_dir)
    while observation_ingest_run(feed, manifest, root, max_extracts):
        pass
    return read_ingested(spark, root)


# ------------------------------------------------------------- wide table


def _state_columns() -> list[str]:
    cols = ["area_code", "year"]
    for m in STATE_SERIES:
        cols += [m, f"{m}_seq"]
    return cols


def wide_delta(obs: DataFrame, keys: tuple[str, ...] = ("area_code", "year")) -> DataFrame:
    """Per area-year (or other ``keys``) and measure: first non-missing value and the row_seq it came from."""
    rows = select_series(obs, list(STATE_SERIES.values()), source="SURVEY").where(F.col("year").isNotNull())
    v, seq, label = F.col("value"), F.col("row_seq"), F.col("short_desc")
    aggs = []
    for name, lab in STATE_SERIES.items():
        masked = F.when((label == lab) & v.isNotNull(), seq)
        aggs += [F.min_by(v, masked).alias(name), F.min(masked).alias(f"{name}_seq")]
    return rows.groupBy(*keys).agg(*aggs)


def wide_delta_schema(spark: SparkSession) -> StructType:
    """Schema of the stored wide state."""
    fields = [StructField("area_code", StringType()), StructField("year", IntegerType())]
    for m in STATE_SERIES:
        fields += [StructField(m, DoubleType()), StructField(f"{m}_seq", LongType())]
    return StructType(fields)


def merge_wide(states: DataFrame, keys: tuple[str, ...] = ("area_code", "year")) -> DataFrame:
    """Combine state rows of the same key: per measure, the value with the smallest row_seq."""
    aggs = []
    for name in STATE_SERIES:
        s = F.col(f"{name}_seq")
        aggs += [F.min_by(F.col(name), s).alias(name), F.min(s).alias(f"{name}_seq")]
    return states.groupBy(*keys).agg(*aggs)


def wide_upsert_run(feed: DataFrame, manifest: DataFrame, root: str, max_extracts: int | None = None) -> int:
    """Add what the pending extracts bring to the wide table at ``root``; returns extracts applied."""

    def delta(rows: DataFrame) -> DataFrame:
        return wide_delta(observations(target_rows(rows))).select(*_state_columns())

    manifest = manifest.join(withdrawn_extracts(feed.sparkSession, root), "extract_id", "left_anti")
    applied = apply_pending(feed, manifest, root, delta, max_extracts)
    if applied and len(_recent_batches(feed.sparkSession, root)) >= FOLD_EVERY:
        fold_batches(feed.sparkSession, root)
    return applied


def _recent_batches(spark: SparkSession, root: str) -> list[str]:
    """Recorded batches that the last fold does not hold; there are at most ``FOLD_EVERY`` of them."""
    batches = applied_extracts(spark, f"{root}/_applied").select("ingest_batch").distinct()
    folded = current_version(spark, f"{root}/folded")
    if folded is not None:
        batches = batches.join(spark.read.parquet(version_path(f"{root}/folded_batches", folded)), "ingest_batch", "left_anti")
    return [r["ingest_batch"] for r in batches.collect()]


def fold_batches(spark: SparkSession, root: str, state: DataFrame | None = None, number: int | None = None) -> None:
    """Write the wide state over all recorded batches, or the given one, as one version, which readers take in their place.

    The list of its batches is written first. A stop in between leaves the earlier
    version in use, and a batch that is both in the fold and read beside it
    changes nothing.
    """
    number = number or (current_version(spark, f"{root}/folded") or 0) + 1
    batches = applied_extracts(spark, f"{root}/_applied").select("ingest_batch").distinct()
    state = stored_state(spark, root) if state is None else state
    write_version(batches, f"{root}/folded_batches", number)
    write_version(state, f"{root}/folded", number)


def stored_state(spark: SparkSession, root: str) -> DataFrame:
    """The wide state over all recorded batches: per measure, the value with the smallest row_seq."""
    schema = wide_delta_schema(spark)
    rows, folded = read_applied(spark, root, schema, _recent_batches(spark, root)), current_version(spark, f"{root}/folded")
    if folded is not None:
        rows = rows.unionByName(spark.read.schema(schema).parquet(version_path(f"{root}/folded", folded)))
    return merge_wide(rows)


def wide_state_panel_form(state: DataFrame, *more: str) -> DataFrame:
    """Wide state rows with any panel measure, price filled from cents, in wide-table columns after any ``more``."""
    any_value = F.lit(False)
    for m in PANEL_SERIES:
        any_value = any_value | F.col(m).isNotNull()
    return (
        state.where(any_value)
        .withColumn("price_alt", F.col("price_cents") / F.lit(100.0))
        .withColumn("price", F.coalesce(F.col("price"), F.col("price_alt")))
        .select(*more, *WIDE_COLUMNS)
    )


def read_wide_state(spark: SparkSession, root: str) -> DataFrame:
    """The stored wide table in panel form: rows with any panel measure, price filled from cents."""
    return wide_state_panel_form(stored_state(spark, root))


def wide_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    max_extracts: int | None = None,
) -> DataFrame:
    """Bring the stored wide table under ``output_root`` up to date with all landed extracts."""
    root = new_output_path(spark, "wide_upsert", output_root)
    feed, manifest = load_feed(spark, data_dir), load_extracts(spark, data_dir)
    while wide_upsert_run(feed, manifest, root, max_extracts):
        pass
    return read_wide_state(spark, root)


# ------------------------------------------------------- withdrawn extracts


def withdrawn_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Extracts withdrawn from the wide table at ``root``."""
    if not path_exists(spark, f"{root}/_withdrawn"):
        return spark.createDataFrame([], "extract_id long")
    return spark.read.schema("extract_id long").parquet(f"{root}/_withdrawn").distinct()


def withdraw_extracts(feed: DataFrame, extract_ids: DataFrame, root: str) -> None:
    """Take the figures of some extracts out of the wide table at ``root``, and keep them out of later runs.

    The extracts are recorded first. Then the area-years that any withdrawn extract
    has rows for are built anew from the applied extracts that are left, and the
    others stay as stored. A call that was stopped can be made again: it does the
    same for all recorded extracts, and readers see the earlier table until it ends.
    """
    spark, keys = feed.sparkSession, ["area_code", "year"]
    extract_ids.select(F.col("extract_id").cast("long")).write.mode("append").parquet(f"{root}/_withdrawn")
    withdrawn = withdrawn_extracts(spark, root)
    applied = applied_extracts(spark, f"{root}/_applied").select("extract_id").join(withdrawn, "extract_id", "left_anti")
    rows = observations(target_rows(feed)).where("area_code IS NOT NULL")
    touched = rows.join(withdrawn, "extract_id", "left_semi").select(*keys).distinct()
    left = rows.join(applied, "extract_id", "left_semi").join(touched, keys, "left_semi")
    state = stored_state(spark, root).join(touched, keys, "left_anti").unionByName(wide_delta(left))
    # The list of folded batches must be a new one: a batch missing from it would bring its figures back.
    last = max(current_version(spark, f"{root}/{part}") or 0 for part in ("folded", "folded_batches"))
    fold_batches(spark, root, state, last + 1)


def irregular_deliveries(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Extracts that landed with fewer rows than declared, or more than once."""
    short = extract_reconciliation(feed, manifest).where("check = 'short'").select("extract_id")
    return short.union(manifest.where("landings > 1").select("extract_id")).distinct()


def extract_withdrawal(
    spark: SparkSession, data_dir: str, output_root: str | None = None, extract_ids: list[int] | None = None
) -> DataFrame:
    """The stored wide table after withdrawing some extracts, the irregular deliveries by default."""
    root = new_output_path(spark, "wide_upsert", output_root)
    feed, manifest = load_feed(spark, data_dir), load_extracts(spark, data_dir)
    while wide_upsert_run(feed, manifest, root):
        pass
    if extract_ids is None:
        faulty = irregular_deliveries(feed, manifest)
    else:
        faulty = spark.createDataFrame([(i,) for i in extract_ids], "extract_id long")
    withdraw_extracts(feed, faulty, root)
    return read_wide_state(spark, root)


# ----------------------------------------------------------- stored profile

PROFILE_PRECISION = 14  # sketches of 2^14 registers: a relative standard error of 0.8 %


def extract_profile(rows: DataFrame) -> DataFrame:
    """Row count per extract with sketches of its distinct series, areas and cells."""
    cell = F.when(F.col("area_code").isNotNull(), F.xxhash64(*CELL_KEYS))
    distinct = {"series": F.col("short_desc"), "areas": F.col("area_code"), "cells": cell}
    sketches = [F.hll_sketch_agg(c, PROFILE_PRECISION).alias(name) for name, c in distinct.items()]
    return target_rows(rows).groupBy("extract_id").agg(F.count(F.lit(1)).alias("rows"), *sketches)


def stored_profiles(spark: SparkSession, data_dir: str, output_root: str | None, max_extracts: int | None) -> DataFrame:
    """The profiles of all landed extracts; only those that landed since the last call are read from the feed."""
    root = new_output_path(spark, "extract_profiles", output_root)
    feed, manifest = load_feed(spark, data_dir), load_extracts(spark, data_dir)
    while apply_pending(feed, manifest, root, extract_profile, max_extracts):
        pass
    schema = spark.createDataFrame([], "extract_id long, rows long, series binary, areas binary, cells binary").schema
    return read_applied(spark, root, schema)


def _distinct(sketch: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(f"distinct_{sketch}")


def stored_feed_profile(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    max_extracts: int | None = None,
) -> DataFrame:
    """Row count and distinct series, areas and cells of the target slice, from profiles stored per extract.

    A call reads only the extracts that landed since the last one and merges their
    sketches with the stored ones. Distinct counts have a relative standard error
    of 0.8 %; the row count is exact.
    """
    profiles = stored_profiles(spark, data_dir, output_root, max_extracts)
    return profiles.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), *map(_distinct, ("series", "areas", "cells")))


def release_profile(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    max_extracts: int | None = None,
) -> DataFrame:
    """Extracts, rows and distinct areas and cells per release, and of all releases in a row without a label.

    It answers from the profiles stored per extract, with the same errors as
    ``stored_feed_profile``. An area in several releases counts once overall.
    """
    profiles = stored_profiles(spark, data_dir, output_root, max_extracts)
    releases = load_extracts(spark, data_dir).select("extract_id", "release_label").join(profiles, "extract_id", "left")
    return releases.rollup("release_label").agg(
        F.count(F.lit(1)).alias("extracts"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), *map(_distinct, ("areas", "cells"))
    )
