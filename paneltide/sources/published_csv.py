"""Reading published CSV extracts, whose columns differ in order and number.

Spark applies one header to all files of a read, so files are read together only
if their header lines are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.schemas import FEED_SCHEMA

NEEDED_COLUMNS = ("source_desc", "commodity_desc", "agg_level_desc", "area_code", "year", "short_desc", "value_text")


WHOLE_BYTES = 16 * 2**20  # up to this size, cutting a file among tasks gains little


class MissingColumns(ValueError):
    """A file lacks columns that the panel needs."""


def breaks_a_field(line: str) -> Column:
    """Whether a quoted field starts in ``line`` and ends in a later one: the line has an odd number of quotes."""
    return (F.octet_length(line) - F.octet_length(F.replace(F.col(line), F.lit('"'), F.lit("")))) % 2 == 1


def files_by_header(spark: SparkSession, folder: str | list[str]) -> dict[tuple[str, bool], list[str]]:
    """The CSV files of a folder by their header line and whether one task must read each from start to end.

    One task reads a small file anyhow, so only its header is looked at. In a larger one,
    every line is searched for a field that holds a line break. Files without a line are left out.
    """
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    most = min(WHOLE_BYTES, spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting))
    found = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.csv", recursiveFileLookup=True)
    start = F.substring_index(F.substring_index(F.col("content").cast("string"), "\n", 1), "\r", 1)
    files = found.where((F.col("length") > 0) & (F.col("length") <= most)).select(F.col("path").alias("file"), start.alias("header"), F.lit(True).alias("whole"))
    large = [r["path"] for r in found.where(F.col("length") > most).select("path").collect()]
    if large:
        lines = spark.read.text(large)
        place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
        lines = lines.select(F.col("_metadata.file_path").alias("file"), "value", place.alias("place"))
        files = files.unionByName(lines.groupBy("file").agg(F.min_by("value", "place").alias("header"), F.bool_or(breaks_a_field("value")).alias("whole")))
    grouped = files.groupBy("header", "whole").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return {(r["header"], r["whole"]): r["files"] for r in grouped.collect()}  # as long as Spark's own list of the files


def read_published_csv(
    spark: SparkSession, folder: str | list[str], needed: tuple[str, ...] = NEEDED_COLUMNS
) -> DataFrame:
    """Feed rows of all CSV files below ``folder``, matched by column name.

    Unknown columns are ignored and absent ones are NULL, but a file without a
    ``needed`` one raises ``MissingColumns``. An empty field is NULL and all other
    text stays exact. Many tasks share a large file, unless its quoted fields hold
    line breaks; a single task then reads it from start to end. ``row_seq`` is a
    struct that sorts by extract, file and line, whatever number the file gives.
    """
    parts = []
    for (_, whole), files in files_by_header(spark, folder).items():
        reader = spark.read.option("header", True).option("escape", '"').option("multiLine", whole)
        names = reader.csv(files[0]).columns
        missing = sorted(set(needed) - set(names))
        if missing:
            raise MissingColumns(f"{files[0]} and {len(files) - 1} more files lack {', '.join(missing)}")
        text = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
        rows = reader.schema(text).csv(files)
        columns = [
            (F.col(f.name) if f.name in names else F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in FEED_SCHEMA.fields
            if f.name != "row_seq"
        ]
        place = F.struct(
            (F.col("extract_id") if "extract_id" in names else F.lit(None)).try_cast("long").alias("extract_id"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
        )
        parts.append(rows.select(place.alias("row_seq"), *columns))
    if not parts:
        raise FileNotFoundError(f"no CSV extract below {folder}")
    united = parts[0]
    for part in parts[1:]:
        united = united.unionByName(part)
    return united
