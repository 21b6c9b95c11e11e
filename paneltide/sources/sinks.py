"""Sinks: named tables, CSV and JSON Lines.

Every writer replaces earlier output at the same place, so reruns are
idempotent. Readers take the expected schema, so what was written reads back
with the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paneltide.sources.published_csv import breaks_a_field
from paneltide.sources.versions import write_version

EMPTY = "\x00"  # stands for quoted empty text while CSV is read, since an empty field is NULL


def save_table(df: DataFrame, name: str, path: str, order_by: list[str] | None = None) -> None:
    """Store ``df`` as table ``name`` in a new numbered version under ``path``, replacing any earlier one.

    The name then moves to the new version in one change of the catalog, so it can
    be read at every moment, and a failed write leaves it as it was. Earlier
    versions stay for queries that still read them. Only a table whose columns
    change is dropped and created anew. Each file is sorted by ``order_by``, so that
    filters on these columns skip most of it.
    """
    spark = df.sparkSession
    data = write_version(df.sortWithinPartitions(*order_by) if order_by else df, path)
    columns = df.schema.toDDL()
    if spark.catalog.tableExists(name):
        if spark.table(name).schema.simpleString() == df.schema.simpleString():  # a stored table's columns all allow NULL
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{data}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{data}'")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header row; NULL becomes an empty field and empty text a quoted one. Replaces earlier output.

    Doubles are written with Java's shortest round-trip text, so they read back
    exactly, and text keeps its outer blanks, quotes and line breaks.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with the given schema.

    Files are split among tasks unless some text holds a line break. Text is
    searched for those first, so a table without text columns is read once.
    """
    texts = {f.name for f in schema.fields if f.dataType.simpleString() == "string"}
    broken = bool(texts) and not spark.read.text(path).where(breaks_a_field("value")).isEmpty()
    reader = spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", broken)
    rows = reader.option("emptyValue", EMPTY).csv(path)
    kept = lambda c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c)
    return rows.select(*(kept(c) for c in schema.names))


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines in UTF-8, keeping NULL fields as explicit ``null``. Replaces earlier output."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("encoding", "UTF-8")
        .json(path)
    )
