"""Pipeline from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.llm.common import read_table, restored, rewritten, set_aside
from paneltide.llm.packing import pack_documents, tokenizer_file
from paneltide.llm.passages import remove_repeated_words
from paneltide.llm.personal_data import redact
from paneltide.llm.simhash import near_duplicates
from paneltide.llm.toxicity import fit_toxicity, is_held_out, score_toxicity


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~is_held_out()))
    scored = score_toxicity(set_aside(docs, "text"), model).where("toxicity < 0.5")
    return restored(scored, docs.columns, "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one of smallest id, or one of those that share it.

    Rows are told apart by a number of their own, written first so that it stays
    the same. Rows without an id come last.
    """
    rows = rewritten(set_aside(docs, "doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "rows")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    later = near_duplicates(rows.select(key.alias("doc_id"), "text")).where("doc_id <> component_id").select("doc_id.row")
    return restored(rows.join(later, "row", "left_anti"), docs.columns, "doc_id", "text")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those left without a word go."""
    found = remove_repeated_words(set_aside(docs, "doc_id", "text"), separate=False)
    emptied = (F.col("cut.n_removed") > 0) & (F.col("cut.n_removed") == F.col("cut.n_words"))
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept")).otherwise(F.col("text"))
    return _counted(restored(found.where(~emptied).withColumn("text", text), docs.columns, "doc_id", "text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their personal data replaced by its kind."""
    return _counted(restored(redact(set_aside(docs, "text")), docs.columns, "text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file(), keep_words=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = rewritten(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
