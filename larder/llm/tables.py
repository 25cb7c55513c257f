"""Shared steps: tables written to the session's shared folder, null-safe
lookup joins, and word sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import join_small
from larder.workspace import new_folder

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read
    back: later steps reuse the rows, and lost executors cost no recomputation.

    ``batch_rows`` bounds the rows that Python workers hold at a time while the
    table is written; the session's setting is put back afterwards."""
    spark, folder = df.sparkSession, new_folder(df.sparkSession, name)
    usual = spark.conf.get(BATCH_ROWS)
    try:
        if batch_rows:
            spark.conf.set(BATCH_ROWS, batch_rows)
        df.write.parquet(folder)
    finally:
        spark.conf.set(BATCH_ROWS, usual)
    return spark.read.schema(df.schema).parquet(folder)


def key_of(col: str | Column) -> Column:
    """A never-null join key for a string column: equal for equal values, and
    null is a value of its own."""
    value = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def lookup(big: DataFrame, small: DataFrame, on: str) -> DataFrame:
    """Left join with a lookup table that is broadcast only if it is measured
    to be small; otherwise a shuffle join, where Spark splits frequent keys."""
    return join_small(big, small, on, "left")


def word_count(text: str | Column) -> Column:
    """Number of words in a text; null text has none."""
    value = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(value, F.lit(WORD)), F.lit(0)).cast("long")
