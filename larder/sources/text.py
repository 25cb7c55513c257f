"""Plain text sources: one row per line in a ``value`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line (``value STRING``)."""
    return spark.read.text(path)


def write_text(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one string column as text files, replacing ``path``."""
    df.select(column).write.mode("overwrite").text(path)
