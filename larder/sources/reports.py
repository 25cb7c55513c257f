"""Single-file CSV reports and JSON run records.

Reports are small (at most a few rows per cluster), so each is written as one
comma-separated part file with a header, replacing the folder's previous
contents.  Writer and reader options are chosen so a report reads back
exactly: no trimming of leading or trailing spaces, quotes escaped by
doubling, NULL written as an empty field and the empty string as ``""``, and
the declared schema on reading, so doubles parse back to the same values.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
}


def write_report(df: DataFrame, path: str) -> None:
    """One CSV part file with a header in folder ``path`` (overwritten)."""
    writer = df.coalesce(1).write.mode("overwrite")
    for key, value in _CSV_OPTIONS.items():
        if key != "multiLine":
            writer = writer.option(key, value)
    writer.csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by :func:`write_report` with its schema.

    An unquoted empty field is NULL and a quoted one (``""``) the empty
    string: the parser hands unquoted empties over as the NUL character,
    which no report text contains, and that marker is read as NULL.
    """
    reader = spark.read.schema(schema)
    for key, value in _CSV_OPTIONS.items():
        if key not in ("emptyValue", "nullValue"):
            reader = reader.option(key, value)
    return reader.option("emptyValue", "").option("nullValue", "\u0000").csv(path)


def write_record(df: DataFrame, path: str) -> None:
    """Write a run record (one row) as JSON lines into folder ``path``."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_record(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a run record written by :func:`write_record`."""
    return spark.read.schema(schema).json(path)


def has_record(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a run record."""
    try:
        return not spark.read.text(path).isEmpty()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return False
