"""Tab-separated product exports.

Two entry points:

* :func:`read_delimited` reads delimited files with Spark's CSV reader
  (header row, every column a string, configurable separator).
* :func:`scan_export_lines` parses a table of raw lines
  (``file_name, line_no, line``) -- one row per physical line -- into the
  export's named string columns, file by file, each by its own header.

Line rules: a trailing carriage return is not data; line 1 is the header,
split on tabs; every later non-empty line is a record.  Fields split on tabs;
a field starting with a double quote runs to its closing quote (tabs
included) and loses the quotes, and without a closing quote takes the rest of
the line; an empty field is NULL; fields are not trimmed.  Values go to
columns by exact header name; short records are padded with NULL, long ones
truncated to the header's width.

Records are matched to their file's header by a join on ``file_name``.  The
header table has one row per file; it is broadcast when its row count is
below a bound and shuffled otherwise (with adaptive skew handling for a file
that holds most of the records).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import join_small
from larder.presets import EXPORT_COLUMNS, HEADER_ALIASES

# One field per match, each preceded by the tab that a leading tab supplies
# for the first field: a quoted field with its closing quote and any text up
# to the next tab, an unclosed quoted field to the end of the line, or plain
# text up to the next tab.
_FIELD = '\t("[^"]*"[^\t]*|"[^"]*\\z|[^\t]*)'


def read_delimited(
    spark: SparkSession, path: str | list[str], sep: str = "\t", required: Sequence[str] = (), **options
) -> DataFrame:
    """Delimited files with a header row, every column a string.  Empty
    fields are NULL; short rows are padded with NULL.

    Each file is read by its own header, and a column that only some files have
    is NULL for the others.  A file that lacks a ``required`` column, under its
    table name or its raw spelling, stops the read with an error naming the file
    and its missing columns.  Finding the headers takes one pass over the text."""
    reader = spark.read.options(header=True, sep=sep, **options)
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place")
    lines = spark.read.text(path).where("trim(value) <> ''").select("_metadata.file_path", "value", place)
    headers = lines.groupBy("file_path").agg(strip_carriage_return(F.min_by("value", "place")).alias("header"))
    alike = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("header").collect()
    if not alike:
        return reader.csv(path)
    parts, failing = [], []
    for files in ([unquote(f) for f in row.files] for row in alike):
        parts.append(reader.csv(files))
        names = {*parts[-1].columns, *normalize_export_columns(parts[-1]).columns}
        if missing := sorted(set(required) - names):
            failing += [f"'{f}' is missing columns: {', '.join(missing)}" for f in files]
    if failing:
        raise ValueError("Input files: " + "; ".join(sorted(failing)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def normalize_export_columns(df: DataFrame) -> DataFrame:
    """Rename raw header spellings (``energy-kcal_100g``) to table names."""
    for name, header in HEADER_ALIASES.items():
        if header in df.columns and name not in df.columns:
            df = df.withColumnRenamed(header, name)
    return df


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def header_fields(line: Column) -> Column:
    """Header names: the line split on tabs, without a trailing CR."""
    return F.split(strip_carriage_return(line), "\t", -1)


def record_fields(line: Column) -> Column:
    """Record fields with quote handling, quotes removed, empty as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.nullif(
            F.when(f.startswith('"'), F.regexp_replace(f, '^"([^"]*)"?', "$1")).otherwise(f),
            F.lit(""),
        ),
    )


def export_headers(lines: DataFrame) -> DataFrame:
    """``file_name, header`` from each file's line 1."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name", header_fields(F.col("line")).alias("header")
    )


def header_check(lines: DataFrame | None, required: Sequence[str], headers: DataFrame | None = None) -> DataFrame:
    """Per file: the required names its header lacks (sorted by code point)
    and ``ok`` when none are missing.  Pass ``headers`` (from
    :func:`export_headers`) to reuse them."""
    req = F.array(*[F.lit(r) for r in required])
    headers = headers if headers is not None else export_headers(lines)
    return headers.select(
        "file_name",
        F.array_sort(F.array_except(req, F.col("header"))).alias("missing"),
    ).select("file_name", "missing", (F.size("missing") == 0).alias("ok"))


def require_headers(check: DataFrame, source: str = "export files") -> None:
    """Raise naming every file that fails :func:`header_check` and its missing
    columns (sorted, comma-separated).  Collects only failing files' names."""
    failing = check.where(~F.col("ok")).select("file_name", "missing").orderBy("file_name").collect()
    if failing:
        detail = "; ".join(f"'{r.file_name}' is missing columns: {', '.join(r.missing)}" for r in failing)
        raise ValueError(f"Input {source}: {detail}")


def _position(header: Column, name: str) -> Column:
    alias = HEADER_ALIASES.get(name)
    pos = F.array_position(header, F.lit(name))
    if alias is not None:
        pos = F.when(F.array_position(header, F.lit(alias)) > 0, F.array_position(header, F.lit(alias))).otherwise(pos)
    return pos


def scan_export_lines(
    lines: DataFrame,
    columns: Sequence[str] = EXPORT_COLUMNS,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Records of raw export lines as ``file_name, line_no`` plus ``columns``
    (strings; NULL where the header lacks the column or the record is
    short)."""
    if headers is None:
        headers = export_headers(lines)
    records = (
        lines.where(F.col("line_no") > 1)
        .select("file_name", "line_no", strip_carriage_return(F.col("line")).alias("line"))
        .where(F.col("line") != "")
        .select("file_name", "line_no", record_fields(F.col("line")).alias("fields"))
    )
    joined = join_small(records, headers.select("file_name", "header"), "file_name")
    values = []
    for name in columns:
        pos = _position(F.col("header"), name)
        values.append(
            F.when((pos > 0) & (pos <= F.size("fields")), F.element_at("fields", pos.cast("int"))).alias(name)
        )
    return joined.select("file_name", "line_no", *values)
