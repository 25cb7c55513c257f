"""Jobs over raw export files held as a table of lines (``export_lines``):
scan, header check, per-file funnel and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import cleaning
from larder.plans.duckdb_sql import duck_is_clean, duck_parsed_columns
from larder.presets import EXPORT_COLUMNS, HEADER_ALIASES, NUTRITION
from larder.sources import delimited
from larder.sources.tables import read_table

LINES = "export_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def delimited_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every file in named string columns."""
    return delimited.scan_export_lines(_lines(spark, tables_dir))


def export_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: required columns missing from its header, and ``ok``."""
    return delimited.header_check(_lines(spark, tables_dir), NUTRITION.required_headers)


def clean_export_lines(lines: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Scan, check and clean raw export lines.

    Returns ``(check, clean)``: the per-file header check and the records of
    passing files that cleaning keeps (``file_name, line_no``, name, brand, six parsed measures).  With
    ``strict`` a file failing the check stops the run with an error naming
    its missing columns; otherwise such files contribute no rows.
    """
    headers = delimited.export_headers(lines)
    check = delimited.header_check(None, NUTRITION.required_headers, headers)
    if strict:
        delimited.require_headers(check)
    # Joining the records with only the passing files' headers drops the
    # failing files' records in the one (size-checked broadcast) join.
    passing_headers = headers.join(check.where("ok").select("file_name"), "file_name", "left_semi")
    passing = delimited.scan_export_lines(lines, headers=passing_headers)
    parsed = cleaning.parse_measures(passing, NUTRITION, keep=("file_name", "line_no"))
    return check, parsed.where(cleaning.is_clean(NUTRITION))


def nutrition_clean_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records of the files whose header passes the check."""
    return clean_export_lines(_lines(spark, tables_dir))[1]


def failed_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files failing the header check, with their sorted missing columns."""
    check = delimited.header_check(_lines(spark, tables_dir), NUTRITION.required_headers)
    return check.where(~F.col("ok")).select("file_name", "missing")


def funnel_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: header ``ok``, records read, records surviving cleaning
    (NULL for a failing file).  One scan and one aggregate by file, with
    partial aggregation absorbing a file that holds most records."""
    lines = _lines(spark, tables_dir)
    headers = delimited.export_headers(lines)
    check = delimited.header_check(None, NUTRITION.required_headers, headers)
    records = delimited.scan_export_lines(lines, headers=headers)
    parsed = cleaning.parse_measures(records, NUTRITION, keep=("file_name",))
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_before_cleaning"),
        F.count_if(cleaning.is_clean(NUTRITION)).alias("rows_after_cleaning"),
    )
    return check.join(per_file, "file_name", "left").select(
        "file_name",
        "ok",
        F.coalesce("rows_before_cleaning", F.lit(0)).cast("bigint").alias("rows_before_cleaning"),
        F.when(F.col("ok"), F.coalesce("rows_after_cleaning", F.lit(0)))
        .cast("bigint")
        .alias("rows_after_cleaning"),
    )


# DuckDB statements stating what these jobs return (views named as tables).
_REQUIRED = "[" + ", ".join(f"'{c}'" for c in NUTRITION.required_headers) + "]"
_HEADERS = (
    "SELECT file_name, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS header "
    "FROM export_lines WHERE line_no = 1"
)

EXPORT_FILE_CHECK_SQL = f"""
SELECT file_name, missing, len(missing) = 0 AS ok FROM (
  SELECT file_name, list_sort(list_filter({_REQUIRED}, lambda x: NOT list_contains(header, x))) AS missing
  FROM ({_HEADERS})
)
"""


def _duck_position(name: str) -> str:
    pos = f"coalesce(list_position(header, '{name}'), 0)"
    alias = HEADER_ALIASES.get(name)
    if alias:
        alt = f"coalesce(list_position(header, '{alias}'), 0)"
        pos = f"(CASE WHEN {alt} > 0 THEN {alt} ELSE {pos} END)"
    return pos


def _duck_value(name: str) -> str:
    pos = _duck_position(name)
    return f"CASE WHEN {pos} > 0 AND {pos} <= len(fields) THEN fields[{pos}] END AS {name}"


DELIMITED_SCAN_SQL = f"""
WITH r AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM export_lines WHERE line_no > 1
), f AS (
  SELECT file_name, line_no,
    list_transform(
      regexp_extract_all(chr(9) || line, '\\t("[^"]*"[^\\t]*|"[^"]*$|[^\\t]*)', 1),
      lambda x: nullif(CASE WHEN starts_with(x, '"') THEN regexp_replace(x, '^"([^"]*)"?', '\\1') ELSE x END, '')
    ) AS fields
  FROM r WHERE line <> ''
)
SELECT file_name, line_no, {', '.join(_duck_value(c) for c in EXPORT_COLUMNS)}
FROM f JOIN ({_HEADERS}) h USING (file_name)
"""

_SCAN_PARSED = f"""
SELECT file_name, line_no, product_name, brands, {duck_parsed_columns()}
FROM ({DELIMITED_SCAN_SQL})
"""

NUTRITION_CLEAN_FILES_SQL = f"""
SELECT file_name, line_no, product_name, brands, {', '.join(NUTRITION.features)}
FROM ({_SCAN_PARSED}) s SEMI JOIN ({EXPORT_FILE_CHECK_SQL}) c ON s.file_name = c.file_name AND c.ok
WHERE {duck_is_clean()}
"""

FUNNEL_BY_FILE_SQL = f"""
SELECT c.file_name, c.ok,
       coalesce(n.before, 0)::BIGINT AS rows_before_cleaning,
       (CASE WHEN c.ok THEN coalesce(n.after, 0) END)::BIGINT AS rows_after_cleaning
FROM ({EXPORT_FILE_CHECK_SQL}) c
LEFT JOIN (
  SELECT file_name, count(*) AS before, count(*) FILTER (WHERE {duck_is_clean()}) AS after
  FROM ({_SCAN_PARSED}) GROUP BY file_name
) n USING (file_name)
"""

FAILED_EXPORT_FILES_SQL = f"SELECT file_name, missing FROM ({EXPORT_FILE_CHECK_SQL}) WHERE NOT ok"
