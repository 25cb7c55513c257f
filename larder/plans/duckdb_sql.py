"""Fragments for DuckDB statements that state what the jobs return.

The statements run over views named as the tables and serve as independent
checks of the Spark jobs.  The fragments restate the jobs' rules in DuckDB:
number parsing (DuckDB's cast differs from Java's on hexadecimal floats,
``d``/``f`` suffixes and ``1_000``), tokenising (DuckDB's ``lower`` differs
from Java's on final sigma and the dotted capital I) and the cleaning bounds.
"""

from __future__ import annotations

from larder.presets import NUTRITION, TableSpec

_HEX = "^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$"


def _hex_value(t: str, part: int) -> str:
    digits = f"regexp_extract({t}, '{_HEX}', {part})"
    return f"(CASE WHEN {digits} = '' THEN 0 ELSE ('0x' || {digits})::HUGEINT END)::DOUBLE"


def duck_number(col: str) -> str:
    """DuckDB expression parsing measure text as the jobs do."""
    t = f"regexp_replace(replace({col}, ',', '.'), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    frac = f"regexp_extract({t}, '{_HEX}', 3)"
    hex_value = (
        f"(CASE WHEN regexp_extract({t}, '{_HEX}', 1) = '-' THEN -1.0 ELSE 1.0 END)"
        f" * ({_hex_value(t, 2)} + {_hex_value(t, 3)} / pow(16, length({frac})))"
        f" * pow(2, regexp_extract({t}, '{_HEX}', 4)::INTEGER)"
    )
    return f"""(CASE
      WHEN {t} ~ '^[+-]?(?i:nan)$' THEN 'NaN'::DOUBLE
      WHEN {t} ~ '^[+]?(?i:inf|infinity)$' THEN 'Infinity'::DOUBLE
      WHEN {t} ~ '^-(?i:inf|infinity)$' THEN '-Infinity'::DOUBLE
      WHEN {t} ~ '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$'
        THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE)
      WHEN {t} ~ '{_HEX}' THEN {hex_value}
      ELSE NULL END)"""


def duck_parsed_columns(spec: TableSpec = NUTRITION) -> str:
    """Select-list of every measure parsed, named as the measure."""
    return ", ".join(f"{duck_number(m.name)} AS {m.name}" for m in spec.measures)


def duck_is_clean(spec: TableSpec = NUTRITION) -> str:
    """Predicate over parsed measures: present, not NaN, within bounds."""
    parts = []
    for m in spec.measures:
        parts.append(f"{m.name} IS NOT NULL AND NOT isnan({m.name})")
        if m.low is not None:
            parts.append(f"{m.name} >= {m.low}")
        if m.high is not None:
            parts.append(f"{m.name} <= {m.high}")
    return " AND ".join(parts)


def duck_status(m) -> str:
    """The status of one raw measure value, as the quality report counts it."""
    v = duck_number(m.name)
    return f"""(CASE WHEN {m.name} IS NULL THEN 'missing'
      WHEN {v} IS NULL THEN 'malformed'
      WHEN isnan({v}) THEN 'nan'
      WHEN {v} < {m.low} THEN 'below'
      WHEN {v} > {m.high} THEN 'above'
      ELSE 'valid' END)"""


def duck_tokens(text: str) -> str:
    """DuckDB list of the word-count tokens of ``text`` (empties included;
    callers drop them)."""
    return (
        "string_split_regex(lower(regexp_replace(regexp_replace(coalesce("
        f"{text}, ''), 'İ', 'i' || chr(775), 'g'), '(\\pL)Σ($|[^\\pL])', '\\1ς\\2', 'g')),"
        " '[ \\t\\n\\x0B\\f\\r]+')"
    )
