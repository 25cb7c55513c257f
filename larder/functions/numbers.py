"""Lenient and strict parsing of measure text to doubles.

Rules: every comma becomes a dot (so "1,5" is 1.5 and "1,234" is 1.234), then
characters up to U+0020 are trimmed at both ends, then the text is read as a
Java floating-point literal (sign, decimal or hexadecimal digits, exponent,
trailing d or f) or a signed NaN, Infinity or inf in any letter case.  Anything
else -- including the empty string -- is NULL.

Spark's ``try_cast(... as double)`` implements the Java grammar and the
case-insensitive infinities; a signed lower-case NaN ("-nan") is the one form it
does not accept, so that case is matched explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020 trimmed around a number, as Java does.
_EDGE = "[\\x00-\\x20]*"
_NAN_TEXT = f"^{_EDGE}[+-]?(?i:nan){_EDGE}$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(raw: Column | str) -> Column:
    """The raw text with every comma replaced by a dot."""
    return F.translate(_as_col(raw), ",", ".")


def parse_number(raw: Column | str) -> Column:
    """Lenient parse: malformed text becomes NULL, NULL stays NULL.

    The regular expression runs only for text the cast rejects, so the common
    path is one ``translate`` and one cast.
    """
    text = decimal_text(raw)
    return F.coalesce(
        text.try_cast("double"),
        F.when(text.rlike(_NAN_TEXT), F.lit(float("nan"))),
    )


def parse_number_strict(raw: Column | str, name: str) -> Column:
    """Strict parse: malformed non-NULL text fails the job, naming ``name``."""
    col = _as_col(raw)
    parsed = parse_number(col)
    return F.when(
        col.isNotNull() & parsed.isNull(),
        F.raise_error(
            F.concat(F.lit(f"Malformed number in column {name}: "), F.to_json(F.array(col)))
        ),
    ).otherwise(parsed)
