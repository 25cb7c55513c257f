"""Word-count tokenisation as a column expression.

A text is lower-cased with Java's locale-independent full Unicode case mapping
(Spark's ``lower``: final sigma, dotted capital I to i + U+0307), split on runs
of ASCII white space only, and empty tokens are dropped.  Punctuation stays
attached, no-break and em spaces belong to the token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, vertical tab,
# form feed and carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]+"


def tokens(text: Column | str) -> Column:
    """``array<string>`` of the non-empty lower-cased tokens of ``text``.

    A NULL text gives an empty array, so blank and NULL inputs yield no tokens.
    """
    col = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(F.coalesce(col, F.lit(""))), ASCII_WHITESPACE)
    return F.filter(parts, lambda t: t != F.lit(""))
