"""Column expressions: everything here returns a ``pyspark.sql.Column`` that
stays inside the JVM (no Python UDFs), so it joins whole-stage code generation.
"""

from larder.functions.numbers import (
    parse_number,
    parse_number_strict,
)
from larder.functions.text import ASCII_WHITESPACE, tokens
from larder.functions.hashing import keyed_hash_prefix, keyed_threshold

__all__ = [
    "ASCII_WHITESPACE",
    "keyed_hash_prefix",
    "keyed_threshold",
    "parse_number",
    "parse_number_strict",
    "tokens",
]
