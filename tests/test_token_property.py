"""Tokenisation against a direct Python statement of the rules (lower-case
with full Unicode mapping, split on runs of the six ASCII white-space
characters, drop empties), on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.functions import tokens

_WS = re.compile("[ \t\n\x0b\x0c\r]+")


def expected_tokens(text):
    if text is None:
        return []
    return [t for t in _WS.split(text.lower()) if t]


ALPHABET = "aAzZ09.,;'\"-ΣσςΟΔΛİıIißẞéÉé  «» \t\n\x0b\x0c\r"


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), min_size=50, max_size=200))
def test_tokens_match_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.t for r in df.select(tokens("s").alias("t")).collect()]
    for raw, value in zip(values, got):
        assert value == expected_tokens(raw), repr(raw)
